"""Decoding one XLSX file into rows of cell text. It runs inside tasks, one file at a time."""

import posixpath
import re
import zlib
from collections.abc import Iterator
from datetime import datetime, timedelta
from io import BytesIO
from xml.etree.ElementTree import Element, ParseError, fromstring, iterparse
from zipfile import BadZipFile, ZipFile

SheetRow = tuple[str, int, list[str | None]]

# What a broken archive, broken XML or a dangling index raises.
DECODING_ERRORS = (
    BadZipFile,
    zlib.error,
    EOFError,
    OSError,
    RuntimeError,
    ParseError,
    LookupError,
    ValueError,
)

# From ECMA-376: the size of a sheet, and the built-in number formats that show a date or time.
_MAX_ROWS, _MAX_COLUMNS = 1_048_576, 16_384
_DATE_FORMAT_IDS = {
    *range(14, 23),
    *range(27, 37),
    *range(45, 48),
    *range(50, 59),
    *range(71, 82),
}

# Quoted text, escaped or padding characters, and brackets other than elapsed time such as [h].
_FORMAT_LITERAL_PATTERN = re.compile(
    r'"[^"]*"|[\\_*].|\[(?!(?:h+|m+|s+)\])[^\]]*\]', re.IGNORECASE
)
_DATE_TOKEN_PATTERN = re.compile("[ymdhs]", re.IGNORECASE)


def decode_workbook(content: bytes) -> list[SheetRow]:
    """Sheet name, row number and cell texts of every row that holds a value."""
    with ZipFile(BytesIO(content)) as archive:
        return list(_Workbook(archive).rows())


class _Workbook:
    def __init__(self, archive: ZipFile) -> None:
        self.archive = archive
        main_part = dict(self._links("").values())["officeDocument"]
        self.root = fromstring(archive.read(main_part))
        self.links = self._links(main_part)
        self.namespace = self.root.tag.removesuffix("workbook")
        settings = self.root.find("{*}workbookPr")
        self.from_1904 = settings is not None and settings.get("date1904") in (
            "1",
            "true",
        )
        parts = dict(self.links.values())
        self.strings = [
            self._text(si) for si in self._elements(parts.get("sharedStrings"), "si")
        ]
        self.date_styles = (
            _find_date_styles(archive.read(parts["styles"]))
            if "styles" in parts
            else ()
        )

    def rows(self) -> Iterator[SheetRow]:
        sheets = self.root.findall("{*}sheets/{*}sheet")
        if not sheets:
            raise ValueError("the file holds no sheets")
        for sheet in sheets:
            attributes = {
                name.rpartition("}")[2]: value for name, value in sheet.items()
            }
            _, part = self.links[attributes["id"]]
            number = 0
            for row in self._elements(part, "row"):
                number = int(row.get("r", number + 1))
                if not 1 <= number <= _MAX_ROWS:
                    raise ValueError(f"row {number} lies outside the sheet")
                if cells := self._cells(row):
                    yield attributes["name"], number, cells

    def _links(self, part: str) -> dict[str, tuple[str, str]]:
        """The kind and archive path of each part that ``part`` links to, by link id."""
        folder, name = posixpath.split(part)
        links = fromstring(
            self.archive.read(posixpath.join(folder, "_rels", f"{name}.rels"))
        )
        return {
            link.attrib["Id"]: (
                posixpath.basename(link.attrib["Type"]),
                posixpath.normpath(
                    posixpath.join(folder, link.attrib["Target"])
                ).lstrip("/"),
            )
            for link in links
        }

    def _elements(self, part: str | None, name: str) -> Iterator[Element]:
        if part is None:
            return
        tag = self.namespace + name
        with self.archive.open(part) as stream:
            for _, element in iterparse(stream):
                if element.tag == tag:
                    yield element
                    element.clear()

    def _text(self, string: Element) -> str:
        """Plain text or rich-text runs, without phonetic hints."""
        runs = (string, *string.findall(self.namespace + "r"))
        return "".join(run.findtext(self.namespace + "t", "") for run in runs)

    def _cells(self, row: Element) -> list[str | None]:
        values: dict[int, str] = {}
        column = 0
        for cell in row.findall(self.namespace + "c"):
            column = _parse_column_number(cell.get("r", "")) or column + 1
            if (value := self._value(cell)) is not None:
                values[column] = value
        return [values.get(column) for column in range(1, max(values, default=0) + 1)]

    def _value(self, cell: Element) -> str | None:
        kind = cell.get("t", "n")
        if kind == "inlineStr":
            string = cell.find(self.namespace + "is")
            return None if string is None else self._text(string)
        stored = cell.findtext(self.namespace + "v")
        if not stored:
            return stored if kind == "str" else None
        if kind == "s":
            return self.strings[int(stored)]
        if kind == "b":
            return "TRUE" if stored.strip() in ("1", "true") else "FALSE"
        if kind == "n" and int(cell.get("s", 0)) in self.date_styles:
            return _date_serial_to_iso(stored, self.from_1904)
        return stored


def _parse_column_number(address: str) -> int:
    number = 0
    for letter in address.rstrip("0123456789").upper():
        number = number * 26 + ord(letter) - ord("A") + 1
    if not 0 <= number <= _MAX_COLUMNS:
        raise ValueError(f"cell {address} lies outside the sheet")
    return number


def _find_date_styles(styles_xml: bytes) -> set[int]:
    styles = fromstring(styles_xml)
    shows_date = dict.fromkeys(_DATE_FORMAT_IDS, True)
    for custom in styles.findall("{*}numFmts/{*}numFmt"):
        code = _FORMAT_LITERAL_PATTERN.sub("", custom.get("formatCode", ""))
        shows_date[int(custom.attrib["numFmtId"])] = bool(
            _DATE_TOKEN_PATTERN.search(code)
        )
    formats = (
        int(style.get("numFmtId", 0)) for style in styles.findall("{*}cellXfs/{*}xf")
    )
    return {
        index for index, format_id in enumerate(formats) if shows_date.get(format_id)
    }


def _date_serial_to_iso(stored: str, from_1904: bool) -> str:
    """A date serial as ISO text; a number that no calendar date fits stays as stored."""
    try:
        days = float(stored)
        # The 1900 system counts a 29 February 1900, so its earlier serials are one day off.
        epoch = (
            datetime(1904, 1, 1)
            if from_1904
            else datetime(1899, 12, 31 if days < 60 else 30)
        )
        moment = epoch + timedelta(seconds=(days * 86_400 + 0.5) // 1)
    except (OverflowError, ValueError):
        return stored
    return moment.time().isoformat() if days < 1 else moment.isoformat(" ")
