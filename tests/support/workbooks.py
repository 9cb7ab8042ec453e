"""Builders for synthetic club workbooks as records, sheet rows and XLSX files."""

from io import BytesIO
from xml.sax.saxutils import escape, quoteattr
from zipfile import ZIP_DEFLATED, ZipFile

from tumbleturn.entities import ENTITIES

SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
DOCUMENT_RELS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PACKAGE_RELS_NS = "http://schemas.openxmlformats.org/package/2006/relationships"


def make_valid_workbook(**overrides):
    """Return a valid workbook's records by entity. An override of ``None`` omits that sheet.

    Cleaning blanks the third lane and drops the second nomination, leaving 21 records.
    """
    records = {
        "officials": [["of1", "Ira", "Wells", "2021-03-01 00:00:00", "ACTIVE"]],
        "coaches": [["co1", "Kit", "Marsh", "ask the desk"]],
        "role_types": [["ro1", "Starter", 'Says "go",\r\nloudly', "2.0"]],
        "meets": [["mt1", "1", "2025-06-07", "5:00 PM"]],
        "event_types": [
            ["et1", "50 m freestyle", "freestyle", "50", "1", "individual"]
        ],
        "lane_types": [["l1", "1"], ["l2", "2"], ["l3", " 3 "]],
        "result_types": [["r1", "1st", "8"], ["r2", "2nd", "7"]],
        "divisions": [["dv1", "13", "M", "co1"]],
        "swimmers": [
            ["swmr01", "Al", "Brook", "2012-01-01", "13", "M", "dv1", "a helper cell"],
            ["swmr02", "Bo", "Creek", "2012-02-02", "13.75", "M", "dv1"],
        ],
        "meet_events": [["me1", "17:30", "mt1", "et1"]],
        "races": [["rc1", "5:30:00 PM", "Town Baths", "dv1", "me1"]],
        "race_lanes": [
            ["ln1", "31.5", "rc1", "l1", "swmr01", "r1"],
            ["ln2", " 32.25", "rc1", "l2", "swmr02", "r2"],
            ["ln3", "41.2", "rc1", "l3", "swmr01", "r2"],
        ],
        "official_roles": [["of1", "mt1", "ro1"]],
        "nominations": [
            ["nm9", "2025-06-01", "me1", "swmr1"],
            ["nm4", "2025-05-30", "me1", "swmr01"],
            ["nm5", "2025-06-02", "me1", "swmr002"],
        ],
    }
    return {
        name: rows for name, rows in (records | overrides).items() if rows is not None
    }


def workbook_to_sheets(workbook):
    """Return each sheet's cells keyed by row number: a header, the records and a filler row."""
    return {
        ENTITIES[name].sheet: dict(
            enumerate(
                [["ID"], *records, ["0", "filler"]], start=ENTITIES[name].first_row - 1
            )
        )
        for name, records in workbook.items()
    }


def workbooks_to_sheet_rows(workbooks):
    """Flatten workbooks keyed by (club_id, revision) into rows of the ``sheet_rows`` table."""
    return [
        (club_id, revision, sheet, row_number, cells)
        for (club_id, revision), workbook in workbooks.items()
        for sheet, rows in workbook_to_sheets(workbook).items()
        for row_number, cells in rows.items()
    ]


def workbook_to_xlsx(workbook):
    """Serialise a workbook to XLSX bytes, writing every value as an inline string."""

    def cell_to_xml(text):
        if text is None:
            return "<c/>"
        return (
            f'<c t="inlineStr"><is><t>{escape(text, {chr(13): "&#13;"})}</t></is></c>'
        )

    def rows_to_xml(rows):
        return "".join(
            f'<row r="{n}">{"".join(map(cell_to_xml, row))}</row>'
            for n, row in rows.items()
        )

    return build_xlsx(
        {
            sheet: rows_to_xml(rows)
            for sheet, rows in workbook_to_sheets(workbook).items()
        }
    )


def build_xlsx(sheets, shared_strings=None, styles=None, settings=""):
    """Build XLSX bytes from each sheet's row XML and optional shared strings, styles and settings."""
    parts = {
        f"sheet{index}": ("worksheet", "worksheet", f"<sheetData>{rows}</sheetData>")
        for index, rows in enumerate(sheets.values())
    }
    if shared_strings:
        parts["strings"] = ("sharedStrings", "sst", shared_strings)
    if styles:
        parts["styles"] = ("styles", "styleSheet", styles)

    def build_rels_xml(targets):
        relationships = (
            f'<Relationship Id="{rel_id}" Type="{DOCUMENT_RELS_NS}/{rel_type}" Target="{path}"/>'
            for rel_id, rel_type, path in targets
        )
        return f'<Relationships xmlns="{PACKAGE_RELS_NS}">{"".join(relationships)}</Relationships>'

    sheets_xml = "".join(
        f'<sheet name={quoteattr(s)} r:id="sheet{i}"/>' for i, s in enumerate(sheets)
    )
    namespaces = f'xmlns="{SPREADSHEET_NS}" xmlns:r="{DOCUMENT_RELS_NS}"'
    workbook_xml = (
        f"<workbook {namespaces}>{settings}<sheets>{sheets_xml}</sheets></workbook>"
    )
    buffer = BytesIO()
    with ZipFile(buffer, "w", ZIP_DEFLATED) as archive:
        archive.writestr(
            "_rels/.rels",
            build_rels_xml([("main", "officeDocument", "/xl/workbook.xml")]),
        )
        archive.writestr("xl/workbook.xml", workbook_xml)
        targets = [
            (name, rel_type, f"parts/{name}.xml")
            for name, (rel_type, _, _) in parts.items()
        ]
        archive.writestr("xl/_rels/workbook.xml.rels", build_rels_xml(targets))
        for name, (_, root, body) in parts.items():
            archive.writestr(
                f"xl/parts/{name}.xml",
                f'<{root} xmlns="{SPREADSHEET_NS}">{body}</{root}>',
            )
    return buffer.getvalue()
