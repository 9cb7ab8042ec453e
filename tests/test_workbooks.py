"""Tests for reading XLSX files."""

import pytest

from tests.support.comparing import collect_sorted_rows
from tests.support.workbooks import (
    workbooks_to_sheet_rows,
    make_valid_workbook,
    build_xlsx,
    workbook_to_xlsx,
)
from tumbleturn.sources.releases import get_current_release
from tumbleturn.sources.workbooks import workbook_scan
from tumbleturn.sources.xlsx import DECODING_ERRORS, decode_workbook

STRINGS = (
    '<si><t xml:space="preserve"> a &amp; b </t></si>'
    "<si><r><rPr><b/></rPr><t>ri</t></r><r><t>ch</t></r><rPh><t>hint</t></rPh></si>"
    "<si><t/></si>"
)
STYLES = r"""
    <numFmts>
      <numFmt numFmtId="164" formatCode="yyyy\-mm\-dd"/>
      <numFmt numFmtId="165" formatCode="0.00\s &quot;days&quot;;[Red]0.00"/>
      <numFmt numFmtId="166" formatCode="[h]"/>
    </numFmts>
    <cellStyleXfs><xf numFmtId="14"/></cellStyleXfs>
    <cellXfs>
      <xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/>
      <xf numFmtId="166"/>
    </cellXfs>
"""


def decode_sheet_xml(rows_xml, settings=""):
    return decode_workbook(build_xlsx({"Sheet": rows_xml}, STRINGS, STYLES, settings))


@pytest.mark.parametrize(
    ("cell", "text"),
    [
        ('<c t="s"><v>0</v></c>', " a & b "),
        ('<c t="s"><v>1</v></c>', "rich"),
        ('<c t="s" s="1"><v>2</v></c>', ""),
        ('<c t="inlineStr"><is><t>two\r\nlines</t></is></c>', "two\nlines"),
        ('<c t="str"><f>A1&amp;B1</f><v>cached</v></c>', "cached"),
        ('<c t="str"><f>""</f><v/></c>', ""),
        ('<c t="b"><v>1</v></c>', "TRUE"),
        ('<c t="b"><v>0</v></c>', "FALSE"),
        ('<c t="e"><v>#REF!</v></c>', "#REF!"),
        ("<c><f>1+2</f><v>3.10</v></c>", "3.10"),
        ('<c s="3"><v>41.2</v></c>', "41.2"),
        ('<c s="1"><v>45815</v></c>', "2025-06-07 00:00:00"),
        ('<c s="2"><v>45815.7291666</v></c>', "2025-06-07 17:30:00"),
        ('<c s="2"><v>45815.9999999</v></c>', "2025-06-08 00:00:00"),
        ('<c s="1"><v>1.5</v></c>', "1900-01-01 12:00:00"),
        ('<c s="1"><v>61</v></c>', "1900-03-01 00:00:00"),
        ('<c s="4"><v>0.75</v></c>', "18:00:00"),
        ('<c s="1"><v>1E+30</v></c>', "1E+30"),
    ],
)
def test_decodes_cell_to_text(cell, text):
    assert decode_sheet_xml(f"<row>{cell}</row>") == [("Sheet", 1, [text])]


def test_dates_use_workbook_date_system():
    rows = decode_sheet_xml(
        '<row><c s="1"><v>44353</v></c></row>', '<workbookPr date1904="true"/>'
    )
    assert rows == [("Sheet", 1, ["2025-06-07 00:00:00"])]


def test_sparse_cells_keep_column_positions_and_empty_rows_are_dropped():
    rows_xml = (
        '<row r="2"><c r="A2" s="1"/><c r="B2"><f>uncached()</f></c></row>'
        '<row r="7"><c r="AB7"><v>1</v></c><c><v>2</v></c><c r="AZ7"/></row>'
        "<row><c><v>3</v></c></row>"
    )
    assert decode_sheet_xml(rows_xml) == [
        ("Sheet", 7, [None] * 27 + ["1", "2"]),
        ("Sheet", 8, ["3"]),
    ]


def test_corrupt_files_raise_only_expected_decoding_errors():
    # Simulate corruption by flipping each byte of a valid file in turn.
    valid_xlsx = build_xlsx(
        {"Sheet": '<row><c t="s"><v>0</v></c></row>'}, STRINGS, STYLES
    )
    error_count = 0
    for index, byte in enumerate(valid_xlsx):
        try:
            rows = decode_workbook(
                valid_xlsx[:index] + bytes([byte ^ 0xFF]) + valid_xlsx[index + 1 :]
            )
        except DECODING_ERRORS:
            error_count += 1
        else:
            assert rows == decode_workbook(valid_xlsx)
    assert error_count > len(valid_xlsx) / 2


def test_scans_directory_and_reports_unreadable_files(spark, tmp_path):
    valid_xlsx = workbook_to_xlsx(make_valid_workbook())
    malformed_xlsx = build_xlsx(
        {"Fine": "<row><c><v>1</v></c></row>", "Broken": "<row>"}
    )
    # All uploads except the first are deliberately duplicated, misnamed or unreadable.
    uploads = {
        "7_2.xlsx": valid_xlsx,
        "late/7_2.xlsx": workbook_to_xlsx(make_valid_workbook(nominations=[])),
        "7-2.xlsx": b"zzz, junk that sorts last by content and first by name",
        "also late/7_2.xlsx": valid_xlsx[:500],
        "also late/11_1.xlsx": b"",
        "final version 2.xlsx": valid_xlsx,
        "late/8-1.XLSX": valid_xlsx[:500],
        "9_1.xlsx": malformed_xlsx,
        "10_1.xlsx": b"not a workbook",
        "notes.txt": b"ignored",
    }
    for name, content in uploads.items():
        (tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / name).write_bytes(content)

    sheet_rows = workbook_scan(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    unreadable = get_current_release(spark, str(tmp_path / "out")).read(
        "unreadable_files"
    )
    assert collect_sorted_rows(sheet_rows) == sorted(
        workbooks_to_sheet_rows({(7, 2): make_valid_workbook()})
    )
    assert collect_sorted_rows(unreadable, "club_id") == [
        (None,),
        (7,),
        (7,),
        (8,),
        (9,),
        (10,),
        (11,),
    ]
    assert collect_sorted_rows(unreadable)[0][-1].endswith(
        "2.xlsx is not named CLUB_REVISION.xlsx"
    )
    (duplicate,) = (
        get_current_release(spark, str(tmp_path / "out"))
        .read("repeated_files")
        .collect()
    )
    assert duplicate.path.endswith("in/late/7_2.xlsx")
