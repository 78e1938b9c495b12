"""CSV folders, delivered CSV files and workbooks: round trips and loaders."""

from __future__ import annotations

import csv
import datetime as dt
import io
import math
import pathlib
import zipfile

import pyarrow.parquet as pq
import pytest
from tablekit.sources.excel import load_sheet

# Invented rows with awkward text: quotes, commas, line breaks, outer spaces.
AWKWARD = [
    (1, 'Said "the Rock" Ali', "a,b", 180.5),
    (2, "  padded  ", "line1\nline2", float("nan")),
    (3, "", None, None),
    (4, None, "Çağla, ñ, ø", 150.0),
    (5, "NA", "x\r\ny", 1e-3),
]
AWKWARD_DDL = "id bigint, name string, city string, height double"


# Invented delivered files: a byte-order mark, CRLF, quoted breaks and bad records.
FILE_A = ("﻿athlete_id,name,height\r\n"
          "1,\"Ali, \"\"The\"\" Rock\",180\r\n"
          "2,\"two\nlines\",NA\r\n"
          "x3,bad id,170\r\n"
          "4,short\r\n"
          "5,tall text,tall\r\n"
          "6,,N/A\r\n")
FILE_B = "athlete_id,name,height\n7,Zoë,null\n8,extra,1,2\n"


def brute_force(content: str):
    """Independent parse: the csv module over the whole text."""
    text = content.lstrip("﻿")
    rows = list(csv.reader(io.StringIO(text, newline="")))[1:]
    out = []
    for n, rec in enumerate(rows, start=1):
        vals = [None if v in ("", "NA", "N/A", "null", "NaN") else v for v in rec]
        ok = len(rec) == 3
        if ok:
            try:
                int(vals[0]) if vals[0] is not None else (_ for _ in ()).throw(ValueError())
                float(vals[2]) if vals[2] is not None else None
            except ValueError:
                ok = False
        out.append((n, ok, vals))
    return out


def _workbook(sheets, date1904=False, inline=False, shared=None):
    """Build a minimal invented .xlsx: sheets is a list of (name, rows of cells)."""
    buf = io.BytesIO()
    strings = shared if shared is not None else []
    with zipfile.ZipFile(buf, "w") as z:
        pr = '<workbookPr date1904="1"/>' if date1904 else "<workbookPr/>"
        sheet_xml = "".join(f'<sheet name="{n}" sheetId="{i + 1}" r:id="rId{i + 1}"/>'
                            for i, (n, _) in enumerate(sheets))
        z.writestr("xl/workbook.xml",
                   '<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
                   'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
                   f"{pr}<sheets>{sheet_xml}</sheets></workbook>")
        rels = "".join(
            f'<Relationship Id="rId{i + 1}" Type="x/worksheet" Target="worksheets/s{len(sheets) - i}.xml"/>'
            for i in range(len(sheets)))
        rels += '<Relationship Id="rIdS" Type="x/sharedStrings" Target="sharedStrings.xml"/>'
        z.writestr("xl/_rels/workbook.xml.rels",
                   f'<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">{rels}</Relationships>')
        for i, (_, rows) in enumerate(sheets):
            body = []
            for rn, cells in rows:
                cs = []
                for col, val in cells:
                    ref = f"{col}{rn}"
                    if isinstance(val, bool):
                        cs.append(f'<c r="{ref}" t="b"><v>{int(val)}</v></c>')
                    elif isinstance(val, (int, float)):
                        cs.append(f'<c r="{ref}"><v>{val}</v></c>')
                    elif inline:
                        cs.append(f'<c r="{ref}" t="inlineStr"><is><t>{val}</t></is></c>')
                    else:
                        strings.append(val)
                        cs.append(f'<c r="{ref}" t="s"><v>{len(strings) - 1}</v></c>')
                body.append(f'<row r="{rn}">{"".join(cs)}</row>')
            z.writestr(f"xl/worksheets/s{len(sheets) - i}.xml",
                       '<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
                       f'<sheetData>{"".join(body)}</sheetData></worksheet>')
        z.writestr("xl/sharedStrings.xml",
                   '<sst xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
                   + "".join(f"<si><t>{s}</t></si>" for s in strings) + "</sst>")
    return buf.getvalue()


HEADER = (1, [("A", "year"), ("B", "event"), ("C", "tied"), ("D", "entered_on"), ("E", "place")])


def test_workbooks_pick_sheet_by_name(spark):
    summary = ("summary", [(1, [("A", "metric")]), (2, [("A", "rows")])])
    results = ("results", [HEADER, (2, [("A", 2004), ("B", "Pursuit, Men"), ("C", False),
                                        ("D", 25569), ("E", 3)]),
                           (3, [("A", 1996), ("C", True), ("D", "n/a")]),
                           (5, [("B", "Sprint, Women"), ("D", 25570.75)])])
    files = [
        ("w1.xlsx", _workbook([summary, results])),
        ("w2.xlsx", _workbook([results], date1904=True, inline=True)),
        ("w3.xlsx", _workbook([summary, ("Results", results[1])])),
        ("w4.xlsx", _workbook([results])[:200]),
    ]
    df = spark.createDataFrame(files, "path string, content binary")
    cols = [("year", "bigint"), ("event", "string"), ("tied", "boolean"), ("entered_on", "date"),
            ("place", "bigint")]
    out = load_sheet(df, "results", cols).collect()
    rows = {(r["path"], r["row_no"]): r for r in out if r["status"] == "row"}
    bad = {r["path"]: r["reason"] for r in out if r["status"] == "bad"}
    assert set(bad) == {"w3.xlsx", "w4.xlsx"} and "no sheet" in bad["w3.xlsx"]
    assert len(rows) == 6
    r = rows[("w1.xlsx", 2)]
    assert (r["year"], r["event"], r["tied"], r["entered_on"], r["place"]) == \
        (2004, "Pursuit, Men", False, dt.date(1970, 1, 1), 3)
    assert rows[("w1.xlsx", 3)]["entered_on"] is None and rows[("w1.xlsx", 3)]["event"] is None
    assert rows[("w1.xlsx", 5)]["entered_on"] == dt.date(1970, 1, 2)
    assert rows[("w2.xlsx", 2)]["entered_on"] == dt.date(1974, 1, 2)
    assert rows[("w2.xlsx", 2)]["event"] == "Pursuit, Men"


def test_a_number_beyond_64_bits_is_missing_and_other_workbooks_load(spark):
    large = ("results", [HEADER, (2, [("A", 10**30), ("B", "Pursuit, Men"), ("E", 4)]), (3, [("E", str(-10**25))])])
    plain = ("results", [HEADER, (2, [("A", 2004), ("E", 2**63 - 1)])])
    df = spark.createDataFrame([("large.xlsx", _workbook([large])), ("plain.xlsx", _workbook([plain]))],
                               "path string, content binary")
    out = load_sheet(df, "results", [("year", "bigint"), ("event", "string"), ("place", "bigint")])
    assert sorted((r.path, r.row_no, r.year, r.event, r.place) for r in out.where("status = 'row'").collect()) == [
        ("large.xlsx", 2, None, "Pursuit, Men", 4), ("large.xlsx", 3, None, None, None),
        ("plain.xlsx", 2, 2004, None, 2**63 - 1)]


def test_read_excel_from_files(spark, tmp_path):
    results = ("results", [HEADER, (2, [("A", 2004), ("B", "Pursuit, Men"), ("C", True),
                                        ("D", 25569), ("E", 1)])])
    for i in range(3):
        (tmp_path / f"book{i}.xlsx").write_bytes(_workbook([results], date1904=i == 1))
    from tablekit.sources.excel import read_excel

    out = read_excel(spark, str(tmp_path), "results", [("year", "bigint"), ("entered_on", "date")])
    rows = out.where("status = 'row'").collect()
    assert len(rows) == 3 and {r["year"] for r in rows} == {2004}
    assert sorted(r["entered_on"] for r in rows) == [dt.date(1970, 1, 1)] * 2 + [dt.date(1974, 1, 2)]


def test_workbook_rows_without_numbers_follow_the_previous_row(spark):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml",
                   '<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
                   'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
                   '<sheets><sheet name="results" sheetId="1" r:id="rId1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="rId1" Type="x/worksheet" Target="worksheets/s1.xml"/></Relationships>')
        z.writestr("xl/worksheets/s1.xml",
                   '<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>'
                   '<row><c t="inlineStr"><is><t>year</t></is></c></row>'
                   '<row><c><v>1900</v></c></row><row r="5"><c><v>1904</v></c></row>'
                   '<row><c><v>1908</v></c></row></sheetData></worksheet>')
    files = spark.createDataFrame([("n.xlsx", buf.getvalue())], "path string, content binary")
    rows = load_sheet(files, "results", [("year", "bigint")]).where("status = 'row'").collect()
    assert sorted((r["row_no"], r["year"]) for r in rows) == [(2, 1900), (5, 1904), (6, 1908)]
