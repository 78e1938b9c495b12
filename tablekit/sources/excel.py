"""Bulk loading of one named sheet from many delivered .xlsx workbooks.

Each workbook is decoded inside a task (``mapInArrow``) with ``zipfile`` and
a streaming XML parser, so a large sheet never sits whole in memory and
the driver never sees file bytes. A workbook cannot be split, so
parallelism comes from the number of files. A workbook that cannot be
opened, or lacks the sheet, yields one quarantine row instead of data rows.
"""

from __future__ import annotations

import datetime as dt
import io
import re
import zipfile
from collections.abc import Sequence
from xml.etree import ElementTree as ET

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablekit.sources.tables import type_of

_REL_NS = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
# Day zero of the two workbook date systems: serial 25569 is 1970-01-01 in
# the 1900 system, serial 24107 is 1970-01-01 in the 1904 system.
_EPOCH_1900 = dt.date(1899, 12, 30)
_EPOCH_1904 = dt.date(1904, 1, 1)

_SPARK_TO_ARROW = {"bigint": pa.int64(), "string": pa.string(), "boolean": pa.bool_(),
                   "date": pa.date32(), "double": pa.float64()}


def _local(tag: str) -> str:
    return tag.rsplit("}", 1)[-1]


def _col_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref or "")
    if not letters:
        return -1
    n = 0
    for ch in letters.group(0):
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text_of(elem) -> str:
    """The text of a cell without its phonetic guide."""
    return "".join((x.text or "") if _local(x.tag) == "t" else _text_of(x)
                   for x in elem if _local(x.tag) != "rPh")


def _shared_strings(zf: zipfile.ZipFile, target: str | None) -> list[str]:
    if not target or target not in zf.namelist():
        return []
    out = []
    for _, elem in ET.iterparse(zf.open(target), events=("end",)):
        if _local(elem.tag) == "si":
            out.append(_text_of(elem))
            elem.clear()
    return out


def _resolve(target: str) -> str:
    return target.lstrip("/") if target.startswith("/") else "xl/" + target


def _sheet_location(zf: zipfile.ZipFile, sheet: str):
    """(sheet part, shared-strings part, uses the 1904 date system) or None."""
    wb = ET.fromstring(zf.read("xl/workbook.xml"))
    date1904 = False
    rid = None
    for elem in wb.iter():
        name = _local(elem.tag)
        if name == "workbookPr":
            date1904 = elem.get("date1904", "0").lower() in ("1", "true")
        elif name == "sheet" and elem.get("name") == sheet:
            rid = elem.get(_REL_NS)
    if rid is None:
        return None
    rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    part, strings = None, None
    for rel in rels:
        if rel.get("Id") == rid:
            part = _resolve(rel.get("Target"))
        if rel.get("Type", "").endswith("/sharedStrings"):
            strings = _resolve(rel.get("Target"))
    return part, strings, date1904


def _cells(row_elem, strings: list[str]):
    """(column index, kind, value) of each cell: kind is 'n', 's' or 'b'."""
    for i, c in enumerate(x for x in row_elem if _local(x.tag) == "c"):
        ref = c.get("r")
        idx = _col_index(ref) if ref else i
        t = c.get("t", "n")
        v = next((x.text for x in c if _local(x.tag) == "v"), None)
        if t == "s":
            if v is None:
                continue
            yield idx, "s", strings[int(v)]
        elif t == "inlineStr":
            is_elem = next((x for x in c if _local(x.tag) == "is"), None)
            yield idx, "s", _text_of(is_elem) if is_elem is not None else ""
        elif t in ("str", "e"):
            if v is not None:
                yield idx, "s", v
        elif t == "b":
            if v is not None:
                yield idx, "b", v.strip() in ("1", "true", "TRUE")
        elif v is not None:
            yield idx, "n", int(v) if re.fullmatch(r"\s*-?\d+\s*", v) else float(v)


def _convert(kind: str, value, target: str, date1904: bool):
    if target == "string":
        if kind == "n":
            return str(int(value)) if value.is_integer() else repr(value)
        return str(value) if kind == "b" else value
    if target == "bigint":
        whole = None
        if kind == "n" and value.is_integer():
            whole = int(value)
        elif kind == "s" and re.fullmatch(r"\s*[+-]?\d{1,40}\s*", value):
            whole = int(value)
        # A number beyond 64 bits is no valid value of the column; the rest of the row stays.
        return whole if whole is not None and -2**63 <= whole < 2**63 else None
    if target == "double":
        try:
            return float(value) if kind == "n" else None
        except OverflowError:
            return None
    if target == "boolean":
        if kind == "b":
            return value
        if kind == "n":
            return value != 0
        return {"true": True, "false": False}.get(value.strip().lower()) if kind == "s" else None
    if target == "date":
        if kind != "n":
            return None
        base = _EPOCH_1904 if date1904 else _EPOCH_1900
        try:
            return base + dt.timedelta(days=int(value // 1))
        except (OverflowError, ValueError):
            return None
    raise ValueError(f"unsupported column type {target}")


def _decode_workbook(path: str, content: bytes, sheet: str, columns):
    """Yield ('row', row_no, values) per data row, or one ('bad', reason)."""
    try:
        zf = zipfile.ZipFile(io.BytesIO(content))
        loc = _sheet_location(zf, sheet)
        if loc is None:
            yield ("bad", f"no sheet named {sheet!r}")
            return
        part, strings_part, date1904 = loc
        strings = _shared_strings(zf, strings_part)
        header: dict[int, str] | None = None
        wanted = dict(columns)
        rows = []
        last_row = 0
        for _, elem in ET.iterparse(zf.open(part), events=("end",)):
            if _local(elem.tag) != "row":
                continue
            # A row without its number follows the previous row.
            row_no = int(elem.get("r")) if elem.get("r") else last_row + 1
            last_row = row_no
            cells = list(_cells(elem, strings))
            elem.clear()
            if header is None:
                header = {i: str(v).strip() for i, k, v in cells}
                continue
            if not cells:
                continue
            values = {}
            for idx, kind, v in cells:
                name = header.get(idx)
                if name in wanted:
                    values[name] = _convert(kind, v, wanted[name], date1904)
            rows.append((row_no, values))
        if header is None:
            yield ("bad", f"sheet {sheet!r} is empty")
            return
        for row_no, values in rows:
            yield ("row", row_no, values)
    except Exception as exc:  # whatever is wrong with a file, the others still load
        yield ("bad", f"unreadable workbook: {type(exc).__name__}: {exc}")


def sheet_rows_schema(columns: Sequence[tuple[str, str]]) -> T.StructType:
    """Output schema of ``load_sheet`` for the given columns."""
    fields = [T.StructField("status", T.StringType()), T.StructField("path", T.StringType()),
              T.StructField("row_no", T.LongType())]
    fields += [T.StructField(n, type_of(t)) for n, t in columns]
    fields.append(T.StructField("reason", T.StringType()))
    return T.StructType(fields)


def load_sheet(files: DataFrame, sheet: str, columns: Sequence[tuple[str, str]],
               path_col: str = "path", content_col: str = "content") -> DataFrame:
    """Rows of the sheet named ``sheet`` (exact case) from every workbook.

    ``columns`` lists (header name, Spark type) to keep; cells are matched to
    columns by the header row, wherever the columns stand. Output columns:
    status ('row' or 'bad'), path, row_no (sheet row number), the columns,
    and reason (set on 'bad' rows, one per unreadable workbook or missing
    sheet). Absent cells are NULL.
    """
    columns = list(columns)
    schema = sheet_rows_schema(columns)
    arrow_schema = pa.schema([("status", pa.string()), ("path", pa.string()),
                              ("row_no", pa.int64())]
                             + [(n, _SPARK_TO_ARROW[t]) for n, t in columns]
                             + [("reason", pa.string())])
    names = [n for n, _ in columns]

    def decode(batches):
        for batch in batches:
            for path, content in zip(batch.column("path").to_pylist(),
                                     batch.column("content").to_pylist()):
                out = {k: [] for k in arrow_schema.names}
                for item in _decode_workbook(path, content or b"", sheet, columns):
                    out["status"].append(item[0])
                    out["path"].append(path)
                    if item[0] == "row":
                        out["row_no"].append(item[1])
                        for n in names:
                            out[n].append(item[2].get(n))
                        out["reason"].append(None)
                    else:
                        out["row_no"].append(None)
                        for n in names:
                            out[n].append(None)
                        out["reason"].append(item[1])
                    if len(out["status"]) >= 10_000:
                        yield pa.RecordBatch.from_pydict(out, schema=arrow_schema)
                        out = {k: [] for k in arrow_schema.names}
                if out["status"]:
                    yield pa.RecordBatch.from_pydict(out, schema=arrow_schema)

    src = files.select(F.col(path_col).alias("path"), F.col(content_col).alias("content"))
    return src.mapInArrow(decode, schema)


def read_excel(spark, path_glob: str, sheet: str, columns: Sequence[tuple[str, str]]) -> DataFrame:
    """Rows of one named sheet from every workbook matching ``path_glob``.

    Files are read with Spark's ``binaryFile`` source, so listing and reading
    run on the executors; see ``load_sheet`` for the output columns.
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx")
             .load(path_glob).select("path", "content"))
    return load_sheet(files, sheet, columns)
