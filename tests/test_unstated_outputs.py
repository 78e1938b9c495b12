"""Jobs without one fixed output, checked against brute-force versions."""

from __future__ import annotations

import bisect
import io
import math
import re
import zipfile

import pyarrow.parquet as pq
import pytest

from tablekit.plans import athletes, ledger, results


def _sorted_present(values):
    return sorted(v for v in values if v is not None and not (isinstance(v, float) and math.isnan(v)))


def _rank_ok(sorted_vals, value, p, slack=0.01):
    """Some copy of ``value`` has a 0-based rank within slack*n of p*(n-1)."""
    n = len(sorted_vals)
    lo = bisect.bisect_left(sorted_vals, value)
    hi = bisect.bisect_right(sorted_vals, value) - 1
    target = p * (n - 1)
    return lo <= hi and lo - slack * n <= target <= hi + slack * n


@pytest.mark.parametrize("job,table,cols", [
    (athletes.bios_describe_approx, "bios", ["athlete_id", "height_cm", "weight_kg"]),
    (results.results_describe_approx, "results", ["year", "athlete_id", "place"]),
])
def test_approximate_describe_within_rank_error(spark, sf001, job, table, cols):
    data = pq.read_table(f"{sf001}/{table}.parquet").to_pydict()
    got = {r["column_name"]: r for r in job(spark, sf001).collect()}
    assert set(got) == set(cols)
    for c in cols:
        vals = _sorted_present(data[c])
        r = got[c]
        assert r["count"] == len(vals) and r["min"] == vals[0] and r["max"] == vals[-1]
        mean = sum(vals) / len(vals)
        assert r["mean"] == pytest.approx(mean, rel=1e-9)
        std = math.sqrt(sum((v - mean) ** 2 for v in vals) / (len(vals) - 1))
        assert r["std"] == pytest.approx(std, rel=1e-9)
        for p, name in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            assert _rank_ok(vals, r[name], p), (c, name, r[name])


def test_units_quartiles_within_rank_error(spark, sf001):
    vals = _sorted_present(pq.read_table(f"{sf001}/coffee_sales.parquet").column("units_sold").to_pylist())
    r = ledger.coffee_units_quartiles_approx(spark, sf001).collect()[0]
    assert (r["n"], r["min"], r["max"]) == (len(vals), vals[0], vals[-1])
    for p, name in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
        assert _rank_ok(vals, r[name], p)


def test_sample_of_ten_is_whole_rows_and_repeatable(spark, sf001):
    rows = pq.read_table(f"{sf001}/coffee_sales.parquet").to_pylist()
    counts = {}
    for r in rows:
        key = tuple(r.values())
        counts[key] = counts.get(key, 0) + 1
    got = [tuple(r) for r in ledger.coffee_sample_ten(spark, sf001).collect()]
    assert len(got) == 10
    for key in set(got):
        assert got.count(key) <= counts.get(key, 0)
    again = [tuple(r) for r in ledger.coffee_sample_ten(spark, sf001).collect()]
    assert sorted(got) == sorted(again)


def _sheet_rows(content: bytes):
    """Independent reading of the results sheet with regular expressions."""
    z = zipfile.ZipFile(io.BytesIO(content))
    wb = z.read("xl/workbook.xml").decode()
    m = re.search(r'<sheet name="results"[^>]*r:id="(\w+)"', wb)
    if not m:
        return None
    date1904 = 'date1904="1"' in wb
    rels = z.read("xl/_rels/workbook.xml.rels").decode()
    target = re.search(rf'Id="{m.group(1)}"[^>]*Target="([^"]+)"', rels).group(1)
    shared = []
    if "xl/sharedStrings.xml" in z.namelist():
        shared = [re.sub(r"<[^>]+>", "", si) for si in
                  re.findall(r"<si>(.*?)</si>", z.read("xl/sharedStrings.xml").decode(), re.S)]
    sheet = z.read("xl/" + target).decode()
    header, out = {}, {}
    for rn, body in re.findall(r'<row r="(\d+)"[^>]*>(.*?)</row>', sheet, re.S):
        cells = {}
        for col, attrs, inner in re.findall(r'<c r="([A-Z]+)\d+"([^>]*)>(.*?)</c>', body, re.S):
            t = re.search(r't="(\w+)"', attrs)
            t = t.group(1) if t else "n"
            v = re.search(r"<v>(.*?)</v>", inner)
            if t == "s":
                cells[col] = ("s", shared[int(v.group(1))])
            elif t == "inlineStr":
                cells[col] = ("s", re.sub(r"<[^>]+>", "", inner))
            elif v:
                cells[col] = (t, v.group(1))
        if rn == "1":
            header = {c: v for c, (_, v) in cells.items()}
        elif cells:
            out[int(rn)] = {header[c]: kv for c, kv in cells.items() if c in header}
    return out, date1904
