"""Spreadsheet extracts: cell forms, header matching, date systems, round trip of landed lines."""

import datetime as dt
import io
import os
import re
import zipfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import types as T

from tillroll.schema import LINE_FIELDS
from tillroll.sources import workbooks

from .xlsx import Cell, workbook

FILES = T.StructType([T.StructField("path", T.StringType()), T.StructField("content", T.BinaryType())])
HEADER = list(LINE_FIELDS)
SERIAL = 40513.351388888892  # 2010-12-01 08:26:00 in the 1900 date system
SERIAL_1904 = SERIAL - 1462


def ingest(spark, files):
    df = spark.createDataFrame(files, FILES)
    return {(r.source_path, r.sheet_row): r for r in workbooks.workbook_lines(df).collect()}


def test_cell_forms_and_header_matching(spark):
    # Rows made up for the test.
    rows = [
        ["invoiceno", "STOCKCODE", "Description", "quantity", "InvoiceDate", "UnitPrice", "CustomerID", "Country"],
        [1001, "85123A", Cell("rich", ["WHITE ", "HEART"]), 6, SERIAL, Cell("formula", 2.55), 17850.0, "United Kingdom "],
        ["C1003", 30760, Cell("inline", "MUG"), -2, SERIAL, Cell("error"), None, "NA"],
        [1004, None, "", 1.0, "2011-01-02T03:04:05", "3.5", "N/A", Cell("fstr", "EIRE")],
    ]
    rows[3][1] = None
    got = ingest(spark, [("f1.xlsx", workbook([("Lines", rows), ("Notes", [["x"], [1]])]))])
    assert sorted(got) == [("f1.xlsx", 2), ("f1.xlsx", 3), ("f1.xlsx", 4)]
    a = got[("f1.xlsx", 2)]
    assert (a.InvoiceNo, a.StockCode, a.Description, a.Quantity, a.UnitPrice, a.CustomerID, a.Country) == (
        "1001", "85123A", "WHITE HEART", 6, 2.55, 17850, "United Kingdom ")
    assert a.InvoiceDate == dt.datetime(2010, 12, 1, 8, 26)
    b = got[("f1.xlsx", 3)]
    assert (b.InvoiceNo, b.StockCode, b.Description, b.UnitPrice, b.CustomerID, b.Country) == (
        "C1003", "30760", "MUG", None, None, None)
    c = got[("f1.xlsx", 4)]
    assert (c.StockCode, c.Description, c.Quantity, c.UnitPrice, c.CustomerID, c.Country) == (
        None, None, 1, 3.5, None, "EIRE")
    assert c.InvoiceDate == dt.datetime(2011, 1, 2, 3, 4, 5)


def test_column_order_date1904_and_header_only_files(spark):
    order = [5, 0, 7, 1, 2, 3, 4, 6]
    header = [HEADER[i] for i in order]
    line = dict(zip(HEADER, ["536365", "71053", "LANTERN", 6, SERIAL_1904, 3.39, 17850, "France"]))
    book = workbook([("Lines", [header, [line[h] for h in header]])], date1904=True)
    empty = workbook([("Lines", [HEADER])])
    got = ingest(spark, [("b.xlsx", book), ("e.xlsx", empty), ("b_resent.xlsx", book)])
    assert sorted(got) == [("b.xlsx", 2), ("b_resent.xlsx", 2)]
    r = got[("b.xlsx", 2)]
    assert (r.InvoiceNo, r.StockCode, r.UnitPrice, r.Country) == ("536365", "71053", 3.39, "France")
    assert r.InvoiceDate == dt.datetime(2010, 12, 1, 8, 26)


def test_unreadable_file_fails_the_job(spark):
    df = spark.createDataFrame([("bad.xlsx", b"not a zip")], FILES)
    with pytest.raises(Exception, match="not a readable workbook"):
        workbooks.workbook_lines(df).collect()


def test_inventory(spark):
    rows = [["InvoiceNo", "quantity", 7], [1, 2, 3], [4, 5, 6]]
    files = [("a.xlsx", workbook([("Lines", rows), ("Notes", [["n"]])], date1904=True)), ("b.xlsx", workbook([("Lines", [HEADER])]))]
    got = {r.path: r for r in workbooks.workbook_file_inventory(spark.createDataFrame(files, FILES)).collect()}
    assert (got["a.xlsx"].sheets, got["a.xlsx"].header, got["a.xlsx"].data_rows, got["a.xlsx"].date1904) == (
        2, ["InvoiceNo", "quantity", "7"], 2, True)
    assert (got["b.xlsx"].sheets, got["b.xlsx"].data_rows, got["b.xlsx"].date1904) == (1, 0, False)
    assert len(got["a.xlsx"].content_hash) == 64


def _serial(ts):
    return (ts - dt.datetime(1899, 12, 30)).total_seconds() / 86400


def test_landed_lines_round_trip_through_workbooks(spark, small_dir):
    lines = pq.read_table(os.path.join(small_dir, "invoice_lines.parquet")).to_pylist()[:600]
    files, expected = [], {}
    for k in range(3):
        part = lines[k * 200:(k + 1) * 200]
        rows = [HEADER]
        for i, ln in enumerate(part):
            vals = []
            for f in HEADER:
                v = ln[f]
                if f == "InvoiceDate" and v is not None:
                    v = _serial(v)
                if f in ("InvoiceNo", "StockCode") and v is not None and v.isdigit() and not v.startswith("0"):
                    v = int(v)
                vals.append(v)
            rows.append(vals)
            expected[(f"x{k}.xlsx", i + 2)] = ln
        files.append((f"x{k}.xlsx", workbook([("Lines", rows)])))
    got = ingest(spark, files)
    assert set(got) == set(expected)
    for key, ln in expected.items():
        r = got[key]
        for f in HEADER:
            want = ln[f]
            if isinstance(want, str) and want in workbooks.MISSING_TOKENS:
                want = None
            assert getattr(r, f) == want, (key, f, getattr(r, f), want)


def test_missing_tokens_can_be_kept(spark):
    rows = [HEADER, ["1", "NA", "N/A", 1, SERIAL, 1.0, 1, "NA"]]
    df = spark.createDataFrame([("k.xlsx", workbook([("Lines", rows)]))], FILES)
    kept = workbooks.workbook_lines(df, na_values=()).first()
    dropped = workbooks.workbook_lines(df).first()
    assert (kept.StockCode, kept.Description, kept.Country) == ("NA", "N/A", "NA")
    assert (dropped.StockCode, dropped.Description, dropped.Country) == (None, None, None)


def test_inventory_hash_is_sha256_of_content(spark, small_dir):
    import hashlib

    files = pq.read_table(os.path.join(small_dir, "workbooks.parquet")).to_pylist()
    got = {r.path: r.content_hash for r in workbooks.workbook_file_inventory(spark.read.parquet(os.path.join(small_dir, "workbooks.parquet"))).collect()}
    assert got == {f["path"]: hashlib.sha256(f["content"]).hexdigest() for f in files}


def test_rows_without_numbers_are_counted(spark):
    """Row and cell references are optional: what has none follows its neighbour."""
    rows = [HEADER, *[[str(i), "A", "made up", i, SERIAL, 1.5, 7, "EIRE"] for i in range(3)]]
    bare = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(workbook([("Lines", rows)]))) as whole, zipfile.ZipFile(bare, "w") as out:
        for name in whole.namelist():
            part = whole.read(name)
            out.writestr(name, re.sub(rb'<(row|c) r="[A-Z0-9]+"', rb"<\1", part) if "/worksheets/" in name else part)
    got = ingest(spark, [("bare.xlsx", bare.getvalue())])
    assert {row: r.Quantity for (_, row), r in got.items()} == {2: 0, 3: 1, 4: 2}
