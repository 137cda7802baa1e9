"""Stored documents: the Spark jobs against a plain-Python reading of every body."""

import datetime as dt
import json
import math
import os
import re

import pyarrow.parquet as pq
import pytest

from tillroll.schema import LINE_FIELDS
from tillroll.sources import documents

NUMERIC_TEXT = re.compile(r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$")
INT_TEXT = re.compile(r"^\s*[+-]?[0-9]+\s*$")
EPOCH = dt.datetime(1970, 1, 1)


def is_num(v):
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def lookup(obj, field):
    keys = sorted(k for k in obj if k.lower() == field.lower())
    return (True, obj[keys[0]]) if keys else (False, None)


def as_code(v):
    if isinstance(v, str):
        return v
    if is_num(v):
        return str(int(v)) if float(v).is_integer() else str(v)
    return None


def as_text(v):
    if isinstance(v, str):
        return v
    return None if not is_num(v) else str(v)


def as_int(v):
    if is_num(v):
        return int(v) if float(v).is_integer() else None
    if isinstance(v, str) and INT_TEXT.match(v):
        return int(v.strip())
    return None


def as_price(v):
    if is_num(v):
        return float(v)
    if isinstance(v, str) and NUMERIC_TEXT.match(v):
        return float(v.strip())
    return None


def as_ts(v):
    if isinstance(v, str):
        try:
            return dt.datetime.fromisoformat(re.sub(r"[Zz]$", "", v))
        except ValueError:
            return None
    if is_num(v):
        return EPOCH + dt.timedelta(milliseconds=round(v))
    return None


CONVERT = {
    "InvoiceNo": as_code, "StockCode": as_code, "Description": as_text, "Quantity": as_int,
    "InvoiceDate": as_ts, "UnitPrice": as_price, "CustomerID": as_int, "Country": as_text,
}


def ok(field, v):
    if v is None:
        return True
    if field in ("InvoiceNo", "StockCode", "Description", "Country"):
        return isinstance(v, str) or is_num(v)
    if field in ("Quantity", "CustomerID"):
        return is_num(v) and float(v).is_integer()
    if field == "UnitPrice":
        return as_price(v) is not None
    return as_ts(v) is not None


def parse(body):
    try:
        obj = json.loads(body)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def load(folder):
    return pq.read_table(os.path.join(folder, "line_documents.parquet")).to_pylist()


def norm(v):
    if isinstance(v, float):
        return round(v, 9)
    return v


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_scan_matches_python_reading(spark, folder):
    rows = load(folder)
    expected = set()
    for r in rows:
        obj = parse(r["body"])
        if r["collection"] != "shop.lines" or obj is None:
            continue
        vals = tuple(norm(CONVERT[f](lookup(obj, f)[1])) for f in LINE_FIELDS)
        expected.add((r["doc_id"],) + vals)
    df = documents.document_collection_scan(spark.read.parquet(os.path.join(folder, "line_documents.parquet")))
    got = {tuple(norm(v) for v in r) for r in df.collect()}
    assert got == expected


def test_quarantine_matches_python_reading(spark, folder):
    expected = set()
    for r in load(folder):
        obj = parse(r["body"])
        if obj is None:
            expected.add((r["doc_id"], r["collection"], "malformed_json", None))
            continue
        bad = [f for f in LINE_FIELDS if not ok(f, lookup(obj, f)[1])]
        if bad:
            expected.add((r["doc_id"], r["collection"], "bad_value", bad[0]))
    df = documents.document_quarantine(spark.read.parquet(os.path.join(folder, "line_documents.parquet")))
    assert {tuple(r) for r in df.collect()} == expected


def json_type(v, raw):
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, int):
        return "integer"
    if isinstance(v, float):
        return "float"
    if isinstance(v, str):
        return "string"
    return "array" if isinstance(v, list) else "object"


def test_field_types_match_python_reading(spark, folder):
    stats = {}
    for r in load(folder):
        obj = parse(r["body"])
        if obj is None:
            continue
        per = {}
        for k, v in obj.items():
            per.setdefault(k.lower(), []).append((k, v))
        for f, kv in per.items():
            s = stats.setdefault(f, [set(), 0, 0, set()])
            s[0].update(k for k, _ in kv)
            s[1] += 1
            s[2] += any(v is None for _, v in kv)
            s[3].update(json_type(v, None) for _, v in kv if v is not None)
    expected = {(f, tuple(sorted(s[0])), s[1], s[2], tuple(sorted(s[3]))) for f, s in stats.items()}
    df = documents.document_field_types(spark.read.parquet(os.path.join(folder, "line_documents.parquet")))
    got = {(r.field, tuple(r.spellings), r.documents, r.null_values, tuple(r.json_types)) for r in df.collect()}
    assert got == expected


def test_odd_values_in_made_up_documents(spark):
    # Documents made up for the test: mixed spellings, number forms and broken bodies.
    bodies = [
        ("a", '{"InvoiceNo": 536365, "stockcode": "85123A", "Quantity": 6.0, "CustomerID": "17850", '
              '"UnitPrice": "2.55", "InvoiceDate": "2010-12-01T08:26:00.000Z", "Remark": 1}'),
        ("b", '{"invoiceno": "C536379", "QUANTITY": "6 pcs", "InvoiceDate": 1291192010000, "Country": null}'),
        ("c", '{"InvoiceNo": "1", "Quantity": 2.5}'),
        ("d", '{"InvoiceNo": "1"'),
        ("e", '[1, 2]'),
        ("f", '{"InvoiceNo": true, "UnitPrice": "abc"}'),
    ]
    df = spark.createDataFrame([(i, "shop.lines", b) for i, b in bodies], "doc_id string, collection string, body string")
    scan = {r.doc_id: r for r in documents.document_collection_scan(df).collect()}
    assert set(scan) == {"a", "b", "c", "f"}
    a = scan["a"]
    assert (a.InvoiceNo, a.StockCode, a.Quantity, a.CustomerID, a.UnitPrice) == ("536365", "85123A", 6, 17850, 2.55)
    assert a.InvoiceDate == dt.datetime(2010, 12, 1, 8, 26)
    assert scan["b"].Quantity is None and scan["b"].InvoiceDate == dt.datetime(2010, 12, 1, 8, 26, 50)
    assert scan["c"].Quantity is None and scan["f"].InvoiceNo is None and scan["f"].UnitPrice is None
    q = {r.doc_id: (r.reason, r.field) for r in documents.document_quarantine(df).collect()}
    assert q == {
        "a": ("bad_value", "CustomerID"),
        "b": ("bad_value", "Quantity"),
        "c": ("bad_value", "Quantity"),
        "d": ("malformed_json", None),
        "e": ("malformed_json", None),
        "f": ("bad_value", "InvoiceNo"),
    }
    assert not math.isnan(a.UnitPrice)


def test_field_types_count_a_twice_spelled_key_once(spark):
    # Documents made up for the test: the first spells InvoiceNo twice, one of them null.
    df = spark.createDataFrame(
        [("a", "shop.lines", '{"InvoiceNo": 1, "invoiceno": null, "Quantity": 2.5}'),
         ("b", "shop.lines", '{"invoiceno": "C1", "quantity": 3}')],
        "doc_id string, collection string, body string")
    got = {r.field: (r.spellings, r.documents, r.null_values, r.json_types) for r in documents.document_field_types(df).collect()}
    assert got == {
        "invoiceno": (["InvoiceNo", "invoiceno"], 2, 1, ["integer", "string"]),
        "quantity": (["Quantity", "quantity"], 2, 0, ["float", "integer"]),
    }
