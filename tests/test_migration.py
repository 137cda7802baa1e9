"""Migrated line documents against a plain reading of every body."""

import json
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tillroll.schema import LINE_FIELDS
from tillroll.sources import documents, migration, store
from tillroll.sources.tables import read_table

FOLDED = {f.lower() for f in LINE_FIELDS}


def value(text):
    """A JSON value in which 1 and 1.0 are equal, but 1 and true are not."""
    return json.loads(text, parse_int=lambda n: ("number", float(n)), parse_float=lambda n: ("number", float(n)))


def lines(df):
    return Counter(tuple(r) for r in df.select("doc_id", F.date_trunc("second", "InvoiceDate"), F.round("UnitPrice", 10), *[f for f in LINE_FIELDS if f not in ("InvoiceDate", "UnitPrice")]).collect())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_migrated_documents_read_to_the_same_lines(spark, data_root, folder):
    docs = read_table(spark, os.path.join(data_root, folder), "line_documents")
    old = {r.doc_id: r.body for r in docs.collect()}
    accepted = documents.accepted_lines(docs)
    encoded = accepted.select("doc_id", documents.document_json(accepted, LINE_FIELDS).alias("line"))
    line = {r.doc_id: value(r.line) for r in encoded.collect()}
    migrated = migration.migrate_documents(docs).where("reason is null").drop("reason", "field")
    found = migrated.collect()
    assert Counter(r.doc_id for r in found) == Counter(line.keys())
    for r in found:
        before, after = value(old[r.doc_id]), value(r.body)
        assert after == line[r.doc_id] | {k: v for k, v in before.items() if k.lower() not in FOLDED}
        assert r.rewritten == (before != after)
    assert {r.rewritten for r in found} == {True, False}

    again = migration.migrate_documents(migrated.drop("rewritten"))
    assert again.where("rewritten or reason is not null").isEmpty()
    assert lines(documents.accepted_lines(migrated)) == lines(accepted)


# Documents made up for the test.
LINE = '"InvoiceNo": "1", "StockCode": "A", "Description": null, "Quantity": 2.0, "InvoiceDate": "2024-01-02T03:04:05.000", "UnitPrice": 1e1, "CustomerID": null'
ODD = {
    "same": '{%s, "Country": "\\u0046rance"}' % LINE,
    "missing": "{%s}" % LINE,
    "spelling": '{%s, "COUNTRY": "France"}' % LINE,
    "both": '{%s, "Country": "France", "country": "France"}' % LINE,
    "number": '{%s, "Country": 7}' % LINE,
    "extra": '{%s, "Country": "a}", "Note": {"b": [1, null, "x,y"]}, "none": null, "": 1.50}' % LINE,
    "broken": '{"InvoiceNo": ',
    "list": "[1]",
    "bad": '{"Quantity": "many"}',
    "null": None,
}


def test_odd_documents_and_quarantine(spark, workdir):
    target = store.CollectionStore(root=workdir)
    docs = spark.createDataFrame([(k, "shop", v) for k, v in ODD.items()], "doc_id string, collection string, body string")
    store.write_collection(docs, target, "shop")
    first = {r.doc_id: r for r in migration.migrate_collection(spark, target, "shop", workdir).collect()}
    assert {k for k, r in first.items() if not r.rewritten} == {"same", "extra"}
    extra = json.loads(first["extra"].body)
    assert (extra["Country"], extra["Note"], extra["none"], extra[""]) == ("a}", {"b": [1, None, "x,y"]}, None, 1.5)
    rejected = {("broken", ODD["broken"]), ("list", ODD["list"]), ("bad", ODD["bad"]), ("null", None)}

    for _ in range(2):  # again, nothing changes and nothing is lost
        held = store.read_collection(spark, target, "quarantine").collect()
        assert len(held) == 4 and {(r.doc_id, r.body) for r in held} == rejected
        second = migration.migrate_collection(spark, target, "shop", workdir).collect()
        assert {r.doc_id: r.body for r in second} == {k: r.body for k, r in first.items()}
        assert not any(r.rewritten for r in second)


def test_a_failing_migration_keeps_the_old_documents(spark, workdir, monkeypatch):
    target = store.CollectionStore(root=workdir)
    docs = spark.createDataFrame([(k, "shop", v) for k, v in ODD.items()], "doc_id string, collection string, body string")
    store.write_collection(docs, target, "shop")
    replace = migration.replace_collection

    def fail(df, to, collection, *args, **options):
        if collection == "shop":
            raise RuntimeError("stopped")
        return replace(df, to, collection, *args, **options)

    monkeypatch.setattr(migration, "replace_collection", fail)
    with pytest.raises(RuntimeError, match="stopped"):
        migration.migrate_collection(spark, target, "shop", workdir)
    assert {r.doc_id: r.body for r in store.read_collection(spark, target, "shop").collect()} == ODD
    monkeypatch.undo()
    assert migration.migrate_collection(spark, target, "shop", workdir).count() == 6
    assert store.read_collection(spark, target, "quarantine").count() == 4
