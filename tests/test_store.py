"""Collections: save modes, staged full refresh, reconciliation, documents, load and publish."""

import json
import os

import pytest
from pyspark.sql import functions as F

from tillroll.plans import publish
from tillroll.plans.reports import REPORT_COLLECTIONS, REPORTS
from tillroll.schema import LANDED_SCHEMA, LINE_FIELDS
from tillroll.sources import store
from tillroll.sources.documents import lines_to_documents
from tillroll.sources.tables import read_lines


def _key(row):
    return tuple((v is None, repr(v)) for v in row)


def bag(df):
    rows = df if isinstance(df, list) else df.collect()
    return sorted((tuple(r) for r in rows), key=_key)


@pytest.fixture()
def lines(spark, small_dir):
    return read_lines(spark, small_dir)


@pytest.fixture()
def target(workdir):
    return store.CollectionStore(root=os.path.join(workdir, "store"))


@pytest.mark.parametrize("mode", ["overwrite", "append", "ignore", "error"])
def test_save_modes_on_existing_collection(spark, lines, target, mode):
    cancels = lines.where(F.col("InvoiceNo").startswith("C"))
    store.write_collection(cancels, target, "lines", "overwrite")
    if mode == "error":
        with pytest.raises(Exception):
            store.write_collection(lines, target, "lines", mode)
    else:
        store.write_collection(lines, target, "lines", mode)
    got = bag(store.read_collection(spark, target, "lines", schema=LANDED_SCHEMA))
    expected = {
        "overwrite": bag(lines),
        "append": bag(bag(lines) + bag(cancels)),
        "ignore": bag(cancels),
        "error": bag(cancels),
    }[mode]
    assert got == expected


def test_unknown_save_mode_is_refused(lines, target):
    with pytest.raises(ValueError):
        store.write_collection(lines, target, "lines", "merge")


def test_full_refresh_replaces_and_is_idempotent(spark, lines, target, workdir):
    old = lines.withColumn("InvoiceNo", F.concat(F.lit("OLD-"), "InvoiceNo"))
    store.write_collection(old, target, "lines", "overwrite")
    staging = os.path.join(workdir, "staging")
    n = store.replace_collection(lines, target, "lines", staging)
    assert n == lines.count()
    store.replace_collection(lines, target, "lines", staging)
    assert bag(store.read_collection(spark, target, "lines", schema=LANDED_SCHEMA)) == bag(lines)
    assert not os.path.exists(staging) or os.listdir(staging) == []


def test_full_refresh_refuses_empty_input_and_keeps_old_rows(spark, lines, target, workdir):
    store.write_collection(lines, target, "lines", "overwrite")
    with pytest.raises(store.EmptyLoadError):
        store.replace_collection(lines.where(F.lit(False)), target, "lines", os.path.join(workdir, "staging"))
    assert bag(store.read_collection(spark, target, "lines", schema=LANDED_SCHEMA)) == bag(lines)


def test_full_refresh_keeps_old_rows_when_source_fails_midway(spark, lines, target, workdir):
    store.write_collection(lines, target, "lines", "overwrite")
    failing = lines.withColumn(
        "Quantity", F.when(F.col("InvoiceNo").startswith("C"), F.raise_error("source broke")).otherwise(F.col("Quantity"))
    )
    with pytest.raises(Exception):
        store.replace_collection(failing, target, "lines", os.path.join(workdir, "staging"))
    assert bag(store.read_collection(spark, target, "lines", schema=LANDED_SCHEMA)) == bag(lines)


@pytest.mark.parametrize("step", ["write_version", "read_version", "commit_version"])
def test_old_rows_outlive_a_failure_at_any_step(spark, lines, target, workdir, monkeypatch, step):
    store.write_collection(lines, target, "lines", "overwrite")
    new = lines.limit(7)

    def fail(*args, **options):
        raise OSError("storage is gone")

    with monkeypatch.context() as broken, pytest.raises(OSError):
        broken.setattr(store, step, fail)
        store.replace_collection(new, target, "lines", workdir)
    assert bag(store.read_collection(spark, target, "lines")) == bag(lines)
    store.replace_collection(new, target, "lines", workdir)
    assert store.read_collection(spark, target, "lines").count() == 7


def test_old_rows_outlive_a_failing_overwrite(spark, lines, target):
    store.write_collection(lines, target, "lines", "overwrite")
    failing = lines.withColumn("Quantity", F.when(F.col("InvoiceNo") > "5", F.raise_error("write broke")).otherwise(F.col("Quantity")))
    for _ in range(2):
        with pytest.raises(Exception, match="write broke"):
            store.write_collection(failing, target, "lines", "overwrite")
        assert bag(store.read_collection(spark, target, "lines")) == bag(lines)


def test_collection_is_replaced_from_itself(spark, lines, target):
    store.write_collection(lines, target, "lines", "overwrite")
    for _ in range(3):
        present = store.read_collection(spark, target, "lines")
        store.write_collection(present.where("Quantity > 0"), target, "lines", "overwrite")
    assert bag(store.read_collection(spark, target, "lines")) == bag(lines.where("Quantity > 0"))


def test_connector_keeps_the_staged_rows_when_it_fails(spark, lines, workdir):
    target = store.CollectionStore(root=workdir, format="no.such.connector")
    staging = os.path.join(workdir, "staging")
    with pytest.raises(Exception):
        store.replace_collection(lines, target, "lines", staging)
    (kept,) = os.listdir(staging)
    assert bag(spark.read.parquet(os.path.join(staging, kept))) == bag(lines)


def test_reconcile_counts_both_sides(spark, lines):
    row = store.reconcile_load(lines, lines.limit(10)).first()
    assert (row.source_rows, row.stored_rows, row.matches) == (lines.count(), 10, False)
    row = store.reconcile_load(lines, lines).first()
    assert row.matches
    row = store.reconcile_load(lines.where(F.lit(False)), lines.where(F.lit(False))).first()
    assert (row.source_rows, row.stored_rows, row.matches) == (0, 0, True)


def test_documents_round_trip_with_explicit_nulls(spark):
    import datetime as dt

    # Lines made up for the test: spaces, non-ASCII text, NaN price, nulls.
    rows = [
        ("1001", "A", "Mug ", 6, dt.datetime(2024, 1, 2, 3, 4, 5, 678000), 2.55, 17850, "United Kingdom", dt.datetime(2024, 1, 3)),
        ("C1002", None, "CAFÉ 桜", None, None, float("nan"), None, None, dt.datetime(2024, 1, 3)),
        ("1003", "B", None, -2, dt.datetime(2024, 1, 2), 0.123456789012345, 1, "EIRE", dt.datetime(2024, 1, 3)),
    ]
    df = spark.createDataFrame(rows, LANDED_SCHEMA)
    docs = [json.loads(r.document) for r in lines_to_documents(df).collect()]
    assert all(list(d) == list(LINE_FIELDS) for d in docs)
    by_no = {d["InvoiceNo"]: d for d in docs}
    assert by_no["1001"]["InvoiceDate"] == "2024-01-02T03:04:05.678"
    assert by_no["1001"]["Description"] == "Mug "
    assert by_no["C1002"]["UnitPrice"] is None and by_no["C1002"]["StockCode"] is None
    assert by_no["C1002"]["Description"] == "CAFÉ 桜"
    assert by_no["1003"]["UnitPrice"] == 0.1234567890
    assert isinstance(by_no["1003"]["Quantity"], int)


def _collections(spark, target):
    return {c: bag(store.read_collection(spark, target, c)) for c in ["lines", *REPORT_COLLECTIONS.values()]}


def test_load_and_publish_writes_every_report(spark, lines, target, workdir):
    out = publish.load_and_publish(lines, target, os.path.join(workdir, "staging"))
    summary = {r.report: (r.collection, r.rows) for r in out.collect()}
    assert summary["raw_load"] == ("lines", lines.count())
    for name, coll in REPORT_COLLECTIONS.items():
        stored = store.read_collection(spark, target, coll)
        assert summary[name] == (coll, stored.count())
        assert bag(stored) == bag(REPORTS[name](lines))


def test_failed_report_does_not_stop_the_others(spark, lines, target, workdir):
    def broken(df):
        return df.select(F.raise_error("report broke").alias("x"))

    reports = dict(REPORTS, product_units_ranking=broken)
    with pytest.raises(publish.ReportsFailedError) as err:
        publish.load_and_publish(lines, target, os.path.join(workdir, "staging"), reports)
    assert set(err.value.failures) == {"product_units_ranking"}
    assert store.read_collection(spark, target, "distribution_prices").count() > 0


def test_failed_load_publishes_nothing(spark, lines, target, workdir):
    with pytest.raises(store.EmptyLoadError):
        publish.load_and_publish(lines.where(F.lit(False)), target, os.path.join(workdir, "staging"))
    assert not os.path.exists(target.path("invoices"))


def test_rerun_after_stop_equals_clean_run(spark, lines, workdir):
    class Stop(BaseException):
        pass

    def stop(df):
        raise Stop()

    stopped = store.CollectionStore(root=os.path.join(workdir, "a"))
    clean = store.CollectionStore(root=os.path.join(workdir, "b"))
    store.write_collection(lines.limit(5), stopped, "lines", "overwrite")
    with pytest.raises(Stop):
        publish.load_and_publish(lines, stopped, os.path.join(workdir, "s1"), dict(REPORTS, invoice_price_ratio=stop))
    first = publish.load_and_publish(lines, stopped, os.path.join(workdir, "s2"))
    second = publish.load_and_publish(lines, clean, os.path.join(workdir, "s3"))
    assert bag(first) == bag(second)
    assert _collections(spark, stopped) == _collections(spark, clean)


def test_scale_settings_grow_with_input():
    from tillroll.session import scale_settings

    small, big = scale_settings(10 << 20), scale_settings(100 << 40)
    assert small["spark.sql.shuffle.partitions"] == "200"
    assert int(big["spark.sql.shuffle.partitions"]) == (100 << 40) // (128 << 20)
    assert big["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_publish_workbooks_equals_reports_of_the_extracts(spark, small_dir, workdir):
    from tillroll import jobs
    from tillroll.sources import workbooks
    from tillroll.sources.tables import read_table

    out = {r.report: r.rows for r in jobs.publish_workbooks(spark, small_dir, os.path.join(workdir, "s")).collect()}
    lines = workbooks.workbook_lines(read_table(spark, small_dir, "workbooks"))
    assert out["raw_load"] == lines.count()
    for name in REPORTS:
        assert out[name] == REPORTS[name](lines).count()
    json_store = store.CollectionStore(root=os.path.join(workdir, "s"), format="json")
    docs = os.listdir(store.present_version(spark, json_store, "lines").path.removeprefix("file:"))
    assert any(f.endswith(".json") for f in docs)
    for name in ("invoice_price_ratio", "product_units_ranking"):
        direct = REPORTS[name](lines)
        stored = store.read_collection(spark, json_store, REPORT_COLLECTIONS[name], schema=direct.schema)
        assert bag(stored) == bag(direct)


def test_command_line_publish_and_run(spark, small_dir, workdir, capsys):
    from tillroll.__main__ import main

    assert main(["publish", small_dir, os.path.join(workdir, "cli-store")]) == 0
    printed = capsys.readouterr().out.splitlines()
    assert len(printed) == 7 and printed[0].startswith("raw_load\tlines\t")
    assert main(["run", "monthly_revenue", small_dir, os.path.join(workdir, "cli-out")]) == 0
    assert spark.read.parquet(os.path.join(workdir, "cli-out")).count() > 0


def test_landing_jobs_write_their_tables(spark, small_dir, workdir):
    from tillroll.plans import landing
    from tillroll.sources import documents as docs_mod
    from tillroll.sources import workbooks
    from tillroll.sources.tables import read_table

    target = store.CollectionStore(root=os.path.join(workdir, "land"))
    lines = read_lines(spark, small_dir)
    got = landing.land_distinct_lines(lines, target)
    assert bag(got) == bag(lines.distinct())
    files = read_table(spark, small_dir, "workbooks")
    assert bag(landing.land_workbooks(files, target)) == bag(workbooks.workbook_lines(files))
    docs = read_table(spark, small_dir, "line_documents")
    quarantine = landing.land_documents(docs, target)
    assert bag(quarantine) == bag(docs_mod.document_quarantine(docs))
    accepted = store.read_collection(spark, target, "document_lines")
    assert bag(accepted) == bag(docs_mod.accepted_lines(docs))
    assert os.path.isdir(target.path("landed_lines")) and os.path.isdir(target.path("quarantine"))


def test_json_collection_infers_widened_types(spark, workdir):
    # Two documents made up for the test: a number and a code in one field.
    folder = os.path.join(workdir, "docs", "shop", "mixed")
    os.makedirs(folder)
    with open(os.path.join(folder, "part-0.json"), "w") as f:
        f.write('{"k": 1, "p": 1}\n{"k": "C1", "p": 1.5}\n')
    target = store.CollectionStore(root=os.path.join(workdir, "docs"), format="json")
    df = store.read_collection(spark, target, "mixed")
    assert dict(df.dtypes) == {"k": "string", "p": "double"}
    assert sorted(tuple(r) for r in df.collect()) == [("1", 1.0), ("C1", 1.5)]
