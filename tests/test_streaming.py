"""Streaming jobs: after stops and restarts the result equals the batch computation."""

import os
import random
import time
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tillroll.plans import reports
from tillroll.plans.products import product_line_sketch
from tillroll.sources import documents, workbooks
from tillroll.sources.tables import read_lines, read_table
from tillroll.streaming import jobs as streams

from .compare import normalized


def land(data_dir, table, order, folder, pieces=4):
    """Cut a table into ``pieces`` files in landing order, each a later arrival."""
    t = pq.read_table(os.path.join(data_dir, f"{table}.parquet")).sort_by(order)
    n = t.num_rows
    files = []
    for i in range(pieces):
        part = t.slice(i * n // pieces, (i + 1) * n // pieces - i * n // pieces)
        files.append(part)
    os.makedirs(folder, exist_ok=True)
    base = time.time() - 1000

    def arrive(start, stop):
        for i in range(start, stop):
            path = os.path.join(folder, f"piece-{i:03d}.parquet")
            pq.write_table(files[i], path)
            os.utime(path, (base + i, base + i))

    return arrive, pieces


def run_with_restarts(run, data_dir, table, order, workdir, pieces=4, **kw):
    folder = os.path.join(workdir, "landing")
    arrive, pieces = land(data_dir, table, order, folder, pieces)
    args = (folder, os.path.join(workdir, "out"), os.path.join(workdir, "ckpt"))
    arrive(0, 1)
    run(*args, **kw)
    arrive(1, pieces - 1)
    run(*args, **kw)
    run(*args, **kw)  # a restart with nothing new must not change anything
    arrive(pieces - 1, pieces)
    return run(*args, **kw)


def same(a, b):
    assert normalized([tuple(r) for r in a.collect()]) == normalized([tuple(r) for r in b.collect()])


def test_invoice_totals(spark, small_dir, workdir):
    got = run_with_restarts(lambda *a: streams.run_invoice_totals(spark, *a), small_dir, "invoice_lines", "loaded_at", workdir)
    lines = read_lines(spark, small_dir)
    counts = lines.groupBy("InvoiceNo").count()
    want = reports.invoice_summary(lines).join(counts, "InvoiceNo").select(
        "InvoiceNo", "nb_elements", "total", F.col("count").alias("lines"))
    same(got.select("InvoiceNo", "nb_elements", "total", "lines"), want)


def test_hourly_revenue(spark, small_dir, workdir):
    got = run_with_restarts(lambda *a: streams.run_hourly_revenue(spark, *a), small_dir, "invoice_lines", "loaded_at", workdir)
    lines = read_lines(spark, small_dir).where(F.col("InvoiceDate").isNotNull())
    hour = F.date_trunc("hour", F.col("InvoiceDate"))
    from tillroll.functions.money import subtotal
    want = lines.groupBy(hour.alias("s")).agg(F.sum(subtotal()).cast("double").alias("revenue"), F.count("*").alias("lines"))
    want = want.select(F.col("s").alias("window_start"), F.timestamp_add("HOUR", F.lit(1), "s").alias("window_end"), "revenue", "lines")
    same(got.select("window_start", "window_end", "revenue", "lines"), want)


def test_first_purchase(spark, small_dir, workdir):
    got = run_with_restarts(lambda *a: streams.run_first_purchase(spark, *a), small_dir, "invoice_lines", "loaded_at", workdir)
    lines = read_lines(spark, small_dir).where(
        F.col("CustomerID").isNotNull() & F.col("InvoiceDate").isNotNull() & ~F.col("InvoiceNo").startswith("C"))
    first = lines.groupBy("CustomerID").agg(F.min(F.struct("InvoiceDate", "InvoiceNo")).alias("f"))
    same(got.select("CustomerID", "first_invoice", "first_date"),
         first.select("CustomerID", F.col("f.InvoiceNo"), F.col("f.InvoiceDate")))
    # Every row written for a customer is earlier than the ones before it.
    emitted = {}
    for row in spark.read.parquet(os.path.join(workdir, "out")).orderBy("batch_id").collect():
        purchase = (row.first_date, row.first_invoice)
        assert row.CustomerID not in emitted or purchase < emitted[row.CustomerID]
        emitted[row.CustomerID] = purchase


def test_line_dedup(spark, small_dir, workdir):
    got = run_with_restarts(lambda *a: streams.run_line_dedup(spark, *a), small_dir, "invoice_lines", "loaded_at", workdir)
    same(got, read_lines(spark, small_dir).distinct())


def test_late_lines_are_dropped_and_counted(spark, small_dir, workdir):
    got = run_with_restarts(lambda *a, **k: streams.run_late_line_drop(spark, *a, **k), small_dir, "invoice_lines",
                            "loaded_at", workdir, delay="1 hour")
    rows = got.collect()
    marker = [r for r in rows if r.window_start is None]
    assert len(marker) == 1
    closed = sum(r.lines for r in rows if r.window_start is not None)
    dated = read_lines(spark, small_dir).where(F.col("InvoiceDate").isNotNull()).count()
    still_open = spark.read.format("statestore").load(os.path.join(workdir, "ckpt")).agg(F.sum("value.count")).first()[0] or 0
    assert closed + still_open + marker[0].lines == dated


def test_document_ingest(spark, small_dir, workdir):
    def run(folder, out, ckpt):
        return streams.run_document_ingest(spark, folder, out, out + "-q", ckpt)

    got = run_with_restarts(run, small_dir, "line_documents", "inserted_at", workdir)
    docs = read_table(spark, small_dir, "line_documents")
    same(got, documents.accepted_lines(docs))
    quarantined = spark.read.parquet(os.path.join(workdir, "out-q")).drop("batch_id")
    same(quarantined, documents.document_quarantine(docs))


def test_workbook_ingest(spark, small_dir, workdir):
    got = run_with_restarts(lambda *a: streams.run_workbook_ingest(spark, *a), small_dir, "workbooks", "modificationTime", workdir)
    same(got, workbooks.workbook_lines(read_table(spark, small_dir, "workbooks")))


def test_late_hours_are_dropped_across_restarts(spark, workdir):
    import datetime as dt

    import pyarrow as pa

    from tillroll.schema import LANDED_SCHEMA

    # Arrivals made up for the test: invoice days 10, 20, then a late day 1,
    # then day 30 and a late day 2 after a restart.
    folder = os.path.join(workdir, "landing")
    os.makedirs(folder)
    base = time.time() - 1000

    def arrive(i, day):
        rows = [("1", "A", "d", 1, dt.datetime(2024, 1, day, 9), 1.0, 1, "UK", dt.datetime(2024, 2, 1))] * 3
        path = os.path.join(folder, f"p{i}.parquet")
        pq.write_table(pa.Table.from_pylist([dict(zip(LANDED_SCHEMA.fieldNames(), r)) for r in rows]), path)
        os.utime(path, (base + i, base + i))

    args = (folder, os.path.join(workdir, "out"), os.path.join(workdir, "ckpt"))
    for i, day in enumerate([10, 20, 1]):
        arrive(i, day)
    streams.run_late_line_drop(spark, *args, delay="0 seconds")
    for i, day in enumerate([30, 2], start=3):
        arrive(i, day)
    got = streams.run_late_line_drop(spark, *args, delay="0 seconds").collect()
    closed = sorted((r.window_start.day, r.lines) for r in got if r.window_start is not None)
    marker = [r.lines for r in got if r.window_start is None]
    assert closed == [(10, 3), (20, 3)]
    assert marker == [6]  # the three lines of day 1 and the three of day 2


def test_xlsx_landing_folder_stream(spark, workdir):
    from tillroll.schema import LINE_FIELDS

    from .xlsx import workbook

    folder = os.path.join(workdir, "landing")
    os.makedirs(os.path.join(folder, "2024", "01"))
    base = time.time() - 1000
    # Extracts made up for the test.
    books = {
        "2024/01/a.xlsx": [list(LINE_FIELDS), ["1", "A", "x", 1, 45000.5, 1.5, 7, "UK"]],
        "2024/01/b.xlsx": [list(LINE_FIELDS), ["2", "B", "y", 2, 45001.25, 2.5, 8, "FR"], ["3", "C", "z", 3, 45002.0, 3.5, None, "DE"]],
    }

    def land(name, i):
        path = os.path.join(folder, name)
        with open(path, "wb") as f:
            f.write(workbook([("Lines", books[name])]))
        os.utime(path, (base + i, base + i))

    def run():
        files = streams.read_workbook_stream(spark, folder)
        return streams.run_workbook_ingest(spark, folder, os.path.join(workdir, "out"), os.path.join(workdir, "ckpt"), files=files)

    land("2024/01/a.xlsx", 0)
    run()
    land("2024/01/b.xlsx", 1)
    got = sorted((os.path.basename(r.source_path), r.sheet_row, r.InvoiceNo) for r in run().collect())
    assert got == [("a.xlsx", 2, "1"), ("b.xlsx", 2, "2"), ("b.xlsx", 3, "3")]
    assert run().count() == 3


def test_heavy_hitters_after_every_batch(spark, workdir):
    """Codes made up for the test: most occur once or twice, some are frequent only early or only late."""
    rng = random.Random(5)
    folder, out = os.path.join(workdir, "landing"), os.path.join(workdir, "out")
    os.makedirs(folder)
    counts, total = Counter(), 0
    for batch in range(5):
        codes = [f"rare{rng.randrange(200_000)}" for _ in range(40_000)]
        codes += ["steady"] * 900 + ["early"] * (2_000 if batch == 0 else 0) + ["late"] * (1_500 if batch > 2 else 0)
        codes += [f"edge{i}" for i in range(20) for _ in range(350 + 10 * i)] + [None] * 5_000
        rng.shuffle(codes)
        table = pa.table({name: pa.nulls(len(codes), pa.string()) for name in ("InvoiceNo", "Country")} | {"StockCode": codes})
        pq.write_table(table, os.path.join(folder, f"piece-{batch}.parquet"))
        counts.update(code for code in codes if code)
        total = sum(counts.values())
        final = {r.StockCode: r.est_lines for r in streams.run_heavy_hitters(spark, folder, out, os.path.join(workdir, "ckpt")).collect()}
        assert {code for code, n in counts.items() if n >= 0.01 * total} <= set(final)
        assert all(counts[code] >= 0.009 * total and abs(n - counts[code]) <= 0.001 * total for code, n in final.items())
    assert "late" in final and "early" not in final


def test_sketch_size_does_not_grow(spark):
    """At most 12,288 counters are kept, each with a count, a length and a code of up to seven characters."""
    for codes in (30_000, 300_000, 3_000_000):
        lines = spark.range(codes).select(F.col("id").cast("string").alias("StockCode"))
        assert product_line_sketch(lines).select(F.length("sketch.sketch")).first()[0] < 12_288 * 19 + 100
