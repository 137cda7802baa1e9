"""One table of the lines of all three sources, against counting them in plain Python."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.xlsx import workbook
from tillroll import jobs
from tillroll.plans.landing import consolidate_lines
from tillroll.schema import LINE_FIELDS
from tillroll.sources import documents, workbooks
from tillroll.sources.store import CollectionStore, read_collection
from tillroll.sources.tables import read_lines, read_table


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_every_line_once_with_its_copies(spark, data_root, workdir, folder):
    data_dir = os.path.join(data_root, folder)
    docs, files = (read_table(spark, data_dir, name) for name in ("line_documents", "workbooks"))
    sources = [read_lines(spark, data_dir), documents.accepted_lines(docs), workbooks.workbook_lines(files)]
    counts = [Counter(tuple(r) for r in source.select(*LINE_FIELDS).collect()) for source in sources]
    found = jobs.consolidated_lines(spark, data_dir, workdir).collect()
    assert len(found) == len(set().union(*counts))
    assert all(tuple(r[8:]) == tuple(count[tuple(r[:8])] for count in counts) for r in found)
    rejected = read_collection(spark, CollectionStore(workdir), "quarantine")
    assert rejected.count() == documents.document_quarantine(docs).count()


def test_extract_sent_again_and_line_in_all_sources(spark, small_dir, workdir):
    """The line is made up for the test; every source writes it in its own way."""
    values = ["1001", "A1", "MUG ", 6, "2024-03-05T10:10:00", 2.5, None, "EIRE"]
    extract = workbook([("Lines", [list(LINE_FIELDS), values])])
    line = spark.createDataFrame([tuple(values)], "InvoiceNo string, StockCode string, Description string, Quantity long, "
                                 "InvoiceDate string, UnitPrice double, CustomerID long, Country string")
    line = line.withColumn("InvoiceDate", F.col("InvoiceDate").cast("timestamp_ntz"))
    body = '{"invoiceno": 1001, "StockCode": "A1", "Description": "MUG ", "Quantity": 6.0, ' \
           '"InvoiceDate": "2024-03-05T10:10:00.000Z", "UnitPrice": "2.5", "Country": "EIRE"}'
    docs = spark.createDataFrame([("1", "shop.lines", body), ("2", "shop.lines", "{")], "doc_id string, collection string, body string")
    files = spark.createDataFrame([("a.xlsx", extract), ("a_resent.xlsx", extract)], "path string, content binary")
    store = CollectionStore(workdir)
    (row,) = consolidate_lines(line, docs, files, store).collect()
    assert tuple(row[8:]) == (1, 1, 2)
    broken = files.union(spark.createDataFrame([("b.xlsx", b"not a workbook")], files.schema))
    with pytest.raises(Exception, match="not a readable workbook"):
        consolidate_lines(line, docs, broken, store)
    assert read_collection(spark, store, "consolidated_lines").count() == 1


def test_a_year_is_no_time(spark):
    bodies = [f'{{"InvoiceDate": "{text}"}}' for text in ("2024", "2024-03", "2024-03-05", "2024-03-05T10:10:00Z")]
    docs = spark.createDataFrame([(str(i), "c", body) for i, body in enumerate(bodies)], "doc_id string, collection string, body string")
    assert {r.doc_id for r in documents.document_quarantine(docs).collect()} == {"0", "1"}
