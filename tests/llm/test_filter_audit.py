"""The report of filter orders against running the filters one after another."""

import re
from collections import Counter
from itertools import permutations

import pytest

from tests.llm.made import documents, texts
from tillroll.llm.filter_audit import audit_filters, repeated_texts


def failures(text):
    words = re.findall("[^ \t-\r]+", text)
    tests = {
        "A": len(words) < 50,
        "B": 100 * len(set(words)) < 65 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
        "D": re.search("[#$%&*|]", text) is not None,
    }
    return {name for name, failed in tests.items() if failed}


def test_every_order(spark):
    found = [*texts(), "é" * 19 + "A", "é" * 18 + "AA", "costs 5 $ " * 30, "costs 5 $ " * 30, "ONE two " * 20]
    docs = documents(spark, found)
    marks = {i: (i % 2, i % 3) for i in range(0, len(found), 2)}
    labels = spark.createDataFrame([(i, *mark) for i, mark in marks.items()], "doc_id long, quality int, toxic int")

    rows, seen = [], set()
    for i, (text, part) in enumerate((r.text or "", r.source or "") for r in docs.orderBy("doc_id").collect()):
        failed = failures(text) | ({"E"} if text in seen else set())
        seen.add(text)
        quality, toxic = marks.get(i, (0, 0))
        rows.append((part, failed, quality == 1, toxic == 1))
    expected, removed_by = {}, Counter()
    for part in {row[0] for row in rows}:
        for order in permutations("ABCDE"):
            left = [row for row in rows if row[0] == part]
            for step, name in enumerate(order, 1):
                fails = [row for row in rows if row[0] == part and name in row[1]]
                lost = [row for row in left if name in row[1]]
                left = [row for row in left if name not in row[1]]
                removed_by[part, name] += len(lost)
                only = sum(row[1] == {name} for row in fails)
                good, toxic = sum(row[2] for row in lost), sum(row[3] for row in lost)
                expected[part, "".join(order), step] = [len(left), len(lost), len(fails) - len(lost), only, good, toxic]
    report = audit_filters(docs, labels).collect()
    assert len(report) == len(expected)
    for row in report:
        name = row.filter_order[row.step - 1]
        assert list(row[3:]) == [*expected[row.part, row.filter_order, row.step], removed_by[row.part, name]], row


@pytest.mark.parametrize("copies", [1, 3, 20_000])
def test_repeats_are_exact(spark, copies):
    """The sketch may let unique texts pass, but only true repeats are reported."""
    rows = [(i, str(i % (5_000 if i < 10_000 else 15_000)).encode()) for i in range(15_000)]
    rows += [(20_000 + i, b"copy") for i in range(copies)] + [(None, b"copy"), (None, b"7")]
    texts = spark.createDataFrame(rows, "id long, digest binary").repartition(5)
    found = sorted(r.id for r in repeated_texts(texts).collect())
    assert found == [*range(5_000, 10_000), *range(20_001, 20_000 + copies)]
