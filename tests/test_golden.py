"""The six reports on twelve hand-checked lines, in their published order."""

import datetime as dt

import pytest

from tillroll.plans import reports
from tillroll.schema import LANDED_SCHEMA


def t(day, hour, minute=0):
    return dt.datetime(2011, 1, day, hour, minute)


# Twelve lines made up for the test, each covering one case: a plain line, an
# exact repeat, a second customer and date, a second price, an unpriced line,
# a return, a line without customer, an invoice netting to zero, a half-up
# rounding tie, a null country, a null product and a line without quantity or date.
LINES = [
    ("1001", "A", 6, t(3, 8), 2.55, 1, "UK"),
    ("1001", "A", 6, t(3, 8), 2.55, 1, "UK"),
    ("1001", "B", 2, t(3, 8, 1), 3.39, 2, "UK"),
    ("1002", "A", 4, t(4, 9), 2.10, 3, "FR"),
    ("1002", "E", 4, t(4, 9), None, 3, "FR"),
    ("C1003", "A", -2, t(5, 10), 2.55, 4, "DE"),
    ("1004", "C", 5, t(6, 11), 1.00, None, "UK"),
    ("1004", "C", -5, t(6, 11), 0.80, None, "FR"),
    ("1005", "D", 1, t(7, 12), 0.0625, 1, None),
    ("1005", "D", 1, t(7, 12), 0.0625, 1, "UK"),
    ("1006", None, 3, t(8, 13), None, 5, "UK"),
    ("1007", "B", None, None, 3.39, 2, "FR"),
]


@pytest.fixture()
def lines(spark):
    rows = [(i, s, "x", q, d, p, c, k, dt.datetime(2011, 2, 1)) for i, s, q, d, p, c, k in LINES]
    return spark.createDataFrame(rows, LANDED_SCHEMA)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_invoice_summary(lines):
    got = {r[0]: r[1:] for r in rows(reports.invoice_summary(lines))}
    assert got == {
        "1001": ([1, 2], 14, 37.38, [t(3, 8), t(3, 8, 1)]),
        "1002": ([3], 8, 8.4, [t(4, 9)]),
        "C1003": ([4], -2, -5.1, [t(5, 10)]),
        "1004": ([], 0, 1.0, [t(6, 11)]),
        "1005": ([1], 2, 0.126, [t(7, 12)]),
        "1006": ([5], 3, None, [t(8, 13)]),
        "1007": ([2], None, None, []),
    }


def test_product_units_ranking(lines):
    assert rows(reports.product_units_ranking(lines)) == [
        ("A", 14), ("E", 4), (None, 3), ("B", 2), ("D", 2), ("C", 0)]


def test_customer_spend_ranking(lines):
    assert rows(reports.customer_spend_ranking(lines)) == [
        (1, 30.726), (3, 8.4), (2, 6.78), (None, 1.0), (4, -5.1), (5, None)]


def test_invoice_price_ratio(lines):
    got = {r[0]: r[1:] for r in rows(reports.invoice_price_ratio(lines))}
    assert got == {
        "1001": (37.38, 14, 2.67), "1002": (8.4, 8, 1.05), "C1003": (-5.1, -2, 2.55), "1004": (1.0, 0, None),
        "1005": (0.126, 2, 0.063), "1006": (None, 3, None), "1007": (None, None, None)}


def test_product_country_share(lines):
    assert rows(reports.product_country_share(lines)) == [
        ("D", None, 1, 2, 0.5),
        ("A", "DE", -2, 14, -0.143),
        ("B", "FR", None, 2, None),
        ("C", "FR", -5, 0, None),
        ("A", "FR", 4, 14, 0.286),
        ("E", "FR", 4, 4, 1.0),
        (None, "UK", 3, None, None),
        ("C", "UK", 5, 0, None),
        ("D", "UK", 1, 2, 0.5),
        ("A", "UK", 12, 14, 0.857),
        ("B", "UK", 2, 2, 1.0),
    ]


def test_product_price_list(lines):
    assert rows(reports.product_price_list(lines)) == [
        ("B", 3.39), ("A", 2.55), ("A", 2.1), ("C", 1.0), ("C", 0.8), ("D", 0.0625), (None, None), ("E", None)]


def test_line_subtotal_rounds_each_line_half_up(lines):
    subs = [r.subtotal for r in reports.line_subtotal(lines).where("InvoiceNo = '1005'").collect()]
    assert subs == [0.063, 0.063]
