"""Reports do not depend on input order or partitioning, and agree with each other."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from tillroll.plans import reports
from tillroll.schema import LANDED_SCHEMA

from .compare import normalized

# Generated lines: random codes, quantities and prices with up to 7 decimals, nulls included.
line = st.tuples(
    st.sampled_from(["1", "2", "C3", "4"]),
    st.one_of(st.none(), st.sampled_from(["A", "B", "c "])),
    st.one_of(st.none(), st.integers(-50, 80_000)),
    st.one_of(st.none(), st.integers(0, 5).map(lambda d: dt.datetime(2024, 1, 1 + d, 9))),
    st.one_of(st.none(), st.integers(0, 10**9).map(lambda x: x / 10**7)),
    st.one_of(st.none(), st.integers(1, 4)),
    st.one_of(st.none(), st.sampled_from(["UK", "FR", "uk"])),
)


@settings(max_examples=5, deadline=None)
@given(st.lists(line, min_size=1, max_size=40))
def test_order_and_partitioning_do_not_matter(spark, data):
    rows = [(r[0], r[1], "d", *r[2:], dt.datetime(2024, 2, 1)) for r in data]
    a = spark.createDataFrame(rows, LANDED_SCHEMA)
    b = spark.createDataFrame(list(reversed(rows)), LANDED_SCHEMA).repartition(5)
    for name, build in reports.REPORTS.items():
        assert normalized(build(a).collect()) == normalized(build(b).collect()), name
    totals = {(r.measure, r.report): r for r in reports.report_totals_reconciliation(a).collect()}
    assert all(r.agrees for r in totals.values())
