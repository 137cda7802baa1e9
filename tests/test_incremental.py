"""Reports updated with new lines equal reports computed from all lines."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tillroll.plans import incremental, publish
from tillroll.plans.reports import REPORT_COLLECTIONS, REPORT_KEYS, REPORTS
from tillroll.sources import store
from tillroll.sources.tables import read_lines

from .compare import normalized


def rows(df):
    return normalized([tuple(r) for r in df.collect()])


def versions(spark, target):
    return {c: store.present_version(spark, target, c) for c in ["lines", *REPORT_COLLECTIONS.values()]}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_updated_reports_equal_a_full_run(spark, data_root, workdir, folder):
    lines = read_lines(spark, os.path.join(data_root, folder))
    early, middle = F.col("loaded_at") < F.lit("2024-12-01"), F.col("loaded_at") < F.lit("2025-11-01")
    target = store.CollectionStore(root=workdir)
    publish.load_and_publish(lines.where(early), target, workdir)

    # A first update is stopped after two reports, then the next finds more lines.
    class Stop(BaseException):
        pass

    def stop(*args):
        raise Stop()

    with pytest.MonkeyPatch.context() as patch, pytest.raises(Stop):
        patch.setitem(incremental.MERGES, "product_country_share", stop)
        incremental.publish_new_lines(lines.where(middle), target)
    before = {name: REPORTS[name](lines.where(middle)).collect() for name in REPORTS}
    incremental.publish_new_lines(lines.where(middle), target)
    found = {r.report: r for r in incremental.publish_new_lines(lines, target).collect()}

    assert rows(store.read_collection(spark, target, "lines")) == rows(lines)
    for name, report in REPORTS.items():
        after = report(lines)
        assert rows(store.read_collection(spark, target, REPORT_COLLECTIONS[name], after.schema)) == rows(after)
        width = [after.columns.index(c) for c in REPORT_KEYS[name]]
        old = {tuple(r[i] for i in width): r for r in before[name]}
        states = Counter(
            "added" if key not in old else "unchanged" if old[key] == r else "changed"
            for r in after.collect()
            for key in [tuple(r[i] for i in width)]
        )
        assert [found[name][state] for state in ("added", "changed", "unchanged")] == [
            states[state] for state in ("added", "changed", "unchanged")
        ]
        changes = store.read_collection(spark, target, f"{REPORT_COLLECTIONS[name]}_changes")
        assert changes.count() == states["added"] + states["changed"]

    state = versions(spark, target)
    again = incremental.publish_new_lines(lines, target).collect()
    assert all((r.added, r.changed) == (0, 0) for r in again) and versions(spark, target) == state


def test_incomplete_append_is_noticed(spark, small_dir, workdir):
    lines = read_lines(spark, small_dir)
    target = store.CollectionStore(root=workdir)
    publish.load_and_publish(lines.where("loaded_at < '2025-06-01'"), target, workdir)
    part = lines.where("loaded_at >= '2025-06-01' and Quantity > 5")
    store.write_collection(part, target, "lines", "append")
    with pytest.raises(publish.LoadMismatchError):
        incremental.publish_new_lines(lines, target)
