"""Reports derived from other reports equal the reports computed from the lines."""

import os

import pytest

from tillroll.plans import reports
from tillroll.sources.tables import read_lines

from .compare import normalized


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_derived_reports_equal_direct(spark, data_root, folder):
    lines = read_lines(spark, os.path.join(data_root, folder))
    for name, (source, derive) in reports.DERIVED_REPORTS.items():
        direct = reports.REPORTS[name](lines)
        derived = derive(reports.REPORTS[source](lines))
        assert derived.columns == direct.columns
        assert normalized(derived.collect()) == normalized(direct.collect()), name
