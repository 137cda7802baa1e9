"""Every job that has a SQL statement beside it returns the same rows as that SQL."""

import os

import pytest

from tillroll import jobs
from tillroll.plans import job_sql, job_sql_names

from .compare import assert_same_rows

ORDERED = {"product_units_ranking", "customer_spend_ranking", "product_country_share", "product_price_list"}


@pytest.mark.parametrize("name", job_sql_names())
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_job_matches_sql(spark, data_root, name, folder):
    data_dir = os.path.join(data_root, folder)
    df = getattr(jobs, name)(spark, data_dir)
    assert_same_rows(df, job_sql(name), data_dir, ordered=name in ORDERED)
