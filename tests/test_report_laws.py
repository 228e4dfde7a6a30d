"""Laws of the approximate reports."""

import pytest
from pyspark.sql import functions as F

from tagflow.operators.reports import status, valid_amount
from tagflow.plans import inputs, report_jobs


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_cardinality_within_five_percent(spark, data_root, folder_name):
    import os

    folder = os.path.join(data_root, folder_name)
    rows = inputs.attempt_rows(spark, folder)
    exact = rows.agg(*[F.countDistinct(c).alias(c) for c in report_jobs.WIDE_COLUMNS]).first().asDict()
    for r in report_jobs.approx_value_cardinality(spark, folder).collect():
        assert abs(r.estimate - exact[r.column_name]) <= 0.05 * exact[r.column_name]


def test_quantile_ranks(spark, sf01):
    amounts = inputs.attempt_rows(spark, sf01).select(status().alias("status"), valid_amount().alias("amount"))
    amounts = amounts.filter(F.col("status").between(1, 5) & F.col("amount").isNotNull())
    by_status = {}
    for r in amounts.collect():
        by_status.setdefault(r.status, []).append(r.amount)
    out = report_jobs.approx_amount_quantiles(spark, sf01).collect()
    assert {r.status for r in out} == set(by_status)
    for r in out:
        values = sorted(by_status[r.status])
        n = len(values)
        assert r.n == n
        below = sum(v < r.value for v in values)
        at_most = sum(v <= r.value for v in values)
        # Some rank of the reported value lies within 0.01 * n of q * n.
        assert below - 0.01 * n - 1 <= r.q * n <= at_most + 0.01 * n + 1
