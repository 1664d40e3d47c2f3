"""Tests that sketch-based queries stay within their error bounds."""

import math

import numpy as np

from panelcast.operators.sketches import estimate_series_counts
from tests.building import MONTHLY


def assert_rank_error_within_one_percent(estimate, values, quantile):
    sorted_values, n = np.sort(values), len(values)
    min_rank = max(math.floor((quantile - 0.01) * n), 1)
    max_rank = min(math.ceil((quantile + 0.01) * n) + 1, n)
    assert sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]


def test_estimates_are_unaffected_by_duplicates_and_repartitioning(spark):
    sizes = "array(5, 2000, 3072, 3073, 3500, 20000, 150000)"
    base_df = (
        spark.range(1, numPartitions=1)
        .selectExpr(f"posexplode({sizes})")
        .selectExpr(
            "make_date(2020, pos + 1, 1) AS posted_date",
            "explode(sequence(1, col)) AS n",
        )
        .selectExpr(
            "posted_date", "string(n div 2) AS billing_entity", "n % 2 AS department"
        )
    )

    def estimate(df):
        return sorted(
            estimate_series_counts(df, MONTHLY, "department").drop("n_rows").collect()
        )

    assert (
        estimate(base_df)
        == estimate(base_df.union(base_df))
        == estimate(base_df.repartition(9))
    )
