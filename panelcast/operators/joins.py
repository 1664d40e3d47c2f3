"""Skew-aware join of per-group statistics back onto the rows of each group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.workspace import materialize

BROADCAST_THRESHOLD_BYTES = 32 * 1024 * 1024


def join_group_facts(
    rows: DataFrame,
    group_stats: DataFrame,
    keys: Sequence[str],
    weight: str,
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
) -> DataFrame:
    """Inner-join ``group_stats``, which has one row per group and its row count in ``weight``.

    ``group_stats`` is broadcast if its estimated size fits in ``broadcast_bytes``. Otherwise only
    the statistics of the largest groups are broadcast, as many as fit. If k groups fit, each
    remaining group holds at most 1/k of the rows, so their shuffle join has no hot key.

    With no join keys there is a single group, whose statistics are read with a scalar subquery.
    """
    keys = list(keys)
    if not keys:
        global_stats = group_stats.select(F.struct("*")).scalar()
        return (
            rows.withColumn("_facts", global_stats)
            .select("*", "_facts.*")
            .drop("_facts")
        )

    group_stats = materialize(group_stats)
    row_bytes = F.octet_length(F.to_json(F.struct("*")))
    total_bytes, max_row_bytes, n_rows = group_stats.agg(
        F.sum(row_bytes), F.max(row_bytes), F.sum(weight)
    ).first()
    if (total_bytes or 0) <= broadcast_bytes:
        return rows.join(F.broadcast(group_stats), keys)

    is_hot_key = F.col(weight) > n_rows * max_row_bytes / broadcast_bytes
    hot_key_stats = group_stats.filter(is_hot_key)
    remaining_rows = rows.join(
        F.broadcast(hot_key_stats.select(keys)), keys, "left_anti"
    )
    return rows.join(F.broadcast(hot_key_stats), keys).unionByName(
        remaining_rows.join(group_stats.filter(~is_hot_key), keys)
    )
