"""Resumable forecast runs that checkpoint their results after each shard."""

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.models.families import FamilyChoice, resolve_families, run_model_families
from panelcast.plans.forecasting import result_tables
from panelcast.settings import SELECT_ALL, ForecastSpec
from panelcast.sources.commits import (
    Commit,
    CommitLog,
    read_across_commits,
    safe_folder_name,
)
from panelcast.sources.results import ResultStore
from panelcast.sources.snapshots import Snapshot


@dataclass(frozen=True)
class RunProgress:
    """Cumulative progress of a run across all attempts."""

    shards_saved: int
    n_shards: int
    series_forecast: int


def forecast_resumably(
    spark: SparkSession,
    snapshot: Snapshot,
    base_path: str,
    models: FamilyChoice = SELECT_ALL,
    spec: ForecastSpec = ForecastSpec(),
    n_shards: int = 16,
    should_stop: Callable[[RunProgress], bool] = lambda progress: False,
) -> Commit | None:
    """Forecast all eligible series shard by shard, skipping shards that are already committed.

    ``should_stop`` is called before each shard, for example to enforce a time window. Results are
    published to the result store only when all shards are complete; until then this returns None.
    The ``attempt`` column records which attempt wrote each row. A different snapshot or different
    settings start a separate run.
    """
    families = resolve_families(models, snapshot.spec.grain)
    family_names = [family.name for family in families]
    run_id = safe_folder_name(
        json.dumps(
            [snapshot.version, family_names, spec.holdout, spec.horizon, n_shards]
        )
    )
    store = ResultStore(spark, base_path)
    shard_log = CommitLog(spark, f"{base_path}/shards/{run_id}")
    if completed_run := store.log.find(run_id):
        return completed_run

    shard_commits = {
        commit.info["shard"]: commit for commit in shard_log.newest_first()
    }
    attempt = 1 + max(
        (commit.info["attempt"] for commit in shard_commits.values()), default=0
    )
    key_hash = _key_hash(snapshot)
    boundaries = (
        next(iter(shard_commits.values())).info["cuts"]
        if shard_commits
        else _shard_boundaries(snapshot, spec, n_shards)
    )
    shard_col = F.size(
        F.filter(
            F.lit(boundaries).cast("array<long>"), lambda boundary: boundary < key_hash
        )
    )
    uses_holidays = any(family.model.uses_holidays for family in families)
    for shard in sorted(set(range(n_shards)) - set(shard_commits)):
        n_forecasted = sum(
            commit.info["series_forecast"] for commit in shard_commits.values()
        )
        if should_stop(RunProgress(len(shard_commits), n_shards, n_forecasted)):
            return None
        shard_series = snapshot.eligible().filter(shard_col == shard)
        result = run_model_families(
            snapshot.series(shard_series, spec, uses_holidays), families
        )
        tables = result_tables(result)
        shard_commits[shard] = shard_log.commit(
            f"shard-{shard}",
            {
                name: df.withColumn("attempt", F.lit(attempt))
                for name, df in tables.items()
            },
            shard=shard,
            cuts=boundaries,
            attempt=attempt,
            series_forecast=_count_forecasted_series(result.metrics, snapshot),
        )
    commits = list(shard_commits.values())
    tables = {name: read_across_commits(commits, name) for name in commits[0].schemas}
    return store.save_run(snapshot, SELECT_ALL, tables, label=run_id)


def _key_hash(snapshot: Snapshot) -> Column:
    """Hash the series keys to 53 bits, because quantiles are computed in double precision."""
    return F.shiftright(F.xxhash64(*snapshot.spec.keys), 11)


def _shard_boundaries(
    snapshot: Snapshot, spec: ForecastSpec, n_shards: int
) -> list[int]:
    """Return the key hash quantiles that balance the scorable series across shards."""
    series = snapshot.series(spec=spec)
    probabilities = [shard / n_shards for shard in range(1, n_shards + 1)]
    scorable_df = series.frame.filter(
        series.can_be_scored(burn_in=series.grain.seasons[0])
    )
    quantiles = scorable_df.agg(F.percentile_approx(_key_hash(snapshot), probabilities))
    return (quantiles.first()[0] or [])[:-1]


def _count_forecasted_series(metrics: DataFrame, snapshot: Snapshot) -> int:
    return (
        metrics.filter("status = 'ok'")
        .select(snapshot.spec.saved_keys)
        .distinct()
        .count()
    )
