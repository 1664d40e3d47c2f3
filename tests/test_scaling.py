"""Tests for the code paths and query plans that affect performance on large, skewed data."""

import re

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast import CsvExports, Grain, Sarima
from panelcast.models import grid_search, single_fit
from panelcast.models.families import closed_form_family, standard_families
from panelcast.models.fitting import (
    ArrowModel,
    candidate_array,
    fit_candidates,
    build_task_chunks,
)
from panelcast.models.grids import sarima_grid
from panelcast.models.tbats import Tbats
from panelcast.operators.densify import join_side_sources
from panelcast.operators.joins import join_group_facts
from panelcast.operators.postings import roll_up, target_postings
from panelcast.operators.quantiles import exact_quantiles
from panelcast.queries.inputs import CHARGES, prepared_billing, read_table
from panelcast.sources.commits import CommitLog
from panelcast.sources.csv_exports import (
    POSTINGS,
    first_and_last_lines,
    read_ingested_table,
)
from panelcast.sources.keyed_table import KeyedTable
from panelcast.sources.slots import PartitionStore
from panelcast.streaming.csv_ingest import CsvIngest
from panelcast.workspace import get_full_parallelism
from tests.building import make_panel, collect_sorted_rows


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df: DataFrame, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture(scope="module")
def skewed(spark):
    """Return 6,000 skewed rows: a third share one key and a fifth share one value."""
    return spark.range(6000).selectExpr(
        "if(id % 3 = 0, 0, id % 101) AS key",
        "if(id % 5 = 0, 40, id * 7919 % 1009 - 300) AS value",
    )


@pytest.mark.parametrize("budget", [1, 200, 10**6])
def test_join_group_facts_matches_inner_join_at_any_broadcast_threshold(skewed, budget):
    group_stats_df = skewed.groupBy("key").agg(
        F.count("*").alias("n"), F.max("value").alias("top")
    )
    joined_df = join_group_facts(
        skewed, group_stats_df, ["key"], "n", broadcast_bytes=budget
    )
    columns = ("key", "value", "n", "top")
    assert collect_sorted_rows(joined_df, *columns) == collect_sorted_rows(
        skewed.join(group_stats_df, "key"), *columns
    )


@pytest.mark.parametrize("accuracy", [25, 10_000])
@pytest.mark.parametrize("keys", [[], ["key"]])
def test_exact_quantiles_match_numpy(skewed, keys, accuracy):
    probabilities = {"least": 0.0, "lower": 0.25, "median": 0.5, "most": 1.0}
    skewed_pdf = skewed.toPandas()
    for row in exact_quantiles(
        skewed, "value", probabilities, keys, accuracy
    ).collect():
        group_values = (
            skewed_pdf.value[skewed_pdf.key == row.key] if keys else skewed_pdf.value
        )
        assert [row[name] for name in probabilities] == list(
            np.quantile(group_values, list(probabilities.values()))
        )


def test_roll_up_prunes_columns_parses_once_and_aggregates_before_shuffle(
    spark, small_tables, plan_of
):
    postings_df = target_postings(read_table(spark, small_tables, "charges"), CHARGES)
    plan = plan_of(roll_up(postings_df, CHARGES.keys, Grain.MONTHLY), "formatted")
    assert (
        "struct<posted_date:string,billing_entity:string,total_charge:double>" in plan
    )
    assert sum("RLIKE" in line for line in plan.splitlines()) == 1
    assert "partial_sum" in plan and plan.count("hashpartitioning") == 1


def test_closed_form_search_adds_no_shuffle_or_python_udf(spark, small_tables, plan_of):
    series = prepared_billing(spark, small_tables).series()
    input_plan = plan_of(series.frame)
    search_plan = plan_of(closed_form_family().run(series).future)
    assert search_plan.count("Exchange hashpartitioning") == input_plan.count(
        "Exchange hashpartitioning"
    )
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", search_plan)


def test_materialized_series_use_full_parallelism_for_small_input(spark, small_tables):
    series = prepared_billing(spark, small_tables).series().materialized()
    assert series.frame.rdd.getNumPartitions() == get_full_parallelism(spark)
    assert series.count == series.frame.count()


def test_single_series_grid_is_balanced_across_cores(spark):
    prepared = make_panel(spark, {"A": range(12)})
    series = prepared.series(prepared.eligible("A"))
    grid = candidate_array(sarima_grid())
    costs = np.array([Sarima().cost(params, 300) for params in sarima_grid().values()])
    tasks_df = build_task_chunks(series, grid, costs, Sarima()).select(F.inline("work"))
    by_partition_df = tasks_df.groupBy(F.spark_partition_id()).agg(
        F.collect_list("candidate_id")
    )
    ids_per_partition = [ids for _, ids in by_partition_df.collect()]
    assert sorted(sum(ids_per_partition, [])) == list(range(1728))
    assert len(ids_per_partition) >= min(spark.sparkContext.defaultParallelism, 32)
    assert np.ptp([costs[ids].sum() for ids in ids_per_partition]) <= 2 * costs.max()


def test_nested_orders_warm_start_higher_orders(spark):
    y = 100 + np.random.default_rng(1).normal(0, 10, 48)
    series = make_panel(spark, {"A": y}).series()
    grid = {
        key: params
        for key, params in sarima_grid([6]).items()
        if params["d"] and not params["sd"]
    }
    fits = fit_candidates(series, Sarima(), grid).where("series_id = 'A'").collect()
    loglik = {tuple(row.params): row.loglik for row in fits}
    assert sorted(row.candidate_id for row in fits) == sorted(grid)
    pairs = [
        (params, nested)
        for params in grid.values()
        for nested in Sarima().nested(params)
    ]
    loglik_gains = [
        loglik[*params.values()] - loglik[*nested.values()] for params, nested in pairs
    ]
    assert len(loglik_gains) == 2 * 96 and min(loglik_gains) > -1e-6


def test_series_is_sent_to_python_once_per_chunk_and_ranking_shuffles_only_scores(
    spark, plan_of, monkeypatch
):
    monkeypatch.setattr(grid_search, "materialize", lambda df: df)
    series = make_panel(spark, {"A": range(12)}).series()
    leaderboard_df = standard_families()["sarima"].leaderboard(series)
    plan_nodes = re.split(r"\n\(\d+\) ", plan_of(leaderboard_df, "formatted"))[1:]
    ranking_shuffle = [node for node in plan_nodes if node.startswith("Exchange")][-1]
    assert "adj_mape#" in ranking_shuffle and not re.search(
        r"\b(fitted|y)#", ranking_shuffle
    )
    (fit_node,) = [node for node in plan_nodes if node.startswith("MapInArrow")]
    assert "work#" in fit_node and "candidate_id#" not in fit_node


def test_fit_order_table_avoids_join(spark, small_tables, plan_of, monkeypatch):
    series = make_panel(spark, {"A": range(30)}).series().materialized()
    orders_df = read_table(spark, small_tables, "sarima_orders")
    chunked_fits_df = single_fit.fit_order_table(
        series, Sarima(), orders_df, orders_per_array=7
    )
    monkeypatch.setattr(single_fit, "materialize", lambda df: df)
    fits_df = single_fit.fit_order_table(series, Sarima(), orders_df)
    assert "Join" not in plan_of(fits_df)
    columns = ("series_id", "order_id", "status", "aic")
    assert collect_sorted_rows(fits_df, *columns) == collect_sorted_rows(
        chunked_fits_df, *columns
    )


def test_header_detection_does_not_sort_lines(spark, tmp_path, plan_of):
    (tmp_path / "one.csv").write_text("a,b\n1,2\n")
    plan = plan_of(first_and_last_lines(CsvExports(spark, str(tmp_path)).lines()))
    map_side_plan = plan[plan.rindex("Exchange") :]
    assert "partial_min_by" in map_side_plan and "Sort" not in map_side_plan


@pytest.fixture(scope="module")
def many_exports(spark, tmp_path_factory) -> CsvExports:
    """Create 100 export folders per core, each containing one synthetic posting."""
    root = tmp_path_factory.mktemp("exports")
    for site_id in range(100 * spark.sparkContext.defaultParallelism):
        (root / f"site {site_id}").mkdir()
        csv_text = "posted_date,billing_entity,total_charge\n2020-01-01,A,1.50\n"
        (root / f"site {site_id}" / "charges.csv").write_text(csv_text)
    return CsvExports(spark, str(root))


def test_ingest_compacts_small_exports_into_few_files_per_core(
    spark, many_exports, tmp_path
):
    n_cores = spark.sparkContext.defaultParallelism
    commit = many_exports.ingest(
        many_exports.lines(), CommitLog(spark, str(tmp_path)), "all"
    )
    postings_df = read_ingested_table([commit], POSTINGS)
    assert (
        postings_df.count() == 100 * n_cores
        and len(postings_df.inputFiles()) <= 2 * n_cores
    )


@pytest.fixture
def widest_stage(spark):
    """Return a function that reports the maximum task count of any stage since the test began."""
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()

    def probe_stage_id() -> int:
        return (
            sc.range(1, numSlices=1).map(lambda _: TaskContext.get().stageId()).first()
        )

    def get_max_task_count() -> int:
        stages = map(tracker.getStageInfo, range(first_stage_id, probe_stage_id()))
        return max(stage.numTasks for stage in stages if stage)

    first_stage_id = probe_stage_id()
    return get_max_task_count


def test_export_listing_does_not_launch_one_task_per_folder(
    spark, many_exports, widest_stage
):
    n_cores = spark.sparkContext.defaultParallelism
    lines_df = many_exports.lines()
    folders_df = many_exports.folders()
    assert widest_stage() <= 2 * n_cores
    assert (lines_df.count(), folders_df.count()) == (200 * n_cores, 100 * n_cores)


def test_streaming_ingest_does_not_launch_one_listing_task_per_export(
    spark, many_exports, widest_stage, tmp_path
):
    job = CsvIngest(many_exports, str(tmp_path))
    original_conf = spark.conf.getAll
    job.catch_up()
    assert (
        widest_stage() <= 2 * get_full_parallelism(spark)
        and spark.conf.getAll == original_conf
    )
    assert job.table(POSTINGS).count() == 100 * spark.sparkContext.defaultParallelism


def test_side_source_join_partition_count_scales_with_input_size(spark):
    def count_partitions(n_rows: int) -> int:
        days_df = (
            spark.range(n_rows)
            .where("id < 1000")
            .selectExpr(
                "string(id % 50) AS series_id",
                "date_add(DATE'2020-01-01', int(id / 50)) AS ds",
            )
        )
        target_df, side_df = (
            days_df.withColumn(name, F.lit(1)) for name in ("y", "visit_count")
        )
        joined_df = join_side_sources(target_df, [side_df], ["series_id"])
        assert tuple(joined_df.agg(F.count("*"), F.sum("visit_count")).first()) == (
            1000,
            1000,
        )
        return joined_df.rdd.getNumPartitions()

    n_rows = 2**19 * spark.sparkContext.defaultParallelism
    assert count_partitions(3 * n_rows) == 3 * count_partitions(n_rows)


def test_tbats_fits_are_partitioned_by_series_length(spark, monkeypatch):
    calls = []
    original_fit_lists = ArrowModel.fit_lists

    def spy_fit_lists(model, chunks_df):
        calls.append(
            chunks_df.select(F.spark_partition_id(), "n_obs").distinct().collect()
        )
        return original_fit_lists(model, chunks_df)

    monkeypatch.setattr(ArrowModel, "fit_lists", spy_fit_lists)
    tasks_df = spark.range(0, 64, numPartitions=4).selectExpr(
        "id",
        "transform(sequence(1, 40), t -> double(100 + t + pmod(hash(id, t), 9))) AS y",
        "int(30 + id % 16 / 4) AS n_obs",
        "3 AS steps",
        "struct(0 AS arma_errors, 0 AS box_cox, 1 AS trend, 0 AS damped) AS params",
    )
    assert Tbats().fit(tasks_df).where("error IS NULL").count() == 64
    (batches,) = calls
    assert len({partition_id for partition_id, _ in batches}) == 4 and len(batches) < 8


def test_reading_partitions_of_one_run_avoids_file_path_metadata(
    spark, tmp_path, plan_of
):
    store = PartitionStore(
        spark, str(tmp_path), ["dataset", "as_of"], filed_by=["dataset"]
    )
    df = spark.range(3).selectExpr(
        "string(id) AS dataset",
        "string(id % 2) AS as_of",
        "'A' AS series_id",
        "1L AS n_rows",
    )
    store.save(df.drop("series_id"), {"panel": df.drop("n_rows")})
    filtered_df = store.read("panel", as_of="0")
    assert "file_path" not in plan_of(filtered_df, "formatted")
    assert collect_sorted_rows(filtered_df, "*") == [("0", "0", "A"), ("2", "0", "A")]


def test_keyed_table_reads_latest_records_without_sorting(spark, tmp_path, plan_of):
    table = KeyedTable(spark, str(tmp_path), ["id"])
    for batch_id, (n_keys, cents) in enumerate([(3, 5), (2, 7), (1, None)]):
        updates_df = spark.range(n_keys).withColumn(
            "y_cents", F.lit(cents).cast("decimal(38, 0)")
        )
        table.merge(batch_id, updates_df)
    assert "Sort" not in plan_of(table.read())
    assert collect_sorted_rows(table.read(), "*") == [(0, None), (1, 7), (2, 5)]
