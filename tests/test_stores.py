"""Tests for store writes, overwrites and reads, including recovery from partial failures."""

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from panelcast import (
    ResultStore,
    SnapshotError,
    SnapshotStore,
    forecast_and_save,
    prepare_and_save,
)
from panelcast.queries.inputs import read_table
from panelcast.sources import files
from panelcast.sources.commits import CommitLog
from panelcast.sources.keyed_table import KeyedTable
from panelcast.sources.slots import PartitionStore
from tests.awkward_tables import LONG_NAME
from tests.building import (
    MONTHLY,
    make_charges_df,
    make_monthly_rows,
    make_panel,
    collect_sorted_rows,
)


def with_write_failure(df):
    """Return a DataFrame that raises an error when it is written."""
    return df.repartition(1).filter(F.raise_error(F.lit("stopped")).isNull())


def add_corrupt_run(root: Path, records_dir: Path, run_number: int) -> None:
    """Add a fake run with a corrupt commit marker and record, so reading either one fails."""
    run_id = f"{run_number:08d}_other_0000"
    for path in (
        root / run_id / "_commit.json",
        records_dir / f"run={run_id}" / "part-0.parquet",
    ):
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("corrupt")


@pytest.fixture
def touched(monkeypatch) -> list[str]:
    """Record the file system paths that the library accesses."""
    paths, original_locate = [], files._locate
    monkeypatch.setattr(
        files, "_locate", lambda _, path: paths.append(path) or original_locate(_, path)
    )
    return paths


def test_rerun_overwrites_only_matching_snapshot(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path))
    store.save_prepared(make_panel(spark, {"A": [1, 1], "gone": [5, 5]}))
    store.save_prepared(make_panel(spark, {"A": [2, 2, 2]}))
    store.save_prepared(make_panel(spark, {"A": [3, 3]}))
    assert collect_sorted_rows(
        store.read("summary"), "as_of", "series_id", "total_value"
    ) == [
        ("February-2019", "A", 6),
        ("February-2019", "ALL", 6),
        ("March-2019", "A", 6),
        ("March-2019", "ALL", 6),
    ]
    assert set(collect_sorted_rows(store.load().panel, "as_of", "y")) == {
        ("February-2019", 3)
    }


def test_load_ignores_failed_run_and_rejects_missing_or_incomplete_snapshot(
    spark, tmp_path
):
    store = SnapshotStore(spark, str(tmp_path))
    spec = replace(MONTHLY, total_label=LONG_NAME)
    store.save_prepared(make_panel(spark, {"A": [1, 1]}, spec))
    with pytest.raises(PySparkException):
        failing_attachments = {"broken": with_write_failure(spark.range(1))}
        store.save_prepared(
            make_panel(spark, {"A": [2, 2]}, spec), attachments=failing_attachments
        )
    snapshot = store.load(LONG_NAME)
    assert snapshot.spec == spec and set(collect_sorted_rows(snapshot.panel, "y")) == {
        (1,)
    }

    with pytest.raises(SnapshotError, match="no hand-off record"):
        store.load("another dataset")
    for part_file in tmp_path.glob("snapshots/00000001*/panel/*/*/*.parquet"):
        part_file.unlink()
    with pytest.raises(SnapshotError, match="incomplete"):
        store.load()


def test_invalid_rows_are_quarantined_unchanged_with_reason(spark, tmp_path):
    # The two invalid rows are synthetic.
    invalid_rows = [("soon", "A", 1.0, "2019-01-01"), ("2019-01-01", "", 2.0)]
    sources = {
        "charges": make_charges_df(spark, make_monthly_rows("A", [1, 1]) + invalid_rows)
    }
    saved = prepare_and_save(sources, MONTHLY, SnapshotStore(spark, str(tmp_path)))
    assert collect_sorted_rows(
        saved.read("quarantine/charges"), "posting_status", "posted_date"
    ) == [
        ("bad_date", "soon"),
        ("no_entity", "2019-01-01"),
    ]


def test_single_series_runs_preserve_full_run_and_record_status(spark, tmp_path):
    panel = make_panel(spark, {"A": range(1, 13), "short": [1, 1]})
    store = ResultStore(spark, str(tmp_path))
    for selection in ("All", "ALL", "short", "nobody"):
        forecast_and_save(panel, store, "closed_form", selection)
    assert collect_sorted_rows(store.records(), "selection", "status") == [
        ("ALL", "ok"),
        ("All", "ok"),
        ("nobody", "unknown_series"),
        ("short", "not_eligible"),
    ]
    assert collect_sorted_rows(store.read("metrics"), "selection", "series_id") == [
        ("ALL", "ALL"),
        ("All", "A"),
        ("All", "ALL"),
    ]


def test_keyed_table_applies_each_batch_exactly_once_despite_failures(spark, tmp_path):
    def make_df(**values):
        return spark.range(1).select(
            F.explode(F.create_map(*map(F.lit, sum(values.items(), ()))))
        )

    table = KeyedTable(spark, str(tmp_path), ["key"])
    table.merge(0, make_df(a=1, b=1, c=1))
    with pytest.raises(PySparkException):
        table.merge(1, with_write_failure(make_df(a=7)))
    table.merge(1, make_df(a=2), within=make_df(a=0, b=0).select("key"))
    table.merge(0, make_df(a=9))
    assert collect_sorted_rows(table.read(), "key", "value") == [("a", 2), ("c", 1)]
    table.replace(2, make_df(c=3, d=3))
    table.merge(3, make_df(e=4), within=make_df(d=0, e=0).select("key"))
    assert collect_sorted_rows(table.read(), "key", "value") == [("c", 3), ("e", 4)]
    assert table.applied_batches() == [0, 1, 2, 3]


def test_batch_without_commit_marker_is_ignored(spark, tmp_path, monkeypatch):
    def fail_publish(*_):
        raise InterruptedError

    def make_df(key: str, value: int):
        return spark.range(1).select(
            F.lit(key).alias("key"), F.lit(value).alias("value")
        )

    table = KeyedTable(spark, str(tmp_path), ["key"])
    table.merge(0, make_df("a", 1))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "publish_text", fail_publish)
        table.merge(1, make_df("a", 7))
    table.merge(2, make_df("b", 2))
    table.merge(3, make_df("b", 3))
    assert collect_sorted_rows(table.read(), "*") == [
        ("a", 1),
        ("b", 3),
    ] and not table.has_batch(1)
    table.compact()
    for stale_file in tmp_path.glob("rows/*/write=*_changes_*/*.parquet"):
        stale_file.write_text(
            "A made-up corruption, which any read of this file would notice."
        )
    assert collect_sorted_rows(table.read(), "*") == [("a", 1), ("b", 3)]
    assert table.applied_batches() == [0, 2, 3]


def test_keyed_table_auto_compacts_and_preserves_prior_state_for_replays(
    spark, tmp_path
):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("value").alias("value"))

    table = KeyedTable(spark, str(tmp_path), ["key"], max_writes=2)
    for batch_id in range(4):
        batch_df = spark.sql(
            f"SELECT explode(array('all', 'only {batch_id}')) AS key, 1L AS value"
        )
        table.add(batch_id, batch_df, sum_by_key)
        table.add(batch_id, batch_df, sum_by_key)
        assert (
            dict(table.read_before(batch_id, batch_df, whole=True).collect()).get(
                "all", 0
            )
            == batch_id
        )
    for stale_file in tmp_path.glob("rows/*/write=*_[012]_changes_*/*.parquet"):
        stale_file.write_text(
            "A made-up corruption, which any read of this file would notice."
        )
    assert collect_sorted_rows(table.read(), "*") == [
        ("all", 4),
        *((f"only {n}", 1) for n in range(4)),
    ]
    assert table.applied_batches() == [0, 1, 2, 3]


def test_commit_log_lookup_cost_does_not_grow_with_log_length(spark, tmp_path, touched):
    log = CommitLog(spark, str(tmp_path))
    access_counts = []
    for batch_id in range(40):
        touched.clear()
        assert log.find(f"batch-{batch_id}") is None
        log.commit(f"batch-{batch_id}", {}, batch=batch_id)
        assert (log.find("batch-0").info, log.latest().info) == (
            {"batch": 0},
            {"batch": batch_id},
        )
        access_counts.append(len(touched))
    assert len(set(access_counts)) == 1
    touched.clear()
    assert (
        CommitLog(spark, str(tmp_path)).latest().info == {"batch": 39}
        and len(touched) < 20
    )


def test_single_partition_read_prunes_other_partitions(spark, tmp_path, touched):
    store = ResultStore(spark, str(tmp_path))
    root = tmp_path / "results"
    saved = forecast_and_save(
        make_panel(spark, {"A": range(1, 13)}), store, "closed_form"
    )
    (record_dir,) = root.glob("records/*/*/*/run=*")
    for run_number in range(2, 101):
        other_month_dir = record_dir.parents[1] / f"as_of_folder=month-{run_number}"
        other_selection_dir = (
            record_dir.parents[2]
            / f"selection_folder={run_number}"
            / record_dir.parent.name
        )
        add_corrupt_run(
            root, other_month_dir if run_number % 2 else other_selection_dir, run_number
        )
    touched.clear()
    metrics_df = store.read(
        "metrics", dataset="ALL", selection="All", as_of="December-2019"
    )
    assert collect_sorted_rows(metrics_df, "series_id") == [("A",), ("ALL",)]
    assert not any("_commit" in path or "other" in path for path in touched)
    assert all(saved.path in path for path in metrics_df.inputFiles())


def test_dataset_load_cost_does_not_grow_with_snapshot_count(spark, tmp_path, touched):
    store = SnapshotStore(spark, str(tmp_path))
    root = tmp_path / "snapshots"
    io_costs = []
    for value in (1, 2):
        store.save_prepared(make_panel(spark, {"A": [value, value]}))
        touched.clear()
        assert set(collect_sorted_rows(store.load("ALL").panel, "y")) == {(value,)}
        io_costs.append((len(touched), len(store.handoffs("ALL").inputFiles())))
        (dataset_dir,) = root.glob("records/dataset_folder=ALL*")
        for run_number in range(2, 100):
            add_corrupt_run(
                root,
                [dataset_dir, dataset_dir.with_stem("dataset_folder=B")][
                    run_number % 2
                ],
                run_number,
            )
    assert io_costs[0] == io_costs[1] and io_costs[0][1] == 1


def test_partitions_from_multiple_runs_are_read_in_one_scan(spark, tmp_path):
    store = PartitionStore(spark, str(tmp_path), ["month"], filed_by=["month"])
    for run_number, months in enumerate(("'a', 'b', 'c'", "'b'", "'d'", "'d', 'e'")):
        df = spark.sql(
            f"SELECT explode(array({months})) AS month, {run_number} AS series_id"
        )
        store.save(df.selectExpr("month", "1 AS n_rows"), {"rows": df})
    df = store.read("rows")
    assert df._jdf.queryExecution().sparkPlan().toString().count("FileScan") == 1
    assert collect_sorted_rows(df, "*") == [
        ("a", 0),
        ("b", 1),
        ("c", 0),
        ("d", 3),
        ("e", 3),
    ]
    with pytest.raises(ValueError, match="year"):
        store.read("rows", year="2019")


def save_partitions(
    store: PartitionStore, dataset_ids: range, value: int, selection: str = "All"
) -> None:
    """Save one run with two single-row series per dataset, each with `y` set to `value`."""
    records_df = store.spark.range(
        dataset_ids.start, dataset_ids.stop, numPartitions=1
    ).selectExpr(
        "'set ' || id AS dataset",
        f"'{selection}' AS selection",
        "if(id % 2 = 0, 'May-2020', 'June-2020') AS as_of",
        "2 AS n_rows",
    )
    panel_df = records_df.selectExpr(
        *store.slot, "explode(array('A', 'B')) AS series_id", f"{value} AS y"
    )
    store.save(records_df, {"panel": panel_df})


def test_datasets_share_files_but_are_overwritten_independently(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path))
    save_partitions(store, range(0, 2), value=1)
    save_partitions(store, range(1, 300), value=2)
    save_partitions(store, range(2, 3), value=3)
    save_partitions(store, range(150, 300), value=4)
    assert len(list(tmp_path.rglob("*.parquet"))) < 150

    latest_values = [1, 2, 3, *[2] * 147, *[4] * 150]
    expected = sorted(
        (f"set {n}", series_id, y)
        for n, y in enumerate(latest_values)
        for series_id in "AB"
    )
    assert (
        collect_sorted_rows(store.read("panel"), "dataset", "series_id", "y")
        == expected
    )
    for n in (0, 1, 2, 3, 299):
        panel_df = store.read("panel", dataset=f"set {n}")
        assert (
            collect_sorted_rows(panel_df, "dataset", "y")
            == [(f"set {n}", latest_values[n])] * 2
        )
        (record,) = store.latest_records(["dataset"], dataset=f"set {n}").collect()
        assert int(record.run.split("_")[0]) == latest_values[n]
    assert store.read("panel", dataset="set 300").isEmpty()


def test_dataset_results_share_files_by_selection_and_month(spark, tmp_path):
    store = ResultStore(spark, str(tmp_path))
    save_partitions(store, range(200), value=1)
    save_partitions(store, range(200), value=2, selection="A")
    save_partitions(store, range(1), value=3)
    assert len(list(tmp_path.glob("results/0*/panel/*/*/*"))) == 2 + 2 + 1

    for dataset, y in (("set 0", 3), ("set 2", 1)):
        panel_df = store.read(
            "panel", dataset=dataset, selection="All", as_of="May-2020"
        )
        assert collect_sorted_rows(panel_df, "dataset", "y") == [(dataset, y)] * 2
    panel_df = store.read("panel", dataset="set 1")
    assert (
        collect_sorted_rows(panel_df, "selection", "y")
        == [("A", 2)] * 2 + [("All", 1)] * 2
    )
    assert (
        collect_sorted_rows(store.read("panel", selection="A", as_of="June-2020"), "y")
        == [(2,)] * 200
    )
