"""End-to-end tests of job restarts, CSV ingestion and the CLI."""

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from panelcast import (
    CsvExports,
    Fit,
    ResultStore,
    SingleFit,
    SnapshotStore,
    UserModel,
)
from panelcast.__main__ import main
from panelcast.models.examples import drift
from panelcast.plans.deliveries import backfill_deliveries
from panelcast.plans.late_postings import MonthlySums
from panelcast.plans.resumable import forecast_resumably
from panelcast.sources.csv_exports import read_csv_sources
from tests.building import (
    MONTHLY,
    make_charges_df,
    make_monthly_rows,
    make_panel,
    collect_sorted_rows,
)

HEADER = "posted_date,billing_entity,total_charge"
DRIFT_FAMILY = SingleFit("drift", UserModel(drift))
FAILING_FAMILY = SingleFit("broken", UserModel(lambda task: Fit(error="always")))


def write_csv(path: Path, rows, header: str = HEADER) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("\n".join([header, *(",".join(map(str, row)) for row in rows)]))


def test_interrupted_forecast_publishes_only_after_resumed_run_completes(
    spark, tmp_path
):
    project_dir = str(tmp_path)
    names = [f"entity {index}" for index in range(12)]
    snapshots = SnapshotStore(spark, project_dir)
    results = ResultStore(spark, project_dir)
    snapshots.save_prepared(make_panel(spark, dict.fromkeys(names, range(1, 11))))

    def run_forecast(**kwargs):
        snapshot = snapshots.load()
        return forecast_resumably(
            spark, snapshot, project_dir, "closed_form", n_shards=2, **kwargs
        )

    assert run_forecast(should_stop=lambda progress: progress.shards_saved == 1) is None
    assert results.log.latest() is None
    completed_run = run_forecast()
    metrics = collect_sorted_rows(results.read("metrics"), "series_id", "attempt")
    assert [name for name, _ in metrics] == sorted(["ALL", *names])
    assert {attempt for _, attempt in metrics} == {1, 2}
    assert (
        run_forecast().path.endswith(completed_run.path) and len(results.log.all()) == 1
    )


def test_eligible_series_are_balanced_across_attempts_despite_hash_skew(
    spark, tmp_path
):
    names = (
        spark.range(60)
        .selectExpr("string(id) AS name")
        .orderBy(F.xxhash64("name"))
        .collect()
    )
    series = {name: [int(index < 10)] * 9 for index, (name,) in enumerate(names)}
    project_dir = str(tmp_path)
    spec = replace(MONTHLY, total_label=None)
    SnapshotStore(spark, project_dir).save_prepared(make_panel(spark, series, spec))
    args = (spark, SnapshotStore(spark, project_dir).load(), project_dir, "closed_form")
    forecast_resumably(
        *args, n_shards=2, should_stop=lambda progress: progress.series_forecast > 0
    )
    metrics_df = (
        forecast_resumably(*args, n_shards=2).read("metrics").filter("status = 'ok'")
    )
    assert collect_sorted_rows(metrics_df, "attempt") == [(1,)] * 5 + [(2,)] * 5


def test_interrupted_backfill_resumes_and_publishes_latest_delivery(
    spark, tmp_path, monkeypatch
):
    late_row = ("2019-02-10", "A", 100.0, "2019-05-03")
    source_df = make_charges_df(
        spark, [*make_monthly_rows("A", [1, 2, 3, 4]), late_row]
    )
    store = SnapshotStore(spark, str(tmp_path))
    spec = replace(MONTHLY, total_label=None)
    original_save = store.save_prepared

    def save_once(*args, **kwargs):
        if store.log.latest():
            raise InterruptedError
        original_save(*args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(store, "save_prepared", save_once)
        backfill_deliveries(source_df, spec, store, deliveries_per_commit=4)
    for _ in range(2):
        backfill_deliveries(source_df, spec, store, deliveries_per_commit=4)
    assert len(store.log.all()) == 2
    assert collect_sorted_rows(
        store.read("summary"), "delivery", "as_of", "total_value"
    ) == [
        ("2019-02-28", "February-2019", 3),
        ("2019-03-31", "March-2019", 6),
        ("2019-05-31", "April-2019", 110),
    ]
    assert collect_sorted_rows(store.load().summary, "total_value") == [(110,)]


def test_late_postings_upsert_monthly_sums_idempotently(spark, tmp_path):
    sums = MonthlySums(spark, str(tmp_path), MONTHLY)
    initial_df = make_charges_df(
        spark, [("2019-01-05", "A", 1.0), ("2019-02-05", "A", 2.0)]
    )
    late_df = make_charges_df(
        spark, [("2019-01-20", "A", 10.0), ("2019-03-01", "A", 30.0)]
    )
    assert [
        sums.merge(0, initial_df),
        sums.merge(1, late_df),
        sums.merge(1, late_df),
    ] == [True, True, False]
    assert collect_sorted_rows(
        sums.read(), "ds", "y", "inserted_batch", "updated_batch"
    ) == [
        ("2019-01-31", 11, 0, 1),
        ("2019-02-28", 2, 0, 0),
        ("2019-03-31", 30, 1, 1),
    ]


def test_detects_csv_header_when_file_spans_multiple_partitions(spark, tmp_path):
    write_csv(
        tmp_path / "big.csv",
        [(index, "x") for index in range(5000)],
        "\n" * 3000 + "n,text",
    )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    exports = CsvExports(session, str(tmp_path))
    assert exports.lines().select("block_start").distinct().count() > 10
    assert collect_sorted_rows(
        exports.infer_schemas(), "column_name", "inferred_type", "n_values"
    ) == [
        ("n", "long", 5000),
        ("text", "string", 5000),
    ]


def test_cli_prepares_forecasts_and_reports(spark, tmp_path, capsys):
    write_csv(tmp_path / "in/charges.csv", make_monthly_rows("Clinic", range(1, 13)))
    cash_header = "posted_date,billing_entity,paid"
    write_csv(
        tmp_path / "in/cash.csv", make_monthly_rows("Clinic", [5] * 12), cash_header
    )
    (tmp_path / "settings.json").write_text(
        '{"grain": "Monthly", "extra_columns": ["paid"]}'
    )
    project_dir = str(tmp_path / "project")
    main(
        [
            "prepare",
            str(tmp_path / "in"),
            project_dir,
            "--settings",
            str(tmp_path / "settings.json"),
        ]
    )
    main(["forecast", project_dir, "--series", "Clinic", "--model", "closed_form"])
    capsys.readouterr()
    main(["report", project_dir, "--series", "Clinic"])
    assert "|December-2019|Clinic   |closed_form|ok" in capsys.readouterr().out
    assert set(
        collect_sorted_rows(SnapshotStore(spark, project_dir).read("panel"), "paid")
    ) == {(5,)}


@pytest.mark.parametrize("line_end", ["\r\n", "\n"])
def test_multiline_csv_preserves_records_with_quoted_line_breaks(
    spark, tmp_path, line_end
):
    # The memos are synthetic; one of them looks like a CSV record.
    memos = [
        "a\nb",
        "a\r\nb",
        "a\rb",
        "\n\n",
        ' "quoted" ',
        "back\\",
        "é\r\n2019-01-01,B,9,\r\n",
    ]
    fields = ['"' + memo.replace('"', '""') + '"' for memo in memos] + ["plain"]
    records = [f"2019-01-01,A,{amount},{field}" for amount, field in enumerate(fields)]
    text = "\ufeff" + line_end.join([f"{HEADER},memo", *records, ""])
    (tmp_path / "charges.csv").write_bytes(text.encode())
    charges_df = read_csv_sources(spark, str(tmp_path), MONTHLY, multi_line=True)[
        "charges"
    ]
    assert collect_sorted_rows(charges_df, "total_charge", "memo") == list(
        enumerate([*memos, "plain"])
    )
    assert set(collect_sorted_rows(charges_df, "posted_date", "billing_entity")) == {
        ("2019-01-01", "A")
    }
