"""Tests for the streaming jobs, one micro-batch at a time. The job is restarted for each batch."""

import random
from dataclasses import replace
from datetime import date, timedelta
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from panelcast import ClosedForm, CsvExports, Grain, prepare
from panelcast.models.families import closed_form_family
from panelcast.models.outcomes import Family
from panelcast.operators.profile import series_fences
from panelcast.sources.csv_exports import POSTINGS, QUARANTINE
from panelcast.sources.keyed_table import KeyedTable
from panelcast.streaming.alerts import OutlierAlerts
from panelcast.streaming.csv_ingest import CsvIngest
from panelcast.streaming.daily_totals import DailyTotals
from panelcast.streaming.eligibility import EligibilityTracker
from panelcast.streaming.forecast_refresh import ForecastRefresh
from panelcast.streaming.inputs import read_billing_stream
from panelcast.streaming.live_panel import LivePanel
from tests.building import (
    MONTHLY,
    make_charge_table,
    make_monthly_rows,
    make_panel,
    collect_sorted_rows,
)
from tests.comparing import assert_same_rows

NO_TOTAL_SPEC = replace(MONTHLY, total_label=None)


class LandingZone:
    """Landing directory for incoming charge and payment files."""

    def __init__(self, spark, root):
        self.folder = root
        self.state = str(root / "state")
        self._numbers = count()
        self.streams = {}
        for table in ("charges", "payments"):
            (root / table).mkdir()
            self.streams[table] = read_billing_stream(spark, str(root), table)

    def receive(self, rows, table="charges"):
        column_mapping = (
            {"total_charge": "total_payment"} if table == "payments" else {}
        )
        path = self.folder / table / f"{next(self._numbers)}.parquet"
        pq.write_table(make_charge_table(rows).rename_columns(column_mapping), path)

    def deliver(self, rows, job_cls, *job_args):
        self.receive(rows)
        job = job_cls(self.streams["charges"], self.state, *job_args)
        job.catch_up()
        return job


@pytest.fixture
def landing(spark, tmp_path):
    return LandingZone(spark, tmp_path)


def test_batch_replay_after_crash_is_idempotent(spark, landing):
    class CrashAfterWriteJob(DailyTotals):
        def apply(self, changes_df, batch_id):
            super().apply(changes_df, batch_id)
            raise InterruptedError

    first_batch = [("2019-01-01", "A", 1.0), ("2019-01-01", None, 5.0)]
    with pytest.raises(StreamingQueryException):
        landing.deliver(first_batch, CrashAfterWriteJob, MONTHLY)
    job = landing.deliver(
        [("2019-01-01", "A", 2.0, "2024-06-01")], DailyTotals, MONTHLY
    )
    assert collect_sorted_rows(job.read(), "series_id", "ds", "y", "n_rows") == [
        ("A", "2019-01-01", 3, 2)
    ]
    quarantine_df = spark.read.parquet(f"{landing.state}/quarantine")
    assert collect_sorted_rows(quarantine_df, "total_charge", "posting_status") == [
        (5, "no_entity")
    ]


def test_entity_becomes_stale_when_other_entities_receive_newer_data(landing):
    initial_rows = make_monthly_rows("A", range(9)) + make_monthly_rows("B", range(9))
    job = landing.deliver(initial_rows, EligibilityTracker, MONTHLY)
    assert collect_sorted_rows(job.read(), "series_id", "status") == [
        ("A", "eligible"),
        ("B", "eligible"),
    ]
    job = landing.deliver(
        make_monthly_rows("A", [1], first_month=9), EligibilityTracker, MONTHLY
    )
    assert collect_sorted_rows(job.read(), "series_id", "status") == [
        ("A", "eligible"),
        ("B", "stale"),
    ]


def test_alerts_are_raised_updated_and_cleared(spark, landing):
    fences_df = series_fences(
        make_panel(spark, {"A": [10, 20, 30, 40, 50]}).packed, MONTHLY.keys
    )
    alerts_per_batch = []
    for amount in (75.0, 10.0, -15.0):
        job = landing.deliver(
            [("2020-01-05", "A", amount)], OutlierAlerts, MONTHLY, fences_df
        )
        alerts_per_batch.append(
            collect_sorted_rows(job.read(), "y", "upper_1_5", "beyond_2_0")
        )
    assert alerts_per_batch == [[(75, 70, False)], [(85, 70, True)], []]


def test_payment_is_included_once_later_charges_cover_its_date(landing):
    def refresh_panel():
        spec = replace(NO_TOTAL_SPEC, extra_columns=["total_payment"])
        job = LivePanel(landing.streams, landing.state, spec)
        job.catch_up()
        return collect_sorted_rows(job.read(), "ds", "y", "total_payment")

    landing.receive([*make_monthly_rows("A", [1, 2]), ("2019-03-02", "A", 3.0)])
    landing.receive([("2019-03-20", "A", 9.0)], "payments")
    assert refresh_panel() == [("2019-01-31", 1, 0), ("2019-02-28", 2, 0)]
    landing.receive([("2019-03-30", "A", 4.0)])
    assert refresh_panel() == [
        ("2019-01-31", 1, 0),
        ("2019-02-28", 2, 0),
        ("2019-03-31", 7, 9),
    ]


def test_single_entity_batch_reads_and_writes_only_affected_partitions(
    landing, monkeypatch
):
    def run_job():
        job = LivePanel(landing.streams, landing.state, MONTHLY)
        job.catch_up()
        return job

    landing.receive(
        [row for entity in "ABCDEFGH" for row in make_monthly_rows(entity, [1] * 6)]
    )
    run_job()
    assert len(list(landing.folder.glob("state/sums/rows/part=*"))) > 12
    scanned_partitions = set()
    original_current = KeyedTable._current

    def record_scanned_partitions(table, *args):
        df = original_current(table, *args)
        scanned_partitions.update(
            path.split("/")[-3] for path in df.inputFiles() if table.month_of
        )
        return df

    monkeypatch.setattr(KeyedTable, "_current", record_scanned_partitions)
    landing.receive([("2019-03-09", "C", 10.0)])
    job = run_job()
    (partition,) = scanned_partitions
    assert partition.endswith("2019-03")
    for table in ("sums", "members"):
        written_dirs = landing.folder.glob(f"state/{table}/rows/*/write=00000002*")
        assert [path.parent.name for path in written_dirs] == [partition]
    march_df = job.read().filter("ds = '2019-03-31' AND y > 1")
    assert collect_sorted_rows(march_df, "series_id", "y") == [("ALL", 18), ("C", 11)]


def test_weekly_panel_from_out_of_order_postings_matches_batch_run(spark, landing):
    rng, sources = random.Random(4), {}
    for table in ("charges", "payments"):
        sources[table] = [
            (
                str(date(2018, 11, 20) + timedelta(day_offset + rng.randrange(130))),
                entity,
                rng.random(),
            )
            for entity, day_offset in (
                ("A", 0),
                ("B", 60),
                ("ALL", 30),
                ("after a hole", 300),
            )
            for _ in range(9)
        ]
    spec = replace(MONTHLY, grain=Grain.WEEKLY, extra_columns=["total_payment"])
    for batch_id in range(3):
        for table, rows in sources.items():
            landing.receive(rows[batch_id::3], table)
        job = LivePanel(landing.streams, landing.state, spec, n_buckets=1)
        job.catch_up()
    source_dfs = {
        table: spark.read.parquet(str(landing.folder / table)) for table in sources
    }
    expected_df = prepare(source_dfs, spec).panel.drop("dataset", "as_of")
    assert_same_rows(job.read().toArrow(), expected_df.toArrow())


def test_refits_only_changed_series_and_removes_stale_series(landing):
    class SpyFamily(Family):
        name, model = "recording", ClosedForm()

        def run(self, series):
            self.refitted = collect_sorted_rows(series.frame, "series_id")
            return closed_form_family().run(series)

    def process_batch(rows):
        job = landing.deliver(rows, ForecastRefresh, NO_TOTAL_SPEC, SpyFamily())
        return job.family.refitted, set(
            collect_sorted_rows(job.read(), "series_id", "as_of")
        )

    september_forecasts = {("A", "September-2019"), ("B", "September-2019")}
    initial_rows = make_monthly_rows("A", range(1, 10)) + make_monthly_rows(
        "B", range(1, 10)
    )
    assert process_batch(initial_rows) == ([("A",), ("B",)], september_forecasts)
    assert process_batch([("2019-08-05", "A", 1.0), ("2019-10-02", "B", 1.0)]) == (
        [("A",)],
        september_forecasts,
    )
    assert process_batch([("2019-10-30", "B", 1.0)]) == (
        [("B",)],
        {("B", "October-2019")},
    )


def test_each_csv_file_is_ingested_exactly_once(spark, tmp_path):
    input_dir = tmp_path / "in"
    input_dir.mkdir()
    # The row with an unparseable date is synthetic.
    input_files = {
        "one.csv": "posted_date,billing_entity,total_charge\n2019-01-01,A,1.50\nsoon,A,2\n",
        "two.csv": "total_charge,billing_entity,posted_date\r\n3,B,1/2/2019\r\n",
        "notes.txt": "not a table",
    }
    for filename, content in input_files.items():
        (input_dir / filename).write_text(content)
        job = CsvIngest(CsvExports(spark, str(input_dir)), str(tmp_path / "state"))
        job.catch_up()
    assert collect_sorted_rows(
        job.table(POSTINGS), "file_path", "ds", "total_charge"
    ) == [
        ("one.csv", "2019-01-01", 1.5),
        ("two.csv", "2019-01-02", 3),
    ]
    assert collect_sorted_rows(job.table(QUARANTINE), "status", "text") == [
        ("bad_date", "soon,A,2")
    ]
