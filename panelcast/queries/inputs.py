"""Readers, panel specs and storage helpers for the billing and order tables."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from panelcast.functions.dates import Grain
from panelcast.operators.panel import Prepared
from panelcast.plans.preparation import prepare
from panelcast.settings import PanelSpec
from panelcast.sources.commits import Commit, CommitLog
from panelcast.sources.results import ResultStore
from panelcast.sources.snapshots import SnapshotStore
from panelcast.workspace import new_scratch_path

CHARGES = PanelSpec(grain=Grain.MONTHLY)
CHARGES_AND_COUNTS = replace(CHARGES, extra_columns=("charge_count",))
CHARGES_AND_SIDES = replace(
    CHARGES, extra_columns=("charge_count", "total_payment", "visit_count")
)
DEPARTMENTS = replace(CHARGES, split_columns=("department",), total_label=None)
PAYMENTS = replace(CHARGES, target="payments", value_column="total_payment")
VISITS = replace(CHARGES, target="visits", value_column="visit_count")
CUSTOMERS = PanelSpec(
    "orders", "o_orderdate", "o_custkey", "o_totalprice", grain=Grain.MONTHLY
)
ORDER_PRIORITIES = replace(CUSTOMERS, entity_column="o_orderpriority")
SUPPLIERS = PanelSpec(
    "lineitem", "l_shipdate", "l_suppkey", "l_extendedprice", grain=Grain.MONTHLY
)


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def read_billing_sources(spark: SparkSession, sf_dir: str) -> dict[str, DataFrame]:
    return {
        name: read_table(spark, sf_dir, name)
        for name in ("charges", "payments", "visits")
    }


def read_exclusions(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "excluded_entities")


def prepared_billing(
    spark: SparkSession, sf_dir: str, spec: PanelSpec = CHARGES
) -> Prepared:
    """Prepare a panel from one billing table, filtering out excluded entities."""
    source_df = read_table(spark, sf_dir, spec.target)
    return prepare({spec.target: source_df}, spec, read_exclusions(spark, sf_dir))


def prepared_orders(spark: SparkSession, sf_dir: str, spec: PanelSpec) -> Prepared:
    """Prepare a panel from the ``orders`` or ``lineitem`` table."""
    return prepare({spec.target: read_table(spark, sf_dir, spec.target)}, spec)


def create_charges_snapshot(
    spark: SparkSession, sf_dir: str, spec: PanelSpec = CHARGES
) -> str:
    """Save a charges snapshot (monthly by default) and return its new project directory."""
    project_dir = new_scratch_path(spark, "project")
    SnapshotStore(spark, project_dir).save_prepared(
        prepared_billing(spark, sf_dir, spec), sf_dir
    )
    return project_dir


def new_result_store(spark: SparkSession) -> ResultStore:
    return ResultStore(spark, new_scratch_path(spark, "project"))


def save_tables(spark: SparkSession, label: str, **tables: DataFrame) -> Commit:
    """Write the tables to a new scratch directory in a single commit."""
    return CommitLog(spark, new_scratch_path(spark, label)).commit(label, tables)
