"""Monthly aggregate table, updated incrementally with new and late-arriving postings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.money import cents_to_dollars
from panelcast.operators.postings import measure_names, sum_columns, target_postings
from panelcast.settings import PanelSpec
from panelcast.sources.keyed_table import N_BUCKETS, KeyedTable
from panelcast.workspace import scratch_tables


class MonthlySums:
    """Sums per entity and posting month, with the batch IDs that inserted and last updated each."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        spec: PanelSpec,
        n_buckets: int = N_BUCKETS,
    ):
        self.spec = spec
        self.table = KeyedTable(spark, path, spec.keys, ["ds"], "ds", n_buckets)

    def merge(self, batch_id: int, raw_df: DataFrame) -> bool:
        """Merge a batch of raw rows and return whether it was new. A redelivery is a no-op."""
        if self.table.has_batch(batch_id):
            return False
        postings = target_postings(raw_df, self.spec, F.lit(1).alias("n_rows"))
        measures = measure_names(postings, self.spec.keys)

        def combine(df: DataFrame) -> DataFrame:
            return df.groupBy(*self.table.keys).agg(
                *sum_columns(measures),
                F.min("inserted_batch").alias("inserted_batch"),
                F.max("updated_batch").alias("updated_batch"),
            )

        audit_cols = dict.fromkeys(("inserted_batch", "updated_batch"), F.lit(batch_id))
        batch_sums = combine(
            postings.withColumns({"ds": F.last_day("day")} | audit_cols)
        )
        with scratch_tables(raw_df.sparkSession) as save_fn:
            self.table.add(batch_id, save_fn(batch_sums), combine)
        return True

    def read(self) -> DataFrame:
        return cents_to_dollars(self.table.read())
