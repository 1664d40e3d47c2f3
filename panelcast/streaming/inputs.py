"""Streaming Parquet file sources for the billing tables."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "charges": """
        posted_date string, billing_entity string, total_charge double, charge_count bigint,
        department string, memo string, received_at timestamp_ntz""",
    "payments": """
        posted_date string, billing_entity string, total_payment double, payment_count bigint,
        payer_class string, received_at timestamp_ntz""",
    "visits": """
        posted_date string, billing_entity string, visit_count bigint, received_at timestamp_ntz""",
}


def read_billing_stream(spark: SparkSession, landing_dir: str, table: str) -> DataFrame:
    """Read the Parquet files arriving in ``landing_dir/table`` as a stream."""
    return spark.readStream.schema(SCHEMAS[table]).parquet(f"{landing_dir}/{table}")
