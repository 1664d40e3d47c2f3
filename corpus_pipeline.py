"""Turn raw documents into mixed, sharded training data, checkpointing each stage to Parquet."""

from pyspark.sql import DataFrame, SparkSession

from panelcast.llm import stages
from panelcast.queries.inputs import read_table
from panelcast.workspace import new_scratch_path

STAGES = [
    ("language_id", stages.keep_known_languages),
    ("simhash_near_dedup", stages.keep_one_of_near_copies),
    ("decontamination", stages.drop_contaminated),
    ("mixing", stages.mix_to_weights),
    ("sharding", stages.cut_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing to a new shared scratch directory."""
    scratch_dir = new_scratch_path(spark, "corpus")
    docs_df = read_table(spark, sf_dir, "documents")
    for stage_name, stage in STAGES:
        stage_df = stage(spark, docs_df, sf_dir)
        stage_df.write.parquet(f"{scratch_dir}/{stage_name}")
        docs_df = spark.read.schema(stage_df.schema).parquet(
            f"{scratch_dir}/{stage_name}"
        )
    return docs_df
