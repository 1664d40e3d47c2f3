"""Stages of the corpus build pipeline. Each stage consumes the output of the previous one.

Every stage except the last preserves its input schema. No stage truncates long texts, and all
return no rows for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.decontamination import find_contamination
from panelcast.llm.frames import broadcast_if_small, packed, unpack_row
from panelcast.llm.language import TextModel, identify_documents
from panelcast.llm.mixing import cyclic_weights, emit_copies, plan_mixture, word_count
from panelcast.llm.sharding import assign_shards
from panelcast.llm.simhash import drop_near_duplicates
from panelcast.queries.inputs import read_table

SOURCE_WEIGHTS = cyclic_weights(5, 2, 1)
N_SHARDS = 24


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose language cannot be identified, such as those without letters.

    The ``lang`` column provides training labels and is not used when classifying a document. If it
    is entirely null, the model has no languages and all documents are kept. Otherwise null and
    empty texts are dropped, as are texts tied between two languages. Null sources form one group,
    and duplicate rows are kept or dropped together.
    """
    model = TextModel.train(docs)
    if not model.languages:
        return docs
    key = F.struct("doc_id", F.xxhash64("text").alias("text"), "source")
    rows = packed(docs, key=key, text=F.col("text"), source=F.col("source"))
    predictions = identify_documents(rows, model, ["key"])
    rejected_keys = predictions.filter("NOT accepted").select("key").distinct()
    return unpack_row(rows.join(broadcast_if_small(rejected_keys), "key", "left_anti"))


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates, keeping the document with the smallest id in each SimHash cluster.

    Null, empty and blank texts fall into one cluster. Null ids sort last, and duplicate rows are
    reduced to one.
    """
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps the benchmark.

    Null and empty texts are kept. The check depends only on the text, so duplicate rows are kept
    or dropped together.
    """
    benchmark = read_table(spark, sf_dir, "benchmark")
    flagged = find_contamination(packed(docs, text=F.col("text")), benchmark)
    return unpack_row(flagged.filter("NOT contaminated"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and downsample documents so that each source's share of words matches its weight.

    Null and empty texts count as zero words but are still sampled at their source's rate. A null
    source is treated as a separate source, and duplicate rows share the same random draw.
    """
    rows = packed(
        docs, doc_id=F.col("doc_id"), source=F.col("source"), words=word_count("text")
    )
    return unpack_row(emit_copies(plan_mixture(rows, SOURCE_WEIGHTS, F.col("words"))))


def cut_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``shard`` and ``slot`` columns, preserving the corpus's source mix in every shard.

    Every row gets a unique (shard, slot) pair, including duplicate and all-null rows. Existing
    columns with either name are overwritten.
    """
    return assign_shards(docs, N_SHARDS)
