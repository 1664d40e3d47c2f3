"""Queries that run each corpus operator on its full input table, given ``(spark, sf_dir)``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.sql import to_column_map, to_aliased_columns
from panelcast.llm.decontamination import find_contamination
from panelcast.llm.filter_audit import audit_filters, flag_duplicates
from panelcast.llm.frames import utf8
from panelcast.llm.html import extract_main_text
from panelcast.llm.language import TextModel, identify_documents, identify_pages
from panelcast.llm.lattice import embedding_classes
from panelcast.llm.lexical import top_documents
from panelcast.llm.mixing import plan_mixture, word_count
from panelcast.llm.neighbours import OneBitIndex
from panelcast.llm.sharding import assign_shards
from panelcast.llm.simhash import find_near_duplicate_clusters
from panelcast.llm.stages import N_SHARDS, SOURCE_WEIGHTS
from panelcast.llm.substrings import remove_repeated_substrings
from panelcast.llm.toxicity import ToxicityModel, sample_labelled_texts
from panelcast.llm.warc import read_archives, resolve_revisits, write_archives
from panelcast.queries.inputs import read_table
from panelcast.workspace import materialize, new_scratch_path

TOXICITY_THRESHOLD = 0.3
NEAR_DUPLICATE_COSINE = 0.93

# Reject text that is too short (A), too repetitive (B), too uppercase (C) or contains symbols (D).
TEXT_FILTERS = {
    "A": "size(words) < 50",
    "B": "100L * size(array_distinct(words)) < 65L * size(words)",
    "C": "100L * regexp_count(text, '[A-Z]') > 5L * length(text)",
    "D": "text RLIKE '[#$%&*|]'",
}


def languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Identify the language of every page and document; each row has a ``page_id`` or ``doc_id``.

    The text model is trained on the document labels. Pages also use their declared language and
    URL as evidence, and documents use their source.
    """
    docs = read_table(spark, sf_dir, "documents")
    model = TextModel.train(docs)
    page_languages = identify_pages(read_table(spark, sf_dir, "pages"), model)
    predictions = identify_documents(docs, model).unionByName(
        page_languages, allowMissingColumns=True
    )
    return predictions.select("doc_id", "page_id", "language", "confidence", "accepted")


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the words sampled from each document when source weights cycle through 5, 2, 1."""
    docs = read_table(spark, sf_dir, "documents")
    word_counts = materialize(
        docs.select("doc_id", "source", word_count("text").alias("words"))
    )
    return plan_mixture(word_counts, SOURCE_WEIGHTS, F.col("words")).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def repeated_substrings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize each document after removing 50-byte substrings found in earlier documents."""
    return remove_repeated_substrings(
        read_table(spark, sf_dir, "documents")
    ).selectExpr(
        "id AS doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def interleaved_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign documents to slots in 24 shards of equal row count, with their size and checksum."""
    manifest = read_table(spark, sf_dir, "documents").select(
        "doc_id",
        "source",
        (F.length(utf8("text")).cast("long") + 8).alias("size"),
        F.crc32(utf8("text")).alias("text_crc32"),
    )
    return assign_shards(materialize(manifest), N_SHARDS).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "source",
    )


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure each document's benchmark contamination and summarize the matching items."""
    docs, benchmark = (
        read_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


def simhash_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate cluster."""
    return find_near_duplicate_clusters(
        read_table(spark, sf_dir, "documents")
    ).selectExpr(
        "id AS doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def archive_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write pages as WARC files to a new shared directory and summarize the records read back."""
    archive_dir = new_scratch_path(spark, "archives")
    write_archives(read_table(spark, sf_dir, "pages"), archive_dir)
    raise_error_sql = "raise_error(concat_ws(' ', path, offset, error))"
    revisit_headers = "'warc-type', 'warc-record-id', 'warc-refers-to'"
    records = read_archives(spark, archive_dir).selectExpr(
        f"if(error IS NULL, bigint(fields['page-id']), {raise_error_sql}) AS page_id",
        "bigint(length(payload)) AS payload_bytes",
        "sha1(payload) AS payload_digest",
        f"map_filter(fields, (name, _) -> name IN ({revisit_headers})) AS fields",
    )
    resolved = resolve_revisits(
        materialize(records), "page_id", "payload_bytes", "payload_digest"
    )
    return resolved.selectExpr(
        "page_id",
        "original.payload_bytes",
        "original.payload_digest",
        "fields['warc-type'] AS record_type",
        "if(fields['warc-type'] = 'revisit', original.page_id, NULL) AS refers_to",
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document's toxicity, holding out a quarter of the documents from training."""
    docs, labels = (read_table(spark, sf_dir, name) for name in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = ToxicityModel.train(sample_labelled_texts(docs, labels.filter(~held_out)))
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    return extract_main_text(read_table(spark, sf_dir, "pages")).selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def nearest_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the 20 nearest other embeddings for each embedding whose id is divisible by 20."""
    vectors = read_table(spark, sf_dir, "embeddings")
    neighbours = OneBitIndex.build(vectors).search(
        vectors.filter("vec_id % 20 = 0"), k=20
    )
    return neighbours.withColumnRenamed("id", "vec_id")


def benchmark_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top ten documents for each benchmark item, ranked by BM25."""
    docs, benchmark = (
        read_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    return top_documents(docs, benchmark, k=10).toDF(
        "item_id", "rank", "doc_id", "score"
    )


def filter_interactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the rows per source removed by filters A-D and exact deduplication (E) in every order.

    Null text is treated as empty. A document is good or toxic if any of its labels marks it so.
    """
    texts = read_table(spark, sf_dir, "documents").selectExpr(
        "doc_id", "source", "coalesce(text, '') AS text"
    )
    words = F.regexp_extract_all("text", F.lit(r"[^\x20\x09-\x0D]+"), 0)
    filter_columns = to_aliased_columns(digest="unhex(sha2(text, 256))", **TEXT_FILTERS)
    flagged = materialize(
        texts.withColumn("words", words).select("doc_id", "source", *filter_columns)
    )
    labels = read_table(spark, sf_dir, "labels").groupBy("doc_id")
    labels = labels.agg(
        *to_aliased_columns(
            is_good="bool_or(quality = 1)", is_toxic="bool_or(toxic = 1)"
        )
    )
    docs = flag_duplicates(flagged, "doc_id", F.col("digest"))
    filters = to_column_map(**{name: name for name in TEXT_FILTERS}, E="is_copy")
    loss_metrics = to_column_map(good_lost="is_good", toxic_lost="is_toxic")
    labelled = docs.join(labels.hint("merge"), "doc_id", "left")
    return audit_filters(labelled, filters, F.col("source"), loss_metrics)


def near_copy_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each embedding's same-label near-duplicate count and the smallest id in its cluster."""
    vectors = read_table(spark, sf_dir, "embeddings")
    clusters = embedding_classes(vectors, NEAR_DUPLICATE_COSINE, label_column="label")
    return clusters.withColumnRenamed("id", "vec_id")
