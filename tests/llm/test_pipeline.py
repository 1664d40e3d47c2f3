from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from panelcast.llm.stages import keep_known_languages
from panelcast.queries.inputs import read_table
from tests.llm.building import random_text, table

CONFLICTING_COLUMNS = (
    "row",
    "key",
    "language",
    "fingerprint",
    "contaminated",
    "size",
    "copy",
    "a.b",
)


def test_each_stage_processes_previous_stage_output(
    spark, small_tables, documents, tmp_path
):
    clean_doc = documents.filter("n_chars > 3000").sort("doc_id").first()
    benchmark_text = read_table(spark, small_tables, "benchmark").first().text
    extra_rows = [
        (1_001, None, None, None, None),
        (1_002, "", "en", "src0", 0),
        (1_003, "12345 !!!", "en", "src0", 9),
        (1_004, clean_doc.text.replace(" ", "\t"), None, None, None),
        (1_005, benchmark_text, None, "src1", None),
        (None, " ".join(sorted(clean_doc.text.split()) * 100), None, None, None),
        tuple(clean_doc),
    ]
    docs_df = documents.union(table(spark, extra_rows, documents.schema.toDDL()))
    docs_df = docs_df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("mine")))
    columns = docs_df.columns
    ids_by_stage = {"input": Counter(row.doc_id for row in docs_df.collect())}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs_df, small_tables).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        assert docs_df.columns == columns + ["shard", "slot"] * (name == "sharding")
        rows = docs_df.collect()
        assert {row[column] for row in rows for column in CONFLICTING_COLUMNS} == {
            "mine"
        }
        ids_by_stage[name] = Counter(row.doc_id for row in rows)

    raw, language_filtered, deduplicated, decontaminated, mixed, sharded = (
        ids_by_stage.values()
    )
    assert set(raw - language_filtered) == {1_001, 1_002, 1_003}
    assert (
        1_004 not in deduplicated
        and deduplicated[clean_doc.doc_id] == deduplicated[None] == 1
    )
    assert len(deduplicated) >= documents.select("text").distinct().count() - 10
    assert 1_005 in deduplicated and 1_005 not in decontaminated
    assert len(decontaminated) >= 0.9 * len(deduplicated)
    assert set(mixed) < set(decontaminated) and 1 < max(mixed.values()) <= 3
    assert sharded == mixed


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[1:])
def test_downstream_stages_handle_null_empty_long_and_duplicate_texts(
    spark, small_tables, name, stage
):
    texts = [None, "", " \n", random_text(0, 100_000), random_text(1, 30)]
    rows = [(key, text, None) for key, text in enumerate(texts)] + [(4, texts[4], None)]
    docs_df = table(spark, rows, "doc_id bigint, text string, source string")
    output_ids = sorted(
        row.doc_id for row in stage(spark, docs_df, small_tables).collect()
    )
    assert output_ids == (
        [0, 3, 4] if name == "simhash_near_dedup" else [0, 1, 2, 3, 4, 4]
    )


def test_language_filter_keeps_unlabelled_corpus(spark, small_tables, documents):
    unlabelled_df = documents.withColumn("lang", F.lit(None).cast("string"))
    assert (
        keep_known_languages(spark, unlabelled_df, small_tables).count()
        == documents.count()
    )


def test_empty_corpus_produces_empty_shards(spark, small_tables, tmp_path):
    for name in ("documents", "benchmark"):
        read_table(spark, small_tables, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert result_df.columns[-2:] == ["shard", "slot"] and result_df.collect() == []
