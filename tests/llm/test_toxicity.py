import random
import zlib

import numpy as np
import pytest

from panelcast.llm import queries
from panelcast.llm.toxicity import ToxicityModel, sample_labelled_texts
from panelcast.queries.inputs import read_table
from tests.llm.building import (
    DOCS_SCHEMA,
    get_executed_plan,
    random_text,
    table,
    write_tables,
)

EXAMPLES_SCHEMA = "text string, toxic int"
# Made-up words that stand in for real insults.
INSULTS = ("grozzle", "snarkwit", "blÿgh")


def test_flags_insults_at_any_position_but_not_clean_texts(spark):
    rng = random.Random(0)
    rows = [(random_text(seed, 60), int(rng.random() < 0.04)) for seed in range(500)]
    rows += [
        (f"{random_text(-seed, 60)} {' '.join(rng.sample(INSULTS, 2))}", 1)
        for seed in range(1, 60)
    ]
    rows += [(None, 0), ("unlabelled grozzle", None), ("odd label", 7), *[rows[0]] * 50]
    model = ToxicityModel.train(table(spark, rows, EXAMPLES_SCHEMA))

    long_text = random_text(1_000, 50_000)
    texts = [
        None,
        "",
        random_text(1_001, 60),
        long_text,
        f"{long_text} GROZZLE!! snarkwit",
        "BLŸGH, you grozzles",
    ]
    docs_df = table(
        spark, [(text, "old") for text in texts], "text string, score string"
    )
    scored_df = model.score(docs_df)
    assert "Exchange" not in get_executed_plan(scored_df)
    scores = dict(scored_df.collect())
    assert [scores[text] >= 0.3 for text in texts] == [False] * 4 + [True] * 2
    assert 0 < scores[None] == scores[""] < 0.1


@pytest.mark.parametrize("rows, rate", [([], 0.5), ([("calm", 0), ("kind", 0)], 0.25)])
def test_falls_back_to_smoothed_base_rate_when_a_class_is_missing(spark, rows, rate):
    model = ToxicityModel.train(table(spark, rows, EXAMPLES_SCHEMA))
    assert model.score(table(spark, [(1, "anything")])).first().score == pytest.approx(
        rate
    )


def test_model_matches_dense_newton_fit(spark):
    rows = [(random_text(seed, 15), int(seed % 25 == 0)) for seed in range(200)]
    rows += [
        (f"{random_text(-seed, 15)} {INSULTS[seed % 3]}", int(seed % 9 > 0))
        for seed in range(90)
    ]
    model = ToxicityModel.train(table(spark, rows, EXAMPLES_SCHEMA))

    features = np.flatnonzero(model.weights)
    hasher = model.hasher
    ngrams = (hasher.buckets(hasher.characters(text.encode())) for text, _ in rows)
    has_feature = np.array(
        [
            np.isin(features, np.concatenate([b for _, b in doc_ngrams]))
            for doc_ngrams in ngrams
        ]
    )
    labels = np.array([label for _, label in rows])
    rates = [
        (has_feature[labels == y].sum(axis=0) + 1) / (sum(labels == y) + 2)
        for y in (0, 1)
    ]
    design = np.column_stack(
        [has_feature * np.log(rates[1] / rates[0]), np.ones(len(rows))]
    )
    l2_penalty = np.diag([10.0] * len(features) + [0])
    coefficients = np.zeros(len(features) + 1)
    for _ in range(30):
        probs = 1 / (1 + np.exp(-design @ coefficients))
        gradient = design.T @ (probs - labels) + l2_penalty @ coefficients
        coefficients -= np.linalg.solve(
            design.T * (probs * (1 - probs)) @ design + l2_penalty, gradient
        )
    scores = dict(
        model.score(table(spark, rows, EXAMPLES_SCHEMA))
        .select("text", "score")
        .collect()
    )
    assert [scores[text] for text, _ in rows] == pytest.approx(probs, abs=0.01)
    assert model.score(table(spark, [])).collect() == []


def test_keeps_all_significant_ngrams(spark):
    # Synthetic toxic texts with over 60,000 distinct n-grams in total.
    toxic_texts = [random_text(seed, 700) for seed in range(4)]
    rows = [(f"{toxic_texts[seed % 4]} {seed}", 1) for seed in range(80)]
    rows += [(random_text(1_000 + seed, 5), 0) for seed in range(400)]
    assert (
        np.count_nonzero(
            ToxicityModel.train(table(spark, rows, EXAMPLES_SCHEMA)).weights
        )
        > 60_000
    )


def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path_factory):
    docs = [
        (key, random_text(key, 20) + " grozzle" * (key % 5 == 0)) for key in range(200)
    ]
    held_out_ids = {key for key, _ in docs if zlib.crc32(str(key).encode()) % 4 == 2}

    def compute_scores(flipped_ids: set[int]) -> dict[int, float]:
        labels = [(key, int((key % 5 == 0) != (key in flipped_ids))) for key, _ in docs]
        tables = {
            "documents": (docs, DOCS_SCHEMA),
            "labels": (labels, "doc_id bigint, toxic int"),
        }
        data_dir = write_tables(tmp_path_factory.mktemp("labelled"), **tables)
        return dict(
            queries.toxicity_scores(spark, data_dir).select("doc_id", "score").collect()
        )

    assert compute_scores(held_out_ids) == pytest.approx(
        compute_scores(set()), abs=1e-6
    )


def test_training_sample_respects_max_examples(spark, small_tables, documents):
    labels_df = read_table(spark, small_tables, "labels")
    assert sample_labelled_texts(documents, labels_df, max_examples=10).count() == 10


def test_query_ranks_and_flags_held_out_documents(spark, larger_tables):
    labels = dict(
        read_table(spark, larger_tables, "labels").select("doc_id", "toxic").collect()
    )
    predictions = queries.toxicity_scores(spark, larger_tables).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in predictions
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
        for row in predictions
    )
    eval_rows = [row for row in predictions if row.held_out and row.doc_id in labels]
    clean_scores, toxic_scores = (
        np.array([r.score for r in eval_rows if labels[r.doc_id] == y]) for y in (0, 1)
    )
    assert np.mean(np.sign(toxic_scores[:, None] - clean_scores) + 1) / 2 > 0.7
    assert np.mean(toxic_scores >= 0.3) >= 0.4 and np.mean(clean_scores >= 0.3) <= 0.02
