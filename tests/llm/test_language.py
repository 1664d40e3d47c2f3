import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelcast.llm import queries
from panelcast.llm.addresses import extract_domain, extract_host, extract_tld
from panelcast.llm.language import TextModel, identify_documents, identify_pages
from panelcast.llm.ngrams import NgramHasher, build_folding_table
from panelcast.queries.inputs import read_table
from tests.llm.building import random_text, table

# Alphabets of two symmetric synthetic languages. Words using only shared letters are ambiguous.
GERMAN = "abcmno"
FRENCH = "xyzmno"
NEUTRAL = "mono nom"
GERMAN_TO_FRENCH = str.maketrans(GERMAN, FRENCH)


@pytest.fixture(scope="module")
def model(spark) -> TextModel:
    text = random_text(0, 3_000, GERMAN)
    rows = [
        (text, "de"),
        (text.translate(GERMAN_TO_FRENCH), "fr"),
        (None, "fr"),
        ("unlabelled", None),
    ]
    return TextModel.train(table(spark, rows, "text string, lang string"))


def make_page(text: str, html_attrs: str = "") -> str:
    return f"<html{html_attrs}><nav>{random_text(9, 50, GERMAN)}</nav><article>{text}</article></html>"


def test_each_metadata_signal_resolves_ambiguous_text(spark, model):
    hosts = (("a.one.com", GERMAN, " lang=de"), ("a.two.com", FRENCH, " lang=fr"))
    rows = [
        (
            f"{host} {i}",
            f"http://{host}/{i}",
            make_page(random_text(i, 30, alphabet), html_attrs),
        )
        for host, alphabet, html_attrs in hosts
        for i in range(60)
    ]
    cases = {
        "host": ("https://A.two.com:8080/x", make_page(NEUTRAL), "fr", True),
        "sibling host": ("http://new.one.com/", make_page(NEUTRAL), "de", True),
        "suffix": ("http://unseen.fr/", make_page(NEUTRAL), "fr", True),
        "markup": (
            "http://other.org/",
            make_page(NEUTRAL, " dir=ltr LANG='FR-ca'"),
            "fr",
            True,
        ),
        "clear text": (
            "http://a.one.com/y",
            make_page(random_text(1, 80, FRENCH), " lang=de"),
            "fr",
            True,
        ),
        "long text": (
            None,
            make_page(random_text(2, 40_000, FRENCH), " lang=zz"),
            "fr",
            True,
        ),
        "unknown script": (
            "http://a.two.com/z",
            make_page("это другой язык"),
            "fr",
            False,
        ),
        "null": ("http://a.one.com/z", None, "de", False),
    }
    rows += [(name, url, html) for name, (url, html, *_) in cases.items()]
    rows += [("no evidence", "http://lonely.net/", make_page(NEUTRAL))] * 2
    pages_df = table(spark, rows, "host string, url string, html string")
    results = identify_pages(pages_df, model, keep=["host"]).collect()
    assert len(results) == len(rows)
    predictions = {row.host: row for row in results}
    for name, (_, _, language, accepted) in cases.items():
        assert (predictions[name].language, predictions[name].accepted) == (
            language,
            accepted,
        ), name
    assert not predictions["no evidence"].accepted
    assert predictions["no evidence"].confidence == pytest.approx(0.5, abs=0.05)
    # The host's 60 French pages are smoothed towards the TLD prior, based on 60 German pages.
    assert predictions["host"].confidence == pytest.approx(
        (60 + 20 * 10 / 80) / 80, abs=0.01
    )


def count_ngrams(model: TextModel, text: str, order: int | None = None) -> Counter:
    hashed_ngrams = model.hasher.buckets(model.hasher.characters(text.encode()))
    return Counter(
        b
        for n, buckets in hashed_ngrams
        if order in (None, n)
        for b in buckets.tolist()
    )


def test_scores_match_reference_naive_bayes(spark, model):
    train_text = random_text(0, 3_000, GERMAN)
    counts = [
        count_ngrams(model, text)
        for text in (train_text, train_text.translate(GERMAN_TO_FRENCH))
    ]
    score_text = model.reader(spark)
    for text in (
        "cab",
        "xyz cab qq",
        random_text(3, 40, "abxyq"),
        random_text(4, 20_000, FRENCH + "a"),
    ):
        ngrams, trigrams = count_ngrams(model, text), count_ngrams(model, text, 3)
        scores = [
            sum(
                n * math.log(0.99 * lang_counts[b] / total + 0.01 / 2**16)
                for b, n in ngrams.items()
            )
            for lang_counts, total in zip(counts, map(Counter.total, counts))
        ]
        best_counts = counts[scores.index(max(scores))]
        log_likelihoods, coverage = score_text(text.encode())
        assert log_likelihoods == pytest.approx(
            [(s - max(scores)) / 3 for s in scores], 1e-5, 1e-4
        )
        assert (
            coverage
            == sum(n for b, n in trigrams.items() if b in best_counts)
            / trigrams.total()
        )


def test_posteriors_match_reference_bayesian_fusion(spark, model):
    hosts = ("a.one.com", "b.one.com", "a.two.com", "a.three.fr", "a.four.de")
    texts = [f"{random_text(n, 2, 'mno')} {'aaxxxm'[n % 6]}" for n in range(60)]
    rows = [
        (n, texts[n], hosts[n % 5], (None, "fr", "fr", "zz")[n % 4]) for n in range(60)
    ]
    docs_df = table(
        spark, rows, "doc_id bigint, text string, source string, said string"
    )
    results = (
        identify_documents(docs_df, model, declared_column="said")
        .sort("doc_id")
        .collect()
    )

    score_text = model.reader(spark)
    likelihoods = np.exp([score_text(text.encode())[0] for text in texts])
    text_probs = likelihoods / likelihoods.sum(axis=1, keepdims=True)
    declared_fr_counts = sum(
        text_probs[n] for n, _, _, declared_lang in rows if declared_lang == "fr"
    )
    for (n, _, host, declared_lang), prediction in zip(rows, results, strict=True):
        tld = host.split(".")[-1]
        suffixes = ("", tld, host[2:], host)
        level_counts = [
            sum(text_probs[m] for m, _, other, _ in rows if other.endswith(suffix))
            for suffix in suffixes
        ]
        prior = np.full(2, 0.5)
        for depth, (counts, child_counts) in enumerate(
            zip(level_counts, [*level_counts[1:], text_probs[n]])
        ):
            prior = (counts - child_counts + 20 * prior) / (
                sum(counts - child_counts) + 20
            )
            if depth == 0 and tld != "com":
                prior = 0.3 * prior + 0.7 * (np.array(model.languages) == tld)
        joint = likelihoods[n] * prior
        if declared_lang == "fr":
            joint *= (declared_fr_counts + 20 * np.array([0.1, 0.9])) / (
                declared_fr_counts + 20
            )
        assert prediction.language == model.languages[joint.argmax()]
        assert prediction.confidence == pytest.approx(joint.max() / joint.sum())


def test_model_stays_sparse_with_high_cardinality_labels(spark):
    docs_df = table(
        spark, [("ab", f"l{n}") for n in range(5_000)], "text string, lang string"
    )
    model = TextModel.train(docs_df)
    assert len(model.languages) == 5_000 and len(model.gains) == 8 * 5_000
    with pytest.raises(ValueError, match="max_bytes"):
        TextModel.train(docs_df, max_bytes=100_000)


def test_handles_empty_input_and_unlabelled_training_data(spark, model):
    pages_df = table(spark, [], "page_id bigint, url string, html string")
    assert identify_pages(pages_df, model).collect() == []
    docs_df = table(
        spark,
        [(1, "ab", None, None)],
        "doc_id int, text string, lang string, source int",
    )
    assert identify_documents(docs_df, TextModel.train(docs_df)).collect() == [
        (1, None, 0.0, False)
    ]


def test_held_out_documents_are_identified(spark, larger_tables):
    docs_df = read_table(spark, larger_tables, "documents")
    model = TextModel.train(docs_df.filter("doc_id % 2 = 0"), texts_per_language=100)
    results = identify_documents(
        docs_df.filter("doc_id % 2 = 1"), model, keep=["lang"]
    ).collect()
    assert sum(row.lang == row.language for row in results) >= 0.99 * len(results)
    assert sum(row.accepted for row in results) >= 0.99 * len(results)


def test_learns_every_language_in_large_label_set(spark):
    # Synthetic languages with disjoint three-letter alphabets.
    alphabets = [
        "".join(chr(0x4E00 + 3 * n + offset) for offset in range(3)) for n in range(210)
    ]
    rows = [
        (random_text(n, 40, alphabet), f"l{n:03}", "web")
        for n, alphabet in enumerate(alphabets)
    ]
    docs_df = table(spark, rows, "text string, lang string, source string")
    model = TextModel.train(docs_df)
    assert model.languages == tuple(label for _, label, _ in rows)
    results = identify_documents(docs_df, model, keep=["lang"]).collect()
    assert sum(row.accepted and row.language == row.lang for row in results) == len(
        rows
    )


def test_query_covers_every_page_and_document(spark, small_tables, documents):
    results = queries.languages(spark, small_tables).collect()
    pages = read_table(spark, small_tables, "pages").collect()
    expected = {(row.doc_id, None): row.lang for row in documents.collect()}
    expected |= {(None, row.page_id): row.url.split("/")[3] for row in pages}
    assert len(results) == len(expected)
    assert (
        sum(expected[row.doc_id, row.page_id] != row.language for row in results) <= 2
    )


def test_hashes_long_text_without_truncation():
    hasher = NgramHasher(range(1, 4), 16, build_folding_table("L"))
    characters = hasher.characters(b"Ab1 " * 50_000 + b"\xff")
    counts = dict.fromkeys(hasher.orders, 0)
    for order, buckets in hasher.buckets(characters):
        counts[order] += len(buckets)
    assert counts == {1: 150_001, 2: 150_000, 3: 149_999}


def test_extracts_host_domain_and_tld_from_url(spark):
    expected = {
        "HTTPS://me@Shop.Example.co.uk.:443/a?b": (
            "shop.example.co.uk",
            "example.co.uk",
            "uk",
        ),
        "//a.b.example.de#top": ("a.b.example.de", "example.de", "de"),
        "http://10.0.0.1/": ("10.0.0.1", "10.0.0.1", None),
        "not an address": (None, None, None),
        None: (None, None, None),
    }
    host = extract_host(F.col("url"))
    urls_df = table(spark, [(url,) for url in expected], "url string")
    results = urls_df.select(
        "url", host, extract_domain(host), extract_tld(host)
    ).collect()
    assert {url: tuple(parts) for url, *parts in results} == expected
