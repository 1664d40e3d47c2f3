import re
import string

import pytest

from panelcast.llm import decontamination, queries, queries_sql
from panelcast.llm.decontamination import find_contamination
from tests.comparing import assert_same_rows, run_sql
from tests.llm.building import get_executed_plan, random_text, table

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
ITEMS_SCHEMA = "item_id bigint, text string"


def tokenize(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(ASCII_LOWER)
    )


def brute_force_contamination(text: str | None, items: list[tuple]) -> tuple:
    words = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = tokenize(item_text)
        size = min(len(item_words), 13)
        ngrams = {
            tuple(item_words[i : i + size]) for i in range(len(item_words) - size + 1)
        } - {()}
        for i in range(len(words)):
            if tuple(words[i : i + size]) in ngrams:
                hit_positions.update(range(i, i + size))
                matched_ids.add(item_id)
    is_contaminated = bool(hit_positions) and 20 * len(hit_positions) >= len(words)
    return (
        len(words),
        len(hit_positions),
        sorted(map(str, matched_ids - {None})),
        is_contaminated,
    )


@pytest.mark.parametrize("automaton_bytes", [1 << 20, 1_500])
def test_edge_cases_match_brute_force_with_one_or_more_automata(spark, automaton_bytes):
    question = random_text(1, 30)
    items = [
        (9, question),
        (10, question),
        (10, question),
        (2, "Café 42"),
        (3, "?!"),
        (4, None),
    ]
    items += [(None, "orphan answer"), (5, " ".join(question.split()[3:8]))]
    texts = [
        None,
        "",
        question.upper().replace(" ", ",\n"),
        " ".join(question.split()[10:22]),
        " ".join(question.split()[10:23]) + " " + random_text(2, 247),
        " ".join(question.split()[10:23]) + " " + random_text(2, 248),
        "café 42 café_42 CAFÉ 42 xcafé 42 café 421",
        "an orphan answer",
        f"{random_text(3, 60_000)} {question}",
        question,
        question,
    ]
    docs_df = table(spark, list(enumerate(texts)))
    benchmark_df = table(spark, items, ITEMS_SCHEMA)
    result_df = find_contamination(
        docs_df, benchmark_df, automaton_bytes=automaton_bytes
    ).sort("doc_id")
    results = result_df.select("n_words", "n_hit", "item_ids", "contaminated").collect()
    assert list(map(tuple, results)) == [
        brute_force_contamination(text, items) for text in texts
    ]


def test_span_offsets_refer_to_original_text(spark):
    text = "Ünï 😀 --  WHAT is,\n it? then: Forty-two."
    docs_df = table(spark, [(text, 1, "old")], "text string, row int, N_HIT string")
    item = ("q", "what is it", "forty two")
    benchmark_df = table(spark, [item], "item_id string, q string, a string")
    result_df = find_contamination(docs_df, benchmark_df, item_text_columns=("q", "a"))
    assert "Exchange" not in get_executed_plan(result_df)
    [row] = result_df.collect()
    assert [text[span.start : span.end] for span in row.hit_spans] == [
        "WHAT is,\n it",
        "Forty-two",
    ]
    assert (row.row, row.n_hit, row.item_ids) == (1, 5, ["q"])


def test_empty_benchmark_produces_no_matches(spark):
    [row] = find_contamination(
        table(spark, [(1, "two words")]), table(spark, [], ITEMS_SCHEMA)
    ).collect()
    assert (row.n_words, row.n_hit, row.contaminated) == (2, 0, False)


def test_empty_corpus_returns_no_rows(spark):
    assert (
        find_contamination(
            table(spark, []), table(spark, [(1, "word")], ITEMS_SCHEMA)
        ).collect()
        == []
    )


def test_matches_only_complete_ngrams_across_item_lengths(spark):
    items = [
        (length, random_text(length, length))
        for length in (1, 6, 7, 8, 12, 13, 14, 19, 20, 21, 29)
    ]
    texts = [
        " ".join(["before", *text.split()[start : start + size], "after"][size % 2 :])
        for length, text in items
        for start in range(length)
        for size in (12, 13, 14)
    ]
    result_df = find_contamination(
        table(spark, list(enumerate(texts))), table(spark, items, ITEMS_SCHEMA)
    )
    results = (
        result_df.sort("doc_id")
        .select("n_words", "n_hit", "item_ids", "contaminated")
        .collect()
    )
    assert list(map(tuple, results)) == [
        brute_force_contamination(text, items) for text in texts
    ]


def test_million_word_benchmark_uses_single_scan(spark, monkeypatch):
    word_expr = "conv(pmod(xxhash64(id, n), 500000), 10, 36)"
    text_expr = (
        f"array_join(transform(sequence(1, 100), n -> {word_expr}), ' ') AS text"
    )
    benchmark_df = spark.range(10_000).selectExpr("id AS item_id", text_expr)
    compile_calls = []
    original_compile = decontamination._compile
    monkeypatch.setattr(
        decontamination,
        "_compile",
        lambda p: compile_calls.append(p) or original_compile(p),
    )
    docs_df = benchmark_df.filter("item_id % 1000 = 7").selectExpr(
        "item_id", "left(text, 200) AS text"
    )
    results = find_contamination(docs_df, benchmark_df).collect()
    assert len(compile_calls) == 1 and len(results) == 10
    assert all(
        row.item_ids == [str(row.item_id)] and row.n_hit >= row.n_words - 1
        for row in results
    )


def test_query_matches_reference_sql(spark, small_tables):
    expected = run_sql(queries_sql.BENCHMARK_OVERLAP_SQL, small_tables)
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(queries.benchmark_overlap(spark, small_tables).toArrow(), expected)
