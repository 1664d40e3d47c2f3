"""Brute-force DuckDB reference implementations of the corpus queries expressible in SQL."""

BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
    SELECT false AS is_item, doc_id AS id, text FROM documents
    UNION ALL SELECT true, item_id, text FROM benchmark
), worded AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), sizes AS (
    SELECT list(DISTINCT least(len(words), 13)) AS sizes
    FROM worded WHERE is_item AND len(words) > 0
), sized AS (
    SELECT *, unnest(if(is_item, [least(len(words), 13)], (SELECT sizes FROM sizes))) AS size
    FROM worded WHERE len(words) > 0
), windows AS (
    SELECT is_item, id, size, unnest(
        [{'start': start, 'phrase': array_to_string(words[start : start + size - 1], ' ')}
            FOR start IN range(1, len(words) - size + 2)],
        recursive := true)
    FROM sized
), hit_words AS (
    SELECT doc.id, item.id::VARCHAR AS item_id,
        unnest(range(doc.start, doc.start + doc.size)) AS word
    FROM windows doc JOIN windows item USING (phrase)
    WHERE item.is_item AND NOT doc.is_item
), hits AS (
    SELECT id, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM hit_words GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
    coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM worded LEFT JOIN hits USING (id) WHERE NOT is_item
"""

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload FROM pages
), judged AS (
    SELECT *, if(strlen(payload) >= 1000,
        nullif(max(page_id) OVER (PARTITION BY payload), page_id), NULL) AS refers_to
    FROM payloads
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
    if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM judged
"""

BM25_TOP_DOCUMENTS_SQL = r"""
WITH texts AS (
    SELECT false AS is_item, doc_id AS id, row_number() OVER () AS place, text FROM documents
    UNION ALL SELECT true, item_id, 0, text FROM benchmark
), counts AS (
    SELECT is_item, id, place, term, count(*) AS tf
    FROM (SELECT *, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM texts)
    GROUP BY ALL
), postings AS (
    SELECT *, count(*) OVER (PARTITION BY term) AS df, sum(tf) OVER (PARTITION BY place) AS n,
        count(DISTINCT place) OVER () AS n_documents, sum(tf) OVER () AS n_terms
    FROM counts WHERE NOT is_item
), scores AS (
    SELECT item.id AS item_id, doc.id AS doc_id, doc.place,
        sum(floor(1000 * ln((2 * n_documents + 2) / (2 * df + 1)))::BIGINT
            * (1000000000 * doc.tf // (1000 * doc.tf + 8 * (10 + 90 * n * n_documents // n_terms)))
        )::BIGINT AS score
    FROM counts item JOIN postings doc USING (term) WHERE item.is_item GROUP BY ALL
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank,
    doc_id, score
FROM scores WHERE score > 0 AND doc_id IS NOT NULL QUALIFY rank <= 10
"""

FILTER_STEPS_SQL = r"""
WITH RECURSIVE letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS letter),
prefixes(filter_order) AS (
    SELECT '' UNION ALL
    SELECT filter_order || letter FROM prefixes, letters WHERE NOT contains(filter_order, letter)
), texts AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), judged AS (
    SELECT part, concat(
            if(len(words) < 50, 'A', ''),
            if(100 * len(list_distinct(words)) < 65 * len(words), 'B', ''),
            if(100 * len(regexp_extract_all(body, '[A-Z]')) > 5 * length(body), 'C', ''),
            if(regexp_matches(body, '[#$%&*|]'), 'D', ''),
            if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '')) AS failed,
        doc_id IN (SELECT doc_id FROM labels WHERE quality = 1) AS is_good,
        doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1) AS is_toxic
    FROM texts
), fates AS (
    SELECT *, filter_order[step] AS letter, contains(failed, letter) AS fails,
        translate(failed, left(filter_order, step - 1), '') = failed AS arrives
    FROM judged, prefixes, (SELECT unnest([1, 2, 3, 4, 5]) AS step) WHERE length(filter_order) = 5
), steps AS (
    SELECT part, filter_order, step, letter,
        count(*) FILTER (arrives AND NOT fails) AS kept,
        count(*) FILTER (arrives AND fails) AS removed,
        count(*) FILTER (fails AND NOT arrives) AS redundant,
        count(*) FILTER (failed = letter) AS unique_fails,
        count(*) FILTER (arrives AND fails AND is_good) AS good_lost,
        count(*) FILTER (arrives AND fails AND is_toxic) AS toxic_lost
    FROM fates GROUP BY ALL
)
SELECT * EXCLUDE (letter), (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley,
    letter AS "filter"
FROM steps
"""

EMBEDDING_CLUSTERS_SQL = """
WITH RECURSIVE usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector, row_number() OVER () AS place
    FROM embeddings
    WHERE list_bool_or([x <> 0 FOR x IN embedding])
        AND list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding])
), links AS MATERIALIZED (
    SELECT ours.vec_id, ours.place, theirs.vec_id AS other
    FROM usable ours JOIN usable theirs USING (label)
    WHERE ours.place <> theirs.place AND list_cosine_similarity(ours.vector, theirs.vector) >= 0.93
), reached(vec_id, other) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION SELECT reached.vec_id, links.other FROM reached JOIN links ON reached.other = links.vec_id
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
    min(other) AS component_id, vec_id = min(other) AS kept
FROM reached GROUP BY vec_id
"""
