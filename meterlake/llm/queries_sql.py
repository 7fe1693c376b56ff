"""Brute-force SQL reference implementations of corpus queries. Input ids must be unique."""

NEAR_DUPLICATES = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(words) - 4, 1) + 1),
        lambda start: array_to_string(words[start:start + 4], ' '))) AS shingle
    FROM worded WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), overlap AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS (
    SELECT one, other
    FROM overlap JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 75 * (a.n_shingles + b.n_shingles - shared)
), reachable AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION
    SELECT doc_id, other FROM reachable JOIN links ON one = reached
)
SELECT doc_id, n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM reachable JOIN sizes USING (doc_id) GROUP BY doc_id, n_shingles
"""

HOST_QUALITY_VERDICTS = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS text, regexp_extract(lower(trim(coalesce(source, ''))),
        '^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\.)?(\[[^\]]*\]|[^/?#:]*)', 1) AS host
    FROM documents
), worded AS (
    SELECT *, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words,
        list_filter(string_split(text, chr(10)),
            lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM texts
), windows AS (
    SELECT doc_id, place, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS run
    FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM worded)
), repeated AS (
    SELECT doc_id, place FROM windows WHERE len(run) = 5
    QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT inside) AS n_covered
    FROM (SELECT doc_id, unnest(range(place, place + 5)) AS inside FROM repeated) GROUP BY doc_id
), signals AS (
    SELECT doc_id, len(words) AS n_words,
        length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(n_covered, 0) AS n_repeat_words,
        n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed, host
    FROM worded LEFT JOIN covered USING (doc_id)
), hosts AS (
    SELECT host, count(*) AS host_documents, count(*) FILTER (base_failed) AS failures
    FROM signals GROUP BY host
), moments AS (
    SELECT avg(failures / host_documents) AS mean, var_samp(failures / host_documents) AS spread,
        avg(1 / host_documents) AS noise
    FROM hosts WHERE host <> ''
), beta AS (
    SELECT coalesce(mean, 0.5) AS centre,
        (spread / (mean * (1 - mean)) - noise) / (1 - noise) AS correlation,
        CASE WHEN mean IS NULL THEN 2
            WHEN spread > 0 AND noise < 1 AND correlation > 0
                THEN least(greatest(1 / correlation - 1, 2), 10000)
            ELSE 10000 END AS strength
    FROM moments
), verdicts AS (
    SELECT host, host_documents,
        (failures + centre * strength) / (host_documents + strength) AS host_failure_rate,
        host <> '' AND host_failure_rate > 0.5 AS host_blocked
    FROM hosts, beta
)
SELECT signals.* EXCLUDE (host), NOT (base_failed OR host_blocked) AS kept, verdicts.*
FROM signals JOIN verdicts ON signals.host = verdicts.host
"""

BENCHMARK_CONTAMINATION = r"""
WITH items AS (
    SELECT item_id::VARCHAR AS item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM benchmark
), windows AS (
    SELECT DISTINCT item_id, unnest(list_transform(
        range(1, greatest(len(words) - 9, 1) + 1), lambda start: words[start:start + 9])) AS run
    FROM items WHERE len(words) > 0
), pieced AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[\x00-\x2F\x3A-\x60\x7B-\x7F]*[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS pieces
    FROM documents
), placed AS (
    SELECT doc_id, place, regexp_extract(piece, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS word,
        (sum(length(piece)) OVER (PARTITION BY doc_id ORDER BY place))::BIGINT AS word_end
    FROM (SELECT doc_id, unnest(pieces) AS piece, unnest(range(len(pieces))) AS place FROM pieced)
), ahead AS (
    SELECT doc_id, place, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS words
    FROM placed
), runs AS (
    SELECT doc_id, place AS start, words[1:width] AS run
    FROM ahead, (SELECT DISTINCT len(run) AS width FROM windows)
), hits AS (
    SELECT doc_id, item_id, unnest(range(start, start + len(run))) AS place
    FROM runs JOIN windows USING (run)
), found AS (
    SELECT doc_id, count(DISTINCT place) AS hit_words, count(DISTINCT item_id) AS hit_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS item_ids,
        min(word_end - length(word)) AS first_char, max(word_end) AS end_char
    FROM hits JOIN placed USING (doc_id, place) GROUP BY doc_id
)
SELECT doc_id, len(pieces) AS n_words, coalesce(hit_words, 0) AS n_hit,
    coalesce(hit_items, 0) AS n_items, sha256(coalesce(item_ids, '')) AS items_sha256,
    n_hit > 0 AS contaminated, first_char, end_char
FROM pieced LEFT JOIN found USING (doc_id)
"""
