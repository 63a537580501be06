"""DuckDB reference queries for tests, covering the corpus query outputs expressible in SQL."""

_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"
_LOWER_WORDS_SQL = f"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    {_WORD_PATTERN}
)"""

QUALITY_COUNTS = f"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, {_WORD_PATTERN}) AS words,
           list_filter(string_split(body, chr(10)), lambda x: regexp_matches(x, {_WORD_PATTERN})) AS lines
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT doc_id, place,
           list(word) OVER (
               PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING
           ) AS phrase
    FROM placed
), repeated AS (
    SELECT doc_id, place FROM windows WHERE len(phrase) = 8
    QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT inside) AS n
    FROM (SELECT doc_id, unnest(range(place, place + 8)) AS inside FROM repeated) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (doc_id)"""

WORD_SCORES = f"""
WITH tokens AS (
    SELECT doc_id, unnest(list_append({_LOWER_WORDS_SQL}, ' ')) AS token FROM documents
), checksums AS (
    SELECT doc_id, xor(4294967295, list_reduce(
        flatten([
            [ascii(digit)::BIGINT >> shift & 1 FOR shift IN range(8)]
            FOR digit IN string_split(doc_id::VARCHAR, '')
        ]),
        lambda crc, incoming: xor(crc >> 1, (xor(crc, incoming) & 1) * 3988292384), 4294967295
    )) % 7 = 2 AS held_out
    FROM documents
), counts AS (
    SELECT token, count(*) AS n FROM tokens JOIN checksums USING (doc_id)
    WHERE NOT held_out GROUP BY token
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(n) AS n_known,
       (SELECT coalesce(sum(n), 0) FROM counts)::BIGINT AS train_tokens,
       sum(log10((coalesce(n, 0) + 1) / (SELECT coalesce(sum(n + 1), 0) + 1 FROM counts)))
           AS base_score
FROM tokens JOIN checksums USING (doc_id) LEFT JOIN counts USING (token)
GROUP BY doc_id, held_out"""

NEAR_DUPLICATE_CLASSES = f"""
WITH RECURSIVE texts AS (
    SELECT doc_id, {_LOWER_WORDS_SQL} AS words FROM documents
), sets AS (
    SELECT doc_id, list_distinct([
        array_to_string(words[place : place + 2], ' ')
        FOR place IN range(1, greatest(len(words) - 1, least(len(words), 1) + 1))
    ]) AS shingles
    FROM texts
), postings AS (
    SELECT doc_id, len(shingles) AS n, unnest(shingles) AS shingle FROM sets
), links AS (
    SELECT a.doc_id AS here, b.doc_id AS there FROM postings a JOIN postings b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.n, b.n HAVING 100 * count(*) >= 90 * (a.n + b.n - count(*))
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sets
    UNION SELECT doc_id, there FROM reached JOIN links ON other = here
)
SELECT doc_id, len(shingles) AS n_shingles, component_id
FROM sets
JOIN (SELECT doc_id, min(other) AS component_id FROM reached GROUP BY doc_id) USING (doc_id)"""

# Assumes conversations have no tied turn numbers and no literal ChatML markers in their text.
MAXIMAL_CHATS = """
WITH turns AS (
    SELECT DISTINCT conv_id, turn,
           concat('<|im_start|>', coalesce(role, 'unknown'), chr(10), text, '<|im_end|>', chr(10))
               AS shown
    FROM conversations
), logs AS (
    SELECT conv_id, count(*) AS n_turns, string_agg(shown, '' ORDER BY turn NULLS FIRST) AS log
    FROM turns GROUP BY conv_id
), maximal AS (
    SELECT min(conv_id) AS conv_id, n_turns, count(*) AS n_copies FROM logs GROUP BY log, n_turns
    QUALIFY NOT starts_with(lead(log, 1, '') OVER (ORDER BY log), log)
)
SELECT conv_id, n_turns, n_copies, string_agg(shown, '' ORDER BY turn NULLS FIRST) AS text
FROM turns JOIN maximal USING (conv_id) GROUP BY ALL"""
