"""DuckDB reference SQL, over a ``documents`` view, for the corpus query outputs that do not need a learned model."""

from cohortlens.llm.quality import STOP_WORDS

_LOWER_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORD_PATTERN_SQL = r"'[^\x20\x09-\x0D]+'"
_WHITESPACE_CHARS = r"\x20\x09-\x0D"

# All columns of ``quality_verdicts``.
QUALITY_VERDICTS_SQL = rf"""
WITH texts AS (
    SELECT
        doc_id, coalesce(text, '') AS body, regexp_extract_all(body, {_WORD_PATTERN_SQL}) AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, {_WORD_PATTERN_SQL})] AS lines
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS size FROM texts
), windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS phrase
    FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING)
    QUALIFY place + 7 <= size
), repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS covered
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1), range(8) AS steps(step)
    GROUP BY doc_id
), counted AS (
    SELECT
        texts.*, len(words) AS n_words, greatest(n_words, 1) AS per_word, greatest(len(lines), 1) AS per_line,
        length(regexp_replace(body, '[{_WHITESPACE_CHARS}]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        len([line FOR line IN lines IF regexp_matches(line, '^[{_WHITESPACE_CHARS}]*[-*•‣◦]')]) AS n_bullet_lines,
        len([line FOR line IN lines IF regexp_matches(line, '(\.\.\.|…)[ \t\r]*$')]) AS n_ellipsis_lines,
        coalesce(covered, 0) AS n_repeat_words,
        flatten([[stop, upper(stop), upper(stop[1]) || stop[2:]] FOR stop IN {list(STOP_WORDS)}]) AS stops
    FROM texts LEFT JOIN repeats USING (doc_id)
), judged AS (
    SELECT *, concat_ws(
        ',',
        if(n_words < 20, 'n_words', NULL),
        if(word_chars / per_word NOT BETWEEN 3 AND 10, 'mean_word_length', NULL),
        if(n_symbols / per_word > 0.1, 'symbol_ratio', NULL),
        if(len(regexp_extract_all(body, '!')) / per_word > 0.2, 'exclamation_ratio', NULL),
        if(len(regexp_extract_all(body, '\p{{Lu}}')) / greatest(word_chars, 1) > 0.4, 'capital_ratio', NULL),
        if(len([w FOR w IN words IF NOT regexp_matches(w, '\pL')]) / per_word > 0.3, 'letterless_word_ratio', NULL),
        if(len([w FOR w IN words IF w IN stops]) / per_word < 0.03, 'stop_word_ratio', NULL),
        if(n_repeat_words / per_word > 0.3, 'repeat_word_ratio', NULL),
        if(n_dup_lines / per_line > 0.3, 'dup_line_ratio', NULL),
        if(n_bullet_lines / per_line > 0.9, 'bullet_line_ratio', NULL),
        if(n_ellipsis_lines / per_line > 0.3, 'ellipsis_line_ratio', NULL)
    ) AS failed_rules
    FROM counted
)
SELECT
    doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
    NOT base_failed AND failed_rules = '' AS kept,
    failed_rules
FROM judged
"""

# All columns of ``near_duplicate_components``, computed by comparing every pair of documents that share a shingle.
NEAR_DUPLICATE_COMPONENTS_SQL = f"""
WITH RECURSIVE placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS size
    FROM (SELECT doc_id, regexp_extract_all({_LOWER_TEXT_SQL}, {_WORD_PATTERN_SQL}) AS words FROM documents)
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER ahead AS shingle
    FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY place <= greatest(size - 4, 1)
), sized AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS MATERIALIZED (
    SELECT one.doc_id AS source, other.doc_id AS target
    FROM sized AS one JOIN sized AS other USING (shingle)
    GROUP BY source, target, one.size, other.size
    HAVING 100 * count(*) >= 75 * (one.size + other.size - count(*))
), reached(doc_id, origin) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT target, origin FROM reached JOIN links ON source = doc_id WHERE origin < target
)
SELECT
    doc_id, (SELECT count(*) FROM shingles WHERE shingles.doc_id = reached.doc_id) AS n_shingles,
    min(origin) AS component_id, doc_id = component_id AS kept
FROM reached
GROUP BY doc_id
"""

# The columns of ``license_scan`` that come from exact phrase matches.
LICENSE_PHRASES_SQL = rf"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all({_LOWER_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words FROM documents
), found AS (
    SELECT doc_id, place - 1 AS start, CASE
        WHEN word = 'cc' AND lead(word) OVER w = 'by' THEN 'cc-by'
        WHEN word = 'general' AND lead(word) OVER w = 'public' AND lead(word, 2) OVER w = 'license' THEN 'gpl'
        WHEN word = 'all' AND lead(word) OVER w = 'rights' AND lead(word, 2) OVER w = 'reserved' THEN 'reserved'
    END AS label
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    WINDOW w AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY label IS NOT NULL
)
SELECT
    doc_id, len(words) AS n_words, count(label) AS n_base, min(start) AS first_word, max(start) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM texts LEFT JOIN found USING (doc_id)
GROUP BY doc_id, n_words
"""

# The unigram columns of ``language_model_scores``. Requires a crc32 function. A space serves as the end-of-text token.
UNIGRAM_SCORES_SQL = f"""
WITH tokens AS MATERIALIZED (
    SELECT doc_id, held_out, unnest(list_append(regexp_extract_all({_LOWER_TEXT_SQL}, {_WORD_PATTERN_SQL}), ' ')) AS token
    FROM (SELECT *, crc32(doc_id::VARCHAR) % 7 = 2 AS held_out FROM documents)
), counts AS MATERIALIZED (
    SELECT token, count(*) AS uses FROM tokens WHERE NOT held_out GROUP BY token
)
SELECT
    doc_id, held_out, count(*) AS n_tokens, count(uses) AS n_known, train_tokens,
    sum(log10((coalesce(uses, 0) + 1) / (train_tokens + distinct_tokens + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token),
    (SELECT coalesce(sum(uses), 0)::BIGINT AS train_tokens, count(*) AS distinct_tokens FROM counts)
GROUP BY doc_id, held_out, train_tokens
"""
