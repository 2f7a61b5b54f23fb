"""DuckDB reference implementations of the corpus queries, where expressible in SQL. Tests compare the results."""

_WORDS_CTE = r"""
split AS (
    SELECT doc_id, source, coalesce(text, '') AS text,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n_words FROM split
)"""

REPEATED_PASSAGES = f"""
WITH {_WORDS_CTE}, windows AS (
    SELECT *, CASE WHEN place + 49 <= n_words THEN string_agg(word, ' ') OVER ahead END AS passage FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
), judged AS (
    SELECT *, passage IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS is_repeat FROM windows
), covered AS (
    SELECT *, bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS is_removed FROM judged
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (is_removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT is_removed), '')) AS kept_sha256
FROM (SELECT doc_id FROM split) LEFT JOIN covered USING (doc_id) GROUP BY doc_id
"""

BASE_QUALITY_COUNTS = rf"""
WITH {_WORDS_CTE}, windows AS (
    SELECT *, word || ' ' || lead(word) OVER along || ' ' || lead(word, 2) OVER along AS triple FROM placed
    WINDOW along AS (PARTITION BY doc_id ORDER BY place)
), judged AS (
    SELECT *, count(triple) OVER (PARTITION BY doc_id, triple) > 1 AS is_repeat FROM windows
), covered AS (
    SELECT doc_id FROM judged QUALIFY bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 2 PRECEDING)
), counted AS (
    SELECT *, (SELECT count(*) FROM covered WHERE covered.doc_id = split.doc_id) AS n_repeat_words,
        list_filter(string_split(text, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM split
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    n_repeat_words, len(words) < 50 OR 100 * n_repeat_words > 50 * len(words) AS base_failed
FROM counted
"""
