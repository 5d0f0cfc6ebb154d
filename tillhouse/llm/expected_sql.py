"""DuckDB reference SQL giving the expected results of the corpus queries that can be expressed in SQL."""

from tillhouse.llm.measures import STOP_WORDS

EXACT_DUPLICATES = r"""
WITH texts AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS content FROM documents
)
SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id IS NOT DISTINCT FROM min(doc_id) OVER copies AS kept, sha256(content) AS text_sha256
FROM texts WINDOW copies AS (PARTITION BY content)
"""

_STOP_WORD_VARIANTS = ", ".join(
    f"'{word}', '{word.capitalize()}', '{word.upper()}'" for word in STOP_WORDS
)

QUALITY_RULE_RESULTS = rf"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, doc_id, coalesce(text, '') AS content,
           regexp_extract_all(content, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(content, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM (SELECT doc_id, text FROM documents)
), placed AS (
    SELECT row_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts
), triples AS (
    SELECT row_id, place, word || ' ' || lead(word) OVER onward || ' ' || lead(word, 2) OVER onward AS triple
    FROM placed WINDOW onward AS (PARTITION BY row_id ORDER BY place)
), repeated AS (
    SELECT row_id, place FROM triples WHERE triple IS NOT NULL QUALIFY count(*) OVER (PARTITION BY row_id, triple) > 1
), covered AS (
    SELECT row_id, count(DISTINCT place + shift) AS n FROM repeated, range(3) AS shifts(shift) GROUP BY row_id
), counts AS (
    SELECT doc_id, len(words) AS n_words, len(lines) AS n_lines,
           length(regexp_replace(content, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(content, '[#*$%&|<>]')) AS n_symbols,
           len(regexp_extract_all(content, '\p{{Lu}}')) AS n_capitals,
           len(regexp_extract_all(content, '[0-9]')) AS n_digits,
           len([word FOR word IN words IF word IN ({_STOP_WORD_VARIANTS})]) AS n_stop_words,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           len([line FOR line IN lines IF regexp_matches(line, '^ *[-*•]')]) AS n_bullets,
           len([line FOR line IN lines IF regexp_matches(line, '(\.\.\.|…)$')]) AS n_cut,
           coalesce(n, 0) AS n_repeat_words
    FROM texts LEFT JOIN covered USING (row_id)
), judged AS (
    SELECT *, concat_ws('|',
        CASE WHEN n_words < 50 THEN 'too_short' END,
        CASE WHEN 2 * n_repeat_words > n_words THEN 'repetitive' END,
        CASE WHEN n_words = 0 OR 2 * word_chars < 5 * n_words OR word_chars > 12 * n_words THEN 'odd_word_length' END,
        CASE WHEN 5 * n_symbols > n_words THEN 'many_symbols' END,
        CASE WHEN 2 * n_capitals > word_chars THEN 'shouting' END,
        CASE WHEN 10 * n_digits > 3 * word_chars THEN 'many_digits' END,
        CASE WHEN n_words = 0 OR 25 * n_stop_words < n_words THEN 'few_stop_words' END,
        CASE WHEN 2 * n_dup_lines > n_lines THEN 'repeated_lines' END,
        CASE WHEN 10 * n_bullets > 9 * n_lines THEN 'only_bullets' END,
        CASE WHEN 2 * n_cut > n_lines THEN 'cut_off_lines' END) AS broken_rules
    FROM counts
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed, broken_rules = '' AS kept, broken_rules
FROM judged
"""
