"""Independent reference implementations in DuckDB SQL, over a view named ``documents``."""

QUALITY_LEDGER_SQL = r"""
WITH split AS (
    SELECT
        doc_id,
        coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        list_filter(
            string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')
        ) AS lines
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT doc_id, place, list(word) OVER ahead AS content
    FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING)
), covered AS (
    SELECT doc_id, unnest(range(place, place + 8)) AS place
    FROM (
        SELECT * FROM windows WHERE len(content) = 8
        QUALIFY count(*) OVER (PARTITION BY doc_id, content) > 1
    )
), stutters AS (
    SELECT doc_id FROM placed QUALIFY word = lag(word) OVER (PARTITION BY doc_id ORDER BY place)
), measured AS (
    SELECT
        doc_id,
        len(words) AS n_words,
        length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        (SELECT count(DISTINCT place) FROM covered WHERE doc_id = split.doc_id) AS n_repeat_words,
        len(lines) AS n_lines,
        (SELECT count(*) FROM stutters WHERE doc_id = split.doc_id) AS n_stutters,
        length(regexp_replace(body, '[^\pL\pM]', '', 'g')) AS n_letters,
        len(regexp_extract_all(body, '\p{Lu}')) AS n_capitals
    FROM split
), ledger AS (
    SELECT
        *,
        (n_words < 20)::BIGINT
        + 2 * (100 * n_repeat_words > 30 * n_words)::BIGINT
        + 4 * (10 * n_symbols > n_words)::BIGINT
        + 8 * (2 * n_dup_lines > n_lines)::BIGINT
        + 16 * (100 * n_stutters > 30 * n_words)::BIGINT
        + 32 * (2 * n_capitals > n_letters)::BIGINT
        + 64 * (100 * n_letters < 40 * word_chars)::BIGINT
        + 128 * (word_chars NOT BETWEEN 2 * n_words AND 15 * n_words)::BIGINT
        + 256 * (100 * n_dup_lines > 30 * n_lines)::BIGINT
        + 512 * (n_words < 50)::BIGINT AS failure_bits
    FROM measured
)
SELECT
    doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    failure_bits & 3 != 0 AS base_failed, failure_bits & 255 = 0 AS kept,
    n_lines, n_stutters, n_letters, n_capitals, failure_bits, 'web' AS policy, 1 AS policy_version
FROM ledger
"""
