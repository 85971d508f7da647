"""DuckDB queries over the `documents` table, for the results that can be expressed in SQL."""

_LOWERCASE_TEXT = """
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
"""
_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"

EXACT_DUPLICATES = f"""
    SELECT doc_id, max(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
        doc_id = max(doc_id) OVER equal AS kept, sha256(lowered) AS text_sha256
    FROM (SELECT doc_id, {_LOWERCASE_TEXT} AS lowered FROM documents)
    WINDOW equal AS (PARTITION BY lowered)
"""

BASE_QUALITY_RULES = f"""
    WITH texts AS (
        SELECT doc_id, coalesce(text, '') AS body,
            regexp_extract_all(coalesce(text, ''), {_WORD_PATTERN}) AS words,
            [line FOR line IN string_split(coalesce(text, ''), chr(10))
                IF regexp_matches(line, {_WORD_PATTERN})] AS lines
        FROM documents
    ),
    placed AS (
        SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
    ),
    runs AS (
        SELECT doc_id, place, word || ' ' || lead(word) OVER w || ' ' || lead(word, 2) OVER w AS run
        FROM placed WINDOW w AS (PARTITION BY doc_id ORDER BY place)
    ),
    repeated AS (
        SELECT doc_id, place FROM runs WHERE run IS NOT NULL
        QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1
    ),
    covered AS (
        SELECT doc_id, count(DISTINCT place) AS n
        FROM (SELECT doc_id, unnest([place, place + 1, place + 2]) AS place FROM repeated)
        GROUP BY doc_id
    )
    SELECT doc_id, len(words) AS n_words,
        length(coalesce(array_to_string(words, ''), '')) AS word_chars,
        length(regexp_replace(body, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(n, 0) AS n_repeat_words,
        len(words) < 50 OR 100 * coalesce(n, 0) > 50 * len(words) AS base_failed
    FROM texts LEFT JOIN covered USING (doc_id)
"""
