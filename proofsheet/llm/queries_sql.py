"""DuckDB equivalents of the corpus queries that can be expressed in SQL. They compare text directly, not hashes."""

_WORDS_EXPR = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"
_LINES_CTE = r"""
    lines AS (
        SELECT *, regexp_matches(line, '[^\x20\x09-\x0D]') AS has_word
        FROM (
            SELECT doc_id, source, text_nr, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_nr
            FROM (
                SELECT *, dense_rank() OVER (ORDER BY text) AS text_nr, string_split(text, chr(10)) AS parts
                FROM documents
            )
        )
    )
"""

BOILERPLATE_REMOVAL_SQL = rf"""
    WITH {_LINES_CTE},
    trimmed AS (SELECT *, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS content FROM lines),
    boilerplate AS (SELECT content FROM trimmed WHERE has_word GROUP BY content HAVING count(DISTINCT [source]) >= 8),
    remaining AS (
        SELECT doc_id, string_agg(line, chr(10) ORDER BY line_nr) AS rest
        FROM trimmed ANTI JOIN boilerplate USING (content) GROUP BY doc_id
    )
    SELECT doc_id, coalesce(length(text), 0) - coalesce(length(rest), 0) AS removed_chars,
        CASE WHEN text IS NOT NULL THEN coalesce(rest, '') END AS text
    FROM documents LEFT JOIN remaining USING (doc_id)
"""

QUALITY_FLAGS_SQL = rf"""
    WITH {_LINES_CTE},
    texts AS (SELECT doc_id, coalesce(text, '') AS whole, {_WORDS_EXPR} AS words FROM documents),
    windows AS (
        SELECT doc_id, unnest(range(1, len(words) - 3)) AS start,
            unnest([array_to_string(words[i : i + 4], ' ') FOR i IN range(1, len(words) - 3)]) AS five
        FROM texts
    ),
    repeats AS (
        SELECT doc_id, count(DISTINCT start + step) AS n_repeat_words
        FROM (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, five) > 1), range(5) AS steps(step)
        GROUP BY doc_id
    ),
    normalised AS (
        SELECT doc_id, text_nr, [source] AS host, line,
            regexp_replace(regexp_replace(lower(line), '[^\pL\pN]+', '', 'g'), '[0-9]+', '0', 'g') AS content
        FROM lines WHERE has_word
    ),
    flagged AS (
        SELECT *, count(DISTINCT text_nr) OVER (PARTITION BY host, content) AS n_docs,
            count(DISTINCT text_nr) OVER (PARTITION BY host) AS host_docs,
            bool_or(len(regexp_extract_all(line, '\pL+')) > 4 OR length(regexp_replace(line, '\PL+', '', 'g')) > 20)
                OVER (PARTITION BY host, content) AS is_long,
            n_docs > 3 AND (100 * n_docs > host_docs OR is_long AND n_docs > 10) AS is_template
        FROM normalised
    ),
    by_lines AS (
        SELECT doc_id, count(*) - count(DISTINCT line) AS n_dup_lines,
            count(*) FILTER (is_template) AS n_removed_lines,
            sum(length(line)) FILTER (is_template)::BIGINT AS removed_chars
        FROM flagged GROUP BY doc_id
    ),
    counted AS (
        SELECT doc_id, length(whole) AS n_chars, len(words) AS n_words,
            length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
            len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols, coalesce(n_dup_lines, 0) AS n_dup_lines,
            coalesce(n_repeat_words, 0) AS n_repeat_words, coalesce(n_removed_lines, 0) AS n_removed_lines,
            coalesce(removed_chars, 0) AS removed_chars
        FROM texts LEFT JOIN repeats USING (doc_id) LEFT JOIN by_lines USING (doc_id)
    )
    SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
        n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
        NOT base_failed AND 2 * removed_chars <= n_chars AS kept,
        2 * removed_chars > n_chars AS depleted, n_removed_lines, removed_chars
    FROM counted
"""

NEAR_DUPLICATE_CLUSTERS_SQL = f"""
    WITH RECURSIVE texts AS (
        SELECT doc_id, {_WORDS_EXPR} AS words
        FROM (
            SELECT doc_id, translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
            FROM documents
        )
    ),
    shingles AS (
        SELECT DISTINCT doc_id,
            unnest([array_to_string(words[i : i + 3], ' ') FOR i IN range(1, greatest(len(words) - 2, 2))]) AS shingle
        FROM texts WHERE len(words) > 0
    ),
    sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
    sized AS (SELECT * FROM shingles JOIN sizes USING (doc_id)),
    links AS (
        SELECT a.doc_id, b.doc_id AS other FROM sized a JOIN sized b USING (shingle)
        GROUP BY a.doc_id, b.doc_id, a.n_shingles, b.n_shingles
        HAVING 100 * count(*) >= 85 * (a.n_shingles + b.n_shingles - count(*))
    ),
    reached AS (
        SELECT doc_id, doc_id AS other FROM texts
        UNION SELECT reached.doc_id, links.other FROM reached JOIN links ON reached.other = links.doc_id
    )
    SELECT doc_id, n_shingles, min(other) AS component_id, count(*) AS component_size
    FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n_shingles
"""
