"""DuckDB SQL equivalents of the ``cataloguing`` queries."""

from proofsheet.queries.audit_sql import CHECK_ENTRY_SEQUENCE, CHECK_INCONSISTENT_TABLE
from proofsheet.queries.identifiers_sql import RESOLVE_REFERENCE_CODES
from proofsheet.queries.shared_sql import (
    BASELINE,
    POSITIONED_WITH_BASELINE,
    FIRST_BASELINE,
    IS_MARKED,
    KEY,
    N_NULL_CELLS,
    POSITIONED,
    SHEET,
    VALUE_COLUMNS_SQL,
    first_per_table,
    union,
    words,
)

_IS_SPELLCHECKED = "coalesce(lower(trim(manually_spellchecked, ' ')) = 'yes', false)"

BUILD_TABLE_CATALOG = f"""
SELECT {KEY}, d.row_ord, d.reference, ec, d.description, curator, method, eval, enzyme_name, reaction,
    coalesce(d.table_code, m.table_code) AS table_code, '' AS comment
FROM {POSITIONED_WITH_BASELINE} d LEFT JOIN {first_per_table("manual_codes")} m USING ({KEY})
QUALIFY row_number() OVER (PARTITION BY {KEY} ORDER BY d.table_code IS NULL, d.row_ord) = 1
"""

MISSING_CODES_WORKLIST = f"""
SELECT {KEY}, table_code, description, reference, curator
FROM ({BUILD_TABLE_CATALOG}) ANTI JOIN manual_codes USING ({KEY}) WHERE table_code IS NULL
"""

MISSING_COMMENTS_WORKLIST = f"""
SELECT {KEY}, reference, '' AS manually_spellchecked, comment
FROM ({BUILD_TABLE_CATALOG}) ANTI JOIN table_comments USING ({KEY})
"""

_SIDE_ROWS = union(
    [
        f"SELECT '{table}' AS dataset, * FROM {table}"
        for table in ("manual_codes", "table_comments")
    ]
)

MERGE_WORKLISTS_INTO_SIDE_TABLES = f"""
SELECT dataset, row_ord, row_ord IS NULL AS is_new, {KEY}, reference, table_code, description, manually_spellchecked,
    comment
FROM (
    {_SIDE_ROWS}
    UNION ALL BY NAME SELECT 'manual_codes' AS dataset, * FROM ({MISSING_CODES_WORKLIST})
    UNION ALL BY NAME SELECT 'table_comments' AS dataset, * FROM ({MISSING_COMMENTS_WORKLIST}))
"""

PUBLISH_CURATED_RELEASE = f"""
SELECT row_ord, id, {KEY}, entry_nr, {VALUE_COLUMNS_SQL}, table_code, comment, pmid, doi
FROM {POSITIONED}
ANTI JOIN ({CHECK_INCONSISTENT_TABLE}) USING ({KEY})
ANTI JOIN ({CHECK_ENTRY_SEQUENCE}) USING ({KEY})
JOIN (SELECT {KEY}, table_code FROM ({BUILD_TABLE_CATALOG})) USING ({KEY})
LEFT JOIN (SELECT {KEY}, comment FROM {first_per_table("table_comments")}) USING ({KEY})
JOIN (SELECT row_ord, pmid, doi FROM ({RESOLVE_REFERENCE_CODES})) USING (row_ord)
"""

BASELINE_TABLE_CODES = f"""
SELECT table_code, count(*) AS n_rows, count(DISTINCT url) AS n_urls,
    count(DISTINCT reference) + (count(reference) < count(*))::INT AS n_references, min(row_ord) AS first_row_ord,
    bool_or(url NOT LIKE '%&T1=%') AS whole_url
FROM {BASELINE} WHERE table_code IS NOT NULL GROUP BY table_code
"""

ENRICH_POSITIONED_ROWS = f"""
SELECT d.row_ord, {KEY}, url, method, eval, enzyme_name, reaction, coalesce(d.table_code, m.table_code) AS table_code,
    CASE WHEN d.table_code IS NOT NULL THEN 'baseline' WHEN m.table_code IS NOT NULL THEN 'manual' ELSE 'none' END
        AS code_source
FROM {POSITIONED_WITH_BASELINE} d LEFT JOIN {first_per_table("manual_codes")} m USING ({KEY})
"""

SIDE_ROW_CONFLICTS = f"""
WITH compared AS (
    SELECT s.*, c.row_ord IS NOT NULL AS printed, c.reference AS c_reference, c.description AS c_description,
        c.table_code AS c_code
    FROM ({_SIDE_ROWS}) s LEFT JOIN ({BUILD_TABLE_CATALOG}) c USING ({KEY})
)
SELECT dataset, row_ord, 'no_table' AS problem, NULL AS listed, NULL AS expected FROM compared WHERE NOT printed
UNION ALL SELECT dataset, row_ord, 'reference_differs', reference, c_reference FROM compared
    WHERE printed AND reference IS DISTINCT FROM c_reference
UNION ALL SELECT dataset, row_ord, 'description_differs', description, c_description FROM compared
    WHERE printed AND dataset = 'manual_codes' AND description IS DISTINCT FROM c_description
UNION ALL SELECT dataset, row_ord, 'code_overridden', table_code, c_code FROM compared
    WHERE printed AND table_code IS NOT NULL AND table_code IS DISTINCT FROM c_code
"""

SUGGEST_TABLE_CODES = f"""
SELECT {KEY}, count(code) AS n_candidates, first(code ORDER BY n DESC, code) AS suggested_code, max(n) AS n_support
FROM (
    SELECT {KEY}, b.table_code AS code, count(b.row_ord) AS n
    FROM ({MISSING_CODES_WORKLIST}) w
    LEFT JOIN {BASELINE} b ON w.reference = b.reference AND w.description = b.description AND url IS NOT NULL
    GROUP BY ALL)
GROUP BY {KEY}
"""

SUGGEST_POSITIONS = f"""
SELECT u.row_ord, table_code, {KEY}, n_support, count(*) OVER (PARTITION BY u.row_ord) AS n_candidates
FROM (SELECT row_ord, id FROM curated WHERE {N_NULL_CELLS} = 5) u
JOIN {FIRST_BASELINE} USING (id)
JOIN (SELECT table_code, {KEY}, count(*) AS n_support FROM {POSITIONED_WITH_BASELINE} GROUP BY ALL) USING (table_code)
WHERE table_code <> ''
QUALIFY row_number() OVER (PARTITION BY u.row_ord ORDER BY n_support DESC, {KEY}) = 1
"""

TABLE_CODE_CLUSTERS = f"""
WITH RECURSIVE links AS (
    SELECT DISTINCT {KEY}, table_code FROM {POSITIONED_WITH_BASELINE} WHERE table_code <> ''
), reachable(table_code, other) AS (
    SELECT table_code, table_code FROM links
    UNION SELECT r.table_code, b.table_code FROM links a JOIN links b USING ({KEY}) JOIN reachable r
        ON r.other = a.table_code
)
SELECT DISTINCT {KEY}, cluster_code, count(DISTINCT ({KEY})) OVER tangle AS n_tables,
    count(DISTINCT table_code) OVER tangle AS n_codes
FROM links JOIN (SELECT table_code, min(other) AS cluster_code FROM reachable GROUP BY table_code) USING (table_code)
WINDOW tangle AS (PARTITION BY cluster_code)
QUALIFY n_tables > 1 OR n_codes > 1
"""

MEASUREMENT_OUTLIERS = f"""
SELECT row_ord, {KEY}, k_prime, median, if(k_prime > 100 * median, 'high', 'low') AS direction
FROM {POSITIONED} JOIN (
    SELECT {KEY}, list_sort(list(k_prime))[ceil(count(*) / 2)::INT] AS median
    FROM {POSITIONED} WHERE isfinite(k_prime) AND k_prime > 0 GROUP BY {KEY} HAVING count(*) >= 3
) USING ({KEY})
WHERE isfinite(k_prime) AND (k_prime > 100 * median OR 100 * k_prime < median)
"""

CURATION_PROGRESS = f"""
SELECT ['page', 'part', 'all'][1 + grouping(part_nr) + grouping(page)] AS level, part_nr, page, count(*) AS n_tables,
    coalesce(sum(n), 0)::BIGINT AS n_rows, coalesce(sum(added), 0)::BIGINT AS n_added,
    count(*) FILTER (table_code <> '') AS n_coded, count(checked) AS n_listed,
    count(*) FILTER (checked) AS n_spellchecked
FROM ({BUILD_TABLE_CATALOG})
JOIN (SELECT {KEY}, count(*) AS n, count(*) - count(id) AS added FROM {POSITIONED} GROUP BY {KEY}) USING ({KEY})
LEFT JOIN (SELECT {KEY}, bool_or({_IS_SPELLCHECKED}) AS checked FROM table_comments GROUP BY {KEY}) USING ({KEY})
GROUP BY ROLLUP (part_nr, page)
"""

COMMENT_SPELLING_SUSPECTS = rf"""
WITH spelt AS (
    SELECT row_ord, {KEY}, checked, len(all_words) AS n_words, unnest(all_words) AS word
    FROM (SELECT *, {_IS_SPELLCHECKED} AS checked, {words("comment")} AS all_words FROM table_comments)
)
SELECT row_ord, {KEY}, list_sort(list(DISTINCT word)) AS suspects, n_words FROM spelt
WHERE NOT checked AND regexp_full_match(word, '\pL+') AND word NOT IN (SELECT word FROM spelt WHERE checked)
GROUP BY ALL
"""

REACTION_COVERAGE = f"""
SELECT reaction, count(*) AS n_rows, count(DISTINCT s.reference) AS n_references,
    min(s.temperature) FILTER (isfinite(s.temperature)) AS min_temperature,
    max(s.temperature) FILTER (isfinite(s.temperature)) AS max_temperature,
    min(s.p_h) FILTER (isfinite(s.p_h)) AS min_p_h, max(s.p_h) FILTER (isfinite(s.p_h)) AS max_p_h,
    geomean(if(isfinite(s.k_prime) AND s.k_prime > 0, s.k_prime, NULL)) AS typical_k_prime
FROM {SHEET} s JOIN {FIRST_BASELINE} b USING (id)
WHERE NOT {IS_MARKED} AND reaction IS NOT NULL GROUP BY reaction
"""
