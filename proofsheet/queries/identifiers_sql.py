"""DuckDB SQL equivalents of the ``identifiers`` queries."""

from proofsheet.queries.shared_sql import doi_key, union

_STEM = (
    "nullif(regexp_extract(reference_code, '^[0-9]{2}[A-Z]{1,3}(/[A-Z]{1,3})?'), '')"
)

AUDIT_IDENTIFIER_MAP = union(
    [
        f"""SELECT row_ord, '{name}' AS column_name, count(*) OVER (PARTITION BY {name}) AS n_rows,
                reference_code, pmid, doi
            FROM identifier_map WHERE {name} IS NOT NULL QUALIFY n_rows > 1"""
        for name in ("reference_code", "pmid", "doi")
    ]
)

BACKFILL_IDENTIFIER_MAP = f"""
SELECT row_ord, reference_code, coalesce(pmid, new_pmid) AS pmid, coalesce(new_doi, doi) AS doi,
    CASE WHEN new_doi IS NOT NULL THEN 'doi_filled' WHEN new_pmid IS NOT NULL THEN 'pmid_filled' ELSE 'kept' END
        AS action
FROM (
    SELECT *,
        (SELECT a.doi FROM articles a
         WHERE a.pmid = m.pmid AND {doi_key("m.doi")} IS NULL AND {doi_key("a.doi")} IS NOT NULL) AS new_doi,
        (SELECT if(count(*) = 1, min(a.pmid), NULL) FROM articles a
         WHERE m.pmid IS NULL AND {doi_key("a.doi")} = {doi_key("m.doi")}) AS new_pmid
    FROM identifier_map m)
UNION ALL
SELECT DISTINCT NULL, reference, NULL, NULL, 'inserted' FROM baseline
WHERE reference IS NOT NULL AND NOT EXISTS (FROM identifier_map WHERE reference_code = reference)
"""

SHARED_DOI_IGNORING_CASE = f"""
SELECT *, count(*) OVER sharing AS n_rows, count(DISTINCT doi) OVER sharing AS n_spellings
FROM (SELECT *, {doi_key("doi")} AS doi_key FROM identifier_map) WHERE doi_key IS NOT NULL
WINDOW sharing AS (PARTITION BY doi_key)
QUALIFY n_rows > 1
"""

IDENTIFIER_CLUSTERS = """
WITH RECURSIVE links AS (
    SELECT a.row_ord AS a, b.row_ord AS b FROM identifier_map a JOIN identifier_map b
    ON a.reference_code = b.reference_code OR a.pmid = b.pmid OR a.doi = b.doi
), reachable(row_ord, other) AS (
    SELECT row_ord, row_ord FROM identifier_map
    UNION SELECT row_ord, b FROM reachable JOIN links ON other = a
)
SELECT r.row_ord, min(other) AS cluster_row, count(*) AS n_rows, count(DISTINCT reference_code) AS n_codes,
    count(DISTINCT pmid) AS n_pmids, count(DISTINCT doi) AS n_dois
FROM reachable r JOIN identifier_map m ON other = m.row_ord GROUP BY r.row_ord
"""

RESOLVE_REFERENCE_CODES = """
SELECT row_ord, reference,
    CASE WHEN reference IS NULL THEN 'no_reference' WHEN n IS NULL THEN 'unmapped' WHEN n > 1 THEN 'ambiguous'
        WHEN e.pmid IS NULL AND e.doi IS NULL THEN 'no_identifier' ELSE 'resolved' END AS status,
    if(n = 1, e.pmid, NULL) AS pmid, if(n = 1, e.doi, NULL) AS doi
FROM curated LEFT JOIN (
    SELECT reference_code, count(*) AS n, min(pmid) AS pmid, min(doi) AS doi
    FROM (SELECT DISTINCT reference_code, pmid, doi FROM identifier_map) GROUP BY reference_code
) e ON reference = reference_code
"""

PARSE_REFERENCE_CODES = """
SELECT code, piece.digits <> '' AS fits, try_cast(piece.digits AS INT) AS short_year,
    nullif(piece.one, '') AS first_prefix, nullif(piece.two, '') AS second_prefix,
    if(fits, piece.rest, NULL) AS suffix, n_uses
FROM (
    SELECT code, count(*) AS n_uses, regexp_extract(
        code, '(?s)^([0-9]{2})([A-Z]{1,3})(?:/([A-Z]{1,3}))?(.*)', ['digits', 'one', 'two', 'rest']) AS piece
    FROM (
        SELECT reference AS code FROM curated UNION ALL SELECT reference FROM baseline
        UNION ALL SELECT reference_code FROM identifier_map)
    WHERE code IS NOT NULL GROUP BY code)
"""

DERIVE_REFERENCE_CODES = r"""
WITH split AS (
    SELECT pmid, publication_year, [
        regexp_extract_all(author, '[^ ]+')
        FOR author IN string_split(regexp_replace(trim(authors, ' '), '\.$', ''), ',') IF trim(author, ' ') <> ''
    ] AS people
    FROM articles
), unsuffixed AS (
    SELECT * REPLACE ([if(len(w) > 1 AND w[-1] IN ('Jr', 'Sr', '2nd', '3rd'), w[:-2], w) FOR w IN people] AS people)
    FROM split
), families AS (
    SELECT * REPLACE ([if(len(w) > 1 AND regexp_full_match(w[-1], '[A-Z]+'), w[:-2], w) FOR w IN people] AS people)
    FROM unsuffixed
), prefixed AS (
    SELECT *, [
        nullif(upper(left(regexp_replace(strip_accents(array_to_string(w, '')), '[^A-Za-z]', '', 'g'), 3)), '')
        FOR w IN people
    ] AS prefixes
    FROM families
), coded AS (
    SELECT pmid, CASE WHEN publication_year >= 0
        THEN printf('%02d', publication_year % 100) || prefixes[1] || coalesce('/' || prefixes[2], '') END AS code
    FROM prefixed
)
SELECT pmid, code, if(code IS NULL, NULL, count(*) OVER (PARTITION BY code)) AS n_sharing FROM coded
"""

_CODED_ARTICLES = f"(SELECT pmid, doi, code FROM articles JOIN ({DERIVE_REFERENCE_CODES}) USING (pmid))"
_DOI_AGREES = f"{doi_key('m.doi')} = {doi_key('a.doi')} AS doi_agrees"

SUGGEST_PMIDS_FOR_CODES = f"""
SELECT row_ord, a.pmid, reference_code, count(*) OVER (PARTITION BY row_ord) AS n_candidates, {_DOI_AGREES}
FROM identifier_map m JOIN {_CODED_ARTICLES} a ON code = {_STEM}
WHERE m.pmid IS NULL AND NOT EXISTS (FROM identifier_map taken WHERE taken.pmid = a.pmid)
"""

VERIFY_MAP_AGAINST_ARTICLES = f"""
SELECT row_ord, reference_code, m.pmid, a.pmid IS NOT NULL AS in_corpus, code AS derived_code,
    code = {_STEM} AS code_agrees, {_DOI_AGREES}
FROM identifier_map m LEFT JOIN {_CODED_ARTICLES} a ON m.pmid = a.pmid WHERE m.pmid IS NOT NULL
"""

REFERENCE_TYPO_CANDIDATES = """
WITH uses AS (
    SELECT reference AS r, count(*) AS n FROM curated WHERE reference IS NOT NULL GROUP BY reference
), known AS (
    SELECT DISTINCT reference_code AS c, coalesce(n, 0) AS n_uses
    FROM identifier_map LEFT JOIN uses ON r = reference_code WHERE reference_code IS NOT NULL
), unmapped AS (
    SELECT * FROM uses WHERE r NOT IN (SELECT c FROM known)
), candidates AS (
    SELECT DISTINCT r, c, n_uses FROM (SELECT r, unnest(generate_series(0, length(r))) AS i FROM unmapped), known
    WHERE left(r, i) = left(c, i) AND (
        substr(r, i + 2) = substr(c, i + 2) OR substr(r, i + 1) = substr(c, i + 2)
        OR substr(r, i + 2) = substr(c, i + 1))
)
SELECT r AS reference, n AS n_rows, count(c) AS n_candidates, first(c ORDER BY n_uses DESC, c) AS suggested_code
FROM unmapped LEFT JOIN candidates USING (r) GROUP BY r, n
"""
