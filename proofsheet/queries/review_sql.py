"""DuckDB SQL equivalents of the ``review`` queries."""

from proofsheet.queries.identifiers_sql import DERIVE_REFERENCE_CODES
from proofsheet.queries.shared_sql import LATEST_RATINGS, STATUS, doi_key, words


def _space_padded_words(text: str) -> str:
    return f"concat(' ', array_to_string({words(text)}, ' '), ' ')"


def _contains_phrase(phrase: str) -> str:
    return f"(contains(title_words, ' {phrase} ') OR contains(abstract_words, ' {phrase} '))"


_DISTINCT_HITS = (
    "(SELECT DISTINCT search_name, pmid FROM search_hits WHERE pmid IS NOT NULL)"
)

LABELLED_ARTICLES = f"""(
    SELECT pmid, abstract, if(abstract_rating IN (0, 1), abstract_rating, NULL) AS label
    FROM articles LEFT JOIN {LATEST_RATINGS} USING (pmid))"""

TERMS = f"""(
    SELECT array_to_string(term_words, ' ') AS term, max(if(isfinite(weight), weight, 1)) AS weight
    FROM (SELECT {words("term")} AS term_words, weight FROM exclusion_terms) WHERE len(term_words) > 0 GROUP BY ALL)"""

TERM_MATCHES = f"""(
    SELECT pmid, label, term, weight FROM (SELECT *, {_space_padded_words("abstract")} AS spaced FROM {LABELLED_ARTICLES})
    JOIN {TERMS} ON contains(spaced, ' ' || term || ' '))"""

SEARCH_CORPUS = f"""
WITH corpus AS (
    SELECT pmid, title, publication_year, publication_year BETWEEN 2007 AND 3000 AS recent,
        {_space_padded_words("title")} AS title_words, {_space_padded_words("abstract")} AS abstract_words
    FROM articles
)
SELECT 'equilibrium_constant' AS search_name, pmid, title, publication_year FROM corpus
    WHERE {_contains_phrase("equilibrium constant")} AND {_contains_phrase("enzyme")} AND recent
UNION ALL SELECT 'energy_of_reaction', pmid, title, publication_year FROM corpus
    WHERE {_contains_phrase("energy of reaction")} AND ({_contains_phrase("enzyme")} OR {_contains_phrase("enzymatic")})
UNION ALL SELECT 'keq', pmid, title, publication_year FROM corpus
    WHERE {_contains_phrase("keq")} AND ({_contains_phrase("enzyme")} OR {_contains_phrase("enzymatic")}) AND recent
"""

COUNT_SEARCH_HITS = """
SELECT search_name, exported_at, count(*) AS n_rows, count(*) - count(pmid) AS n_without_pmid,
    count(DISTINCT pmid) AS n_articles,
    count(DISTINCT pmid) FILTER (publication_year BETWEEN 2007 AND 3000) AS n_since_2007
FROM search_hits GROUP BY search_name, exported_at
"""

POOL_SEARCH_RESULTS = """
SELECT pmid, list_sort(list(DISTINCT search_name)) AS searches, count(DISTINCT (search_name, exported_at)) AS n_exports,
    min(exported_at) AS first_seen, max(exported_at) AS last_seen,
    first(title ORDER BY exported_at DESC, title) FILTER (title <> '') AS title,
    first(doi ORDER BY exported_at DESC, doi) FILTER (doi <> '') AS doi
FROM search_hits WHERE pmid IS NOT NULL GROUP BY pmid
"""

SEARCH_OVERLAP = f"""
WITH sized AS (SELECT *, count(*) OVER (PARTITION BY search_name) AS n FROM {_DISTINCT_HITS})
SELECT a.search_name AS search_a, b.search_name AS search_b, a.n AS n_a, b.n AS n_b, count(*) AS n_both,
    count(*) / (a.n + b.n - count(*)) AS jaccard
FROM sized a JOIN sized b ON a.pmid = b.pmid AND a.search_name < b.search_name
GROUP BY a.search_name, b.search_name, a.n, b.n
"""

SEARCH_EXPORT_CHANGES = """
WITH compared AS (
    SELECT *, lag(exported_at) OVER runs AS previous_at, lag(pmids) OVER runs AS previous_pmids
    FROM (SELECT search_name, exported_at, list_distinct(list(pmid)) AS pmids FROM search_hits GROUP BY ALL)
    WINDOW runs AS (PARTITION BY search_name ORDER BY exported_at)
    QUALIFY previous_at IS NOT NULL
)
SELECT search_name, exported_at, pmid, previous_at, if(list_contains(pmids, pmid), 'added', 'dropped') AS change
FROM (SELECT *, unnest(pmids || previous_pmids) AS pmid FROM compared)
WHERE list_contains(pmids, pmid) <> list_contains(previous_pmids, pmid)
"""

SCREENING_FUNNEL = f"""
SELECT status, count(pmid) AS n_articles, count(pmid) / nullif(sum(count(pmid)) OVER (), 0) AS share
FROM (SELECT unnest(['pending_title', 'rejected_title', 'pending_abstract', 'rejected_abstract', 'accepted']) AS status)
LEFT JOIN (SELECT DISTINCT pmid, {STATUS} AS status FROM {_DISTINCT_HITS} LEFT JOIN {LATEST_RATINGS} USING (pmid)) USING (status)
GROUP BY status
"""

SEARCH_YIELD = f"""
WITH screened AS (
    SELECT search_name, pmid, {STATUS} AS status, count(*) OVER (PARTITION BY pmid) AS n_searches
    FROM {_DISTINCT_HITS} LEFT JOIN {LATEST_RATINGS} USING (pmid)
)
SELECT *, n_accepted / nullif(n_decided, 0) AS hit_rate,
    n_accepted / (SELECT nullif(count(DISTINCT pmid), 0) FROM screened WHERE status = 'accepted') AS recall
FROM (
    SELECT search_name, count(pmid) AS n_articles, count(*) FILTER (status NOT LIKE 'pending%') AS n_decided,
        count(*) FILTER (status = 'accepted') AS n_accepted,
        count(*) FILTER (status = 'accepted' AND n_searches = 1) AS n_only_here
    FROM (SELECT DISTINCT search_name FROM search_hits) LEFT JOIN screened USING (search_name) GROUP BY search_name)
"""

NEW_LITERATURE_WORKLIST = f"""
SELECT pmid, title, publication_year, doi, code AS proposed_code,
    EXISTS (FROM identifier_map WHERE reference_code = code) AS code_taken
FROM articles a JOIN {LATEST_RATINGS} USING (pmid) JOIN ({DERIVE_REFERENCE_CODES}) USING (pmid)
WHERE title_rating = 1 AND abstract_rating = 1
    AND NOT EXISTS (FROM identifier_map m WHERE m.pmid = a.pmid)
    AND NOT EXISTS (FROM identifier_map m WHERE {doi_key("m.doi")} = {doi_key("a.doi")})
"""

SCORE_BY_TERMS = f"""
SELECT *, row_number() OVER (ORDER BY round(score, 6), pmid) AS place
FROM (
    SELECT pmid, count(term) AS n_terms, coalesce(sum(weight), 0) AS score
    FROM articles LEFT JOIN {TERM_MATCHES} USING (pmid) GROUP BY pmid)
"""

LITERATURE_REVIEW_RUN = f"""
SELECT pmid, title, searches, status, score,
    if(status LIKE 'pending%', row_number() OVER (PARTITION BY status ORDER BY place), NULL) AS queue_rank
FROM (
    SELECT pmid, title, list_sort(list(search_name)) AS searches, {STATUS} AS status
    FROM ({SEARCH_CORPUS}) LEFT JOIN {LATEST_RATINGS} USING (pmid) GROUP BY ALL)
JOIN ({SCORE_BY_TERMS}) USING (pmid)
"""

EXCLUSION_TERM_REVIEW = f"""
SELECT term, count(*) FILTER (label = 0) AS n_rejected, count(*) FILTER (label = 1) AS n_accepted,
    count(pmid) - count(label) AS n_unlabelled, n_rejected / nullif(count(label), 0) AS rejected_share
FROM {TERMS} LEFT JOIN {TERM_MATCHES} USING (term) GROUP BY term
"""

SCREENING_RECALL_CURVE = f"""
WITH ranked AS (
    SELECT label, row_number() OVER (ORDER BY place) AS turn
    FROM {LABELLED_ARTICLES} JOIN ({SCORE_BY_TERMS}) USING (pmid) WHERE label IS NOT NULL
), shares AS (
    SELECT share::INT AS percent_read, ceil((SELECT count(*) FROM ranked) * share / 100)::BIGINT AS n_read
    FROM generate_series(5, 100, 5) steps(share)
), reached AS (
    SELECT *, (SELECT count(*) FROM ranked WHERE label = 1 AND turn <= n_read) AS n_found FROM shares
)
SELECT *, n_found / (SELECT nullif(count(*), 0) FROM ranked WHERE label = 1) AS recall FROM reached
"""

_LABEL_TOTALS = f"(SELECT count(*) FILTER (label = 0) AS r, count(*) FILTER (label = 1) AS a FROM {LABELLED_ARTICLES})"

MINE_EXCLUSION_TERMS = f"""
SELECT term, (row_number() OVER (ORDER BY score DESC, term))::INT AS place, n_rejected, n_accepted, score
FROM (
    SELECT *,
        round(ln((n_rejected + 1) / (r - n_rejected + 1)) - ln((n_accepted + 1) / (a - n_accepted + 1)), 6) AS score
    FROM {_LABEL_TOTALS}, (
        SELECT term, count(DISTINCT pmid) FILTER (label = 0) AS n_rejected,
            count(DISTINCT pmid) FILTER (label = 1) AS n_accepted
        FROM (SELECT pmid, label, unnest({words("abstract")}) AS term FROM {LABELLED_ARTICLES}) GROUP BY term)
    WHERE n_rejected >= 5)
QUALIFY place <= 100
"""

PREDICT_INTEREST = f"""
SELECT pmid, count(m.term) AS n_terms,
    1 / (1 + (r + 1) / (a + 1) * exp(coalesce(sum(
        ln(if(m.term IS NULL, r + 1 - n_rejected, n_rejected + 1) / (r + 2))
        - ln(if(m.term IS NULL, a + 1 - n_accepted, n_accepted + 1) / (a + 2))), 0))) AS p_interest
FROM (
    SELECT pmid, r, a, t.* FROM {_LABEL_TOTALS}, {LABELLED_ARTICLES} LEFT JOIN ({EXCLUSION_TERM_REVIEW}) t ON true
    WHERE label IS NULL)
LEFT JOIN {TERM_MATCHES} m USING (pmid, term)
GROUP BY pmid, r, a
"""
