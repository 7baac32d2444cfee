"""DuckDB SQL equivalents of the ``updates`` queries. A stream's final table equals a batch query over all its input."""

from proofsheet.queries import audit_sql, reconciliation_sql
from proofsheet.queries.shared_sql import (
    POSITION_COLUMNS,
    KEY,
    LATEST_RATINGS,
    NUMERIC_COLUMNS,
    REVISIONS,
    SHEET,
    STATUS,
    TEXT_COLUMNS,
    positioned,
    union,
)

_COLUMNS = ("id", *TEXT_COLUMNS, *NUMERIC_COLUMNS, *POSITION_COLUMNS, "curator")


def _substitute_sheet(query: str, sheet: str) -> str:
    """Wrap ``query`` so that it reads from ``sheet`` instead of ``curated``."""
    return f"(WITH other AS ({sheet}) SELECT * FROM (WITH curated AS (FROM other) SELECT * FROM ({query})))"


STREAM_SHEET_UPSERT = f"""
SELECT row_ord, {", ".join(_COLUMNS)}, revision_id
FROM (SELECT * FROM {SHEET} UNION ALL BY NAME SELECT * FROM {REVISIONS})
QUALIFY row_number() OVER (PARTITION BY row_ord ORDER BY saved_at DESC NULLS LAST, revision_id DESC) = 1
    AND deleted IS NOT true
"""

_CHANGED_COLUMNS = ", ".join(
    f"if(b.{name} IS DISTINCT FROM a.{name}, '{name}', NULL)" for name in _COLUMNS
)
SHEET_SNAPSHOT_DIFF = f"""
SELECT row_ord,
    CASE WHEN b.row_ord IS NULL THEN 'added' WHEN a.row_ord IS NULL THEN 'removed' ELSE 'changed' END AS change,
    if(change = 'changed', list_sort(list_distinct([{_CHANGED_COLUMNS}])), []) AS changed_columns
FROM {SHEET} b FULL JOIN ({STREAM_SHEET_UPSERT}) a USING (row_ord)
WHERE change <> 'changed' OR len(changed_columns) > 0
"""

REAUDIT_AFTER_REVISIONS = f"""
WITH earlier AS ({audit_sql.AUDIT_SHEET}), later AS {_substitute_sheet(audit_sql.AUDIT_SHEET, STREAM_SHEET_UPSERT)}
SELECT *, 'fixed' AS state FROM (FROM earlier EXCEPT FROM later)
UNION ALL SELECT *, 'new' FROM (FROM later EXCEPT FROM earlier)
UNION ALL SELECT *, 'remaining' FROM (FROM earlier INTERSECT FROM later)
"""

_ROW_FINDINGS = union(
    [
        f"""SELECT row_ord AS revision_id, rule FROM ({audit_sql.AUDIT_SHEET})
            WHERE row_ord IS NOT NULL AND rule <> 'duplicate_id'""",
        f"SELECT sheet_row AS revision_id, 'changed_value' AS rule FROM ({reconciliation_sql.CHECK_CHANGED_VALUE})",
    ]
)
_EDITS_AS_ROWS = f"SELECT revision_id AS row_ord, {', '.join(_COLUMNS)} FROM sheet_revisions WHERE NOT deleted"
STREAM_REVISION_AUDIT = f"""
SELECT DISTINCT revision_id, rule, row_ord, saved_at, curator
FROM {_substitute_sheet(_ROW_FINDINGS, _EDITS_AS_ROWS)} JOIN sheet_revisions USING (revision_id)
"""

STREAM_TABLE_INTEGRITY = f"""
SELECT {KEY}, count(*) AS n_rows, list_sort(list(entry_nr)) = generate_series(1, count(*)) AS entries_ok,
    count(DISTINCT (reference, ec, description)) = 1 AS consistent
FROM {positioned(f"({STREAM_SHEET_UPSERT})")} GROUP BY {KEY}
"""

STREAM_DAILY_ACTIVITY = """
SELECT saved_at::DATE AS day, lower(trim(coalesce(curator, ''), ' ')) AS curator, count(*) AS n_revisions,
    count(DISTINCT row_ord) AS n_rows, count(*) FILTER (deleted) AS n_deletions,
    count(*) FILTER (received_at > saved_at + INTERVAL 1 HOUR) AS n_late
FROM (SELECT DISTINCT ON (revision_id) * FROM sheet_revisions) GROUP BY ALL
"""

STREAM_NEW_SEARCH_HITS = """
SELECT pmid, min(exported_at) AS first_seen, first(search_name ORDER BY exported_at, search_name) AS first_search,
    count(DISTINCT search_name) AS n_searches
FROM search_hits ANTI JOIN ratings USING (pmid) ANTI JOIN identifier_map USING (pmid)
WHERE pmid IS NOT NULL GROUP BY pmid
"""

STREAM_SCREENING_STATUS = f"SELECT pmid, {STATUS} AS status, row_ord AS rating_row, n_ratings FROM {LATEST_RATINGS}"
