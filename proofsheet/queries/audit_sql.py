"""DuckDB SQL equivalents of the ``audit`` queries."""

from proofsheet.queries import reconciliation_sql
from proofsheet.queries.shared_sql import (
    BASELINE,
    POSITION_COLUMNS,
    IS_MARKED,
    KEY,
    N_NULL_CELLS,
    POSITIONED,
    TEXT_COLUMNS,
    number,
    union,
)


def _inconsistent_columns_sql(
    relation: str, group_key: str, columns: tuple[str, ...]
) -> str:
    return union(
        [
            f"""SELECT {group_key}, '{name}' AS column_name,
                    count(DISTINCT {name}) + (count({name}) < count(*))::INT AS n_values, count(*) AS n_rows
                FROM {relation} GROUP BY {group_key} HAVING n_values > 1"""
            for name in columns
        ]
    )


def _exclude_waived(findings_sql: str, rule: str, *join_keys: str) -> str:
    join_condition = " AND ".join(f"w.{name} = f.{name}" for name in join_keys)
    return f"SELECT * FROM ({findings_sql}) f WHERE NOT EXISTS (FROM waivers w WHERE w.rule = '{rule}' AND {join_condition})"


POSITIONED_ROWS = f"SELECT * FROM {POSITIONED}"

COUNT_INCOMPLETE_ROWS = f"""
SELECT count(*) AS n_rows, count(*) FILTER (n_null > 0) AS n_incomplete, count(*) FILTER (marked) AS n_marked,
    count(*) FILTER (n_null = 5) AS n_unworked, count(*) FILTER (NOT marked AND n_null BETWEEN 1 AND 4) AS n_partial,
    count(*) FILTER (placed) AS n_positioned,
    count(*) FILTER (NOT marked AND n_null = 0 AND NOT placed) AS n_non_numeric
FROM (
    SELECT {N_NULL_CELLS} AS n_null, {IS_MARKED} AS marked, row_ord IN (SELECT row_ord FROM {POSITIONED}) AS placed
    FROM curated)
"""

_MARKED_WITHOUT_ID = (
    f"SELECT row_ord, reference, entry_nr FROM curated WHERE {IS_MARKED} AND id IS NULL"
)
CHECK_MARKED_WITHOUT_ID = _exclude_waived(
    _MARKED_WITHOUT_ID, "marked_without_id", "reference"
)

CHECK_PARTIAL_POSITION = f"""
SELECT row_ord, id, reference, {KEY}, entry_nr, {N_NULL_CELLS} AS n_missing
FROM curated WHERE NOT {IS_MARKED} AND n_missing BETWEEN 1 AND 4
"""

CHECK_SPACE_IN_REFERENCE = f"SELECT row_ord, id, reference FROM curated WHERE NOT {IS_MARKED} AND reference LIKE '% %'"

CHECK_NON_NUMERIC_POSITION = union(
    [
        f"""SELECT row_ord, '{name}' AS column_name, {name} AS cell FROM curated
            WHERE NOT {IS_MARKED} AND {N_NULL_CELLS} = 0 AND {number(name)} IS NULL"""
        for name in POSITION_COLUMNS
    ]
)

CHECK_COLUMN_DOMAIN = (
    f"SELECT row_ord, id, part_nr, page, col FROM {POSITIONED} WHERE col NOT IN (1, 2)"
)

CHECK_DUPLICATE_ID = f"""
SELECT row_ord, id, min(row_ord) OVER uses AS first_row_ord, row_number() OVER uses AS occurrence
FROM {POSITIONED} WHERE id IS NOT NULL
WINDOW uses AS (PARTITION BY id ORDER BY row_ord)
QUALIFY occurrence > 1
"""

CHECK_INCONSISTENT_TABLE = _inconsistent_columns_sql(POSITIONED, KEY, TEXT_COLUMNS)

TABLE_MINORITY_CELLS = union(
    [f"""SELECT row_ord, {KEY}, '{name}' AS column_name, {name} AS cell,
                first({name}) OVER by_support AS suggested, first(n) OVER by_support AS n_support
            FROM (SELECT *, count(*) OVER (PARTITION BY {KEY}, {name}) AS n FROM {POSITIONED})
            WINDOW by_support AS (PARTITION BY {KEY} ORDER BY n DESC, {name} NULLS FIRST)
            QUALIFY cell IS DISTINCT FROM suggested""" for name in TEXT_COLUMNS]
)

CHECK_ENTRY_SEQUENCE = f"""
SELECT {KEY}, count(*) AS n_rows, count(DISTINCT entry_nr) AS n_distinct,
    min(entry_nr) AS min_entry, max(entry_nr) AS max_entry
FROM {POSITIONED} GROUP BY {KEY}
HAVING list_sort(list(entry_nr)) <> generate_series(1, count(*))
"""

_TABLE_SEQUENCE = f"""
SELECT part_nr, page, col, count(DISTINCT table_nr) AS n_tables, min(table_nr) AS min_table, max(table_nr) AS max_table
FROM {POSITIONED} GROUP BY part_nr, page, col
HAVING list_sort(list(DISTINCT table_nr)) <> generate_series(1, n_tables)
"""
CHECK_TABLE_SEQUENCE = _exclude_waived(
    _TABLE_SEQUENCE, "table_sequence", "part_nr", "page", "col"
)

_MISSING_PAGE = f"""
SELECT part_nr, unnest(generate_series(min(page), max(page)))::INT AS page FROM {POSITIONED} GROUP BY part_nr
EXCEPT SELECT part_nr, page FROM {POSITIONED}
"""
CHECK_MISSING_PAGE = _exclude_waived(_MISSING_PAGE, "missing_page", "part_nr")

CHECK_INCONSISTENT_BASELINE_TABLE = _inconsistent_columns_sql(
    f"(SELECT * FROM {BASELINE} WHERE table_code IS NOT NULL)",
    "table_code",
    ("reference", "method", "eval", "ec", "enzyme_name", "reaction", "description"),
)

CHECK_DUPLICATE_SIDE_KEY = union(
    [
        f"""SELECT '{table}' AS dataset, row_ord, {KEY}, min(row_ord) OVER (PARTITION BY {KEY}) AS first_row_ord
            FROM {table} QUALIFY row_ord > first_row_ord"""
        for table in ("manual_codes", "table_comments")
    ]
)

_SHEET_RULES = {
    "marked_without_id": (CHECK_MARKED_WITHOUT_ID, "row_ord"),
    "partial_position": (CHECK_PARTIAL_POSITION, "row_ord"),
    "space_in_reference": (CHECK_SPACE_IN_REFERENCE, "row_ord"),
    "non_numeric_position": (CHECK_NON_NUMERIC_POSITION, "row_ord, column_name"),
    "duplicate_id": (CHECK_DUPLICATE_ID, "row_ord"),
    "inconsistent_table": (CHECK_INCONSISTENT_TABLE, f"{KEY}, column_name"),
    "entry_sequence": (CHECK_ENTRY_SEQUENCE, KEY),
    "table_sequence": (CHECK_TABLE_SEQUENCE, "part_nr, page, col"),
    "column_domain": (CHECK_COLUMN_DOMAIN, "row_ord"),
    "missing_page": (CHECK_MISSING_PAGE, "part_nr, page"),
}
_ALL_RULES = {rule: check_sql for rule, (check_sql, _) in _SHEET_RULES.items()} | {
    "deleted_id": reconciliation_sql.CHECK_DELETED_ID,
    "not_one_to_one": reconciliation_sql.CHECK_NOT_ONE_TO_ONE,
    "changed_value": reconciliation_sql.CHECK_CHANGED_VALUE,
    "reentered_row": reconciliation_sql.CHECK_REENTERED_ROW,
    "inconsistent_baseline_table": CHECK_INCONSISTENT_BASELINE_TABLE,
    "duplicate_side_key": CHECK_DUPLICATE_SIDE_KEY,
}
_SEVERITY = (
    "if(rule IN ('missing_page', 'reentered_row'), 'warning', 'error') AS severity"
)

AUDIT_SHEET = f"""
SELECT rule, {_SEVERITY}, row_ord, {KEY}, column_name
FROM ({union([f"SELECT '{rule}' AS rule, {location_columns} FROM ({check_sql})" for rule, (check_sql, location_columns) in _SHEET_RULES.items()])})
"""

CURATION_FINDINGS = union(
    [
        AUDIT_SHEET,
        f"SELECT * RENAME (sheet_row AS row_ord) FROM ({reconciliation_sql.RECONCILE_WITH_BASELINE})",
        f"""SELECT 'inconsistent_baseline_table' AS rule, 'error' AS severity, table_code, column_name
            FROM ({CHECK_INCONSISTENT_BASELINE_TABLE})""",
        f"""SELECT 'duplicate_side_key' AS rule, 'error' AS severity, dataset, row_ord, {KEY}
            FROM ({CHECK_DUPLICATE_SIDE_KEY})""",
    ]
)

_RULE_COUNTS = union(
    [
        f"SELECT '{rule}' AS rule, {step} AS step, count(*) AS n_findings FROM ({check_sql})"
        for step, (rule, check_sql) in enumerate(_ALL_RULES.items(), start=1)
    ]
)
FULL_CURATION_RUN = f"""
SELECT *, step IS NOT DISTINCT FROM min(step) FILTER (severity = 'error' AND n_findings > 0) OVER () AS stops_run
FROM (SELECT rule, step, {_SEVERITY}, n_findings FROM ({_RULE_COUNTS}))
"""

WAIVER_USAGE = f"""
SELECT *, CASE rule
    WHEN 'marked_without_id' THEN (SELECT count(*) FROM ({_MARKED_WITHOUT_ID}) f WHERE f.reference = w.reference)
    WHEN 'table_sequence' THEN (
        SELECT count(*) FROM ({_TABLE_SEQUENCE}) f WHERE f.part_nr = w.part_nr AND f.page = w.page AND f.col = w.col)
    WHEN 'missing_page' THEN (SELECT count(*) FROM ({_MISSING_PAGE}) f WHERE f.part_nr = w.part_nr)
    WHEN 'reentered_row' THEN (
        SELECT count(*) FROM ({reconciliation_sql.UNWAIVED_REENTRIES}) f WHERE f.baseline_id = w.id)
    ELSE 0 END AS n_hidden
FROM (SELECT *, count(*) AS n_copies FROM waivers GROUP BY ALL) w
"""

CURATOR_SCORECARD = f"""
SELECT curator, count(*) AS n_rows, count(*) FILTER (placed) AS n_positioned, count(*) FILTER (marked) AS n_marked,
    count(*) FILTER (id IS NULL) AS n_added, count(*) FILTER (flagged) AS n_flagged,
    count(*) FILTER (changed) AS n_changed
FROM (
    SELECT lower(trim(coalesce(curator, ''), ' ')) AS curator, id, {IS_MARKED} AS marked,
        row_ord IN (SELECT row_ord FROM {POSITIONED}) AS placed,
        row_ord IN (SELECT row_ord FROM ({AUDIT_SHEET})) AS flagged,
        row_ord IN (SELECT sheet_row FROM ({reconciliation_sql.CHECK_CHANGED_VALUE})) AS changed
    FROM curated)
GROUP BY curator
"""
