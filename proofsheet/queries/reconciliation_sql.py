"""DuckDB SQL equivalents of the ``reconciliation`` queries."""

from proofsheet.queries.shared_sql import (
    BASELINE,
    POSITION_COLUMNS,
    IS_MARKED,
    KEY,
    NUMERIC_COLUMNS,
    POSITIONED,
    SHEET,
    TEXT_COLUMNS,
    VALUE_COLUMNS_SQL,
    same,
    union,
)

_SAME_NATURAL_KEY = same(
    "s", "b", ("reference", "temperature", "ionic_strength", "p_h", "p_mg", "k_prime")
)

CHECK_DELETED_ID = """
SELECT id, row_ord AS baseline_row, reference FROM baseline b
WHERE id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM curated s WHERE s.id = b.id)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY row_ord) = 1
"""

CHECK_NOT_ONE_TO_ONE = """
SELECT id, coalesce(n_baseline, 0) AS n_baseline, coalesce(n_sheet, 0) AS n_sheet
FROM (SELECT id, count(*) AS n_baseline FROM baseline GROUP BY id)
FULL JOIN (SELECT id, count(*) AS n_sheet FROM curated WHERE id IS NOT NULL GROUP BY id) USING (id)
WHERE id IS NULL OR n_baseline > 1 OR n_sheet > 1
"""

CHECK_CHANGED_VALUE = union(
    [
        f"""SELECT s.row_ord AS sheet_row, b.row_ord AS baseline_row, '{name}' AS column_name, s.id,
                b.{name} AS expected_{kind}, s.{name} AS actual_{kind}
            FROM {SHEET} s JOIN {BASELINE} b ON s.id = b.id WHERE s.{name} IS DISTINCT FROM b.{name}"""
        for kind, names in (("text", TEXT_COLUMNS), ("number", NUMERIC_COLUMNS))
        for name in names
    ]
)

UNWAIVED_REENTRIES = f"""
SELECT s.row_ord AS sheet_row, b.row_ord AS baseline_row, s.id AS sheet_id, b.id AS baseline_id, s.reference
FROM {SHEET} s JOIN {BASELINE} b ON {_SAME_NATURAL_KEY}
WHERE s.id IS NULL OR b.id IS NULL
"""

CHECK_REENTERED_ROW = f"""
SELECT * FROM ({UNWAIVED_REENTRIES})
WHERE NOT EXISTS (SELECT 1 FROM waivers w WHERE w.rule = 'reentered_row' AND w.id = baseline_id)
"""

RECONCILE_WITH_BASELINE = union(
    [
        f"SELECT 'deleted_id' AS rule, 'error' AS severity, id FROM ({CHECK_DELETED_ID})",
        f"SELECT 'not_one_to_one' AS rule, 'error' AS severity, id FROM ({CHECK_NOT_ONE_TO_ONE})",
        f"""SELECT 'changed_value' AS rule, 'error' AS severity, id, sheet_row, baseline_row, column_name
            FROM ({CHECK_CHANGED_VALUE})""",
        f"""SELECT 'reentered_row' AS rule, 'warning' AS severity, baseline_id AS id, sheet_row, baseline_row
            FROM ({CHECK_REENTERED_ROW})""",
    ]
)

RESTORE_PROTECTED_VALUES = f"""
SELECT s.row_ord, s.id,
    {", ".join(f"if(b.id IS NULL, s.{name}, b.{name}) AS {name}" for name in (*TEXT_COLUMNS, *NUMERIC_COLUMNS))},
    {", ".join(POSITION_COLUMNS)}, curator,
    if(b.id IS NULL, 0, {" + ".join(f"(s.{name} IS DISTINCT FROM b.{name})::INT" for name in (*TEXT_COLUMNS, *NUMERIC_COLUMNS))})
        AS n_restored
FROM {SHEET} s LEFT JOIN (SELECT * FROM {BASELINE} QUALIFY count(*) OVER (PARTITION BY id) = 1) b ON s.id = b.id
"""

NEAR_REENTERED_ROWS = union(
    [
        f"""SELECT s.row_ord AS sheet_row, b.row_ord AS baseline_row, '{name}' AS column_name,
                s.{name} AS sheet_value, b.{name} AS baseline_value
            FROM {SHEET} s JOIN {BASELINE} b ON s.reference = b.reference AND s.description = b.description
            WHERE s.id IS NULL AND s.{name} IS DISTINCT FROM b.{name}
                AND {same("s", "b", tuple(other for other in NUMERIC_COLUMNS if other != name))}"""
        for name in NUMERIC_COLUMNS
    ]
)

ADDED_MEASUREMENTS = f"""
SELECT * EXCLUDE (id) FROM (SELECT *, count(id) OVER (PARTITION BY {KEY}) = 0 AS in_new_table FROM {POSITIONED})
WHERE id IS NULL
"""

NATURAL_KEY_MATCHES = f"""
SELECT s.row_ord, count(b.row_ord) AS n_matches, coalesce(bool_or(s.id = b.id), false) AS id_confirmed,
    CASE WHEN NOT id_confirmed AND count(DISTINCT b.id) = 1 THEN min(b.id) END AS suggested_id
FROM {SHEET} s LEFT JOIN {BASELINE} b ON {_SAME_NATURAL_KEY}
GROUP BY s.row_ord
"""

BASELINE_COVERAGE = f"""
SELECT reference, count(*) AS n_rows,
    count(*) FILTER (fate = 'without_id') AS n_without_id, count(*) FILTER (fate = 'positioned') AS n_positioned,
    count(*) FILTER (fate = 'marked') AS n_marked, count(*) FILTER (fate = 'open') AS n_open,
    count(*) FILTER (fate = 'deleted') AS n_deleted
FROM (
    SELECT reference, CASE
        WHEN id IS NULL THEN 'without_id'
        WHEN id IN (SELECT id FROM {POSITIONED}) THEN 'positioned'
        WHEN id IN (SELECT id FROM curated WHERE {IS_MARKED}) THEN 'marked'
        WHEN id IN (SELECT id FROM curated) THEN 'open'
        ELSE 'deleted' END AS fate
    FROM baseline)
GROUP BY reference
"""

VERIFY_DUPLICATE_MARKS = f"""
SELECT m.row_ord, m.id, count(t.row_ord) AS n_twins, min(t.row_ord) AS twin_row
FROM {SHEET} m LEFT JOIN (SELECT * FROM {SHEET} WHERE NOT {IS_MARKED}) t ON {same("m", "t", (*TEXT_COLUMNS, *NUMERIC_COLUMNS))}
WHERE m.entry_nr = 'duplicate'
GROUP BY m.row_ord, m.id
"""

UNMARKED_DUPLICATES = f"""
SELECT row_ord, id, min(row_ord) OVER equal AS first_row_ord, count(*) OVER equal AS n_rows
FROM {SHEET} WHERE NOT {IS_MARKED} AND (k IS NOT NULL OR k_prime IS NOT NULL)
WINDOW equal AS (PARTITION BY {VALUE_COLUMNS_SQL})
QUALIFY row_ord > first_row_ord
"""

REPRINTED_TABLES = f"""
SELECT {KEY}, first(part_nr) OVER equal AS first_part_nr, first(page) OVER equal AS first_page,
    first(col) OVER equal AS first_col, first(table_nr) OVER equal AS first_table_nr, n_rows
FROM (
    SELECT {KEY}, count(*) AS n_rows, list(measurement ORDER BY measurement) AS content
    FROM (SELECT {KEY}, dense_rank() OVER (ORDER BY {VALUE_COLUMNS_SQL}) AS measurement FROM {POSITIONED})
    GROUP BY {KEY})
WINDOW equal AS (PARTITION BY content ORDER BY {KEY})
QUALIFY row_number() OVER equal > 1
"""
