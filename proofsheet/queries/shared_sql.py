"""DuckDB SQL expressions and subqueries shared by several queries."""

KEY = "part_nr, page, col, table_nr"
POSITION_COLUMNS = ("part_nr", "page", "col", "table_nr", "entry_nr")
TEXT_COLUMNS = ("reference", "ec", "description")
NUMERIC_COLUMNS = ("k", "k_prime", "temperature", "ionic_strength", "p_h", "p_mg")
VALUE_COLUMNS_SQL = ", ".join((*TEXT_COLUMNS, *NUMERIC_COLUMNS))

IS_MARKED = "coalesce(entry_nr IN ('duplicate', 'error'), false)"
N_NULL_CELLS = (
    "(" + " + ".join(f"({column} IS NULL)::INT" for column in POSITION_COLUMNS) + ")"
)


def same(left: str, right: str, columns: tuple[str, ...]) -> str:
    """Build a null-safe equality condition between two table aliases on all ``columns``."""
    return " AND ".join(
        f"{left}.{name} IS NOT DISTINCT FROM {right}.{name}" for name in columns
    )


def union(queries: list[str]) -> str:
    """Union the queries by column name, keeping duplicates."""
    return "\nUNION ALL BY NAME\n".join(f"({query})" for query in queries)


def number(column: str) -> str:
    """Build an expression that parses a position column as an integer, or null if it is invalid."""
    side_cases = (
        "WHEN col = 'l' THEN 1 WHEN col = 'r' THEN 2" if column == "col" else ""
    )
    return rf"""CASE {side_cases} WHEN regexp_full_match({column}, ' *-?[0-9]{{1,9}}(\.[0-9]+)? *')
        THEN regexp_extract({column}, '-?[0-9]+')::INT END"""


def words(text: str) -> str:
    """Build an expression that tokenises text into a list of lower-case words."""
    return rf"[lower(word) FOR word IN regexp_extract_all(coalesce({text}, ''), '[\pL\pN]+')]"


def doi_key(doi: str) -> str:
    """Build an expression that normalises a DOI for comparison."""
    return f"nullif(lower(trim({doi}, ' ')), '')"


def _nan_to_null(table: str) -> str:
    replacements = ", ".join(
        f"CASE WHEN NOT isnan({name}) THEN {name} END AS {name}"
        for name in NUMERIC_COLUMNS
    )
    return f"(SELECT * REPLACE ({replacements}) FROM {table})"


SHEET = _nan_to_null("curated")
REVISIONS = _nan_to_null("sheet_revisions")
BASELINE = f"(SELECT *, string_split(url, '&T1=')[-1] AS table_code FROM {_nan_to_null('baseline')})"
FIRST_BASELINE = f"""(
    SELECT * FROM {BASELINE} WHERE id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id ORDER BY row_ord) = 1)"""


def positioned(sheet: str) -> str:
    """Build a subquery that parses the five position columns as integers and keeps rows where all are valid."""
    parsed_columns = ", ".join(
        f"{number(column)} AS {column}" for column in POSITION_COLUMNS
    )
    return f"(SELECT * FROM (SELECT * REPLACE ({parsed_columns}) FROM {sheet}) WHERE {N_NULL_CELLS} = 0)"


def first_per_table(side_table: str) -> str:
    """Build a subquery that deduplicates a side table, keeping the first row for each printed table."""
    return f"(SELECT * FROM {side_table} QUALIFY row_number() OVER (PARTITION BY {KEY} ORDER BY row_ord) = 1)"


POSITIONED = positioned(SHEET)
POSITIONED_WITH_BASELINE = f"""(
    SELECT p.*, b.url, b.method, b.eval, b.enzyme_name, b.reaction, b.table_code
    FROM {POSITIONED} p LEFT JOIN {FIRST_BASELINE} b ON p.id = b.id)"""

LATEST_RATINGS = """(
    SELECT *, count(*) OVER (PARTITION BY pmid) AS n_ratings FROM ratings WHERE pmid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY pmid ORDER BY row_ord DESC) = 1)"""
STATUS = """CASE
    WHEN title_rating = 0 THEN 'rejected_title'
    WHEN title_rating = 1 AND abstract_rating = 1 THEN 'accepted'
    WHEN title_rating = 1 AND abstract_rating = 0 THEN 'rejected_abstract'
    WHEN title_rating = 1 THEN 'pending_abstract'
    ELSE 'pending_title' END"""
