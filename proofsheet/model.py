"""Table schemas for a curation project and the column groups used by its validation rules.

A printed review series lists measured equilibria of enzyme reactions. ``baseline`` is an older digital copy of it.
Curators verify that copy in a sheet, ``curated``, and record where each row is printed. ``row_ord`` is unique within
its table and gives the row order in the source file.
"""

PAGE_COLUMN_KEY = ("part_nr", "page", "col")
TABLE_KEY = (*PAGE_COLUMN_KEY, "table_nr")
POSITION_COLUMNS = (*TABLE_KEY, "entry_nr")

MEASUREMENT_COLUMNS = ("k", "k_prime", "temperature", "ionic_strength", "p_h", "p_mg")

# Constant across all rows of a printed table.
TABLE_CONSTANT_COLUMNS = ("reference", "ec", "description")

# Constant across all baseline rows with the same table code.
BASELINE_CONSTANT_COLUMNS = (
    "reference",
    "method",
    "eval",
    "ec",
    "enzyme_name",
    "reaction",
    "description",
)

# Present only in the baseline.
BASELINE_DETAIL_COLUMNS = ("method", "eval", "enzyme_name", "reaction")

# Copied from the baseline; curators must not modify them.
PROTECTED_COLUMNS = (*TABLE_CONSTANT_COLUMNS, *MEASUREMENT_COLUMNS)

# Identifies a measurement without its id.
NATURAL_KEY = ("reference", "temperature", "ionic_strength", "p_h", "p_mg", "k_prime")

SHEET_COLUMNS = ("id", *PROTECTED_COLUMNS, *POSITION_COLUMNS, "curator")


def _ddl_fields(names: tuple[str, ...], data_type: str) -> str:
    return ", ".join(f"{name} {data_type}" for name in names)


_MEASUREMENT_FIELDS = _ddl_fields(MEASUREMENT_COLUMNS, "double")
_KEY_FIELDS = _ddl_fields(TABLE_KEY, "int")
_WAIVER_FIELDS = (
    "rule string, reference string, part_nr int, page int, col int, id string"
)
_REVIEW_FILE_FIELDS = "file_id bigint, kind string, file_name string, fetched_at timestamp_ntz, content binary"
_SHEET_FIELDS = (
    f"id string, {_ddl_fields(TABLE_CONSTANT_COLUMNS, 'string')}, {_MEASUREMENT_FIELDS}, {_ddl_fields(POSITION_COLUMNS, 'string')}, "
    "curator string"
)

SCHEMAS = {
    "baseline": (
        f"row_ord bigint, id string, url string, {_ddl_fields(BASELINE_CONSTANT_COLUMNS, 'string')}, {_MEASUREMENT_FIELDS}"
    ),
    "curated": f"row_ord bigint, {_SHEET_FIELDS}",
    "manual_codes": f"row_ord bigint, {_KEY_FIELDS}, table_code string, description string, reference string",
    "table_comments": f"row_ord bigint, {_KEY_FIELDS}, reference string, manually_spellchecked string, comment string",
    "waivers": _WAIVER_FIELDS,
    # Downloaded snapshots are independent sheets, so the main sheet's waivers do not apply to them.
    "snapshot_waivers": _WAIVER_FIELDS,
    "sheet_revisions": (
        "revision_id bigint, row_ord bigint, saved_at timestamp_ntz, received_at timestamp_ntz, deleted boolean, "
        f"{_SHEET_FIELDS}"
    ),
    "source_files": (
        "file_id bigint, snapshot_id bigint, kind string, file_name string, fetched_at timestamp_ntz, content binary"
    ),
    "identifier_map": "row_ord bigint, reference_code string, pmid bigint, doi string",
    "articles": (
        "pmid bigint, title string, abstract string, authors string, journal string, publication_year int, "
        "create_date date, doi string"
    ),
    "search_hits": (
        "search_name string, exported_at timestamp_ntz, pmid bigint, title string, authors string, citation string, "
        "first_author string, journal string, publication_year int, create_date string, pmcid string, "
        "nihms_id string, doi string"
    ),
    "ratings": "row_ord bigint, pmid bigint, title_rating int, abstract_rating int",
    "exclusion_terms": "term string, weight double",
    "review_files": _REVIEW_FILE_FIELDS,
    "review_criteria": _REVIEW_FILE_FIELDS,
}
