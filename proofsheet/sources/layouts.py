"""Column layouts of the spreadsheet and CSV datasets, and the mapping from download kind to dataset."""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql.functions import get, struct

from proofsheet.functions.cells import (
    decimal_number,
    position_number,
    slashed_date,
    unsigned_bigint,
    unsigned_int,
    whole_bigint,
    whole_int,
)
from proofsheet.model import (
    BASELINE_CONSTANT_COLUMNS,
    MEASUREMENT_COLUMNS,
    PAGE_COLUMN_KEY,
    SHEET_COLUMNS,
    TABLE_KEY,
)

# Null markers written by spreadsheet and DataFrame tools.
MISSING_WORDS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Column name to header in the curators' sheets, where the two differ.
SHEET_HEADERS = {
    "ec": "EC",
    "k": "K",
    "k_prime": "K_prime",
    "part_nr": "part",
    "col": "col l/r",
    "table_nr": "table from top",
    "entry_nr": "entry nr",
    "manually_spellchecked": "manually spellchecked",
}

# Column name to header in the search service's CSV export.
SEARCH_HEADERS = {
    "pmid": "PMID",
    "title": "Title",
    "authors": "Authors",
    "citation": "Citation",
    "first_author": "First Author",
    "journal": "Journal/Book",
    "publication_year": "Publication Year",
    "create_date": "Create Date",
    "pmcid": "PMCID",
    "nihms_id": "NIHMS ID",
    "doi": "DOI",
}

# Column name to header in the screeners' rating sheets.
RATING_HEADERS = {
    "pmid": "PMID",
    "title_rating": "title rating",
    "abstract_rating": "abstract rating",
}

# Sheet name to dataset for the curators' workbook.
WORKBOOK_SHEETS = {
    "actual data": "curated",
    "manually mapped table codes": "manual_codes",
    "table comments": "table_comments",
}

# The sheets in each kind of spreadsheet download.
SPREADSHEET_KINDS = {
    "workbook": WORKBOOK_SHEETS,
    "ratings_ods": {"ratings": "ratings"},
    "terms_ods": {"terms": "exclusion_terms"},
}

# The dataset in each kind of CSV download.
CSV_KINDS = {
    "sheet_csv": "curated",
    "codes_csv": "manual_codes",
    "comments_csv": "table_comments",
    "baseline_csv": "baseline",
    "search_csv": "search_hits",
    "ratings_csv": "ratings",
    "terms_csv": "exclusion_terms",
}


@dataclass(frozen=True)
class Layout:
    """The columns of a dataset. Those without a parser remain raw strings; ``required`` ones should never be empty."""

    columns: tuple[str, ...]
    renamed: Mapping[str, str]
    parsers: Mapping[str, Callable[[Column], Column]] = field(default_factory=dict)
    required: tuple[str, ...] = ()

    @property
    def headers(self) -> list[str]:
        """The header of each column as it appears in source files."""
        return [self.renamed.get(name, name) for name in self.columns]

    def parse_cells(self, cells: Column) -> Column:
        """Parse an array of string cells, one per column, into a typed struct. Unparseable cells become null."""
        return struct(
            *(
                self._parse(name, get(cells, i)).alias(name)
                for i, name in enumerate(self.columns)
            )
        )

    def rejections(self, cells: Column) -> Iterator[tuple[str, Column, Column]]:
        """Yield (name, cell, is_rejected) per parsed column, rejecting unparseable or missing required values."""
        for name, parser in self.parsers.items():
            cell = get(cells, self.columns.index(name))
            yield name, cell, (cell.isNotNull() | (name in self.required)) & parser(
                cell
            ).isNull()

    def _parse(self, name: str, cell: Column) -> Column:
        return self.parsers[name](cell) if name in self.parsers else cell


_MEASUREMENT_PARSERS = dict.fromkeys(MEASUREMENT_COLUMNS, decimal_number)
_KEY_PARSERS = dict.fromkeys(TABLE_KEY, position_number)
_WAIVERS = Layout(
    ("rule", "reference", *PAGE_COLUMN_KEY, "id"),
    SHEET_HEADERS,
    dict.fromkeys(PAGE_COLUMN_KEY, position_number),
)

LAYOUTS = {
    "curated": Layout(SHEET_COLUMNS, SHEET_HEADERS, _MEASUREMENT_PARSERS),
    "baseline": Layout(
        ("id", "url", *BASELINE_CONSTANT_COLUMNS, *MEASUREMENT_COLUMNS),
        SHEET_HEADERS,
        _MEASUREMENT_PARSERS,
    ),
    "manual_codes": Layout(
        (*TABLE_KEY, "table_code", "description", "reference"),
        SHEET_HEADERS,
        _KEY_PARSERS,
    ),
    "table_comments": Layout(
        (*TABLE_KEY, "reference", "manually_spellchecked", "comment"),
        SHEET_HEADERS,
        _KEY_PARSERS,
    ),
    "waivers": _WAIVERS,
    "snapshot_waivers": _WAIVERS,
    "identifier_map": Layout(
        ("reference_code", "pmid", "doi"), {}, {"pmid": whole_bigint}
    ),
    "ratings": Layout(
        tuple(RATING_HEADERS),
        RATING_HEADERS,
        {"pmid": whole_bigint, "title_rating": whole_int, "abstract_rating": whole_int},
    ),
    "exclusion_terms": Layout(("term", "weight"), {}, {"weight": decimal_number}),
    "search_hits": Layout(
        tuple(SEARCH_HEADERS),
        SEARCH_HEADERS,
        {
            "pmid": unsigned_bigint,
            "publication_year": unsigned_int,
            "create_date": slashed_date,
        },
        required=("pmid",),
    ),
}
