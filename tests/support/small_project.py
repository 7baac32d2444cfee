"""A synthetic project small enough to compute every result by hand, with about one data quality issue of each kind."""

from datetime import datetime

from proofsheet.model import POSITION_COLUMNS, TABLE_KEY

MONDAY = datetime(2025, 3, 3)
TUESDAY = datetime(2025, 3, 4)

# Keys of the four printed tables.
INTACT = (1, 10, 1, 1)
ADDED = (1, 12, 2, 1)
REPRINT = (1, 12, 2, 3)
BROKEN = (2, 1, 3, 1)


def _make_rows(column_names, *rows):
    return [dict(zip(column_names.split(), row)) for row in rows]


def _make_sheet_row(id_, reference, description, k_prime, position, curator):
    cells = {
        name: cell
        for name, cell in zip(POSITION_COLUMNS, position.split())
        if cell != "-"
    }
    return dict(
        cells,
        id=id_,
        reference=reference,
        description=description,
        k_prime=k_prime,
        curator=curator,
    )


_KEY_COLUMNS = " ".join(TABLE_KEY)
_REVISIONS = _make_rows(
    "revision_id row_ord saved_at received_at deleted",
    (1, 8, MONDAY, TUESDAY, False),
    (2, 10, MONDAY, MONDAY, True),
    (3, 13, TUESDAY, TUESDAY, False),
)

TABLES = {
    "baseline": _make_rows(
        "id url reference description k_prime method reaction",
        ("e1", "u&T1=A", "90ABC", "a", 1.0, "m", "r1"),
        ("e2", "u&T1=A", "90ABC", "a", 2.0, "n", "r1"),
        ("e3", "u&T1=B", "90ABC", "a", 900.0, "m", "r1"),
        ("e4", "u&T1=A", "90ABC", "a", 4.0, "m", "r1"),
        ("e5", "plain", "85DEF", "b", 5.0, "m", "r2"),
        (None, None, "70GHI", "c", 6.0),
    ),
    "curated": [
        _make_sheet_row("e1", "90ABC", "a", 1.0, "1 10 l 1 1", "Ann"),
        _make_sheet_row("e2", "90ABC", "a", 2.0, "1 10 l 1 2.0", " ann"),
        _make_sheet_row("e3", "90ABC", "a", 900.0, "1 10 1 1 3", "ann"),
        _make_sheet_row("e4", "90ABC", "a", 450.0, "", None),
        _make_sheet_row(None, "85DEF", "b", 5.0, "1 12 r 1 1", "bo"),
        _make_sheet_row(None, "85DEF", "b", 5.0, "1 12 r 3 1", "bo"),
        _make_sheet_row(None, "85DEF", "b", 5.5, "- - - - duplicate", "bo"),
        _make_sheet_row("x", "85 DEF", "d", 8.0, "2 1 3 1 2", "bo"),
        _make_sheet_row("x", "85DEF", "d", 9.0, "2 1 3 1 2", "bo"),
        _make_sheet_row(None, None, None, None, "2", None),
        _make_sheet_row(None, None, None, None, "2 12a l 1 1", None),
        _make_sheet_row(None, "70GHI", "c", 6.0, "- - - - error", "bo"),
    ],
    "manual_codes": _make_rows(
        f"{_KEY_COLUMNS} table_code description reference",
        (*INTACT, "M1", "a", "90ABC"),
        (*REPRINT, "M3", "b", "85DEG"),
    ),
    "table_comments": _make_rows(
        f"{_KEY_COLUMNS} reference manually_spellchecked comment",
        (*INTACT, "90ABC", " Yes", "Measured twice"),
        (*INTACT, "90ABC", None, "measured twise 2"),
        (9, 9, 9, 9),
    ),
    "waivers": _make_rows(
        "rule reference part_nr",
        ("marked_without_id", "70GHI"),
        *[("missing_page", None, 2)] * 2,
    ),
    "sheet_revisions": [
        _REVISIONS[0] | _make_sheet_row("x", "85DEF", "d", 8.0, "2 1 3 1 2", "bo"),
        _REVISIONS[1] | {"curator": "bo"},
        _REVISIONS[2] | _make_sheet_row("e1", "90ABC", "a", 1.5, "", "Ann"),
    ],
    "identifier_map": _make_rows(
        "reference_code pmid doi",
        ("90ABC", 1, "10.1/A"),
        ("85DEF",),
        ("07KLM/VAN2", None, "10.1/a "),
        ("90ABC", 1, "10.1/A"),
    ),
    "articles": _make_rows(
        "pmid title abstract authors publication_year doi",
        (1, "Keq of an enzyme", "Equilibrium data", "Abc A.", 1990, "10.1/a"),
        (2, "Keq", "An enzymatic step", "Klm K, van Berg B Jr.", 2007, "10.2/b"),
        *((pmid, None, "Mouse model") for pmid in range(3, 8)),
        (8, "Energy of reaction", "Mouse enzyme"),
    ),
    "search_hits": _make_rows(
        "search_name exported_at pmid title publication_year",
        ("keq", MONDAY, 1, "Old", 1990),
        ("keq", MONDAY, 3, "", 2007),
        ("keq", MONDAY),
        ("keq", TUESDAY, 1, "Renamed"),
        ("keq", TUESDAY, 2),
        ("other", TUESDAY, 2),
        ("other", TUESDAY, 9),
    ),
    "ratings": _make_rows(
        "pmid title_rating abstract_rating",
        (1, 1, 1),
        (2, 0),
        (2, 1, 1),
        *((pmid, 1, 0) for pmid in range(3, 8)),
    ),
    "exclusion_terms": _make_rows("term weight", ("Mouse", 2.0), ("mouse-model",)),
}
