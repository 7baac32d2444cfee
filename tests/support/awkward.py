"""Small random tables sampled from a few edge-case values, so nulls, ties, duplicates and near matches co-occur.

All names, codes and texts, including the malformed ones, are synthetic.
"""

import random
from datetime import date, datetime, timedelta

from proofsheet.model import (
    MEASUREMENT_COLUMNS,
    POSITION_COLUMNS,
    PROTECTED_COLUMNS,
    TABLE_KEY,
)

NAN, INF = float("nan"), float("inf")
NO_BREAK_SPACE, ACUTE, FULL_WIDTH_A, BOLD_A = map(chr, (0xA0, 0x301, 0xFF21, 0x1D400))

NUMERIC_VALUES = [
    None,
    None,
    NAN,
    0.0,
    -0.0,
    1.0,
    1.0,
    1.0000000000000002,
    -3.0,
    2.5,
    400.0,
    1e-9,
    INF,
]
REFERENCES = [
    *(
        None,
        "",
        " ",
        "x",
        "07ABC",
        "07ABC",
        "07ABD",
        "07AB",
        "07ABBC",
        "07abc",
        "07 ABC",
        "07\tABC",
        "07ABC\n",
        "7ABC",
    ),
    *(
        "07ABC/DEF",
        "07ABC/DEF2",
        "07ABC/",
        "07ABCD/EF",
        "99ONE/VAN",
        "00X",
        f"07AB{BOLD_A}",
        f"07AB{FULL_WIDTH_A}",
    ),
]
DESCRIPTIONS = [None, "", "a = b", "a = b", "é = b", f"e{ACUTE} = b", ' "c", d\n']
CELL_VALUES = [
    None,
    "",
    " ",
    "0",
    "-1",
    "-0.5",
    "03",
    " 2 ",
    "2.7",
    "1.",
    "1\n",
    "1,5",
    "12a",
    "L",
    "l ",
    "1234567890",
    "٣",
]
URLS = [
    None,
    "",
    "u",
    "u&T1=",
    "u&T1=A",
    "v&T1=A",
    "u&T1=B&T1=C",
    "u&T1=B&x=1",
    *(f"u&T1=T{n}" for n in range(25)),
]
WORDS = [
    *(
        "enzyme",
        "Enzyme,",
        "enzymes",
        "coenzyme",
        "enzymatic",
        "Keq",
        "(KEQ)",
        "equilibrium-constant",
        "equilibrium",
    ),
    *(
        "constant",
        "energy of\nreaction",
        "mouse",
        "mouse model",
        "cell  line",
        "β2",
        "H₂O",
        "café",
        f"cafe{ACUTE}",
    ),
    *("tumour", f"cell{NO_BREAK_SPACE}line", "--", "ÉTÉ", "a_b", "tumour cell line"),
]
TERMS = [None, "", "unseen", *WORDS[8:]]
AUTHORS = [
    *(
        None,
        "",
        " . ",
        ",",
        "Abc A.",
        "Abcd AB, Def C Jr.",
        " , Abc A , Def B .",
        "O'Néil P, van Berg Q 3rd.",
        "Jr.",
    ),
    *(
        "ABC",
        "Øx Å, 李 Q.",
        "李 Q, Abc A.",
        f"A{ACUTE}bc Jr Jr",
        "X AB CD..",
        "Ab\tCD, De F",
        "The Study Group.",
    ),
]
DOIS = [
    None,
    None,
    "",
    " ",
    "10.1/a",
    "10.1/A",
    " 10.1/a ",
    "10.1/a\t",
    *(f"10.2/{n}" for n in range(40)),
]
RATINGS = [0, 0, 1, 1, 1, None, 2]
START_TIME = datetime(2025, 3, 29, 23)


def generate_edge_case_tables(seed):
    """Generate rows for every table except ``source_files``, keyed by table name."""
    rng = random.Random(seed)
    baseline = [_random_baseline_row(rng) for _ in range(150)]
    baseline += [dict(row) for row in rng.sample(baseline, 10)]
    curated = [
        _random_sheet_row(rng, baseline) for _ in range(400)
    ] + _generate_duplicate_tables(rng, baseline)
    return {
        "baseline": baseline,
        "curated": curated,
        "manual_codes": [_random_side_row(rng) for _ in range(30)],
        "table_comments": [_random_side_row(rng) for _ in range(40)],
        "waivers": [_random_waiver(rng) for _ in range(60)] * 2,
        "sheet_revisions": _generate_revisions(rng, baseline, curated),
        "identifier_map": [_random_reference_map_row(rng) for _ in range(50)],
        "articles": [_random_article(rng, pmid) for pmid in range(-3, 120)],
        "search_hits": [_random_search_hit(rng) for _ in range(250)]
        + [{"search_name": "barren", "exported_at": START_TIME}],
        "ratings": [_random_rating(rng) for _ in range(200)],
        "exclusion_terms": [
            {"term": term, "weight": rng.choice(NUMERIC_VALUES)} for term in TERMS
        ],
    }


def _random_id(rng):
    return rng.choice([None, "", *(f"e{rng.randrange(140)}" for _ in range(12))])


def _random_pmid(rng):
    return rng.choice([None, *(rng.randrange(-3, 140) for _ in range(8))])


def _text(rng, max_words):
    return rng.choice(
        [None, *[" ".join(rng.choices(WORDS, k=rng.randrange(max_words + 1)))] * 9]
    )


def _random_protected_values(rng):
    text_values_by_column = {
        "reference": REFERENCES,
        "ec": [None, "1.1", "1.1", "0.1", "12.1", "2."],
        "description": DESCRIPTIONS,
    }
    return {
        name: rng.choice(text_values_by_column.get(name, NUMERIC_VALUES))
        for name in PROTECTED_COLUMNS
    }


def _random_baseline_row(rng):
    details = {
        name: rng.choice([None, "p", "p", "q"])
        for name in ("method", "eval", "enzyme_name", "reaction")
    }
    return {
        "id": _random_id(rng),
        "url": rng.choice(URLS),
        **details,
        **_random_protected_values(rng),
    }


def _random_sheet_row(rng, baseline):
    row = {
        name: value
        for name, value in rng.choice(baseline).items()
        if name in ("id", *PROTECTED_COLUMNS)
    }
    if rng.random() < 0.3:
        row["id"] = rng.choice([None, None, _random_id(rng)])
    for name in rng.sample(PROTECTED_COLUMNS, rng.choice([0, 0, 1, 1, 2])):
        row[name] = _random_protected_values(rng)[name]

    typical_position_values = (
        ["1", "2", "3"],
        ["1", "2", "5"],
        ["l", "r", "1"],
        ["1", "1", "2"],
        ["1", "2", "3", "duplicate", "error"],
    )
    row |= {
        name: rng.choice(CELL_VALUES if rng.random() < 0.08 else values)
        for name, values in zip(POSITION_COLUMNS, typical_position_values)
    }
    if rng.random() < 0.08:
        row |= dict.fromkeys(POSITION_COLUMNS)
    return row | {"curator": rng.choice([None, "", " ", "ann", " Ann ", "ann\t", "bo"])}


def _generate_duplicate_tables(rng, baseline):
    """Generate well-formed tables, some with identical rows and some differing only in duplicate row counts."""
    rows = []
    for page in range(10, 26):
        source_row = rng.choice(baseline[:2])
        for entry, value in enumerate(
            rng.choices([None, 0.0, -0.0], k=rng.randint(1, 3)), start=1
        ):
            position = dict(zip(POSITION_COLUMNS, map(str, (4, page, 1, 1, entry))))
            rows.append(
                source_row
                | dict.fromkeys(MEASUREMENT_COLUMNS)
                | position
                | {"id": None, "k": value}
            )
    return rows


def _random_side_row(rng):
    key = {name: rng.choice([None, 5, *[1, 2] * 6]) for name in TABLE_KEY}
    spellchecked = rng.choice([None, None, "no", "no", "yes\t", "yes", " YES "])
    cells = {
        "table_code": rng.choice([None, "", "A", "M"]),
        "manually_spellchecked": spellchecked,
    }
    return key | cells | _random_protected_values(rng) | {"comment": _text(rng, 3)}


def _random_waiver(rng):
    rule = rng.choice(
        [
            None,
            "MISSING_PAGE",
            "marked_without_id",
            "table_sequence",
            "missing_page",
            "reentered_row",
        ]
    )
    position = {
        "part_nr": rng.choice([None, 1, 9]),
        "page": rng.choice([None, 1, 2, 5]),
        "col": rng.choice([1, 2]),
    }
    return {
        "rule": rule,
        "reference": rng.choice(REFERENCES),
        "id": _random_id(rng),
        **position,
    }


def _generate_revisions(rng, baseline, curated):
    revisions = []
    for revision_id in range(200):
        row_ord = rng.randrange(len(curated) - 80, len(curated) + 20)
        is_unchanged = row_ord <= len(curated) and rng.random() < 0.2
        cells = (
            curated[row_ord - 1] if is_unchanged else _random_sheet_row(rng, baseline)
        )
        is_deleted = rng.random() < 0.25
        saved_at = START_TIME + timedelta(hours=rng.choice([0, 1, 2, 3, 30]))
        received_at = saved_at + timedelta(
            seconds=rng.choice([0, 3600, 3600.000001, 10**6])
        )
        metadata = {
            "revision_id": revision_id,
            "row_ord": row_ord,
            "saved_at": saved_at,
            "received_at": received_at,
        }
        revisions.append(
            ({"curator": cells.get("curator")} if is_deleted else cells)
            | metadata
            | {"deleted": is_deleted}
        )
    return revisions + rng.sample(revisions, 30)


def _random_reference_map_row(rng):
    code = rng.choice([*REFERENCES[::2], *(f"{year}XYZ" for year in range(10, 25))])
    return {
        "reference_code": code,
        "pmid": rng.choice([None, _random_pmid(rng)]),
        "doi": rng.choice(DOIS[:8] + DOIS),
    }


def _random_article(rng, pmid):
    return {
        "pmid": pmid,
        "title": _text(rng, 4),
        "abstract": _text(rng, 15),
        "authors": rng.choice(AUTHORS),
        "journal": rng.choice([None, "", "J Test"]),
        "publication_year": rng.choice(
            [None, -1, 7, 1999, 2006, 2007, 2007, 3000, 3001]
        ),
        "create_date": rng.choice([None, date(2006, 12, 31)]),
        "doi": rng.choice([*DOIS[:8], *[f"10.2/{pmid}"] * 16]),
    }


def _random_search_hit(rng):
    export_metadata = {
        "search_name": rng.choice(["a", "A", "b", "", BOLD_A, FULL_WIDTH_A]),
        "exported_at": START_TIME + timedelta(microseconds=rng.choice([0, 1, 10**12])),
    }
    return (
        _random_article(rng, _random_pmid(rng))
        | export_metadata
        | {"create_date": rng.choice([None, "", "2020/02/30"])}
    )


def _random_rating(rng):
    return {
        "pmid": _random_pmid(rng),
        "title_rating": rng.choice(RATINGS),
        "abstract_rating": rng.choice(RATINGS),
    }
