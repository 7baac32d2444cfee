"""A synthetic ten-row sheet that passes every fatal rule, with its expected worklists."""

import csv

from proofsheet.sources.layouts import CSV_KINDS, WORKBOOK_SHEETS
from tests.support.files import build_csv_bytes, build_rows_xml, build_workbook_bytes

_CSV_BY_DATASET = {
    "baseline": """\
id,url,reference,method,eval,EC,enzyme_name,reaction,description,K,K_prime,temperature,ionic_strength,p_h,p_mg
e1,u?x=1&T1=T1,90AAA/BBB,m1,A,1.1.1.1,z1,r1,a = b,,1.5,298.15,,7.0,
e2,u?x=1&T1=T1,90AAA/BBB,m1,A,1.1.1.1,z1,r1,a = b,,2.5,310.15,,7.0,
e3,u?x=1&T1=T1,90AAA/BBB,m1,A,1.1.1.1,z1,r1,a = b,,2.5,310.15,,7.0,
e4,u?x=2&T1=T2,85CCC,m2,B,2.7.1.1,z2,r2,c = d,4.0,,298.15,0.25,,
e5,u?x=3&T1=T3,70DDD,,C,5.3.1.9,z3,r3,e = f,,0.3,303.15,,8.0,3.0
""",
    "curated": """\
id,reference,EC,description,K,K_prime,temperature,ionic_strength,p_h,p_mg,\
part,page,col l/r,table from top,entry nr,curator
e1,90AAA/BBB,1.1.1.1,a = b,,1.5,298.15,,7.0,,1,10,l,1,1,c1
e2,90AAA/BBB,1.1.1.1,a = b,,2.5,310.15,,7.0,,1,10,l,1,2,c2
e3,90AAA/BBB,1.1.1.1,a = b,,2.5,310.15,,7.0,,,,,,duplicate,c1
,85CCC,2.7.1.1,c = d,9.0,,298.15,0.25,,,1,10,r,1,1,c2
e4,85CCC,2.7.1.1,c = d,4.0,,298.15,0.25,,,1,10,r,1,2,c1
e5,70DDD,5.3.1.9,e = f,,0.3,303.15,,8.0,3.0,,,,,,
,99EEE,3.1.3.1,g = h,,7.0,298.15,,7.5,,1,12,l,1,1,c1
,99FFF,3.1.3.2,i = j,,8.0,298.15,,7.5,,1,12,l,2,1,c1
,99GGG,,k = l,,9.0,298.15,,7.5,,1,12,r,1,2,c2
,99GGG,,k = l,,9.5,310.15,,7.5,,1,12,r,1,1,c1
""",
    "manual_codes": """\
part,page,col l/r,table from top,table_code,description,reference
1,10,2,1,M0,c = d,85CCC
1,12,1,1,M1,g = h,99EEE
1,12,1,2,,i = j,99FFF
""",
    "table_comments": """\
part,page,col l/r,table from top,reference,manually spellchecked,comment
1,10,1,1,90AAA/BBB,yes,measured twice
1,12,1,1,99EEE,,
""",
}

MISSING_CODES_CSV = """\
part,page,col l/r,table from top,table_code,description,reference,curator
1,12,2,1,,k = l,99GGG,c2
"""

MISSING_COMMENTS_CSV = """\
part,page,col l/r,table from top,reference,manually spellchecked,comment
1,10,2,1,85CCC,,
1,12,1,2,99FFF,,
1,12,2,1,99GGG,,
"""


def load_grids():
    """Return each dataset as a list of rows of cells. Row 0 is the header."""
    return {
        name: list(csv.reader(text.splitlines()))
        for name, text in _CSV_BY_DATASET.items()
    }


def with_cell(dataset, row_index, header, value):
    grids = load_grids()
    grids[dataset][row_index][grids[dataset][0].index(header)] = value
    return grids


def with_duplicate_row(dataset, row_index):
    grids = load_grids()
    grids[dataset].append(grids[dataset][row_index])
    return grids


# For each fatal rule, a single data error that makes it the first rule to fail.
RULE_VIOLATION_CASES = {
    "marked_without_id": with_cell("curated", 3, "id", ""),
    "partial_position": with_cell("curated", 6, "part", "1"),
    "space_in_reference": with_cell("curated", 7, "reference", "99 EEE"),
    "non_numeric_position": with_cell("curated", 7, "page", "x"),
    "duplicate_id": with_cell("curated", 2, "id", "e1"),
    "inconsistent_table": with_cell("curated", 9, "EC", "1.1.1.1"),
    "entry_sequence": with_cell("curated", 9, "entry nr", "1"),
    "table_sequence": with_cell("curated", 8, "table from top", "3"),
    "column_domain": with_cell("curated", 8, "col l/r", "3"),
    "deleted_id": with_cell("curated", 6, "id", "e6"),
    "not_one_to_one": with_duplicate_row("curated", 3),
    "changed_value": with_cell("curated", 6, "p_mg", ""),
    "inconsistent_baseline_table": with_cell("baseline", 2, "method", ""),
    "duplicate_side_key": with_duplicate_row("table_comments", 1),
}
# A table moved to a new page column must be renumbered as that column's first table.
RULE_VIOLATION_CASES["column_domain"]["curated"][8][-3] = "1"


def as_workbook(snapshot_id, datasets):
    sheets = [
        (sheet, build_rows_xml(datasets[name]))
        for sheet, name in WORKBOOK_SHEETS.items()
    ]
    baseline = build_csv_bytes(datasets["baseline"])
    return [
        (snapshot_id, "workbook", build_workbook_bytes(sheets)),
        (snapshot_id, "baseline_csv", baseline),
    ]


def as_csv_files(snapshot_id, datasets):
    return [
        (snapshot_id, kind, build_csv_bytes(datasets[name]))
        for kind, name in CSV_KINDS.items()
        if name in datasets
    ]


def write_csv_tables(folder, datasets):
    folder.mkdir(exist_ok=True)
    for name, grid in datasets.items():
        (folder / f"{name}.csv").write_bytes(build_csv_bytes(grid))
    return str(folder)
