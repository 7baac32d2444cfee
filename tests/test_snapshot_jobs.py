"""Tests for the snapshot curation jobs: one violation per rule, and the outputs written for each snapshot."""

import pytest

from proofsheet.model import POSITION_COLUMNS, TABLE_KEY
from proofsheet.plans import snapshot_jobs
from proofsheet.plans.outcome import RuleFailure
from proofsheet.sources.tables import Tables
from tests.support import golden
from tests.support.files import source_files
from tests.support.tables import (
    to_multiset,
    get_current_version_folder,
    read_stored_rows,
    read_worklist_text,
    write_tables,
)


@pytest.mark.parametrize(
    ("job", "as_files"),
    [
        (snapshot_jobs.curate_workbooks, golden.as_workbook),
        (snapshot_jobs.curate_csv_snapshots, golden.as_csv_files),
    ],
)
def test_rule_violation_fails_only_affected_snapshot(spark, tmp_path, job, as_files):
    rule_by_snapshot = dict(enumerate(golden.RULE_VIOLATION_CASES, start=10))
    files = [
        *as_files(1, golden.load_grids()),
        *as_files(2, golden.load_grids())[:-1],
        *as_files(3, golden.with_cell("manual_codes", 0, "page", "Page")),
        *as_files(4, golden.load_grids())[-1:],
        *as_files(None, golden.load_grids()),
        *(
            file
            for snapshot_id, rule in rule_by_snapshot.items()
            for file in as_files(snapshot_id, golden.RULE_VIOLATION_CASES[rule])
        ),
    ]
    outcome = job(
        Tables(
            spark, write_tables(tmp_path / "input", source_files=source_files(files))
        ),
        str(tmp_path),
    )

    expected_failures = {2: "unusable_input", 3: "unusable_input", **rule_by_snapshot}
    assert to_multiset(outcome.table.collect()) == to_multiset(
        [
            (1, None, 2, 5, 1, 3),
            *(
                (snapshot_id, rule, *[None] * 4)
                for snapshot_id, rule in expected_failures.items()
            ),
        ]
    )
    with pytest.raises(RuleFailure, match="unusable_input"):
        outcome.enforce()

    findings = read_stored_rows(spark, tmp_path / "findings", "snapshot_id", "rule")
    assert {
        *expected_failures.items(),
        (1, "missing_page"),
        (1, "reentered_row"),
    } <= set(findings)
    assert [rule for snapshot_id, rule in findings if snapshot_id == 2] == [
        "unusable_input"
    ]
    for name, expected_csv in (
        ("missing_codes", golden.MISSING_CODES_CSV),
        ("missing_comments", golden.MISSING_COMMENTS_CSV),
    ):
        assert [
            path.name
            for path in get_current_version_folder(tmp_path / name).glob(
                "snapshot_id=*"
            )
        ] == ["snapshot_id=1"]
        assert read_worklist_text(tmp_path / name, "snapshot_id=1") == expected_csv


def test_rerun_overwrites_worklists_and_drops_stale_partitions(spark, tmp_path):
    def run_curation(name, files, **extra_tables):
        folder = write_tables(
            tmp_path / name, source_files=source_files(files), **extra_tables
        )
        return snapshot_jobs.curate_csv_snapshots(Tables(spark, folder), str(tmp_path))

    curated_chunks = [
        golden.load_grids()["curated"][:10],
        golden.load_grids()["curated"][::10],
    ]
    split_files = golden.as_csv_files(
        2, golden.load_grids() | {"curated": curated_chunks[0]}
    )
    split_files += golden.as_csv_files(2, {"curated": curated_chunks[1]})
    run_curation(
        "first", golden.as_csv_files(1, golden.load_grids()) + split_files
    ).enforce()
    assert (
        read_worklist_text(tmp_path / "missing_codes", "snapshot_id=2")
        == golden.MISSING_CODES_CSV
    )

    completed_grids = golden.load_grids()
    completed_grids["manual_codes"].append(["1", "12", "2", "1", "M2"])
    updated_files = golden.as_csv_files(1, completed_grids) + golden.as_csv_files(
        2, golden.RULE_VIOLATION_CASES["changed_value"]
    )
    waivers = [
        {"rule": "missing_page", "part_nr": 1},
        {"rule": "reentered_row", "id": "e4"},
    ]
    outcome = run_curation("second", updated_files, snapshot_waivers=waivers)

    assert outcome.figures == {"snapshots": 2, "failed_snapshots": 1}
    assert read_stored_rows(
        spark, tmp_path / "findings", "snapshot_id", "rule"
    ) == to_multiset([(2, "changed_value")])
    assert (
        read_worklist_text(tmp_path / "missing_codes", "snapshot_id=1")
        == golden.MISSING_CODES_CSV.splitlines(True)[0]
    )
    assert not (
        get_current_version_folder(tmp_path / "missing_codes") / "snapshot_id=2"
    ).exists()
    assert (
        read_worklist_text(tmp_path / "missing_comments", "snapshot_id=1")
        == golden.MISSING_COMMENTS_CSV
    )
    assert read_stored_rows(
        spark, tmp_path / "findings", "expected_number", "actual_number"
    ) == to_multiset([(3.0, None)])


# For each violation case, the (dataset, row, column, value) of the cells flagged by the rule under test.
EXPECTED_EVIDENCE = {
    "marked_without_id": [("curated", 3, "entry_nr", "duplicate")],
    "partial_position": [
        ("curated", 6, name, "1" if name == "part_nr" else None)
        for name in POSITION_COLUMNS
    ],
    "space_in_reference": [("curated", 7, "reference", "99 EEE")],
    "non_numeric_position": [("curated", 7, "page", "x")],
    "duplicate_id": [("curated", 2, "id", "e1")],
    "inconsistent_table": [
        ("curated", 9, "ec", "1.1.1.1"),
        ("curated", 10, "ec", None),
    ],
    "entry_sequence": [
        ("curated", 9, "entry_nr", "1"),
        ("curated", 10, "entry_nr", "1"),
    ],
    "table_sequence": [
        ("curated", 7, "table_nr", "1"),
        ("curated", 8, "table_nr", "3"),
    ],
    "column_domain": [("curated", 8, "col", "3")],
    "deleted_id": [("baseline", 5, "id", "e5")],
    "not_one_to_one": [
        ("curated", 3, "id", "e3"),
        ("curated", 11, "id", "e3"),
        ("baseline", 3, "id", "e3"),
    ],
    "changed_value": [("curated", 6, "p_mg", None)],
    "inconsistent_baseline_table": [
        ("baseline", row, "method", None if row == 2 else "m1") for row in (1, 2, 3)
    ],
    "duplicate_side_key": [
        ("table_comments", 3, name, "10" if name == "page" else "1")
        for name in TABLE_KEY
    ],
}


def test_evidence_lists_offending_cells_for_each_violation(spark, tmp_path):
    rule_by_snapshot = dict(enumerate(golden.RULE_VIOLATION_CASES, start=10))
    files = [
        *golden.as_workbook(1, golden.load_grids()),
        *golden.as_csv_files(2, golden.RULE_VIOLATION_CASES["duplicate_id"])[:-1],
    ]
    for snapshot_id, rule in rule_by_snapshot.items():
        header, *rows = golden.RULE_VIOLATION_CASES[rule]["curated"]
        files += golden.as_workbook(snapshot_id, golden.RULE_VIOLATION_CASES[rule])[:1]
        files += golden.as_csv_files(
            snapshot_id,
            golden.RULE_VIOLATION_CASES[rule] | {"curated": [header, *rows[:4]]},
        )
        files += golden.as_csv_files(snapshot_id, {"curated": [header, *rows[4:]]})
    tables = Tables(
        spark, write_tables(tmp_path / "input", source_files=source_files(files))
    )
    evidence = snapshot_jobs.explain_snapshots(tables, str(tmp_path)).table.collect()

    rule_evidence = [
        row for row in evidence if row.rule == rule_by_snapshot[row.snapshot_id]
    ]
    expected = [
        (name, rule, *cell)
        for name in ("workbook", "csv")
        for rule in EXPECTED_EVIDENCE
        for cell in EXPECTED_EVIDENCE[rule]
    ]
    assert to_multiset(row[1:7] for row in rule_evidence) == to_multiset(expected)
    assert {row[7:] for row in rule_evidence if row.rule == "changed_value"} == {
        (None, 5, None, 3.0)
    }
    assert {row[7:] for row in rule_evidence if row.rule != "changed_value"} == {
        (None,) * 4
    }
