"""Test each query against expected rows derived by hand from its intended behavior, independently of its SQL."""

from concurrent.futures import ThreadPoolExecutor
from math import ceil

import pytest

from proofsheet.curation.findings import RULES
from proofsheet.queries.registry import QUERIES
from tests.support.small_project import (
    ADDED,
    BROKEN,
    INTACT,
    MONDAY,
    REPRINT,
    TABLES,
    TUESDAY,
)
from tests.support.tables import to_multiset, write_tables

REJECTED_ROWS = range(3, 8)
NULL_POSITION = (None,) * 4
SHEET_FINDINGS = {
    ("marked_without_id", "error", 7, *NULL_POSITION, None): "remaining",
    ("partial_position", "error", 10, *NULL_POSITION, None): "fixed",
    ("space_in_reference", "error", 8, *NULL_POSITION, None): "fixed",
    ("non_numeric_position", "error", 11, *NULL_POSITION, "page"): "remaining",
    ("duplicate_id", "error", 9, *NULL_POSITION, None): "remaining",
    ("column_domain", "error", 8, *NULL_POSITION, None): "remaining",
    ("column_domain", "error", 9, *NULL_POSITION, None): "remaining",
    ("inconsistent_table", "error", None, *BROKEN, "reference"): "fixed",
    ("entry_sequence", "error", None, *BROKEN, None): "remaining",
    ("table_sequence", "error", None, 1, 12, 2, None, None): "remaining",
    ("missing_page", "warning", None, 1, 11, None, None, None): "remaining",
}

# For queries with wide output, compare only these columns.
COLUMNS = {
    "full_curation_run": "rule n_findings stops_run",
    "curation_findings": "rule",
    "positioned_rows": "row_ord part_nr page col table_nr entry_nr",
    "table_minority_cells": "row_ord column_name cell suggested n_support",
    "added_measurements": "row_ord k_prime in_new_table",
    "restore_protected_values": "k_prime n_restored",
    "enrich_positioned_rows": "row_ord method table_code code_source",
    "build_table_catalog": "part_nr page col table_nr row_ord reference curator method table_code comment",
    "publish_curated_release": "row_ord table_code comment pmid doi",
    "merge_worklists_into_side_tables": "dataset row_ord is_new part_nr page col table_nr",
    "stream_sheet_upsert": "row_ord revision_id",
}

N_FINDINGS = dict.fromkeys(RULES, 1) | {
    "column_domain": 2,
    "not_one_to_one": 2,
    "reentered_row": 3,
}

EXPECTED = {
    "full_curation_run": [
        (rule, n, rule == "marked_without_id") for rule, n in N_FINDINGS.items()
    ],
    "curation_findings": [(rule,) for rule, n in N_FINDINGS.items() for _ in range(n)],
    "audit_sheet": list(SHEET_FINDINGS),
    "positioned_rows": [
        *((row, *INTACT, row) for row in (1, 2, 3)),
        *[(5, *ADDED, 1), (6, *REPRINT, 1), (8, *BROKEN, 2), (9, *BROKEN, 2)],
    ],
    "count_incomplete_rows": [(12, 4, 2, 1, 1, 7, 1)],
    "check_marked_without_id": [(7, "85DEF", "duplicate")],
    "check_partial_position": [(10, None, None, "2", None, None, None, None, 4)],
    "check_space_in_reference": [(8, "x", "85 DEF")],
    "check_non_numeric_position": [(11, "page", "12a")],
    "check_column_domain": [(8, "x", 2, 1, 3), (9, "x", 2, 1, 3)],
    "check_duplicate_id": [(9, "x", 8, 2)],
    "check_inconsistent_table": [(*BROKEN, "reference", 2, 2)],
    "table_minority_cells": [(9, "reference", "85DEF", "85 DEF", 1)],
    "check_entry_sequence": [(*BROKEN, 2, 1, 2, 2)],
    "check_table_sequence": [(1, 12, 2, 2, 1, 3)],
    "check_missing_page": [(1, 11)],
    "check_inconsistent_baseline_table": [("A", "method", 2, 3)],
    "check_duplicate_side_key": [("table_comments", 2, *INTACT, 1)],
    "waiver_usage": [
        ("marked_without_id", "70GHI", *NULL_POSITION, 1, 1),
        ("missing_page", None, 2, None, None, None, 2, 0),
    ],
    "curator_scorecard": [
        ("ann", 3, 3, 0, 0, 0, 0),
        ("", 3, 0, 0, 2, 2, 1),
        ("bo", 6, 4, 2, 4, 3, 0),
    ],
    "reconcile_with_baseline": [
        ("deleted_id", "error", "e5", None, None, None),
        ("not_one_to_one", "error", "x", None, None, None),
        ("not_one_to_one", "error", None, None, None, None),
        ("changed_value", "error", "e4", 4, 4, "k_prime"),
        ("reentered_row", "warning", "e5", 5, 5, None),
        ("reentered_row", "warning", "e5", 6, 5, None),
        ("reentered_row", "warning", None, 12, 6, None),
    ],
    "restore_protected_values": [
        (4, 1),
        *((value, 0) for value in (1, 2, 900, 5, 5, 5.5, 8, 9, None, None, 6)),
    ],
    "check_deleted_id": [("e5", 5, "85DEF")],
    "check_not_one_to_one": [("x", 0, 2), (None, 1, 0)],
    "check_changed_value": [(4, 4, "k_prime", "e4", None, None, 4.0, 450.0)],
    "check_reentered_row": [
        (5, 5, None, "e5", "85DEF"),
        (6, 5, None, "e5", "85DEF"),
        (12, 6, None, None, "70GHI"),
    ],
    "near_reentered_rows": [(7, 5, "k_prime", 5.5, 5.0)],
    "added_measurements": [(5, 5.0, True), (6, 5.0, True)],
    "natural_key_matches": [
        *((row, 1, True, None) for row in (1, 2, 3)),
        *((row, 0, False, None) for row in (4, 7, 8, 9, 10, 11)),
        *[(5, 1, False, "e5"), (6, 1, False, "e5"), (12, 1, False, None)],
    ],
    "baseline_coverage": [
        ("90ABC", 4, 0, 3, 0, 1, 0),
        ("85DEF", 1, 0, 0, 0, 0, 1),
        ("70GHI", 1, 1, 0, 0, 0, 0),
    ],
    "verify_duplicate_marks": [(7, None, 0, None)],
    "unmarked_duplicates": [(6, None, 5, 2)],
    "reprinted_tables": [(*REPRINT, *ADDED, 1)],
    "build_table_catalog": [
        (*INTACT, 1, "90ABC", "Ann", "m", "A", ""),
        (*ADDED, 5, "85DEF", "bo", None, None, ""),
        (*REPRINT, 6, "85DEF", "bo", None, "M3", ""),
        (*BROKEN, 8, "85 DEF", "bo", None, None, ""),
    ],
    "missing_codes_worklist": [
        (*ADDED, None, "b", "85DEF", "bo"),
        (*BROKEN, None, "d", "85 DEF", "bo"),
    ],
    "missing_comments_worklist": [
        (*ADDED, "85DEF", "", ""),
        (*REPRINT, "85DEF", "", ""),
        (*BROKEN, "85 DEF", "", ""),
    ],
    "merge_worklists_into_side_tables": [
        *(
            ("manual_codes", row, False, *key)
            for row, key in enumerate([INTACT, REPRINT], start=1)
        ),
        *(("manual_codes", None, True, *key) for key in (ADDED, BROKEN)),
        *(
            ("table_comments", row, False, *key)
            for row, key in enumerate([INTACT, INTACT, (9, 9, 9, 9)], start=1)
        ),
        *(("table_comments", None, True, *key) for key in (ADDED, REPRINT, BROKEN)),
    ],
    "publish_curated_release": [
        *((row, "A", "Measured twice", 1, "10.1/A") for row in (1, 2, 3)),
        *[(5, None, None, None, None), (6, "M3", None, None, None)],
    ],
    "baseline_table_codes": [
        ("A", 3, 1, 1, 1, False),
        ("B", 1, 1, 1, 3, False),
        ("plain", 1, 1, 1, 5, True),
    ],
    "enrich_positioned_rows": [
        *[
            (1, "m", "A", "baseline"),
            (2, "n", "A", "baseline"),
            (3, "m", "B", "baseline"),
            (6, None, "M3", "manual"),
        ],
        *((row, None, None, "none") for row in (5, 8, 9)),
    ],
    "side_row_conflicts": [
        ("manual_codes", 1, "code_overridden", "M1", "A"),
        ("manual_codes", 2, "reference_differs", "85DEG", "85DEF"),
        ("table_comments", 3, "no_table", None, None),
    ],
    "suggest_table_codes": [(*ADDED, 1, "plain", 1), (*BROKEN, 0, None, 0)],
    "suggest_positions": [(4, "A", *INTACT, 2, 1)],
    "table_code_clusters": [(*INTACT, "A", 1, 2)],
    "measurement_outliers": [(3, *INTACT, 900.0, 2.0, "high")],
    "curation_progress": [
        ("page", 1, 10, 1, 3, 0, 1, 1, 1),
        ("page", 1, 12, 2, 2, 2, 1, 0, 0),
        ("page", 2, 1, 1, 2, 0, 0, 0, 0),
        ("part", 1, None, 3, 5, 2, 2, 1, 1),
        ("part", 2, None, 1, 2, 0, 0, 0, 0),
        ("all", None, None, 4, 7, 2, 2, 1, 1),
    ],
    "comment_spelling_suspects": [(2, *INTACT, ["twise"], 3)],
    "reaction_coverage": [("r1", 4, 1, None, None, None, None, 30.0)],
    "audit_identifier_map": [
        (row, name, 2, "90ABC", 1, "10.1/A")
        for row in (1, 4)
        for name in ("reference_code", "pmid", "doi")
    ],
    "backfill_identifier_map": [
        *((row, "90ABC", 1, "10.1/A", "kept") for row in (1, 4)),
        (2, "85DEF", None, None, "kept"),
        (3, "07KLM/VAN2", 1, "10.1/a ", "pmid_filled"),
        (None, "70GHI", None, None, "inserted"),
    ],
    "shared_doi_ignoring_case": [
        *((row, "90ABC", 1, "10.1/A", "10.1/a", 3, 2) for row in (1, 4)),
        (3, "07KLM/VAN2", None, "10.1/a ", "10.1/a", 3, 2),
    ],
    "identifier_clusters": [
        (1, 1, 2, 1, 1, 1),
        (4, 1, 2, 1, 1, 1),
        (2, 2, 1, 1, 0, 0),
        (3, 3, 1, 1, 0, 1),
    ],
    "resolve_reference_codes": [
        *((row, "90ABC", "resolved", 1, "10.1/A") for row in (1, 2, 3, 4)),
        *((row, "85DEF", "no_identifier", None, None) for row in (5, 6, 7, 9)),
        *((row, None, "no_reference", None, None) for row in (10, 11)),
        *[(8, "85 DEF", "unmapped", None, None), (12, "70GHI", "unmapped", None, None)],
    ],
    "suggest_pmids_for_codes": [(3, 2, "07KLM/VAN2", 1, False)],
    "verify_map_against_articles": [
        (row, "90ABC", 1, True, "90ABC", True, True) for row in (1, 4)
    ],
    "parse_reference_codes": [
        ("90ABC", True, 90, "ABC", None, "", 10),
        ("85DEF", True, 85, "DEF", None, "", 6),
        ("70GHI", True, 70, "GHI", None, "", 2),
        ("07KLM/VAN2", True, 7, "KLM", "VAN", "2", 1),
        ("85 DEF", False, None, None, None, None, 1),
    ],
    "derive_reference_codes": [
        (1, "90ABC", 1),
        (2, "07KLM/VAN", 1),
        *((pmid, None, None) for pmid in range(3, 9)),
    ],
    "reference_typo_candidates": [("85 DEF", 1, 1, "85DEF"), ("70GHI", 1, 0, None)],
    "literature_review_run": [
        (2, "Keq", ["keq"], "accepted", 0.0, None),
        (8, "Energy of reaction", ["energy_of_reaction"], "pending_title", 2.0, 1),
    ],
    "search_corpus": [
        ("keq", 2, "Keq", 2007),
        ("energy_of_reaction", 8, "Energy of reaction", None),
    ],
    "count_search_hits": [
        ("keq", MONDAY, 3, 1, 2, 1),
        ("keq", TUESDAY, 2, 0, 2, 0),
        ("other", TUESDAY, 2, 0, 2, 0),
    ],
    "pool_search_results": [
        (1, ["keq"], 2, MONDAY, TUESDAY, "Renamed", None),
        (2, ["keq", "other"], 2, TUESDAY, TUESDAY, None, None),
        (3, ["keq"], 1, MONDAY, MONDAY, None, None),
        (9, ["other"], 1, TUESDAY, TUESDAY, None, None),
    ],
    "search_overlap": [("keq", "other", 3, 2, 1, 0.25)],
    "search_export_changes": [
        ("keq", TUESDAY, 2, MONDAY, "added"),
        ("keq", TUESDAY, 3, MONDAY, "dropped"),
    ],
    "screening_funnel": [
        *[
            ("pending_title", 1, 0.25),
            ("rejected_title", 0, 0.0),
            ("pending_abstract", 0, 0.0),
        ],
        *[("rejected_abstract", 1, 0.25), ("accepted", 2, 0.5)],
    ],
    "search_yield": [("keq", 3, 3, 2, 1, 2 / 3, 1.0), ("other", 2, 1, 1, 0, 1.0, 0.5)],
    "new_literature_worklist": [(2, "Keq", 2007, "10.2/b", "07KLM/VAN", False)],
    "score_by_terms": [
        (1, 0, 0, 1),
        (2, 0, 0, 2),
        (8, 1, 2.0, 3),
        *((pmid, 2, 3.0, pmid + 1) for pmid in REJECTED_ROWS),
    ],
    "exclusion_term_review": [("mouse", 5, 0, 1, 1.0), ("mouse model", 5, 0, 0, 1.0)],
    "screening_recall_curve": [
        (percent, ceil(7 * percent / 100), *((1, 0.5) if percent < 15 else (2, 1.0)))
        for percent in range(5, 101, 5)
    ],
    "mine_exclusion_terms": [
        ("model", 1, 5, 0, 2.890372),
        ("mouse", 2, 5, 0, 2.890372),
    ],
    "approx_frequent_rejected_phrases": [("mouse model", 5)],
    "predict_interest": [(8, 1, 49 / 113)],
    "sheet_snapshot_diff": [
        (8, "changed", ["reference"]),
        (10, "removed", []),
        (13, "added", []),
    ],
    "reaudit_after_revisions": [
        (*finding, state) for finding, state in SHEET_FINDINGS.items()
    ],
    "stream_sheet_upsert": [
        (8, 1),
        (13, 3),
        *((row, None) for row in (1, 2, 3, 4, 5, 6, 7, 9, 11, 12)),
    ],
    "stream_revision_audit": [
        (1, "column_domain", 8, MONDAY, "bo"),
        (3, "changed_value", 13, TUESDAY, "Ann"),
    ],
    "stream_table_integrity": [
        *[(*INTACT, 3, True, True), (*ADDED, 1, True, True)],
        *[(*REPRINT, 1, True, True), (*BROKEN, 2, False, True)],
    ],
    "stream_daily_activity": [
        (MONDAY.date(), "bo", 2, 2, 1, 1),
        (TUESDAY.date(), "ann", 1, 1, 0, 0),
    ],
    "stream_new_search_hits": [(9, TUESDAY, "other", 1)],
    "stream_screening_status": [
        *[(1, "accepted", 1, 1), (2, "accepted", 3, 2)],
        *((pmid, "rejected_abstract", pmid + 1, 1) for pmid in REJECTED_ROWS),
    ],
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Run the selected queries in a thread pool and yield their futures, keyed by query name."""
    folder = write_tables(tmp_path_factory.mktemp("small"), **TABLES)

    def run_query(name):
        return (
            QUERIES[name](spark, folder)
            .select(*COLUMNS.get(name, "*").split())
            .collect()
        )

    query_names = (
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    )
    with ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(run_query, name) for name in query_names}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(results, name):
    assert to_multiset(results[name].result()) == to_multiset(EXPECTED[name])
