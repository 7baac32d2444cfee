"""Tests for the batch jobs' outputs, reported metrics and behaviour on reruns."""

import csv
import io
import json

import pytest

from proofsheet import cli
from proofsheet.plans import citation_jobs, literature_jobs, sheet_jobs
from proofsheet.plans.outcome import RuleFailure
from proofsheet.queries import audit_sql, cataloguing_sql, identifiers_sql, review_sql
from proofsheet.sinks.stored_table import StoredTable
from proofsheet.sources.tables import RawTables, Tables
from tests.support import golden
from tests.support.tables import (
    to_multiset,
    get_current_version_folder,
    run_sql,
    read_stored_rows,
    read_worklist_text,
    write_tables,
)


@pytest.fixture
def awkward(spark, awkward_folder):
    return Tables(spark, awkward_folder)


def get_sql_rows(sql, tables):
    return to_multiset(run_sql(sql, tables.folder)[1])


def test_cli_publishes_worklists_only_when_validation_passes(spark, tmp_path, capsys):
    output = tmp_path / "output"

    def run_curate(name, datasets):
        return cli.main(
            [
                "curate",
                "--raw",
                golden.write_csv_tables(tmp_path / name, datasets),
                str(output),
            ]
        )

    assert run_curate("clean", golden.load_grids()) == 0
    assert json.loads(capsys.readouterr().out) == {"failed_rule": None}

    assert (
        run_curate("broken", golden.with_cell("curated", 8, "reference", "99 FFF"))
        == cli.EXIT_RULE_FAILED
    )
    assert "space_in_reference" in capsys.readouterr().err
    assert read_worklist_text(output / "missing_codes") == golden.MISSING_CODES_CSV
    assert (
        read_worklist_text(output / "missing_comments") == golden.MISSING_COMMENTS_CSV
    )
    assert read_stored_rows(
        spark, output / "findings", "rule", "row_ord", "page"
    ) == to_multiset(
        [
            ("space_in_reference", 8, None),
            ("missing_page", None, 11),
            ("reentered_row", 4, None),
        ]
    )


def test_cli_runs_queries_and_feeds(spark, awkward, tmp_path):
    assert (
        cli.main(["query", "count_incomplete_rows", awkward.folder, str(tmp_path)]) == 0
    )
    assert read_stored_rows(
        spark, tmp_path / "count_incomplete_rows", "*"
    ) == get_sql_rows(audit_sql.COUNT_INCOMPLETE_ROWS, awkward)
    assert cli.main(["follow-screening", awkward.folder, str(tmp_path)]) == 0
    assert StoredTable(spark, f"{tmp_path}/article_status").exists()


def test_audit_writes_positioned_rows_and_counts_incomplete_rows(
    spark, awkward, tmp_path
):
    outcome = sheet_jobs.audit_sheet(awkward, str(tmp_path))
    columns, [counts] = run_sql(audit_sql.COUNT_INCOMPLETE_ROWS, awkward.folder)
    assert outcome.figures == dict(zip(columns, counts))
    assert outcome.failed_rule == "marked_without_id"
    assert read_stored_rows(spark, tmp_path / "positioned_rows", "*") == get_sql_rows(
        audit_sql.POSITIONED_ROWS, awkward
    )


def test_restore_syncs_sheet_with_baseline(spark, tmp_path):
    baseline_row = {"id": "e1", "reference": "90AAA", "k": 1.0}
    curated = [
        baseline_row | {"reference": "90AAB", "k": None, "p_h": float("nan")},
        baseline_row | {"id": None},
    ]
    edited_tables = Tables(
        spark,
        write_tables(tmp_path / "edited", baseline=[baseline_row], curated=curated),
    )
    assert sheet_jobs.reconcile_sheet(edited_tables, str(tmp_path)).figures == {
        "in_sync": False
    }

    rows = [
        row.asDict()
        for row in sheet_jobs.restore_sheet(
            edited_tables, str(tmp_path)
        ).table.collect()
    ]
    assert read_stored_rows(spark, tmp_path / "restored_cells", "*") == to_multiset(
        [
            (1, "e1", "reference", "90AAB", "90AAA", None, None),
            (1, "e1", "k", None, None, None, 1.0),
        ]
    )
    restored_tables = Tables(
        spark,
        write_tables(tmp_path / "restored", baseline=[baseline_row], curated=rows),
    )
    outcome = sheet_jobs.reconcile_sheet(restored_tables, str(tmp_path))
    assert outcome.figures == {"in_sync": True}
    assert [row.rule for row in outcome.enforce().collect()] == ["reentered_row"]


def test_catalog_job_reports_violations_in_baseline_and_manual_codes(
    spark, awkward, tmp_path
):
    sheet_jobs.build_catalog(awkward, str(tmp_path))
    inconsistent_tables = get_sql_rows(
        audit_sql.CHECK_INCONSISTENT_BASELINE_TABLE, awkward
    )
    duplicate_keys = get_sql_rows(
        f"FROM ({audit_sql.CHECK_DUPLICATE_SIDE_KEY}) WHERE dataset = 'manual_codes'",
        awkward,
    )
    assert (
        read_stored_rows(spark, tmp_path / "inconsistent_baseline_tables", "*")
        == inconsistent_tables
    )
    assert (
        read_stored_rows(spark, tmp_path / "repeated_code_keys", "*") == duplicate_keys
    )


def test_individual_worklists_are_exported_despite_findings(spark, tmp_path):
    tables = RawTables(
        spark,
        golden.write_csv_tables(
            tmp_path / "input", golden.RULE_VIOLATION_CASES["duplicate_side_key"]
        ),
    )
    sheet_jobs.export_missing_codes(tables, str(tmp_path))
    sheet_jobs.export_missing_comments(tables, str(tmp_path))
    assert read_worklist_text(tmp_path / "missing_codes") == golden.MISSING_CODES_CSV
    assert (
        read_worklist_text(tmp_path / "missing_comments") == golden.MISSING_COMMENTS_CSV
    )
    assert read_stored_rows(
        spark, tmp_path / "repeated_comment_keys", "row_ord", "first_row_ord"
    ) == to_multiset([(3, 1)])


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (sheet_jobs.merge_worklists, cataloguing_sql.MERGE_WORKLISTS_INTO_SIDE_TABLES),
        (citation_jobs.backfill_identifiers, identifiers_sql.BACKFILL_IDENTIFIER_MAP),
    ],
    ids=["worklists", "identifiers"],
)
def test_merge_is_idempotent(awkward, tmp_path, job, sql):
    job(awkward, str(tmp_path))
    assert to_multiset(job(awkward, str(tmp_path)).table.collect()) == get_sql_rows(
        sql, awkward
    )


def test_second_merge_applies_new_curator_entries(spark, empty_folder, tmp_path):
    def run_merges(name, datasets, map_rows):
        identifiers = {"identifier_map": [["reference_code", "pmid", "doi"], *map_rows]}
        folder = golden.write_csv_tables(tmp_path / name, datasets | identifiers)
        tables = RawTables(spark, folder, results=f"{tmp_path}/corpus")
        codes_df = sheet_jobs.merge_worklists(tables, str(tmp_path)).table.filter(
            "dataset = 'manual_codes'"
        )
        identifier_map_df = citation_jobs.backfill_identifiers(
            tables, str(tmp_path)
        ).table
        return (
            codes_df.filter("reference = '99GGG'")
            .select("table_code", "is_new")
            .collect(),
            identifier_map_df.filter("reference_code = '85CCC'")
            .select("pmid", "action")
            .collect(),
        )

    StoredTable(spark, f"{tmp_path}/corpus/articles").replace(
        Tables(spark, empty_folder)["articles"]
    )
    assert run_merges("first", golden.load_grids(), []) == (
        [(None, True)],
        [(None, "inserted")],
    )
    updated_grids = golden.load_grids()
    updated_grids["manual_codes"].append(["1", "12", "2", "1", "M2", "k = l", "99GGG"])
    assert run_merges("second", updated_grids, [["85CCC", "7", ""]]) == (
        [("M2", False)],
        [(7, "kept")],
    )


def test_every_positioned_row_is_either_released_or_quarantined(
    spark, awkward, tmp_path
):
    released_rows = (
        sheet_jobs.publish_release(awkward, str(tmp_path))
        .table.select("row_ord")
        .collect()
    )
    quarantined_rows = StoredTable(spark, f"{tmp_path}/held_back").read().collect()
    assert to_multiset(
        released_rows + [(row.row_ord,) for row in quarantined_rows]
    ) == get_sql_rows(f"SELECT row_ord FROM ({audit_sql.POSITIONED_ROWS})", awkward)
    assert all(row.broken_rules for row in quarantined_rows)


def test_reaudit_replaces_stored_findings(spark, tmp_path):
    timestamps = dict.fromkeys(["saved_at", "received_at"], 0)
    revisions = [
        {
            "revision_id": 1,
            "row_ord": 1,
            "deleted": False,
            "reference": "90AAA",
            **timestamps,
        },
        {"revision_id": 2, "row_ord": 3, "deleted": False, "page": "4", **timestamps},
    ]
    folder = write_tables(
        tmp_path / "input",
        curated=[{"reference": "90 AAA"}] * 2,
        sheet_revisions=revisions,
    )
    sheet_jobs.audit_sheet(Tables(spark, folder), str(tmp_path))
    sheet_jobs.reaudit_sheet(Tables(spark, folder), str(tmp_path))
    assert read_stored_rows(
        spark, tmp_path / "sheet_findings", "rule", "row_ord"
    ) == to_multiset([("space_in_reference", 2), ("partial_position", 3)])


def test_identifier_audit_fails_only_on_exact_duplicates(spark, tmp_path):
    def run_audit(name, dois):
        folder = write_tables(
            tmp_path / name, identifier_map=[{"doi": doi} for doi in dois]
        )
        return citation_jobs.audit_identifiers(Tables(spark, folder), str(tmp_path))

    assert run_audit("clean", ["10.1/a", "10.1/A", None, None]).enforce().isEmpty()
    outcome = run_audit("clashing", ["10.1/a", "10.1/a"])
    assert outcome.figures == {
        "rows_sharing_reference_code": 0,
        "rows_sharing_pmid": 0,
        "rows_sharing_doi": 2,
    }
    with pytest.raises(RuleFailure, match="duplicate_identifier"):
        outcome.enforce()


def test_review_partitions_hits_by_search_and_sorts_queues_by_rank(
    spark, awkward, tmp_path
):
    outcome = literature_jobs.review_literature(awkward, str(tmp_path))

    for name, n_hits in outcome.figures["hits"].items():
        expected = get_sql_rows(
            f"SELECT pmid FROM ({review_sql.SEARCH_CORPUS}) WHERE search_name = '{name}'",
            awkward,
        )
        partition_folder = (
            get_current_version_folder(tmp_path / "corpus_hits") / f"search_name={name}"
        )
        assert (
            to_multiset(
                spark.read.parquet(str(partition_folder)).select("pmid").collect()
            )
            == expected
        )
        assert n_hits == len(expected)
    for status in ("pending_title", "pending_abstract"):
        ranked_sql = f"SELECT pmid FROM ({review_sql.LITERATURE_REVIEW_RUN}) WHERE status = '{status}' ORDER BY queue_rank"
        queue = csv.DictReader(io.StringIO(read_worklist_text(tmp_path / status)))
        assert [(int(row["pmid"]),) for row in queue] == run_sql(
            ranked_sql, awkward.folder
        )[1]


def test_pool_searches_quarantines_hits_without_pmid(spark, awkward, tmp_path):
    literature_jobs.pool_searches(awkward, str(tmp_path))
    expected = get_sql_rows("FROM search_hits WHERE pmid IS NULL", awkward)
    assert read_stored_rows(spark, tmp_path / "hits_without_pmid", "*") == expected
