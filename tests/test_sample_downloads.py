"""Compare the intake queries with a pure-Python reader and each rule's reference SQL on the sample downloads."""

import re
from collections import defaultdict
from datetime import datetime

import duckdb
import pyarrow.parquet as pq
import pytest

from proofsheet.queries import audit_sql, cataloguing_sql, intake
from tests.support.plain_reader import read_file
from tests.support.tables import build_arrow_table, to_multiset


@pytest.fixture(scope="module")
def files(sample_folder):
    rows = (
        pq.read_table(f"{sample_folder}/source_files.parquet")
        .sort_by("file_id")
        .to_pylist()
    )
    return [row | {"datasets": read_file(row["kind"], row["content"])} for row in rows]


def get_loaded_rows(files, kinds, datasets):
    return [
        file | row | {"dataset": dataset, "row_nr": row_nr}
        for file in files
        if file["kind"] in kinds and file["datasets"]
        for dataset in datasets
        for row_nr, row in enumerate(file["datasets"].get(dataset, []), start=1)
    ]


def assert_rows_equal(df, expected):
    assert expected
    assert to_multiset(df.collect()) == to_multiset(
        [row.get(name) for name in df.columns] for row in expected
    )


@pytest.mark.parametrize(
    ("query", "kinds", "datasets"),
    [
        (intake.read_workbook_sheet, ["workbook"], ["curated"]),
        (intake.read_csv_sheet, ["sheet_csv"], ["curated"]),
        (
            intake.load_side_sheets,
            ["workbook", "codes_csv", "comments_csv"],
            ["manual_codes", "table_comments"],
        ),
    ],
)
def test_sheets_match_reference(spark, sample_folder, files, query, kinds, datasets):
    assert_rows_equal(
        query(spark, sample_folder), get_loaded_rows(files, kinds, datasets)
    )


def test_baseline_files_match_reference(spark, sample_folder, files):
    rows = get_loaded_rows(files, ["baseline_csv"], ["baseline"])
    expected = [
        row | {"table_code": row["url"] and row["url"].rpartition("&T1=")[2]}
        for row in rows
    ]
    assert_rows_equal(intake.read_baseline_files(spark, sample_folder), expected)


def test_search_exports_match_reference(spark, sample_folder, files):
    def parse_date(text):
        try:
            return datetime.strptime(
                re.fullmatch(r"\d{4}/\d\d/\d\d", text)[0], "%Y/%m/%d"
            ).date()
        except (TypeError, ValueError):
            return None

    rows = get_loaded_rows(files, ["search_csv"], ["search_hits"])
    for row in rows:
        row |= {
            name: int(row[name]) if (row[name] or "").isdigit() else None
            for name in ("pmid", "publication_year")
        }
        row |= {
            "search_name": row["file_name"].split("/")[0],
            "exported_at": row["fetched_at"],
        }
        row["create_date"] = parse_date(row["create_date"])
        if row["authors"]:
            names = (
                name.strip(" ")
                for name in row["authors"].strip(" ").removesuffix(".").split(",")
            )
            row["authors"] = [name for name in names if name]
    assert_rows_equal(intake.ingest_search_exports(spark, sample_folder), rows)


def test_intake_report_matches_reference(spark, sample_folder, files):
    first_id_by_content = {file["content"]: file["file_id"] for file in reversed(files)}
    expected = [
        file
        | {
            "n_bytes": len(file["content"]),
            "usable": file["datasets"] is not None,
            "n_rows": file["datasets"] and sum(map(len, file["datasets"].values())),
            "copy_of": (
                None
                if first_id_by_content[file["content"]] == file["file_id"]
                else first_id_by_content[file["content"]]
            ),
        }
        for file in files
    ]
    assert_rows_equal(intake.file_intake_report(spark, sample_folder), expected)


@pytest.mark.parametrize(
    ("query", "kinds"),
    [
        (intake.workbook_curation_run, {"workbook"}),
        (intake.csv_curation_run, {"sheet_csv", "codes_csv", "comments_csv"}),
    ],
)
def test_batch_run_matches_per_snapshot_reference_audit(
    spark, sample_folder, files, query, kinds
):
    required_kinds = kinds | {"baseline_csv"}
    expected = []
    for snapshot_id in {
        file["snapshot_id"] for file in files if file["kind"] in kinds
    } - {None}:
        snapshot_files = [
            file
            for file in files
            if file["snapshot_id"] == snapshot_id and file["kind"] in required_kinds
        ]
        is_usable = {file["kind"] for file in snapshot_files} == required_kinds and all(
            file["datasets"] for file in snapshot_files
        )
        expected.append(
            {"snapshot_id": snapshot_id}
            | (
                run_reference_audit(snapshot_files)
                if is_usable
                else {"failed_rule": "unusable_input"}
            )
        )
    assert_rows_equal(query(spark, sample_folder), expected)


def run_reference_audit(snapshot_files):
    tables = defaultdict(list, waivers=[])
    for file in snapshot_files:
        for name, rows in file["datasets"].items():
            tables[name] += rows
    with duckdb.connect() as conn:
        for name, rows in tables.items():
            conn.from_arrow(build_arrow_table(name, rows)).create(name)
        rule_results = conn.sql(audit_sql.FULL_CURATION_RUN).fetchall()
        if failed_rules := [
            rule for rule, _, _, _, stops_run in rule_results if stops_run
        ]:
            return {"failed_rule": failed_rules[0]}
        return {
            "n_warnings": sum(n_findings for _, _, _, n_findings, _ in rule_results),
            "n_tables": len(conn.sql(cataloguing_sql.BUILD_TABLE_CATALOG).fetchall()),
            "n_missing_codes": len(
                conn.sql(cataloguing_sql.MISSING_CODES_WORKLIST).fetchall()
            ),
            "n_missing_comments": len(
                conn.sql(cataloguing_sql.MISSING_COMMENTS_WORKLIST).fetchall()
            ),
        }
