"""Tests for reading downloaded files. All file contents, including the corrupt ones, are synthetic."""

import codecs
import os
import random
import zipfile
from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from proofsheet import cli
from proofsheet.plans import intake_jobs
from proofsheet.sinks.stored_table import StoredTable
from proofsheet.sources import decoding, ods
from proofsheet.sources.csv_tables import read_csv_table
from proofsheet.sources.downloads import scan_downloads
from proofsheet.sources.layouts import CSV_KINDS, MISSING_WORDS
from proofsheet.sources.tables import RawTables, Tables
from proofsheet.sources.tagged_exports import read_tagged_exports
from tests.support import golden
from tests.support.files import (
    cell_xml,
    build_csv_bytes,
    build_rows_xml,
    source_files,
    build_workbook_bytes,
)
from tests.support.tables import (
    append_parquet_file,
    to_multiset,
    read_stored_rows,
    write_tables,
)

SHEET_HEADER = golden.load_grids()["curated"][0]
EXPORT_HEADER = b"PMID,Title,Authors,Citation,First Author,Journal/Book,Publication Year,Create Date,PMCID,NIHMS ID,DOI"


def create_source_tables(spark, folder, files):
    return Tables(
        spark, write_tables(folder / "input", source_files=source_files(files))
    )


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.text(' \t\n<&"éa1', min_size=1), max_size=4), max_size=4))
def test_text_round_trips_through_workbook(grid):
    content = build_workbook_bytes(
        [
            ("other", build_rows_xml([["x"]])),
            ("wanted", build_rows_xml(grid)),
            ("wanted", build_rows_xml([["y"]])),
        ]
    )
    assert [
        list(cells) for _, _, cells in ods.iter_sheet_rows(content, {"wanted"})
    ] == grid


def test_workbook_cells_are_parsed_from_stored_values():
    row_xml = """<table:table-row table:number-rows-repeated="3">
        <table:table-cell office:value-type="float" office:value="0.123456"><text:p>0.12</text:p></table:table-cell>
        <table:table-cell office:value-type="float" office:value="12.0" table:number-columns-repeated="2"/>
        <table:table-cell office:value-type="percentage" office:value="1E+22"/>
        <table:covered-table-cell><text:p>hidden</text:p></table:covered-table-cell>
        <table:table-cell table:number-columns-repeated="2"/>
        <table:table-cell><office:annotation><text:p>note</text:p></office:annotation><text:p>a<text:s text:c="3"
            /><text:span>b<text:tab/></text:span>c</text:p><text:p/><text:p>d<text:line-break/>e</text:p>
        </table:table-cell>
        <table:table-cell table:number-columns-repeated="16000"/>
    </table:table-row>"""
    content = build_workbook_bytes(
        [("sheet", f"<table:table-row-group>{row_xml}</table:table-row-group>")]
    )
    expected_cells = [
        "0.123456",
        "12",
        "12",
        str(10**22),
        "",
        "",
        "",
        "a   b\tc\n\nd\ne",
    ]
    [(sheet_name, repeats, actual_cells)] = ods.iter_sheet_rows(content, {"sheet"})
    assert (sheet_name, repeats, list(actual_cells)) == (
        "sheet",
        3,
        expected_cells + [""] * 16_000,
    )


def test_row_numbering_expands_repeated_rows_and_skips_blank_rows(spark, tmp_path):
    def build_repeated_row(count, text):
        return f'<table:table-row table:number-rows-repeated="{count}">{cell_xml(text)}</table:table-row>'

    sheet_xml = (
        build_rows_xml([SHEET_HEADER])
        + build_repeated_row(2, "a")
        + build_repeated_row(9, "NA")
        + build_repeated_row(1, "b")
        + build_repeated_row(10**6, "")
    )
    grids = golden.load_grids()
    workbook = build_workbook_bytes(
        [
            ("table comments", build_rows_xml(grids["table_comments"])),
            ("actual data", sheet_xml),
            ("manually mapped table codes", build_rows_xml(grids["manual_codes"])),
        ]
    )
    tables = create_source_tables(spark, tmp_path, [(1, "workbook", workbook)])
    df = intake_jobs.load_workbook_sheets(tables, str(tmp_path)).table
    assert to_multiset(df.select("row_nr", "id").collect()) == to_multiset(
        [(1, "a"), (2, "a"), (3, "b")]
    )


def test_workbook_loads_with_extreme_repeat_counts_and_malformed_values(
    spark, tmp_path
):
    def build_row(cells, repeats=1):
        return f'<table:table-row table:number-rows-repeated="{repeats}">{cells}</table:table-row>'

    def build_blank_cells(count):
        return f'<table:table-cell table:number-columns-repeated="{count}"/>'

    def build_cell_with_spaces(count):
        return f'<table:table-cell><text:p>a<text:s text:c="{count}"/>b</text:p></table:table-cell>'

    decimal_comma_cell = (
        '<table:table-cell office:value-type="float" office:value="1,5"/>'
    )
    sheet_rows = [
        build_rows_xml([SHEET_HEADER]),
        build_row(build_blank_cells(3), repeats=10**15),
        build_row(
            build_cell_with_spaces(0)
            + build_blank_cells(10**12)
            + decimal_comma_cell
            + build_cell_with_spaces(10**15)
        ),
        build_row(cell_xml("never"), repeats=0),
        build_row(cell_xml("comma") + build_blank_cells(3) + decimal_comma_cell),
        build_row(cell_xml("many"), repeats=70_000),
    ]
    side_sheets = [
        ("table comments", "table_comments"),
        ("manually mapped table codes", "manual_codes"),
    ]
    sheets = [
        ("actual data", "".join(sheet_rows)),
        *(
            (sheet_name, build_rows_xml(golden.load_grids()[dataset]))
            for sheet_name, dataset in side_sheets
        ),
    ]
    tables = create_source_tables(
        spark, tmp_path, [(1, "workbook", build_workbook_bytes(sheets))]
    )
    df = intake_jobs.load_workbook_sheets(tables, str(tmp_path)).table

    assert to_multiset(df.select("row_nr", "id").collect()) == to_multiset(
        enumerate(["ab", "comma", *["many"] * 70_000], start=1)
    )
    assert read_stored_rows(
        spark, tmp_path / "workbook_sheets/rejected_cells", "column_name", "cell"
    ) == to_multiset([("k", "1,5")])


@pytest.mark.parametrize(
    "compression",
    [zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED, zipfile.ZIP_BZIP2, zipfile.ZIP_LZMA],
)
def test_decoder_does_not_raise_on_single_byte_corruption(compression):
    rng = random.Random(0)
    content = build_workbook_bytes(
        [("terms", build_rows_xml([["term", "weight"], ["a b", "1"]]))], compression
    )
    for offset in range(len(content)):
        for byte in (0, 255, content[offset] ^ 1, rng.randrange(256)):
            corrupted = content[:offset] + bytes([byte]) + content[offset + 1 :]
            [file_status] = decoding._decode_file(
                "terms_ods", corrupted, (), CSV_KINDS
            )[-1].to_pylist()
            assert file_status["problem"] or file_status["n_rows"] == 1


def test_csv_loader_maps_columns_by_header_and_preserves_text(spark, tmp_path):
    header = ["extra", "description", "K", "page", *SHEET_HEADER]
    long_text = "x" * 200_000
    grid = [
        header,
        ["", ' a, "b"\r\nc ', "-1.5e3", " 03"],
        ["only an extra cell"],
        [],
        *([""] + [null_marker] * 3 for null_marker in MISSING_WORDS),
        ["", " NA", "1,5", "l"] + [""] * len(SHEET_HEADER) + ["beyond the header"],
        ["", long_text, "1d"],
        ["", "", ".5"],
    ]
    tables = create_source_tables(
        spark, tmp_path, [(1, "sheet_csv", codecs.BOM_UTF8 + build_csv_bytes(grid))]
    )
    df = intake_jobs.load_csv_sheets(tables, str(tmp_path)).table

    assert to_multiset(
        df.select("row_nr", "description", "k", "page").collect()
    ) == to_multiset(
        [
            (1, ' a, "b"\r\nc ', -1500.0, " 03"),
            (2, " NA", None, "l"),
            (3, long_text, None, None),
            (4, None, 0.5, None),
        ]
    )
    rejected_df = StoredTable(spark, f"{tmp_path}/csv_sheets/rejected_cells").read()
    assert to_multiset(
        rejected_df.select("row_nr", "column_name", "cell").collect()
    ) == to_multiset([(2, "k", "1,5"), (3, "k", "1d")])


def test_baseline_load_extracts_table_codes_and_is_idempotent(spark, tmp_path):
    code_by_url = {
        "u&T1=A&T1=B&x=1": "B&x=1",
        "u&T1=": "",
        "plain": "plain",
        "NA": None,
    }
    grid = [
        golden.load_grids()["baseline"][0],
        *(["e1", url, "", "", "", "01.10"] for url in code_by_url),
    ]
    tables = create_source_tables(
        spark,
        tmp_path,
        [(None, "baseline_csv", build_csv_bytes(grid)), (2, "baseline_csv", b"\xff")],
    )
    intake_jobs.load_baseline_files(tables, str(tmp_path))
    df = intake_jobs.load_baseline_files(tables, str(tmp_path)).table
    assert to_multiset(
        df.select("row_nr", "table_code", "ec").collect()
    ) == to_multiset(
        (row_nr, code, "01.10")
        for row_nr, code in enumerate(code_by_url.values(), start=1)
    )


def test_side_sheets_load_identically_from_workbook_and_csv(spark, tmp_path):
    datasets = golden.with_cell("manual_codes", 1, "col l/r", "r")
    datasets["table_comments"][1][1::5] = [" 10.7", 'two\n"lines"']
    tables = create_source_tables(
        spark,
        tmp_path,
        golden.as_workbook(1, datasets) + golden.as_csv_files(2, datasets),
    )
    df = intake_jobs.load_side_sheets(tables, str(tmp_path)).table.drop("file_id")

    workbook_rows, csv_rows = (
        df.filter(f"snapshot_id = {n}").drop("snapshot_id").collect() for n in (1, 2)
    )
    assert to_multiset(workbook_rows) == to_multiset(csv_rows)
    assert len(csv_rows) == 5
    assert (
        "manual_codes",
        1,
        1,
        10,
        None,
        1,
        "M0",
        "c = d",
        "85CCC",
        None,
        None,
    ) in csv_rows
    assert (
        "table_comments",
        1,
        1,
        10,
        1,
        1,
        None,
        None,
        "90AAA/BBB",
        "yes",
        'two\n"lines"',
    ) in csv_rows


def test_invalid_files_are_quarantined_with_reason(spark, tmp_path):
    workbook = golden.as_workbook(1, golden.load_grids())[0][2]
    header = build_csv_bytes([SHEET_HEADER])
    cases = [
        ("workbook", workbook, 15, None),
        ("sheet_csv", header, 0, None),
        ("workbook", workbook[:-30], None, None),
        ("workbook", workbook[:60] + bytes(40) + workbook[100:], None, None),
        (
            "workbook",
            build_workbook_bytes(
                [("actual data", build_rows_xml(golden.load_grids()["curated"]))]
            ),
            None,
            None,
        ),
        ("workbook", build_workbook_bytes([("actual data", "<unclosed>")]), None, None),
        ("workbook", b"", None, None),
        ("sheet_csv", b"", None, 7),
        ("sheet_csv", b"<html>Sign in</html>", None, None),
        ("sheet_csv", header + b"e1\n" * 20_000 + b"\xff", None, None),
        ("sheet_csv", header.replace(b"EC", b"ec"), None, None),
        ("poem", header, None, 2),
    ]
    tables = create_source_tables(
        spark, tmp_path, [(1, kind, content) for kind, content, _, _ in cases]
    )
    report_df = intake_jobs.inspect_downloads(tables, str(tmp_path)).table

    assert to_multiset(report_df.collect()) == to_multiset(
        (file_id, kind, len(content), n_rows is not None, n_rows, duplicate_of)
        for file_id, (kind, content, n_rows, duplicate_of) in enumerate(cases, start=1)
    )
    errors_by_file_id = dict(
        read_stored_rows(spark, tmp_path / "quarantine", "file_id", "problem").keys()
    )
    assert sorted(errors_by_file_id) == list(range(3, 13))
    assert all(errors_by_file_id.values())
    assert errors_by_file_id[11] == "missing headers for curated: EC"


def test_search_exports_are_cast_to_schema_and_loaded_incrementally(spark, tmp_path):
    export = EXPORT_HEADER + (
        b'\r\n"12","A, b"," Abc A , ,Def B Jr.. ","","","","2007","2006/12/31","","","10.1/X"'
        b'\r\n"","No id",".","","","","99999999999","2021/02/29","","",""'
        b'\r\n"-5","Odd id","","","","","","2021/2/3","","",""\r\n'
    )
    tables = create_source_tables(
        spark, tmp_path, [(None, "search_csv", export), (None, "search_csv", b"")]
    )
    intake_jobs.load_search_exports(tables, str(tmp_path))
    append_parquet_file(
        tables.folder,
        "source_files",
        source_files([(None, "search_csv", EXPORT_HEADER + b"\n7")], first_id=3),
    )
    hits_df = intake_jobs.load_search_exports(tables, str(tmp_path)).table

    assert to_multiset(
        hits_df.select(
            "file_id", "pmid", "authors", "publication_year", "create_date"
        ).collect()
    ) == to_multiset(
        [
            (1, 12, ["Abc A", "Def B Jr."], 2007, date(2006, 12, 31)),
            (1, None, [], None, None),
            (1, None, None, None, None),
            (3, 7, None, None, None),
        ]
    )
    assert hits_df.select("search_name", "exported_at").distinct().collect() == [
        ("folder", datetime(2025, 1, 1))
    ]
    unusable_df, rejected_df = (
        StoredTable(spark, f"{tmp_path}/search_exports/{name}").read()
        for name in ("unusable_files", "rejected_cells")
    )
    assert unusable_df.select("file_id").collect() == [(2,)]
    assert to_multiset(
        rejected_df.select("row_nr", "column_name").collect()
    ) == to_multiset(
        [
            (2, "pmid"),
            (2, "publication_year"),
            (2, "create_date"),
            (3, "pmid"),
            (3, "create_date"),
        ]
    )


def test_scan_downloads_infers_file_kinds_and_snapshot_ids(spark, tmp_path):
    expected_kinds = {
        "7/any name.ods": "workbook",
        "7/baseline.csv": "baseline_csv",
        "may/sheet - actual data.csv": "sheet_csv",
        "may/sheet - table codes.csv": "codes_csv",
        "may/sheet - table metadata.csv": "comments_csv",
        "june/notes.csv": "unknown",
        "my search/export.csv": "search_csv",
    }
    for name, kind in expected_kinds.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(
            codecs.BOM_UTF8 + EXPORT_HEADER if kind == "search_csv" else b"text"
        )

    files = {
        row.file_name: row for row in scan_downloads(spark, str(tmp_path)).collect()
    }
    assert {name: row.kind for name, row in files.items()} == expected_kinds
    snapshots = {
        (name.partition("/")[0], row.snapshot_id) for name, row in files.items()
    }
    assert len(snapshots) == len({snapshot_id for _, snapshot_id in snapshots}) == 4
    assert {("7", 7), ("my search", None)} < snapshots


def test_csv_row_order_is_preserved_across_partitions(spark, configure, tmp_path):
    configure({"spark.sql.files.maxPartitionBytes": "2k"})
    for name, pmids in (("a.csv", range(1, 101)), ("b.csv", range(101, 1001))):
        grid = [
            ["doi", "pmid", "reference_code"],
            ["", "NA", ""],
            *(['a "b"', pmid, "n/a"] for pmid in pmids),
        ]
        (tmp_path / name).write_bytes(build_csv_bytes(grid))

    df = read_csv_table(
        spark, str(tmp_path), "identifier_map", line_breaks_in_cells=False
    )
    assert to_multiset(df.collect()) == to_multiset(
        (pmid, None, pmid, 'a "b"') for pmid in range(1, 1001)
    )
    with pytest.raises(ValueError, match="missing headers for curated: id"):
        read_csv_table(spark, str(tmp_path), "curated")


def test_multiline_csv_can_exceed_binary_file_max_length(spark, configure, tmp_path):
    configure(
        {
            "spark.sql.sources.binaryFile.maxLength": "1000",
            "spark.sql.files.maxPartitionBytes": "2k",
        }
    )
    cell = "é\r\n\nb\r"
    line_endings = ["\r\n", "\n", "\r"]
    records = "".join(
        f'{pmid},,"{cell}"{line_endings[pmid % 3]}' for pmid in range(1, 500)
    )
    (tmp_path / "a.csv").write_bytes(
        f"pmid,reference_code,doi\r\n{records}".encode("utf-8-sig")
    )
    (tmp_path / "b.csv").write_bytes(
        b'"extra\ncolumn",doi,reference_code,pmid\n,last,,500'
    )

    df = read_csv_table(spark, str(tmp_path), "identifier_map")
    assert to_multiset(df.collect()) == to_multiset(
        (pmid, None, pmid, cell if pmid < 500 else "last") for pmid in range(1, 501)
    )


@pytest.mark.parametrize("line_breaks", [True, False], ids=["whole", "split"])
def test_raw_csv_parsing_matches_intake_job(spark, tmp_path, caplog, line_breaks):
    grid = [
        ["K", "description", *SHEET_HEADER, "extra"],
        ["1,5", ' a, "b" ' + "\r\nc" * line_breaks, "e1"],
        [],
        ["NA", "n/a"],
        ["2", "é", *[""] * len(SHEET_HEADER), "x", "beyond the header"],
    ]
    content = codecs.BOM_UTF8 + build_csv_bytes(grid) + b'3,5" disk'
    ingested_df = intake_jobs.load_csv_sheets(
        create_source_tables(spark, tmp_path, [(1, "sheet_csv", content)]),
        str(tmp_path),
    ).table
    raw_tables = RawTables(spark, str(tmp_path), line_breaks_in_cells=line_breaks)

    (tmp_path / "curated.csv").write_bytes(content)
    assert to_multiset(raw_tables["curated"].collect()) == to_multiset(
        ingested_df.drop("file_id").collect()
    )
    assert "k reads as null in 1 rows, first in row 1, which has '1,5'" in caplog.text
    (tmp_path / "curated.csv").write_bytes(content + b"\xff")
    with pytest.raises(ValueError, match="utf-8"):
        raw_tables["curated"]


@pytest.mark.parametrize("option", ["--raw", "--split-csv"])
def test_detects_duplicate_pmids_formatted_as_floats(spark, tmp_path, option):
    (tmp_path / "identifier_map.csv").write_text(
        "reference_code,pmid,doi\n90AAA,123.0,\n90BBB,123.0,\n"
    )
    assert (
        cli.main(["audit-identifiers", option, str(tmp_path), str(tmp_path / "output")])
        == cli.EXIT_RULE_FAILED
    )


def test_file_is_not_reloaded_when_only_mtime_changes(spark, tmp_path):
    path = tmp_path / "input/1/baseline.csv"
    path.parent.mkdir(parents=True)
    path.write_bytes(build_csv_bytes(golden.load_grids()["baseline"]))
    tables = RawTables(spark, str(tmp_path / "input"))
    intake_jobs.load_baseline_files(tables, str(tmp_path))
    os.utime(path, (1e9, 1e9))
    assert intake_jobs.load_baseline_files(tables, str(tmp_path)).table.count() == 5


TAGGED_RECORD_TEMPLATE = """\
PMID- {pmid}
OWN - XYZ
DP  - 2019 Dec 31
TI  - A title that runs
      over two lines.
LID - S0000 [pii]
LID - 10.1/abc [doi]
AB  - It quotes
      PMID- 5 and
      TI  - another title.
FAU - Abc, Alex
AU  - Abc A Jr
AU  - van Déf B
CN  - The Study Group
TA  - J Test
CRDT- 2019/10/29 06:00

"""


def test_large_tagged_export_is_partitioned_on_record_boundaries(
    spark, configure, tmp_path
):
    configure({"spark.sql.files.maxPartitionBytes": "3k"})
    text = "".join(TAGGED_RECORD_TEMPLATE.format(pmid=pmid) for pmid in range(1, 101))
    (tmp_path / "windows.txt").write_bytes(
        codecs.BOM_UTF8 + text.replace("\n", "\r\n").encode()
    )
    (tmp_path / "bare.txt").write_text("\nPMID- 101")
    (tmp_path / "failed.txt").write_text("<html>Sign in</html>")

    fields = (
        "A title that runs over two lines.",
        "It quotes PMID- 5 and TI  - another title.",
        "Abc A Jr, van Déf B, The Study Group.",
        "J Test",
        2019,
        date(2019, 10, 29),
        "10.1/abc",
    )
    expected = [(pmid, *fields) for pmid in range(1, 101)] + [
        (pmid, *[None] * 7) for pmid in (101, None)
    ]
    result = intake_jobs.load_tagged_dump(
        Tables(spark, str(tmp_path)), str(tmp_path / "output")
    )
    assert to_multiset(result.table.collect()) == to_multiset(expected)
    assert result.figures == {"records_without_pmid": 1}
    assert (
        read_tagged_exports(spark, str(tmp_path / "windows.txt")).rdd.getNumPartitions()
        > 4
    )
