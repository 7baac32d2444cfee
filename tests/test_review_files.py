"""Tests for the jobs that turn review files into screening queues. All test data, valid or malformed, is synthetic."""

import codecs
import csv
import io
from datetime import date, datetime

import pytest

from proofsheet.literature.search import Search, search_corpus
from proofsheet.plans import literature_jobs, review_file_jobs
from proofsheet.sources.layouts import SEARCH_HEADERS
from proofsheet.sources.tables import RawTables, Tables
from tests.support.files import build_csv_bytes, build_rows_xml, build_workbook_bytes
from tests.support.tables import (
    append_parquet_file,
    to_multiset,
    get_current_version_folder,
    read_stored_rows,
    read_worklist_text,
    write_tables,
)

RATINGS_HEADER = ["PMID", "title rating", "abstract rating"]
PUBLICATION_DATE_FILTER = '"2007"[Date - Publication] : "3000"[Date - Publication]'


def files(*entries):
    """Build file table rows from (kind, folder, content) tuples, with consecutive fetch dates."""
    return [
        {
            "file_id": file_id,
            "kind": kind,
            "file_name": f"{folder}/{file_id}",
            "fetched_at": datetime(2025, 1, file_id),
        }
        | {"content": content.encode() if isinstance(content, str) else content}
        for file_id, (kind, folder, content) in enumerate(entries, start=1)
    ]


def create_tables(spark, folder, **tables):
    return Tables(spark, write_tables(folder / "input", **tables))


def test_load_tagged_records_handles_parsing_edge_cases(spark, tmp_path):
    lines = [
        *(
            "  ",
            "",
            "PMID-  7 ",
            "TI  -",
            "TI  - NA",
            "TI  - Second title",
            "AB  -  One  ",
            "      ",
            "        two",
        ),
        *(
            "      PMID- 9",
            "stray line",
            "      not continued",
            "AU  - Abc A",
            "AU  -",
            "CN  - A Group",
            "AU  -x",
        ),
        *(
            "DP  - 2019-2020",
            "CRDT- 2019/02/30 06:00",
            "LID - e1 [pii]",
            "AID - 10.1/x",
            "      [doi]",
            "PMID-8",
        ),
        *(
            "PMID-",
            "TA  - J\rTest",
            "DP  - 19",
            "CRDT- 2019/02/28",
            "PMID- 99999999999999999999",
        ),
    ]
    exports = [
        codecs.BOM_UTF8 + "\r\n".join(lines).encode(),
        b"",
        b"PMID- 1\xff",
        b" PMID- 1",
        b"TI  - x\nPMID- 1",
    ]
    tables = create_tables(
        spark,
        tmp_path,
        review_files=files(*(("search_tagged", "keq", text) for text in exports)),
    )
    outcome = review_file_jobs.load_tagged_records(tables, str(tmp_path))

    assert to_multiset(
        outcome.table.drop("file_id", "exported_at").collect()
    ) == to_multiset(
        [
            (
                1,
                "keq",
                7,
                "NA",
                "One two PMID- 9",
                ["Abc A", "A Group"],
                None,
                2019,
                None,
                "10.1/x",
            ),
            (2, "keq", None, None, None, [], "J\rTest", None, date(2019, 2, 28), None),
            (3, "keq", None, None, None, [], None, None, None, None),
        ]
    )
    assert outcome.figures == {"records_without_pmid": 2}
    assert read_stored_rows(
        spark, tmp_path / "unusable_tagged_exports", "file_id"
    ) == to_multiset([(2,), (3,), (4,), (5,)])


def test_review_sheets_load_identically_from_csv_and_ods(spark, tmp_path):
    ratings = [
        RATINGS_HEADER[::-1],
        ["yes", " -2 ", "123.00"],
        ["", "NA", ""],
        ["3000000000", "0.5", "1,0"],
    ]
    terms = [["weight", "term"], ["1,5", " Mouse\tmodel\n"], ["-.5", ""]]
    tables = create_tables(
        spark,
        tmp_path,
        review_files=files(
            ("ratings_csv", "r", build_csv_bytes(ratings)),
            (
                "ratings_ods",
                "r",
                build_workbook_bytes([("ratings", build_rows_xml(ratings))]),
            ),
            (
                "ratings_ods",
                "r",
                build_workbook_bytes([("Ratings", build_rows_xml(ratings))]),
            ),
            ("terms_csv", "t", build_csv_bytes(terms)),
        ),
        review_criteria=files(
            ("terms_csv", "t", build_csv_bytes(terms)),
            (
                "terms_ods",
                "t",
                build_workbook_bytes([("terms", build_rows_xml(terms))]),
            ),
        ),
    )
    review_file_jobs.load_review_sheets(tables, str(tmp_path))
    outcome = review_file_jobs.load_review_sheets(tables, str(tmp_path))

    expected_rows = [
        ("ratings", 1, 123, -2, None, None, None),
        ("ratings", 2, None, None, None, None, None),
        ("exclusion_terms", 1, None, None, None, " Mouse\tmodel\n", None),
        ("exclusion_terms", 2, None, None, None, None, -0.5),
    ]
    assert to_multiset(outcome.table.collect()) == to_multiset(
        (name, file_id, *rest) for name, *rest in expected_rows for file_id in (1, 2)
    )
    assert outcome.figures == {"unusable_sheets": 1, "rejected_cells": 10}


def test_screen_exports_from_raw_file_folder(spark, tmp_path):
    def write_input_file(name, content):
        (tmp_path / "input" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "input" / name).write_bytes(content)

    write_input_file(
        "keq/hits.csv",
        build_csv_bytes(
            [
                SEARCH_HEADERS.values(),
                [1, "One"],
                [3, "Three"],
                [4, "Four"],
                ["", "No pmid"],
            ]
        ),
    )
    write_input_file(
        "binding/hits.txt",
        b"PMID- 1\nAB  - A mouse model.\nPMID- 2\nTI  - Two\nAB  - A mouse.\nPMID- 2\n",
    )
    write_input_file("review/terms.csv", b"term,weight\nmouse,\nMouse-model,2\n")
    write_input_file(
        "review/ratings.csv",
        build_csv_bytes([RATINGS_HEADER, [3, 1, 1], [3, 1, ""], [9, 0, ""]]),
    )
    tables = RawTables(spark, str(tmp_path / "input"))
    outcome = review_file_jobs.screen_exports(tables, str(tmp_path))

    assert sorted(outcome.table.collect()) == [
        (1, ["binding", "keq"], "One", "A mouse model.", "pending_title", 3.0, 3),
        (2, ["binding"], "Two", "A mouse.", "pending_title", 1.0, 2),
        (3, ["keq"], "Three", None, "pending_abstract", 0.0, 1),
        (4, ["keq"], "Four", None, "pending_title", 0.0, 1),
    ]
    assert {
        "hits_without_pmid": 1,
        "pending_title": 3,
        "accepted": 0,
    }.items() <= outcome.figures.items()

    write_input_file(
        "review/ratings.csv", build_csv_bytes([RATINGS_HEADER, [3, 1, 1], [4, 0, ""]])
    )
    review_file_jobs.screen_exports(tables, str(tmp_path))
    assert [
        row["pmid"]
        for row in csv.DictReader(
            io.StringIO(read_worklist_text(tmp_path / "pending_title"))
        )
    ] == ["2", "1"]
    funnel_df = literature_jobs.track_screening(
        Tables(spark, "unused", results=str(tmp_path)), str(tmp_path)
    ).table
    assert [row.n_articles for row in funnel_df.collect()] == [2, 1, 0, 0, 1]


def test_update_corpus_upserts_without_overwriting_with_nulls(spark, tmp_path):
    exports = [
        "PMID- 1\nTI  - Old\nTA  - J\nPMID- 2\nAU  - Abc A\nAU  - Def B",
        "PMID- 1\nTI  - b\nPMID- 1\nTI  - a",
    ]
    exports.append("PMID- 1\nTI  -\nPMID- 4\nDP  - 2020 May\nPMID- x\nTI  - Lost")
    articles = [
        {"pmid": 1, "title": "Known", "abstract": ""},
        {"pmid": 2, "authors": "Abc A, Def B."},
        {"pmid": 3},
    ]
    review_files = files(*(("search_tagged", "keq", text) for text in exports))
    tables = create_tables(
        spark, tmp_path, articles=articles, review_files=review_files
    )
    outcome = review_file_jobs.update_corpus(tables, str(tmp_path))

    expected = [
        (1, "a", "", None, "J", None, None, None, "updated"),
        (2, None, None, "Abc A, Def B.", None, None, None, None, "kept"),
        (3, *[None] * 7, "kept"),
        (4, None, None, None, None, 2020, None, None, "inserted"),
    ]
    assert to_multiset(outcome.table.collect()) == to_multiset(expected)
    assert outcome.figures == {
        "records_without_pmid": 1,
        "inserted": 1,
        "updated": 1,
        "kept": 2,
    }
    rerun_outcome = review_file_jobs.update_corpus(
        Tables(spark, tables.folder, results=str(tmp_path)), str(tmp_path)
    )
    assert to_multiset(rerun_outcome.table.collect()) == to_multiset(
        (*row[:-1], "kept") for row in expected
    )


@pytest.mark.parametrize(
    "expression",
    [
        "",
        "a b",
        "a and b",
        "a AND",
        "NOT a",
        "a OR OR b",
        "(a",
        "a)",
        "()",
        "a (b)",
        '"a',
        '"-"',
        "a-b",
    ]
    + [
        "a_b",
        "a\vOR b",
        PUBLICATION_DATE_FILTER.replace(" : ", ":"),
        PUBLICATION_DATE_FILTER.replace("2007", "207"),
    ],
)
def test_search_rejects_malformed_expressions(expression):
    with pytest.raises(ValueError, match="unexpected|incomplete"):
        Search("draft", expression)


def test_saved_searches_evaluate_operators_left_to_right(spark, tmp_path):
    articles = [
        {"pmid": 1, "title": "Keq", "publication_year": 2007},
        {"pmid": 2, "title": "ΔG and (Keq)", "abstract": "Enzyme-bound"},
        {
            "pmid": 3,
            "title": "An enzyme",
            "abstract": "bound",
            "publication_year": 2006,
        },
    ]
    searches = [
        ("ranks", "nothing"),
        ("ranks", "keq OR an AND enzyme"),
        ("ranks", "keq OR"),
        ("nested", "((keq))OR(an\r\n\tAND enzyme)"),
        ("years", f"enzyme NOT {PUBLICATION_DATE_FILTER} NOT (an OR nothing)"),
        ("", codecs.BOM_UTF8 + '"enzyme bound"AND"δg AND keq"'.encode()),
        ("barren", "nothing"),
        ("damaged", b"keq\xff"),
    ]
    tables = create_tables(
        spark,
        tmp_path,
        articles=articles,
        review_criteria=files(*(("search_expression", *search) for search in searches)),
        search_hits=[{"search_name": "ranks", "pmid": 2}] * 2,
        ratings=[{"pmid": 3, "title_rating": 0}],
    )
    outcome = literature_jobs.run_saved_searches(tables, str(tmp_path))

    expected_hits = {
        "ranks": [2, 3],
        "nested": [1, 2, 3],
        "years": [2],
        "": [2],
        "barren": [],
    }
    assert to_multiset(outcome.table.collect()) == to_multiset(
        (
            name,
            pmid,
            (name, pmid) != ("ranks", 2),
            "rejected_title" if pmid == 3 else "pending_title",
        )
        for name, pmids in expected_hits.items()
        for pmid in pmids
    )
    assert outcome.figures == {
        "hits": {name: len(pmids) for name, pmids in expected_hits.items()}
    }
    assert read_stored_rows(
        spark, tmp_path / "unusable_searches", "file_id"
    ) == to_multiset([(3,), (8,)])
    assert (
        get_current_version_folder(tmp_path / "saved_search_hits") / "search_name=years"
    ).is_dir()

    long_search = Search(
        "long", "(" * 2000 + " OR ".join([*map(str, range(600)), "an"]) + ")" * 2000
    )
    assert [
        row.pmid for row in search_corpus(tables["articles"], [long_search]).collect()
    ] == [3]


def test_saved_model_scores_new_articles_without_ratings(spark, tmp_path):
    create_dates = [None, date(2021, 6, 1), date(2021, 6, 2)]
    articles = [
        {
            "pmid": pmid,
            "title": ["Mouse", "keq"][pmid % 2],
            "create_date": create_dates[pmid // 10],
        }
        for pmid in range(30)
    ]
    ratings = [{"pmid": pmid, "abstract_rating": pmid % 2} for pmid in range(28)]
    tables = create_tables(spark, tmp_path, articles=articles, ratings=ratings)
    outcome = literature_jobs.score_later_articles(tables, str(tmp_path))
    scores = sorted(outcome.table.collect())
    assert [row[:2] for row in scores] == [
        (pmid, pmid % 2 if pmid < 28 else None) for pmid in range(20, 30)
    ]
    assert outcome.figures == {"auc": 1.0}

    append_parquet_file(
        tmp_path / "new",
        "articles",
        [articles[21], {"pmid": 99, "abstract": "KEQ", "create_date": create_dates[2]}],
    )
    stored_scores_df = literature_jobs.apply_review_model(
        Tables(spark, str(tmp_path / "new")), str(tmp_path)
    ).table
    assert sorted(stored_scores_df.collect()) == [
        *((row.pmid, row.p_interest) for row in scores),
        (99, scores[1].p_interest),
    ]
