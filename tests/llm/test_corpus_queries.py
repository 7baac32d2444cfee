"""Tests for the built-in queries and the pipeline, on the sample tables and a small corpus with one defect of each kind."""

import hashlib
import zlib

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from proofsheet.llm import queries, queries_sql
from proofsheet.llm.corpus import read_table
from proofsheet.operators.ranking import area_under_roc
from tests.llm.support import to_multiset, documents, edge_case_rows, random_text


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.texts_without_boilerplate, queries_sql.BOILERPLATE_REMOVAL_SQL),
        (queries.quality_verdicts, queries_sql.QUALITY_FLAGS_SQL),
        (queries.near_copy_classes, queries_sql.NEAR_DUPLICATE_CLUSTERS_SQL),
    ],
    ids=["boilerplate", "quality", "near copies"],
)
def test_query_matches_reference_sql(spark, sample_folder, query, sql):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM read_parquet('{sample_folder}/documents.parquet')"
        )
        expected = connection.execute(sql).fetchall()
        columns = [column[0] for column in connection.description]
    result = query(spark, sample_folder)
    assert (result.columns, to_multiset(result.collect())) == (
        columns,
        to_multiset(expected),
    )


@pytest.mark.parametrize(
    "query", [queries.texts_without_boilerplate, queries.quality_verdicts]
)
def test_line_operators_use_no_python_udfs(spark, sample_folder, query, capsys):
    query(spark, sample_folder).explain()
    plan = capsys.readouterr().out
    assert not any(name in plan for name in ("Python", "Arrow", "Pandas"))


def test_importance_sample_prefers_high_quality_documents(spark, sample_folder):
    sample = queries.importance_sample(spark, sample_folder)
    assert (
        sample.filter("selected").count()
        == 0.75 * read_table(spark, sample_folder).count()
    )
    labelled = sample.join(read_table(spark, sample_folder, "labels"), "doc_id")
    assert area_under_roc(labelled, "gumbel_key", "quality") > 0.9


def test_digest_columns_match_expected_values(spark, tmp_path):
    # The email address and phone number are fictitious.
    passage = random_text("passage", 100)
    contact = "mail jo@example.org or +1 202 555 0100"
    table = pa.table(
        {"doc_id": [1, 2, 3], "text": [f"A{passage}B", f"C{passage}", contact]}
    )
    pq.write_table(table, tmp_path / "documents.parquet")

    def run_query(query):
        return sorted(query(spark, str(tmp_path)).collect())

    spans = "email:5:19,phone:23:38"
    assert run_query(queries.personal_data_spans)[2] == (
        3,
        1,
        0,
        0,
        1,
        hashlib.sha256(spans.encode()).hexdigest(),
        spans,
    )
    n_bytes = len(passage.encode())
    assert run_query(queries.repeated_passage_removal)[0] == (
        1,
        n_bytes + 2,
        n_bytes,
        1,
        hashlib.sha256(b"AB").hexdigest(),
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 7 == 2)
        for row in run_query(queries.context_tree_scores)
    )
    assert not any(row.over_limit for row in run_query(queries.document_token_counts))


def test_each_pipeline_stage_drops_expected_document(spark, tmp_path):
    benchmark_item = random_text("item", 30)
    boilerplate = random_text("notice", 12)
    rows = [
        (doc_id, f"{random_text(doc_id, 80)}\n{boilerplate}", f"site {doc_id}")
        for doc_id in range(10)
    ]
    rows += [
        (10, "too short", "a"),
        (11, boilerplate, "a"),
        (12, f"{random_text(3, 80)} again", "a"),
        (13, f"{random_text(13, 50)} {benchmark_item.replace('a', 'o', 2)}", "a"),
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    pq.write_table(
        pa.table({"item_id": [1], "text": [benchmark_item]}),
        tmp_path / "benchmark.parquet",
    )

    docs = read_table(spark, str(tmp_path))
    for index, (name, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, docs, str(tmp_path)).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
        output_docs = read_table(spark, str(tmp_path), name)
        assert output_docs.dtypes == docs.dtypes
        assert {row.doc_id for row in docs.collect()} - {
            row.doc_id for row in output_docs.collect()
        } == {10 + index}
        docs = output_docs
    expected = [rows[0][:2]] + [
        (doc_id, random_text(doc_id, 80)) for doc_id in range(1, 10)
    ]
    assert sorted(docs.select("doc_id", "text").collect()) == expected


def test_deduplicates_widely_copied_article_to_one_intact_copy(spark, tmp_path):
    article = "\n".join(random_text(f"paragraph {index}", 40) for index in range(5))
    docs = documents(
        spark, [(doc_id, article, f"site {doc_id % 10}") for doc_id in range(100)]
    )
    for name, stage in corpus_pipeline.STAGES[:3]:
        stage(spark, docs, str(tmp_path)).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
        docs = read_table(spark, str(tmp_path), name)
    assert docs.select("doc_id", "text").collect() == [(0, article)]


def test_drops_near_duplicates_and_keeps_page_that_only_quotes_article(spark, tmp_path):
    lead = random_text("lead", 60)
    body = random_text("body", 140)
    other_body = random_text("other", 140)
    rows = [(doc_id, f"{lead}\n{body}", f"site {doc_id}") for doc_id in range(8)]
    rows += [
        (8, f"{lead}\n{body} updated", "a"),
        (None, f"Updated {lead}\n{body}", None),
    ] * 2
    docs = documents(spark, [*rows, (9, f"{lead}\n{other_body}", "a")])
    for name, stage in corpus_pipeline.STAGES[1:3]:
        stage(spark, docs, str(tmp_path)).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
        docs = read_table(spark, str(tmp_path), name)
    assert to_multiset(docs.select("doc_id", "text").collect()) == to_multiset(
        [(0, f"{lead}\n{body}"), (9, other_body)]
    )


@pytest.mark.parametrize(
    ("rows", "packed"),
    [(edge_case_rows(), [None, 4, 5, 5, 7]), ([], [])],
    ids=["odd", "empty"],
)
def test_full_pipeline_handles_edge_case_and_empty_tables(
    spark, tmp_path, rows, packed
):
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    pq.write_table(
        pa.table({"item_id": [1], "text": [random_text("item", 30)]}),
        tmp_path / "benchmark.parquet",
    )
    chunks = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert to_multiset(
        [chunk.doc_id] for chunk in chunks if chunk.start == 0
    ) == to_multiset([doc_id] for doc_id in packed)
    assert all(chunk.ids_crc32 == zlib.crc32(chunk.ids) for chunk in chunks)
