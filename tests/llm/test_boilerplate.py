"""Tests that a line is removed if and only if it appears on enough distinct sites."""

from proofsheet.llm.boilerplate import remove_boilerplate, find_cross_site_lines
from tests.llm.support import to_multiset, documents, edge_case_rows


def test_removes_lines_by_distinct_site_count_not_frequency(spark):
    rows = [
        (1, "Accept cookies\nfirst story\n\nOur motto", "a"),
        (2, "second story\n  Accept cookies\r\n\nAccept cookies", "b"),
        (3, "Accept cookies", None),
        (3, "Accept cookies", None),
        (None, "accept cookies\n\nOur motto\nAccept cookies", "b"),
        *((doc_id, "Our motto", "a") for doc_id in range(10, 20)),
    ]
    expected = [
        (1, "first story\n\nOur motto"),
        (2, "second story\n"),
        (None, "accept cookies\n\nOur motto"),
    ]
    expected += [(doc_id, "Our motto") for doc_id in range(10, 20)]
    docs = documents(spark, rows)
    assert to_multiset(
        remove_boilerplate(docs, 3).select("doc_id", "text").collect()
    ) == to_multiset([*expected, (3, ""), (3, "")])
    assert to_multiset(
        remove_boilerplate(docs, 3, drop_emptied=True)
        .select("doc_id", "text")
        .collect()
    ) == to_multiset(expected)


def test_keep_first_preserves_line_in_first_document(spark):
    rows = [
        (None, "title\nstory", "a"),
        (1, "menu\nown news", "a"),
        (2, "menu\ntitle\nstory", "b"),
        (2, "menu\ntitle\nstory", "b"),
        (3, "title\nstory\nmenu\na remark", None),
        (4, None, "c"),
    ]
    cleaned = remove_boilerplate(
        documents(spark, rows), 3, drop_emptied=True, keep_first=True
    )
    expected = [
        (1, "menu\nown news"),
        (2, "title\nstory"),
        (2, "title\nstory"),
        (3, "a remark"),
        (4, None),
    ]
    assert to_multiset(cleaned.select("doc_id", "text").collect()) == to_multiset(
        expected
    )
    assert remove_boilerplate(documents(spark, []), keep_first=True).collect() == []


def test_only_lines_near_the_threshold_are_counted_exactly(spark):
    site_counts = [3, *range(990, 1010), 5000]
    lines = spark.createDataFrame(
        [(n, n * site) for n in site_counts for site in range(n)],
        "line_hash long, site long",
    )
    rows_by_hash = {
        row.line_hash: row
        for row in find_cross_site_lines(lines, min_sites=1000, sketch_bits=8).collect()
    }
    assert not rows_by_hash.pop(5000).is_exact
    assert to_multiset(rows_by_hash.values()) == to_multiset(
        (n, n, True) for n in range(1000, 1010)
    )


def test_preserves_edge_case_rows_and_all_columns(spark):
    docs = documents(spark, edge_case_rows())
    cleaned = remove_boilerplate(docs, min_sites=2, drop_emptied=True)
    assert (cleaned.columns, to_multiset(cleaned.collect())) == (
        docs.columns,
        to_multiset(docs.collect()),
    )
    assert remove_boilerplate(documents(spark, [])).collect() == []


def test_scales_to_many_boilerplate_lines_in_one_document(spark):
    rows = [(1, "menu\nown\n" * 100_000, "a"), (2, "menu", "b")]
    cleaned = remove_boilerplate(documents(spark, rows), min_sites=2)
    assert cleaned.filter("doc_id = 1").first().text == "own\n" * 100_000
