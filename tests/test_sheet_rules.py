"""Edge-case tests for the sheet validation rules, using small inputs."""

from pyspark.sql.functions import col, lit, when

from proofsheet.curation import reconcile
from proofsheet.model import POSITION_COLUMNS, PROTECTED_COLUMNS
from proofsheet.queries import audit, cataloguing, identifiers, reconciliation
from tests.support.tables import to_multiset, write_tables


def at(*position, **values):
    return dict(zip(POSITION_COLUMNS, map(str, position))) | values


def test_parses_valid_positions_and_flags_invalid_ones(spark, tmp_path):
    valid_cells = {
        "03": 3,
        " 3 ": 3,
        "3.0": 3,
        "3.7": 3,
        "-0.5": 0,
        "-12": -12,
        "999999999": 999_999_999,
        "l": 1,
        "r": 2,
    }
    invalid_cells = [
        "",
        "L",
        "l ",
        "3.",
        ".5",
        "+3",
        "1e2",
        "1,5",
        "12a",
        "3\n",
        "\t3",
        "1234567890",
    ]
    folder = write_tables(
        tmp_path,
        curated=[
            at(1, 1, cell, 1, 1, id=cell) for cell in [*valid_cells, *invalid_cells]
        ],
    )
    assert (
        dict(audit.positioned_rows(spark, folder).select("id", "col").collect())
        == valid_cells
    )
    assert sorted(
        row.cell for row in audit.check_non_numeric_position(spark, folder).collect()
    ) == sorted(invalid_cells)


def test_table_consistency_check_counts_null_as_distinct_value(spark, tmp_path):
    curated = [
        at(1, 1, 1, 1, 1, ec="1.1"),
        at(1, 1, 1, 1, 2),
        at(1, 2, 1, 1, 1),
        at(1, 2, 1, 1, 2),
    ]
    findings_df = audit.check_inconsistent_table(
        spark, write_tables(tmp_path, curated=curated)
    )
    assert findings_df.collect() == [(1, 1, 1, 1, "ec", 2, 2)]


def test_reentered_row_check_is_null_safe_and_requires_null_id(spark, tmp_path):
    curated = [{"id": None, "p_h": float("nan"), "k": 9.0}, {"id": "e1"}]
    baseline = [{"id": "e1", "k": 4.0}, {"id": None}, {"id": "waived"}]
    waivers = [
        {"rule": "reentered_row", "id": "waived"},
        {"rule": "reentered_row"},
        {"rule": "other", "id": "e1"},
    ]
    folder = write_tables(tmp_path, curated=curated, baseline=baseline, waivers=waivers)
    pairs_df = reconciliation.check_reentered_row(spark, folder).select(
        "sheet_row", "baseline_row"
    )
    assert to_multiset(pairs_df.collect()) == to_multiset([(1, 1), (1, 2), (2, 2)])


def test_catalog_prefers_first_row_with_code_and_falls_back_to_sheet_order(
    spark, tmp_path
):
    folder = write_tables(
        tmp_path,
        curated=[
            at(1, 1, 1, 1, 1),
            at(1, 1, 1, 1, 2, id="e1"),
            at(1, 2, 1, 1, 2),
            at(1, 2, 1, 1, 1),
        ],
        baseline=[
            {"id": None, "url": "u&T1=none"},
            {"id": "e1", "url": "u&T1=x&T1=A"},
            {"id": "e1", "url": "B"},
        ],
        manual_codes=[
            {"part_nr": 1, "page": page, "col": 1, "table_nr": 1, "table_code": "M"}
            for page in (1, 2, 2)
        ],
    )
    catalog_df = cataloguing.build_table_catalog(spark, folder).select(
        "page", "row_ord", "table_code"
    )
    assert to_multiset(catalog_df.collect()) == to_multiset([(1, 2, "A"), (2, 3, "M")])


def test_derives_reference_codes_from_author_names(spark, tmp_path):
    # The author names are fictional.
    expected_codes = {
        "Abcd AB, Defg C Jr.": "07ABC/DEF",
        " , Abc A , van Berg Q 3rd .": "07ABC/VAN",
        "O'Néil P, Ng K": "07ONE/NG",
        "Øxa Å": "07XAA",
        "WHO": "07WHO",
        "Jr": "07JR",
        "Abc A, 李 Q.": "07ABC",
        "李 Q, Abc A.": None,
        ".": None,
    }
    articles = [
        {"pmid": pmid, "authors": authors, "publication_year": 2007}
        for pmid, authors in enumerate(expected_codes)
    ]
    codes_df = identifiers.derive_reference_codes(
        spark, write_tables(tmp_path, articles=articles)
    )
    assert [row.code for row in codes_df.orderBy("pmid").collect()] == list(
        expected_codes.values()
    )


def test_find_changed_values_avoids_join_explosion_on_duplicate_ids(spark):
    """An all-pairs join would require ten billion comparisons."""
    values = {
        name: lit("a" if name in PROTECTED_COLUMNS[:3] else 1.0)
        for name in PROTECTED_COLUMNS
    }
    baseline_df = (
        spark.range(100_000).toDF("row_ord").withColumns({"id": lit("e1"), **values})
    )
    sheet_df = baseline_df.withColumn(
        "k", when(col("row_ord") == 7, 2.0).otherwise(col("k"))
    )
    changes_df = (
        reconcile.find_changed_values(sheet_df, baseline_df)
        .groupBy("sheet_row", "column_name")
        .count()
    )
    assert changes_df.collect() == [(7, "k", 100_000)]
