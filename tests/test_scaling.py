"""Scalability tests: column pruning, shared scans and linear-time processing of long texts."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import spark_partition_id

from proofsheet.curation import row_rules
from proofsheet.queries import (
    audit,
    cataloguing,
    identifiers,
    intake,
    reconciliation,
    review,
)
from proofsheet.sources.tables import Tables
from tests.support.tables import to_multiset, write_tables


@pytest.fixture
def plan_of(configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "2000",
        }
    )
    return lambda df: df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def all_plans_of(spark, sample_folder, plan_of, monkeypatch):
    """Return a function that concatenates the physical plans of a query's result, writes and checkpoints."""
    plans = []

    def capture_plans(cls, method_name, get_df):
        original = getattr(cls, method_name)

        def wrapper(self, *args, **kwargs):
            plans.append(plan_of(get_df(self)))
            return original(self, *args, **kwargs)

        monkeypatch.setattr(cls, method_name, wrapper)

    capture_plans(type(spark.range(0)), "checkpoint", lambda df: df)
    capture_plans(DataFrameWriter, "parquet", lambda writer: writer._df)
    return lambda query: plan_of(query(spark, sample_folder)) + "".join(plans)


def get_scanned_columns(plan):
    return [
        set(re.findall(r"(\w+):", schema))
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
    ]


def test_entry_sequence_check_scans_only_position_columns(
    spark, sample_folder, plan_of
):
    plan = plan_of(audit.check_entry_sequence(spark, sample_folder))
    assert get_scanned_columns(plan) == [
        {"part_nr", "page", "col", "table_nr", "entry_nr"}
    ]
    assert "SortAggregate" not in plan


def test_catalog_prunes_unused_baseline_columns(spark, sample_folder, plan_of):
    assert {"row_ord", "id", "url"} in get_scanned_columns(
        plan_of(cataloguing.curation_progress(spark, sample_folder))
    )


def test_null_id_filter_is_pushed_down_to_scan(all_plans_of):
    plan = all_plans_of(reconciliation.near_reentered_rows)
    assert re.search(r"PushedFilters: \[[^]]*IsNull\(id\)", plan)


def test_row_rules_share_one_scan_without_shuffle(spark, sample_folder, plan_of):
    plan = plan_of(
        row_rules.find_row_rule_violations(
            Tables(spark, sample_folder)["curated"], None, ["row_ord"]
        )
    )
    assert len(get_scanned_columns(plan)) == 1
    assert "Exchange" not in plan


def test_all_rules_use_four_scans_without_window_broadcast_or_python_udf(all_plans_of):
    plans = all_plans_of(audit.curation_findings)
    assert not re.search(
        "Window|Broadcast|Exchange SinglePartition|Cartesian|Python", plans
    )
    assert (plans.count("/curated.parquet"), plans.count("/baseline.parquet")) == (4, 4)


def test_snapshot_run_decodes_and_materializes_files_once(all_plans_of):
    plans = all_plans_of(intake.workbook_curation_run)
    assert plans.count("MapInArrow") == 1
    assert not re.search(
        r"CartesianProduct|NestedLoopJoin|BatchEvalPython|ExistingRDD\[[^]]*cells",
        plans,
    )


N_HOT_KEY_ROWS = 3000
MEASUREMENT = {"reference": "90ABC", "description": "a", "k": 1.0}
SKEWED_JOIN_CASES = {
    reconciliation.check_reentered_row: {
        "curated": [{}] * N_HOT_KEY_ROWS,
        "baseline": [{"id": "e"}] * N_HOT_KEY_ROWS,
    },
    reconciliation.check_changed_value: {
        "curated": [{"id": "e", "k": 1}] * N_HOT_KEY_ROWS,
        "baseline": [{"id": "e"}] * N_HOT_KEY_ROWS,
    },
    reconciliation.near_reentered_rows: {
        "curated": [MEASUREMENT] * N_HOT_KEY_ROWS,
        "baseline": [MEASUREMENT | {"k": 2}] * N_HOT_KEY_ROWS,
    },
    identifiers.suggest_pmids_for_codes: {
        "identifier_map": [{"reference_code": "90ABC"}] * N_HOT_KEY_ROWS,
        "articles": [
            {"pmid": pmid, "authors": "Abc A.", "publication_year": 1990}
            for pmid in range(N_HOT_KEY_ROWS)
        ],
    },
}


@pytest.mark.parametrize("query", SKEWED_JOIN_CASES, ids=lambda query: query.__name__)
def test_skewed_join_spreads_hot_key_across_partitions(spark, tmp_path, query):
    pairs_df = query(spark, write_tables(tmp_path, **SKEWED_JOIN_CASES[query]))
    partition_sizes = [
        size for _, size in pairs_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == N_HOT_KEY_ROWS**2
    assert max(partition_sizes) < N_HOT_KEY_ROWS**2 / 4


@pytest.mark.parametrize(
    "query", [review.rejected_abstract_topics, review.approx_frequent_rejected_phrases]
)
def test_topics_and_phrases_do_not_depend_on_partitioning(
    spark, configure, sample_folder, query
):
    expected = to_multiset(query(spark, sample_folder).collect())
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "3",
        }
    )
    assert to_multiset(query(spark, sample_folder).collect()) == expected


def test_long_abstract_is_processed_without_truncation(spark, tmp_path):
    """A quadratic-time implementation would take hours on this input."""
    folder = write_tables(
        tmp_path,
        articles=[{"pmid": 1, "abstract": "mouse model " * 250_000 + "last words"}],
        ratings=[{"pmid": 1, "abstract_rating": 0}],
        exclusion_terms=[
            {"term": "mouse model", "weight": 2.0},
            {"term": "model last words", "weight": 0.5},
        ],
    )
    assert review.score_by_terms(spark, folder).collect() == [(1, 2, 2.5, 1)]
    assert ("last words", 1) in review.approx_frequent_rejected_phrases(
        spark, folder
    ).collect()


def test_typo_search_handles_very_long_reference(spark, tmp_path):
    curated = [{"reference": "07AB"}, {"reference": "words " * 100_000}]
    folder = write_tables(
        tmp_path, curated=curated, identifier_map=[{"reference_code": "07ABC"}]
    )
    rows = (
        identifiers.reference_typo_candidates(spark, folder)
        .orderBy("reference")
        .collect()
    )
    assert [row.suggested_code for row in rows] == ["07ABC", None]


def test_long_strings_at_edit_distance_one_match_without_oom(spark, tmp_path):
    long_code = "".join(f"{number:05d}" for number in range(8000))
    folder = write_tables(
        tmp_path,
        curated=[{"reference": long_code[1:]}],
        identifier_map=[{"reference_code": long_code}],
    )
    [row] = identifiers.reference_typo_candidates(spark, folder).collect()
    assert (row.n_candidates, row.suggested_code) == (1, long_code)
