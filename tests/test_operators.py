"""Tests of the generic operators against brute-force results, configured to split even tiny inputs across many tasks."""

import random
from collections import Counter, defaultdict
from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    lit,
    sha2,
    spark_partition_id,
    when,
)

from proofsheet.operators import (
    components,
    frequent,
    groups,
    joins,
    neighbours,
    ranking,
    sequences,
)
from proofsheet.operators.reshape import create_literal_table
from tests.support.tables import to_multiset


@pytest.fixture(autouse=True)
def many_tasks(configure):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


def table(spark, column_names, rows):
    return create_literal_table(spark, **dict(zip(column_names.split(), zip(*rows))))


@pytest.mark.parametrize("hot_key", [0, None])
@pytest.mark.parametrize("join", [joins.attach, joins.drop_listed])
def test_skew_join_splits_hot_key_after_aggregate_and_join_on_same_key(
    spark, configure, join, hot_key
):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.shuffle.partitions": "32",
        }
    )
    key = when(col("id") % 3 == 0, hot_key).otherwise(col("id"))
    df = spark.range(30_000, numPartitions=8).select(
        key.alias("key"), sha2(F.hex("id"), 256).alias("load")
    )
    lookup_df = df.groupBy("key").count()
    joined_df = joins.attach(
        join(df, lookup_df.filter("key % 2 = 1"), ["key"]),
        lookup_df.toDF("key", "again"),
        ["key"],
    )
    joined_df.collect()
    assert (
        joined_df._jdf.queryExecution().executedPlan().toString().count("skew=true")
        == 2
    )


def test_null_keys_are_spread_across_partitions_without_aqe(spark, configure):
    configure({"spark.sql.adaptive.enabled": "false"})
    df = spark.range(4000).select(
        col("id").alias("row_ord"), when(col("id") < 10, col("id")).alias("key")
    )
    joined_df = joins.attach(
        df,
        spark.range(5).select(col("id").alias("key"), lit(1).alias("found")),
        ["key"],
    )
    aggregations = F.count("*").alias("n"), F.count("found").alias("found")
    partition_stats = (
        joined_df.groupBy(spark_partition_id()).agg(*aggregations).collect()
    )
    assert max(row.n for row in partition_stats) < 700
    assert (
        sum(row.n for row in partition_stats),
        sum(row.found for row in partition_stats),
    ) == (4000, 5)


def test_mismatched_join_key_types_raise_type_error(spark):
    with pytest.raises(TypeError, match="id"):
        joins.attach(
            spark.range(1), spark.range(1).select(col("id").cast("int")), ["id"]
        )


def test_null_keys_match_only_in_null_safe_join(spark):
    df = table(spark, "key", [(None,), (1,), (2,)])
    lookup_df = table(spark, "key value", [(None, "none"), (1, "one")])
    assert to_multiset(
        joins.join_null_safe(df, lookup_df, ["key"]).collect()
    ) == to_multiset([(None, "none"), (1, "one")])
    assert to_multiset(joins.attach(df, lookup_df, ["key"]).collect()) == to_multiset(
        [(None, None), (1, "one"), (2, None)]
    )
    assert to_multiset(
        joins.drop_listed(df, lookup_df, ["key"]).collect()
    ) == to_multiset([(None,), (2,)])


def test_connected_components_on_long_chain_star_and_random_edges(spark):
    rng = random.Random(0)
    chain = rng.sample(range(-1000, 1000), 2000)
    edges = [
        *zip(chain, chain[1:]),
        *((9000, leaf) for leaf in range(5000, 7000)),
        (8000, 8000),
    ]
    edges += [
        (rng.randrange(2000, 2600), rng.randrange(2000, 2600)) for _ in range(300)
    ]

    component_by_node = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = component_by_node[src] | component_by_node[dst]
        component_by_node.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(members))
        for node, members in component_by_node.items()
        if node != min(members)
    ]

    assert to_multiset(
        components.connected_components(table(spark, "a b", edges)).collect()
    ) == to_multiset(expected)


def test_row_numbers_and_medians_are_correct_across_partitions(spark):
    rng = random.Random(1)
    rows = [
        (rng.choice([None, "a", *["hot"] * 5]), value)
        for value in rng.sample(range(10**6), 2001)
    ]
    values_by_key = defaultdict(list)
    for key, value in sorted(rows, key=lambda row: row[1]):
        values_by_key[key].append(value)
    df = table(spark, "key value", rows)

    expected = [
        (key, value, rank, len(group))
        for key, group in values_by_key.items()
        for rank, value in enumerate(group, 1)
    ]
    assert to_multiset(
        ranking.add_group_row_number(df, ["key"], ["value"], "place").collect()
    ) == to_multiset(expected)
    medians = {
        key: group[(len(group) - 1) // 2] for key, group in values_by_key.items()
    }
    assert dict(ranking.lower_median(df, ["key"], "value").collect()) == medians


def test_area_under_roc_counts_ties_as_half(spark):
    rng = random.Random(2)
    rows = [
        (float(rng.randrange(8) + 2 * (label or 0)), label)
        for label in rng.choices([0, 1, None], k=300)
    ]
    concordance = [
        (score_a > score_b) + (score_a == score_b) / 2
        for (score_a, label_a), (score_b, label_b) in product(rows, rows)
        if (label_a, label_b) == (1, 0)
    ]
    df = table(spark, "score label", rows)
    assert ranking.area_under_roc(df, "score", "label") == pytest.approx(
        sum(concordance) / len(concordance)
    )
    assert ranking.area_under_roc(df.filter("label = 1"), "score", "label") is None


def test_numbering_summary_is_correct_across_bitmask_blocks(spark):
    numbers_by_key = {
        "long": list(range(1, 401)),
        "gap": [n for n in range(1, 401) if n != 64],
        "repeat hiding a gap": [1, 1, 3],
        "repeat": [1, 2, 2],
        "from zero": [0, 1],
        "extremes": [-(2**31), -65, -64, -1, 63, 2**31 - 1],
    }
    df = table(
        spark,
        "key n",
        [(key, n) for key, numbers in numbers_by_key.items() for n in numbers],
    )
    summary_df = sequences.summarise_numbering(
        df.withColumn("n", col("n").cast("int")), ["key"], "n"
    )
    assert to_multiset(
        summary_df.select("key", "n_rows", "n_distinct", "gapless").collect()
    ) == to_multiset(
        (key, len(numbers), len(set(numbers)), key in ("long", "repeat"))
        for key, numbers in numbers_by_key.items()
    )


def test_large_sequence_gap_is_fully_expanded_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "true"})
    rows = [
        ("far", -4097),
        ("far", 4096),
        ("far", 2_000_000),
        ("top", 2**31 - 3),
        ("top", 2**31 - 1),
        ("one", 5),
    ]
    df = table(spark, "key n", rows).withColumn("n", col("n").cast("int"))
    gaps_df = sequences.find_sequence_gaps(df, ["key"], "n").withColumn(
        "task", spark_partition_id()
    )
    totals_df = gaps_df.groupBy("key").agg(
        F.count("*"), F.sum("n"), count_distinct("task")
    )
    gap_range = range(-4096, 2_000_000)
    assert to_multiset(totals_df.collect()) == to_multiset(
        [
            ("far", len(gap_range) - 1, sum(gap_range) - 4096, 8),
            ("top", 1, 2**31 - 2, 1),
        ]
    )


def test_digests_ignore_row_order_but_not_duplicates_or_null_position(spark):
    rows_by_key = {
        "original": [(1.0, None), (0.0, 2.0)],
        "reordered": [(-0.0, 2.0), (1.0, None)],
        "null moved": [(None, 1.0), (0.0, 2.0)],
        "first twice": [(1.0, None), (1.0, None), (0.0, 2.0)],
        "second twice": [(1.0, None), (0.0, 2.0), (0.0, 2.0)],
    }
    df = table(
        spark,
        "key a b",
        [(key, *row) for key, rows in rows_by_key.items() for row in rows],
    )
    digests = dict(
        groups.compute_content_digests(df, ["key"], ["a", "b"])
        .select("key", "digest")
        .collect()
    )
    assert digests["original"] == digests["reordered"]
    assert len(set(digests.values())) == len(rows_by_key) - 1


def test_single_edit_matches_on_all_short_strings(spark):
    alphabet = "ab\N{MATHEMATICAL BOLD CAPITAL A}"
    texts = [
        "".join(letters)
        for length in range(5)
        for letters in product(alphabet, repeat=length)
    ]
    random.Random(3).shuffle(texts)
    unknown_texts = texts[::2]
    weights = {text: len(text) % 2 for text in texts[1::2]}

    expected = []
    for text in unknown_texts:
        spans = [
            (start, end) for start in range(len(text) + 1) for end in (start, start + 1)
        ]
        candidates = {
            text[:start] + replacement + text[end:]
            for start, end in spans
            for replacement in ("", *alphabet)
        } & weights.keys()
        if candidates:
            expected.append(
                (
                    text,
                    len(candidates),
                    min(
                        candidates,
                        key=lambda candidate: (-weights[candidate], candidate),
                    ),
                )
            )

    known_df = table(spark, "text weight", weights.items())
    result_df = neighbours.find_best_single_edit_matches(
        create_literal_table(spark, text=unknown_texts), known_df, "text", "weight"
    )
    assert to_multiset(result_df.collect()) == to_multiset(expected)


def test_near_duplicate_search_avoids_join_explosion_on_exact_duplicates(spark):
    """A naive pairwise search would need ten billion comparisons."""
    duplicates_df = spark.range(100_000).select(
        col("id").alias("row_ord"), *(lit(1.0).alias(name) for name in "kab")
    )
    modified_df = duplicates_df.withColumn("b", when(col("row_ord") != 7, col("b")))
    pairs_df = neighbours.find_pairs_differing_in_one_column(
        modified_df, duplicates_df, ["k"], ["a", "b"]
    )
    differences_df = pairs_df.groupBy(
        "left_row", "column_name", "left_value", "right_value"
    ).count()
    assert to_multiset(differences_df.collect()) == to_multiset(
        [(7, "b", None, 1.0, 100_000)]
    )


def test_unmatched_projections_are_pruned_before_value_join(spark, monkeypatch):
    join_input_counts = []

    def spy_pair_join(left, right, keys):
        join_input_counts.append((left.count(), right.count()))
        return joins.pair_join(left, right, keys)

    monkeypatch.setattr(neighbours, "pair_join", spy_pair_join)
    right_df = table(
        spark, "row_ord key a b c", [(n, "same", n, n, n) for n in range(1, 501)]
    )
    left_df = table(
        spark,
        "row_ord key a b c",
        [(0, "same", 7, 0, 7), *((n, "same", -n, -n, n) for n in range(1, 501))],
    )
    pairs_df = neighbours.find_pairs_differing_in_one_column(
        left_df, right_df, ["key"], ["a", "b", "c"]
    )
    assert pairs_df.collect() == [(0, 7, "b", 0, 7)]
    assert set(join_input_counts) == {(1, 1)}


def test_near_duplicate_search_handles_nulls_signed_zeros_and_duplicate_row_numbers(
    spark,
):
    """Spark's hash functions skip nulls, so many of these column projections have hash collisions."""
    rng = random.Random(5)

    def generate_rows():
        row_ords = rng.choices([None, *range(40)], k=120)
        return [
            (
                row_ord,
                rng.choice(["x", None]),
                *rng.choices([None, 0.0, -0.0, 1.0], k=3),
            )
            for row_ord in row_ords
        ]

    left_rows = generate_rows()
    right_rows = generate_rows()
    expected = []
    for left_row, right_row in product(left_rows, right_rows):
        changes = [
            (column, old, new)
            for column, old, new in zip("abc", left_row[2:], right_row[2:])
            if old != new
        ]
        if left_row[1] == right_row[1] and len(changes) == 1:
            expected.append((left_row[0], right_row[0], *changes[0]))

    dfs = (table(spark, "row_ord key a b c", rows) for rows in (left_rows, right_rows))
    assert to_multiset(
        neighbours.find_pairs_differing_in_one_column(
            *dfs, ["key"], ["a", "b", "c"]
        ).collect()
    ) == to_multiset(expected)


def test_lossy_counts_stay_within_error_bound_and_drop_infrequent_items(
    spark, configure
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "200"})
    rng = random.Random(4)
    rows = [
        sorted({f"w{int(rng.paretovariate(0.5))}" for _ in range(10)})
        for _ in range(4000)
    ]
    exact_counts = Counter(item for row in rows for item in row)
    estimates = dict(
        frequent.lossy_counts(
            create_literal_table(spark, items=rows), "items", error=0.01
        ).collect()
    )
    assert all(
        0 <= count - estimates.get(item, 0) <= 0.01 * len(rows)
        for item, count in exact_counts.items()
    )
    assert len(estimates) < len(exact_counts) / 3
