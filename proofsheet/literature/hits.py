"""Search results exported from an external search service.

An export is one run of a saved search, keyed by ``search_name`` and ``exported_at``. Searches are saved and run
manually, so both columns have low cardinality regardless of the number of hits.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from proofsheet.literature.search import REVIEW_YEARS, published_within
from proofsheet.operators.joins import attach
from proofsheet.operators.reshape import row_case, explode_cases

EXPORT_KEY = ("search_name", "exported_at")


def count_hits(hits: DataFrame, years: tuple[int, int] = REVIEW_YEARS) -> DataFrame:
    """Count the rows, distinct articles and distinct articles published within ``years`` for each export."""
    articles = hits.groupBy(*EXPORT_KEY, "pmid").agg(
        count("*").alias("n_rows"), bool_or(published_within(years)).alias("in_range")
    )
    return articles.groupBy(*EXPORT_KEY).agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum(when(isnull("pmid"), col("n_rows")).otherwise(0)).alias("n_without_pmid"),
        count("pmid").alias("n_articles"),
        count_if(isnotnull("pmid") & col("in_range")).alias(f"n_since_{years[0]}"),
    )


def aggregate_hits_by_article(hits: DataFrame) -> DataFrame:
    """Return one row per article, with the searches that found it and its latest exported title and DOI."""
    return (
        _drop_null_pmids(hits)
        .groupBy("pmid")
        .agg(
            collect_search_names(),
            count_distinct(*EXPORT_KEY).alias("n_exports"),
            F.min("exported_at").alias("first_seen"),
            F.max("exported_at").alias("last_seen"),
            _latest_text("title"),
            _latest_text("doi"),
        )
    )


def aggregate_texts_by_article(hits: DataFrame) -> DataFrame:
    """Return one row per article, with its searches and latest title and abstract. Requires an ``abstract`` column."""
    return (
        _drop_null_pmids(hits)
        .groupBy("pmid")
        .agg(collect_search_names(), _latest_text("title"), _latest_text("abstract"))
    )


def get_first_seen(hits: DataFrame) -> DataFrame:
    """Return the time and search name of each article's first hit, and its search count. Supports streaming input."""
    first_hit = F.min(struct("exported_at", "search_name"))
    return (
        _drop_null_pmids(hits)
        .groupBy("pmid")
        .agg(
            first_hit["exported_at"].alias("first_seen"),
            first_hit["search_name"].alias("first_search"),
            size(collect_set("search_name")).cast("bigint").alias("n_searches"),
        )
    )


def search_overlap(hits: DataFrame) -> DataFrame:
    """Compute the Jaccard similarity of the results for each pair of searches with articles in common.

    Articles are pre-aggregated by the combination of searches that found them, so pairs are generated once per
    combination rather than once per article.
    """
    combinations = (
        _drop_null_pmids(hits)
        .groupBy("pmid")
        .agg(collect_search_names())
        .groupBy("searches")
        .count()
    )
    exploded = combinations.select(
        "searches", "count", posexplode("searches").alias("at", "search_a")
    )
    remaining_searches = F.slice("searches", col("at") + 2, size("searches"))
    pairs = exploded.select(
        "search_a", explode(remaining_searches).alias("search_b"), "count"
    )
    overlaps = pairs.groupBy("search_a", "search_b").agg(F.sum("count").alias("n_both"))
    sizes = exploded.groupBy("search_a").agg(F.sum("count"))
    joined = overlaps.join(sizes.toDF("search_a", "n_a"), "search_a").join(
        sizes.toDF("search_b", "n_b"), "search_b"
    )
    jaccard = col("n_both") / (col("n_a") + col("n_b") - col("n_both"))
    return joined.select(
        "search_a", "search_b", "n_a", "n_b", "n_both", jaccard.alias("jaccard")
    )


def diff_consecutive_exports(hits: DataFrame) -> DataFrame:
    """Return the articles added or dropped between consecutive exports of each search."""
    window = Window.partitionBy("search_name").orderBy("exported_at")
    adjacent_timestamps = {
        "before": lag("exported_at").over(window),
        "after": lead("exported_at").over(window),
    }
    exports = hits.select(*EXPORT_KEY).distinct().withColumns(adjacent_timestamps)

    # Each hit is part of up to two comparisons. An article present on both sides of a comparison is unchanged.
    current_at = col("exported_at")
    previous_at = col("before")
    next_at = col("after")
    comparison_cases = [
        row_case(
            previous_at.isNotNull(),
            exported_at=current_at,
            previous_at=previous_at,
            is_later=lit(True),
        ),
        row_case(
            next_at.isNotNull(),
            exported_at=next_at,
            previous_at=current_at,
            is_later=lit(False),
        ),
    ]
    change = when(bool_and("is_later"), "added").when(~bool_or("is_later"), "dropped")
    return (
        explode_cases(
            attach(_drop_null_pmids(hits), exports, EXPORT_KEY),
            ["search_name", "pmid"],
            comparison_cases,
        )
        .groupBy(*EXPORT_KEY, "pmid", "previous_at")
        .agg(change.alias("change"))
        .dropna(subset="change")
    )


def collect_search_names() -> Column:
    """Aggregate the distinct search names into a sorted ``searches`` array."""
    return sort_array(collect_set("search_name")).alias("searches")


def _drop_null_pmids(hits: DataFrame) -> DataFrame:
    return hits.filter(isnotnull("pmid"))


def _latest_text(column: str) -> Column:
    """Aggregate ``column`` to its most recently exported non-empty value, breaking ties by the lowest value."""
    age = lit("1970-01-01").cast("timestamp_ntz") - col("exported_at")
    return F.min(when(col(column) != "", struct(age.alias("age"), column)))[
        column
    ].alias(column)
