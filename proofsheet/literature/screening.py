"""Two-stage screening: an article's title is rated first, and its abstract only if the title was rated interesting."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    inline,
    isnotnull,
    lit,
    size,
    struct,
    try_divide,
    when,
)

from proofsheet.citations.reference_codes import with_derived_code
from proofsheet.functions.codes import doi_key
from proofsheet.literature.hits import collect_search_names
from proofsheet.operators.groups import last_per_key
from proofsheet.operators.joins import drop_listed, flag_matching_keys

UNINTERESTING, INTERESTING = 0, 1

PENDING_STATUSES = ("pending_title", "pending_abstract")
STATUSES = (
    "pending_title",
    "rejected_title",
    "pending_abstract",
    "rejected_abstract",
    "accepted",
)


def get_latest_ratings(ratings: DataFrame) -> DataFrame:
    """Return each article's latest ratings row, which supersedes earlier ones, and ``n_ratings``.

    Supports streaming input.
    """
    return last_per_key(
        ratings.filter(isnotnull("pmid")),
        ["pmid"],
        "row_ord",
        count("*").alias("n_ratings"),
    )


def screening_status() -> Column:
    """Map the title and abstract ratings to one of ``STATUSES``. Unknown rating values are treated as unrated."""
    title = col("title_rating")
    abstract = col("abstract_rating")
    abstract_status = (
        when(abstract == INTERESTING, "accepted")
        .when(abstract == UNINTERESTING, "rejected_abstract")
        .otherwise("pending_abstract")
    )
    status = when(title == UNINTERESTING, "rejected_title").when(
        title == INTERESTING, abstract_status
    )
    return status.otherwise("pending_title").alias("status")


def with_status(articles: DataFrame, ratings: DataFrame) -> DataFrame:
    """Add the screening ``status`` to a DataFrame with one row per pmid."""
    return articles.join(get_latest_ratings(ratings), "pmid", "left").select(
        *articles.columns, screening_status()
    )


def with_label(
    articles: DataFrame, ratings: DataFrame, rating_column: str = "abstract_rating"
) -> DataFrame:
    """Add the latest ``rating_column`` value as ``label``, or null if unrated. Expects few rows per pmid."""
    valid_ratings = get_latest_ratings(ratings).filter(
        col(rating_column).isin(UNINTERESTING, INTERESTING)
    )
    return articles.join(
        valid_ratings.select("pmid", col(rating_column).alias("label")), "pmid", "left"
    )


def label_counts() -> tuple[Column, Column]:
    """Return the ``n_rejected`` and ``n_accepted`` aggregate expressions for labelled rows."""
    label = col("label")
    return count_if(label == UNINTERESTING).alias("n_rejected"), count_if(
        label == INTERESTING
    ).alias("n_accepted")


def compute_screening_funnel(statuses: DataFrame) -> DataFrame:
    """Compute the count and share of articles for each of the ``STATUSES``, including those with no articles."""
    counts = {status: count_if(col("status") == status) for status in STATUSES}
    stages = (
        struct(
            lit(status).alias("status"),
            n.alias("n_articles"),
            try_divide(n, count("*")).alias("share"),
        )
        for status, n in counts.items()
    )
    return statuses.agg(array(*stages).alias("stages")).select(inline("stages"))


def search_yield(hits: DataFrame, ratings: DataFrame) -> DataFrame:
    """Compute each search's accepted count, hit rate (accepted / decided) and recall (accepted / all accepted)."""
    # Null pmids form one extra group that adds nothing to the counts, so a search with only such hits still appears.
    articles = with_status(hits.groupBy("pmid").agg(collect_search_names()), ratings)
    is_accepted = col("status") == "accepted"
    combinations = articles.groupBy("searches").agg(
        count("pmid").alias("n_articles"),
        count_if(~col("status").isin(*PENDING_STATUSES)).alias("n_decided"),
        count_if(is_accepted).alias("n_accepted"),
        count_if(is_accepted & (size("searches") == 1)).alias("n_only_here"),
    )
    totals = (F.sum(name).alias(name) for name in combinations.drop("searches").columns)
    search_counts = (
        combinations.withColumn("search_name", explode("searches"))
        .groupBy("search_name")
        .agg(*totals)
    )
    total_accepted = combinations.agg(F.sum("n_accepted")).scalar()
    return search_counts.withColumns(
        {
            "hit_rate": try_divide("n_accepted", "n_decided"),
            "recall": try_divide("n_accepted", total_accepted),
        }
    )


def find_uncited_articles(
    articles: DataFrame, ratings: DataFrame, identifier_map: DataFrame
) -> DataFrame:
    """Return accepted articles with no pmid or DOI match in ``identifier_map``, each with a proposed reference code."""
    cited = identifier_map.select(
        "pmid",
        doi_key(col("doi")).alias("doi_key"),
        col("reference_code").alias("code"),
    )
    accepted = with_status(articles, ratings).filter(col("status") == "accepted")
    with_doi_key = accepted.withColumn("doi_key", doi_key(col("doi")))
    uncited = drop_listed(
        drop_listed(with_doi_key, cited, ["pmid"]), cited, ["doi_key"]
    )
    return flag_matching_keys(
        with_derived_code(uncited), cited, ["code"], "code_taken"
    ).select(
        "pmid",
        "title",
        "publication_year",
        "doi",
        col("code").alias("proposed_code"),
        "code_taken",
    )
