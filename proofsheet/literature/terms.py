"""Exclusion terms: words and phrases that indicate an irrelevant abstract."""

from collections.abc import Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    ln,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    try_divide,
    when,
    zeroifnull,
)

from proofsheet.functions.cells import finite_or_null
from proofsheet.functions.predicates import is_one_of
from proofsheet.functions.text import phrases, normalise_word_separators, words
from proofsheet.literature.screening import (
    INTERESTING,
    PENDING_STATUSES,
    UNINTERESTING,
    label_counts,
    with_label,
    with_status,
)
from proofsheet.operators.frequent import lossy_counts
from proofsheet.operators.joins import attach, filter_by_keys
from proofsheet.operators.ranking import add_global_row_number, add_group_row_number
from proofsheet.operators.reshape import union_all
from proofsheet.workspace import materialize, store

DEFAULT_WEIGHT = 1.0

# Scores are rounded to this precision before ranking, so floating-point summation order cannot affect ties.
SCORE_DECIMALS = 6


def normalise_terms(exclusion_terms: DataFrame) -> DataFrame:
    """Normalise each ``term`` to lowercase, single-spaced words and deduplicate, keeping the highest ``weight``."""
    weight = coalesce(finite_or_null(col("weight")), lit(DEFAULT_WEIGHT))
    terms = exclusion_terms.groupBy(
        normalise_word_separators(col("term")).alias("term")
    ).agg(F.max(weight).alias("weight"))
    return terms.filter(col("term") != "")


def find_term_matches(articles: DataFrame, terms: DataFrame) -> DataFrame:
    """Return one row per article and normalised term found in its abstract, with the columns of both inputs.

    Each abstract is split into the distinct n-grams that share their length and first word with a term, and these are
    joined to the terms. The cost per abstract is therefore independent of the number of terms.
    """
    candidates = [
        phrases(col("_words"), length, partial(is_one_of, allowed=first_words))
        for length, first_words in _first_words_by_length(terms).items()
    ]
    tokenised = articles.withColumn("_words", words(col("abstract")))
    ngram = explode(array_distinct(concat(array().cast("array<string>"), *candidates)))
    return attach(
        tokenised.select(*articles.columns, ngram.alias("term")),
        terms,
        ["term"],
        "inner",
    )


def score_articles(
    articles: DataFrame, terms: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Return each ``pmid`` and its ``keep`` columns with ``n_terms`` and ``score``, the sum of matched term weights."""
    with_unmatched = union_all(find_term_matches(articles, terms), articles)
    totals = count("term").alias("n_terms"), zeroifnull(F.sum("weight")).alias("score")
    return with_unmatched.groupBy("pmid", *keep).agg(*totals)


def rank_articles(articles: DataFrame, terms: DataFrame) -> DataFrame:
    """Score all articles and add their rank as ``place``, with the lowest score (most likely relevant) first."""
    return add_global_row_number(
        score_articles(articles, terms), _ranking_order(), "place"
    )


def build_screening_queues(
    articles: DataFrame, ratings: DataFrame, terms: DataFrame
) -> DataFrame:
    """Add ``status``, ``score`` and ``queue_rank``, which ranks articles by score within each pending status."""
    scored = with_status(
        score_articles(articles.select("pmid", "abstract"), terms), ratings
    )
    ranked = add_group_row_number(scored, ["status"], _ranking_order(), "place")
    queue_rank = when(col("status").isin(*PENDING_STATUSES), col("place")).alias(
        "queue_rank"
    )
    return articles.join(ranked.select("pmid", "status", "score", queue_rank), "pmid")


def evaluate_terms(
    articles: DataFrame, ratings: DataFrame, terms: DataFrame
) -> DataFrame:
    """Count the rejected, accepted and unrated articles that each normalised term would exclude."""
    matches = with_label(find_term_matches(articles, terms), ratings)
    counts = matches.groupBy("term").agg(
        *label_counts(), count_if(isnull("label")).alias("n_unlabelled")
    )
    rejected_share = try_divide("n_rejected", col("n_rejected") + col("n_accepted"))
    return (
        terms.select("term")
        .join(counts, "term", "left")
        .fillna(0)
        .withColumn("rejected_share", rejected_share)
    )


def compute_recall_curve(
    articles: DataFrame, ratings: DataFrame, terms: DataFrame, step: int = 5
) -> DataFrame:
    """Compute the recall of interesting articles at every ``step`` percent of the ranked, labelled articles."""
    labelled = with_label(articles, ratings).filter(isnotnull("label"))
    ranked = add_global_row_number(
        score_articles(labelled, terms, keep=["label"]), _ranking_order(), "place"
    )
    n_labelled = ranked.count()
    points = []
    for percent in range(step, 101, step):
        n_read = (n_labelled * percent + 99) // 100
        n_found = count_if(col("place") <= n_read)
        point = struct(
            lit(percent).alias("percent_read"),
            lit(n_read).cast("bigint").alias("n_read"),
            n_found.alias("n_found"),
            try_divide(n_found, count("*")).alias("recall"),
        )
        points.append(point)
    positives = ranked.filter(col("label") == INTERESTING)
    return positives.agg(array(*points).alias("points")).select(inline("points"))


def mine_terms(
    articles: DataFrame, ratings: DataFrame, n_terms: int = 100, min_rejected: int = 5
) -> DataFrame:
    """Return the words most associated with rejected abstracts, ranked by the smoothed log odds ratio of occurrence."""
    labelled = with_label(articles, ratings).filter(isnotnull("label"))
    class_counts = labelled.agg(*label_counts()).first()

    def compute_log_odds(count_column: str) -> Column:
        return ln(
            (col(count_column) + 1)
            / (class_counts[count_column] - col(count_column) + 1)
        )

    occurrences = labelled.select(
        "label", explode(array_distinct(words(col("abstract")))).alias("term")
    )
    top_terms = (
        occurrences.groupBy("term")
        .agg(*label_counts())
        .filter(col("n_rejected") >= min_rejected)
        .withColumn(
            "score",
            F.round(
                compute_log_odds("n_rejected") - compute_log_odds("n_accepted"),
                SCORE_DECIMALS,
            ),
        )
        .orderBy(desc("score"), "term")
        .limit(n_terms)
    )
    ranked = top_terms.agg(
        sort_array(collect_list(struct(-col("score"), *top_terms.columns))).alias(
            "best"
        )
    )
    return ranked.select(posexplode("best").alias("at", "word")).select(
        "word.term",
        (col("at") + 1).alias("place"),
        "word.n_rejected",
        "word.n_accepted",
        "word.score",
    )


def find_frequent_rejected_phrases(
    articles: DataFrame,
    ratings: DataFrame,
    min_support: float = 0.02,
    error: float = 0.004,
    min_word_length: int = 4,
) -> DataFrame:
    """Return the bigrams found in at least a ``min_support`` fraction of rejected abstracts, with their ``n_docs``.

    Lossy counting with the given ``error`` bound finds candidates without shuffling the long tail of rare bigrams. A
    second pass counts the candidates exactly, so the result does not depend on how the abstracts are batched.
    """
    rejected = with_label(articles, ratings).filter(col("label") == UNINTERESTING)
    min_length_pattern = rf"\A[^ ]{{{min_word_length},}} [^ ]{{{min_word_length}}}"
    bigram_array = F.filter(
        phrases(col("words"), 2), lambda phrase: phrase.rlike(min_length_pattern)
    )
    tokenised = rejected.select(words(col("abstract")).alias("words"))
    bigrams = materialize(
        tokenised.select(array_distinct(bigram_array).alias("phrases"))
    )
    n_rejected = bigrams.count()
    candidates = lossy_counts(bigrams, "phrases", error).filter(
        col("n_rows") + 1 >= (min_support - error) * n_rejected
    )
    occurrences = bigrams.select(explode("phrases").alias("item"))
    counts = (
        filter_by_keys(occurrences, store(candidates), ["item"]).groupBy("item").count()
    )
    return counts.filter(col("count") >= min_support * n_rejected).toDF(
        "phrase", "n_docs"
    )


def _first_words_by_length(terms: DataFrame) -> dict[int, list[str]]:
    """Collect the terms' first words by n-gram length. Terms are hand-curated, so few enough to inline in the plan."""
    first_words = (
        terms.select(size(split("term", " ")), substring_index("term", " ", 1))
        .distinct()
        .collect()
    )
    return {
        length: [word for _, word in rows]
        for length, rows in groupby(sorted(first_words), key=itemgetter(0))
    }


def _ranking_order() -> list[Column]:
    return [F.round("score", SCORE_DECIMALS), col("pmid")]
