"""A naive Bayes relevance classifier with binary bag-of-words features over the full vocabulary.

The model is a table of word weights, and both training and scoring use only joins and sums, so the vocabulary size is
unbounded. Because the model is count-based, a fold can be held out by subtracting its counts from the totals. A single
pass over the labelled texts therefore trains all cross-validation models as well as the final model.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    explode,
    get,
    isnotnull,
    lit,
    ln,
    pmod,
    size,
    when,
    zeroifnull,
    zip_with,
)

from proofsheet.functions.text import words
from proofsheet.literature.hits import aggregate_hits_by_article
from proofsheet.literature.screening import INTERESTING, UNINTERESTING, with_label
from proofsheet.literature.term_models import INTERCEPT, sigmoid
from proofsheet.operators.joins import attach
from proofsheet.operators.reshape import union_all
from proofsheet.workspace import materialize

N_FOLDS = 5

# Class-neutral pseudocount added for every word, which shrinks the weights of rare words towards zero.
SMOOTHING_PSEUDOCOUNT = 4


def build_abstract_examples(articles: DataFrame, ratings: DataFrame) -> DataFrame:
    """Each article's title and abstract as ``text``, with its abstract rating as ``label``."""
    return with_label(_concat_title_and_abstract(articles), ratings)


def build_title_examples(
    articles: DataFrame, hits: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Build examples from the corpus and search exports, with the title as ``text`` and its rating as ``label``."""
    exported = aggregate_hits_by_article(hits).select(
        "pmid", col("title").alias("exported_title")
    )
    titles = articles.join(exported, "pmid", "full").select(
        "pmid", coalesce("title", "exported_title").alias("text")
    )
    return with_label(titles, ratings, "title_rating")


def train(examples: DataFrame) -> DataFrame:
    """Fit log-odds weights for each ``word`` and the ``INTERCEPT`` from rows of ``pmid``, ``text`` and ``label``.

    ``weight`` is trained on all labelled examples, and ``fold_weights[f]`` with fold f held out.
    """
    labelled = examples.filter(isnotnull("label"))
    texts = materialize(labelled.select("label", _fold(), _word_set().alias("words")))

    word_totals = texts.agg(*_label_totals_per_fold(size("words"))).first()
    word_counts = (
        texts.withColumn("word", explode("words"))
        .groupBy("word")
        .agg(*_label_totals_per_fold(lit(1)))
    )
    word_weights = []
    for model_index, (n_rejected_words, n_accepted_words) in enumerate(
        zip(*word_totals, strict=True)
    ):
        accepted_share = (n_accepted_words + 1) / (
            n_accepted_words + n_rejected_words + 2
        )
        smoothed_accepted = (
            col("accepted")[model_index] / accepted_share + SMOOTHING_PSEUDOCOUNT
        )
        smoothed_rejected = (
            col("rejected")[model_index] / (1 - accepted_share) + SMOOTHING_PSEUDOCOUNT
        )
        word_weights.append(ln(smoothed_accepted / smoothed_rejected))

    priors = zip_with(
        "accepted",
        "rejected",
        lambda accepted, rejected: ln((accepted + 1) / (rejected + 1)),
    )
    weights = union_all(
        word_counts.select("word", array(*word_weights).alias("weights")),
        texts.agg(*_label_totals_per_fold(lit(1))).select(
            lit(INTERCEPT).alias("word"), priors.alias("weights")
        ),
    )
    fold_weights = F.slice("weights", 1, N_FOLDS).alias("fold_weights")
    return weights.select("word", col("weights")[N_FOLDS].alias("weight"), fold_weights)


def score(examples: DataFrame, model: DataFrame) -> DataFrame:
    """Predict ``p_interest`` for each text. Labelled examples get out-of-fold predictions."""
    features = explode(array_append(_word_set(), INTERCEPT)).alias("word")
    occurrences = examples.select("pmid", "label", _fold(), features)
    log_odds = F.sum(coalesce(get("fold_weights", "fold"), "weight"))
    weighted = attach(occurrences, model, ["word"], "inner")
    # Round so that floating-point summation order cannot give identical texts different scores.
    return weighted.groupBy("pmid", "label", "fold").agg(
        sigmoid(F.round(log_odds, 9)).alias("p_interest")
    )


def apply_model(articles: DataFrame, model: DataFrame) -> DataFrame:
    """Predict ``p_interest`` for articles outside the training set, using only their title and abstract."""
    unlabelled = _concat_title_and_abstract(articles).withColumn(
        "label", lit(None).cast("int")
    )
    return score(unlabelled, model).select("pmid", "p_interest")


def _concat_title_and_abstract(articles: DataFrame) -> DataFrame:
    return articles.select("pmid", concat_ws(" ", "title", "abstract").alias("text"))


def _word_set() -> Column:
    return array_distinct(words(col("text")))


def _fold() -> Column:
    return (
        when(isnotnull("label"), pmod("pmid", lit(N_FOLDS))).cast("int").alias("fold")
    )


def _label_totals_per_fold(value: Column) -> list[Column]:
    """Sum ``value`` into ``rejected`` and ``accepted`` arrays: with each fold held out in turn, then over all folds."""

    def sum_for_label(label: int) -> Column:
        train_masks = (
            (col("label") == label) & (col("fold") != held_out)
            for held_out in range(N_FOLDS + 1)
        )
        return array(*(zeroifnull(F.sum(when(mask, value))) for mask in train_masks))

    return [
        sum_for_label(UNINTERESTING).alias("rejected"),
        sum_for_label(INTERESTING).alias("accepted"),
    ]
