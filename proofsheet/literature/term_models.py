"""Relevance classifiers for abstracts that use only the presence of exclusion terms as features."""

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    collect_list,
    count,
    exp,
    explode,
    isnotnull,
    isnull,
    lit,
    ln,
    log1p,
    sort_array,
    zeroifnull,
)

from proofsheet.literature.screening import (
    INTERESTING,
    UNINTERESTING,
    label_counts,
    with_label,
)
from proofsheet.literature.terms import find_term_matches
from proofsheet.operators.joins import attach
from proofsheet.operators.reshape import create_literal_table, union_all
from proofsheet.workspace import materialize

INTERCEPT = "(intercept)"


def sigmoid(log_odds: Column) -> Column:
    """Apply the logistic function. Extreme log odds saturate to 0 or 1 and never produce NaN."""
    return 1 / (1 + exp(-log_odds))


def predict_interest(
    articles: DataFrame, ratings: DataFrame, terms: DataFrame
) -> DataFrame:
    """Predict ``p_interest`` for each unrated abstract using Bernoulli naive Bayes with add-one smoothing.

    Absent terms also contribute to the likelihood. They are summed once into the baseline log odds of an abstract with
    no terms, and each match corrects that baseline. This avoids a cross join of articles and terms.
    """
    labelled = with_label(articles, ratings)
    n_rejected, n_accepted = labelled.agg(*label_counts()).first()
    matches = materialize(
        with_label(find_term_matches(articles, terms).select("pmid", "term"), ratings)
    )

    p_given_rejected = (col("n_rejected") + 1) / (n_rejected + 2)
    p_given_accepted = (col("n_accepted") + 1) / (n_accepted + 2)
    counts = (
        terms.select("term")
        .join(matches.groupBy("term").agg(*label_counts()), "term", "left")
        .fillna(0)
    )
    log_likelihood_ratios = counts.select(
        "term",
        ln(p_given_accepted / p_given_rejected).alias("present"),
        (log1p(-p_given_accepted) - log1p(-p_given_rejected)).alias("absent"),
    )
    prior_log_odds = math.log((n_accepted + 1) / (n_rejected + 1))
    baseline_log_odds = log_likelihood_ratios.agg(
        zeroifnull(F.sum("absent")) + prior_log_odds
    ).scalar()

    is_unrated = isnull("label")
    corrections = (
        attach(matches.filter(is_unrated), log_likelihood_ratios, ["term"], "inner")
        .groupBy("pmid")
        .agg(
            count("*").alias("n_terms"),
            F.sum(col("present") - col("absent")).alias("correction"),
        )
    )
    scored = (
        labelled.filter(is_unrated)
        .join(corrections, "pmid", "left")
        .fillna(0, ["n_terms", "correction"])
    )
    return scored.select(
        "pmid",
        "n_terms",
        sigmoid(baseline_log_odds + col("correction")).alias("p_interest"),
    )


def fit_term_weights(
    articles: DataFrame, ratings: DataFrame, terms: DataFrame, l2_penalty: float = 0.005
) -> DataFrame:
    """Fit a logistic regression that predicts rejection, and return the ``weight`` of each term and the ``INTERCEPT``.

    The weights minimise the mean log loss plus ``l2_penalty`` times the sum of the squared term weights. They are null
    unless both classes are present. ``n_docs`` counts the labelled articles that a term matches.
    """
    labelled = with_label(articles, ratings).filter(isnotnull("label"))
    matches = (
        find_term_matches(labelled, terms)
        .groupBy("pmid")
        .agg(sort_array(collect_list("term")).alias("terms"))
    )
    # Collapse articles with the same label and terms into one weighted training example.
    grouped = labelled.join(matches, "pmid", "left").groupBy(
        "label", coalesce("terms", array()).alias("terms")
    )
    examples = materialize(grouped.agg(count("*").alias("n_docs")))
    class_counts = dict(examples.groupBy("label").sum("n_docs").collect())
    n_rejected = class_counts.get(UNINTERESTING)
    n_accepted = class_counts.get(INTERESTING)

    occurrences = examples.select(
        explode(array_append("terms", INTERCEPT)).alias("term"), "n_docs"
    )
    all_terms = union_all(
        terms.select("term"),
        create_literal_table(terms.sparkSession, term=[INTERCEPT]),
        occurrences,
    )
    doc_frequencies = all_terms.groupBy("term").agg(
        zeroifnull(F.sum("n_docs")).alias("n_docs")
    )
    if not (n_rejected and n_accepted):
        return doc_frequencies.withColumn("weight", lit(None).cast("double"))

    weights = _fit_logistic(examples, l2_penalty) or {
        INTERCEPT: math.log(n_rejected / n_accepted)
    }
    term_weights = create_literal_table(
        terms.sparkSession, term=list(weights), weight=list(weights.values())
    )
    return doc_frequencies.join(term_weights, "term", "left").fillna(0.0, "weight")


def _fit_logistic(examples: DataFrame, l2_penalty: float) -> dict[str, float]:
    """Return the fitted intercept and the weights of all observed terms, or an empty dict if no terms occur."""
    vectorizer = CountVectorizer(
        inputCol="terms", outputCol="features", vocabSize=2**31 - 1
    ).fit(examples)
    if not vectorizer.vocabulary:
        return {}
    # Spark's L2 penalty is regParam / 2 times the sum of the squared weights.
    estimator = LogisticRegression(
        labelCol="rejected",
        weightCol="n_docs",
        regParam=2 * l2_penalty,
        standardization=False,
        maxIter=1000,
        tol=1e-9,
    )
    rejected_label = (col("label") == UNINTERESTING).cast("double")
    model = estimator.fit(
        vectorizer.transform(examples).withColumn("rejected", rejected_label)
    )
    return dict(
        zip(vectorizer.vocabulary, model.coefficients.toArray(), strict=True)
    ) | {INTERCEPT: model.intercept}
