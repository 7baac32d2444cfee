"""Topic clustering of rejected abstracts, so that an entire irrelevant research field can be excluded at once."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    isnotnull,
    ln,
    row_number,
    sort_array,
    sqrt,
    struct,
    xxhash64,
)

from proofsheet.functions.text import words
from proofsheet.literature.screening import UNINTERESTING, label_counts, with_label
from proofsheet.operators.groups import first_per_key
from proofsheet.operators.joins import attach, splittable_join
from proofsheet.workspace import materialize

# An informative word occurs in at least this many rejected abstracts, with at least this lift over accepted ones.
MIN_ABSTRACTS = 3
MIN_LIFT = 1.5

# Unit vectors are stored as fixed-point integers with this scale. Integer sums are order-independent, so the topics
# are deterministic regardless of partitioning.
_FIXED_POINT_SCALE = 100_000
_MAX_ITERATIONS = 12
# Convergence tolerance: stop once an iteration improves the total similarity by no more than this fraction.
_MIN_GAIN = 0.005


def assign_topics(
    articles: DataFrame, ratings: DataFrame, n_topics: int = 12, n_init: int = 3
) -> DataFrame:
    """Return each rejected article's informative ``words`` and ``topic``, which is null if no topic shares a word.

    Abstracts are clustered by spherical k-means on TF-IDF vectors of their informative words. Words that are equally
    common in accepted abstracts would only add noise. Vectors and centroids are tables of word weights, so the
    vocabulary size is unbounded. ``n_init`` initialisations run in parallel, and the one with the highest total
    similarity is kept.
    """
    labelled = with_label(articles, ratings).filter(isnotnull("label"))
    texts = materialize(
        labelled.select("pmid", "label", words(col("abstract")).alias("words"))
    )
    rejected = texts.filter(col("label") == UNINTERESTING)
    weights = attach(
        rejected.select("pmid", explode("words").alias("word")),
        _select_informative_words(texts),
        ["word"],
        "inner",
    )
    vectors = materialize(_sum_and_normalise(weights, ["pmid"]))

    informative_words = vectors.groupBy("pmid").agg(
        sort_array(collect_list("word")).alias("words")
    )
    topics = _run_spherical_kmeans(vectors, n_topics, n_init)
    return materialize(
        rejected.select("pmid")
        .join(informative_words, "pmid", "left")
        .join(topics, "pmid", "left")
    )


def describe_topics(assignments: DataFrame, n_words: int = 10) -> DataFrame:
    """Return each topic's ``n_articles`` and the ``typical_words`` that best distinguish it from other topics."""
    clustered = assignments.filter(isnotnull("topic"))
    topic_sizes = clustered.groupBy("topic").agg(count("*").alias("n_articles"))
    topic_word_counts = (
        clustered.select("topic", _explode_distinct_words())
        .groupBy("topic", "word")
        .count()
    )
    overall_word_counts = topic_word_counts.groupBy("word").agg(
        F.sum("count").alias("overall")
    )

    topic_share = col("count") / col("n_articles")
    overall_share = col("overall") / topic_sizes.agg(F.sum("n_articles")).scalar()
    scored = attach(
        topic_word_counts.join(overall_word_counts, "word"), topic_sizes, ["topic"]
    ).withColumn("divergence", topic_share * ln(topic_share / overall_share))
    # Spark applies this rank limit in each task before the shuffle, so no partition receives a topic's full vocabulary.
    rank = row_number().over(
        Window.partitionBy("topic").orderBy(desc("divergence"), desc("count"), "word")
    )
    top_words = scored.withColumn("place", rank).filter(col("place") <= n_words)
    typical_words = sort_array(collect_list(struct("place", "word")))["word"]
    return top_words.groupBy("topic", "n_articles").agg(
        typical_words.alias("typical_words")
    )


def _select_informative_words(texts: DataFrame) -> DataFrame:
    """Return each informative ``word`` with its fixed-point IDF over the rejected abstracts as ``weight``."""
    n_rejected, n_accepted = texts.agg(*label_counts()).first()
    counts = (
        texts.select("label", _explode_distinct_words())
        .groupBy("word")
        .agg(*label_counts())
    )
    has_min_lift = col("n_rejected") / max(n_rejected, 1) >= MIN_LIFT * col(
        "n_accepted"
    ) / max(n_accepted, 1)
    idf_weight = ceil(
        _FIXED_POINT_SCALE * ln((n_rejected + 2) / (col("n_rejected") + 1))
    ).alias("weight")
    return counts.filter((col("n_rejected") >= MIN_ABSTRACTS) & has_min_lift).select(
        "word", idf_weight
    )


def _explode_distinct_words() -> Column:
    return explode(array_distinct("words")).alias("word")


def _sum_and_normalise(weights: DataFrame, keys: list[str]) -> DataFrame:
    """Sum the word weights for each key and L2-normalise them into a fixed-point unit vector."""
    sums = weights.groupBy(*keys, "word").agg(F.sum("weight").alias("weight"))
    decimal_weight = col("weight").cast("decimal(18, 0)")
    norms = sums.groupBy(*keys).agg(
        sqrt(F.sum(decimal_weight * decimal_weight)).alias("length")
    )
    normalised_weight = ceil(col("weight") / col("length") * _FIXED_POINT_SCALE).alias(
        "weight"
    )
    return attach(sums, norms, keys, "inner").select(*keys, "word", normalised_weight)


def _run_spherical_kmeans(vectors: DataFrame, n_topics: int, n_init: int) -> DataFrame:
    """Assign a ``topic`` to each ``pmid``. Centroids are initialised from the abstracts with the lowest pmid hashes."""
    seeds = (
        vectors.select("pmid")
        .distinct()
        .orderBy(xxhash64("pmid"))
        .take(n_topics * n_init)
    )
    seed_rows = [
        (pmid, *divmod(index, n_topics)) for index, (pmid,) in enumerate(seeds)
    ]
    assignments = vectors.sparkSession.createDataFrame(
        seed_rows, "pmid bigint, start int, topic int"
    )
    scores = {}
    for _ in range(_MAX_ITERATIONS):
        centroids = _sum_and_normalise(
            vectors.join(assignments, "pmid"), ["start", "topic"]
        ).withColumnRenamed("weight", "centre")
        similarities = (
            splittable_join(vectors, centroids, ["word"])
            .groupBy("pmid", "start", "topic")
            .agg(F.sum(col("weight") * col("centre")).alias("similarity"))
        )
        assignments = materialize(
            first_per_key(
                similarities, ["pmid", "start"], struct(-col("similarity"), "topic")
            )
        )
        previous_total = sum(scores.values())
        scores = dict(
            assignments.groupBy("start")
            .agg(F.sum(floor(col("similarity") / _FIXED_POINT_SCALE)))
            .collect()
        )
        if sum(scores.values()) <= (1 + _MIN_GAIN) * previous_total:
            break
    return assignments.filter(
        col("start") == max(sorted(scores), key=scores.get, default=0)
    ).select("pmid", "topic")
