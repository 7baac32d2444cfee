"""Literature review jobs."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnull, lit

from proofsheet.concurrency import run_concurrently
from proofsheet.literature import (
    hits,
    screening,
    term_models,
    terms,
    text_models,
    topics,
)
from proofsheet.literature.search import REVIEW_SEARCHES, Search, search_corpus
from proofsheet.operators.joins import attach, flag_matching_keys
from proofsheet.operators.ranking import area_under_roc
from proofsheet.plans.outcome import JobResult
from proofsheet.sinks.stored_table import StoredTable
from proofsheet.sinks.tables import read_table, write_table, write_tables
from proofsheet.sinks.worklists import write_worklist
from proofsheet.sources.saved_searches import read_saved_searches
from proofsheet.sources.tables import Tables
from proofsheet.workspace import materialize

# Cutoff date for the screeners' searches and ratings.
REVIEW_DATE = date(2021, 6, 1)


def review_literature(
    tables: Tables, output: str, searches: Sequence[Search] = REVIEW_SEARCHES
) -> JobResult:
    """Search the corpus, write the hits partitioned by search name, and overwrite both screening queues."""
    hits_df = write_table(
        search_corpus(tables["articles"], searches),
        f"{output}/corpus_hits",
        ["search_name"],
    )
    pool_df = hits_df.groupBy("pmid", "title", "abstract").agg(
        hits.collect_search_names()
    )
    queues_df = terms.build_screening_queues(
        pool_df, tables["ratings"], terms.normalise_terms(tables["exclusion_terms"])
    )
    return JobResult(
        write_queues(queues_df.drop("abstract"), output),
        {"hits": _count_hits(hits_df, searches)},
    )


def write_queues(queues_df: DataFrame, output: str) -> DataFrame:
    """Write the result of ``terms.build_screening_queues`` and overwrite the worklist for each pending status."""
    pool_df = write_table(queues_df, f"{output}/review_pool")

    def export_queue(status: str) -> None:
        worklist_df = pool_df.filter(col("status") == status).select(
            "queue_rank", "pmid", "title", "score"
        )
        write_worklist(worklist_df, f"{output}/{status}", ["queue_rank"])

    run_concurrently(
        pool_df.sparkSession,
        *(partial(export_queue, status) for status in screening.PENDING_STATUSES),
    )
    return pool_df


def run_saved_searches(tables: Tables, output: str) -> JobResult:
    """Run the screeners' saved searches against the corpus and flag the hits missing from each search's exports."""
    searches, unusable_df = read_saved_searches(tables["review_criteria"])
    join_keys = ["search_name", "pmid"]
    hits_df = flag_matching_keys(
        search_corpus(tables["articles"], searches),
        tables["search_hits"],
        join_keys,
        "is_old",
    )
    status_df = materialize(
        screening.with_status(
            hits_df.select(*join_keys, (~hits_df.is_old).alias("is_new")),
            tables["ratings"],
        )
    )
    write_table(unusable_df, f"{output}/unusable_searches")
    write_table(status_df, f"{output}/saved_search_hits", ["search_name"])
    return JobResult(status_df, {"hits": _count_hits(status_df, searches)})


def pool_searches(tables: Tables, output: str) -> JobResult:
    """Write the exported hits aggregated by article, and a separate table of hits without a pmid."""
    hits_df = tables["search_hits"]
    written_tables = write_tables(
        output,
        pooled_hits=hits.aggregate_hits_by_article(hits_df),
        hits_without_pmid=hits_df.filter(isnull("pmid")),
    )
    return JobResult(written_tables["pooled_hits"])


def track_screening(tables: Tables, output: str) -> JobResult:
    """Write the screening status of every exported article and count the articles at each stage."""
    pool_df = hits.aggregate_hits_by_article(tables["search_hits"]).select("pmid")
    status_df = write_table(
        screening.with_status(pool_df, tables["ratings"]), f"{output}/pool_status"
    )
    return JobResult(screening.compute_screening_funnel(status_df))


def export_new_literature(tables: Tables, output: str) -> JobResult:
    """Overwrite the worklist of accepted articles that the database does not cite yet."""
    worklist_df = screening.find_uncited_articles(
        tables["articles"], tables["ratings"], tables["identifier_map"]
    )
    return JobResult(write_worklist(worklist_df, f"{output}/new_literature", ["pmid"]))


def fit_term_weights(tables: Tables, output: str) -> JobResult:
    """Fit the exclusion term weights to the ratings and write them."""
    normalised_terms_df = terms.normalise_terms(tables["exclusion_terms"])
    weights_df = term_models.fit_term_weights(
        tables["articles"], tables["ratings"], normalised_terms_df
    )
    return JobResult(write_table(weights_df, f"{output}/term_weights"))


def model_abstracts(tables: Tables, output: str) -> JobResult:
    """Train a relevance model on titles and abstracts, write the model and all scores, and report held-out AUC."""
    return _fit_and_score(
        text_models.build_abstract_examples(tables["articles"], tables["ratings"]),
        f"{output}/abstract",
    )


def model_titles(tables: Tables, output: str) -> JobResult:
    """Train a title rating model on titles, write the model and all scores, and report held-out AUC."""
    examples_df = text_models.build_title_examples(
        tables["articles"], tables["search_hits"], tables["ratings"]
    )
    return _fit_and_score(examples_df, f"{output}/title")


def store_review_model(
    tables: Tables, output: str, until: date = REVIEW_DATE
) -> JobResult:
    """Train and save a relevance model on articles that are undated or were created on or before ``until``."""
    training_df = tables["articles"].filter(~_is_created_after(until))
    model_df = text_models.train(
        text_models.build_abstract_examples(training_df, tables["ratings"])
    )
    return JobResult(write_table(model_df, f"{output}/review_model"))


def apply_review_model(
    tables: Tables, output: str, after: date | None = REVIEW_DATE
) -> JobResult:
    """Score articles created after the cutoff date with the model saved under ``output``. Ratings are not read.

    If ``after`` is None, all articles are scored. Scores are upserted by pmid.
    """
    articles_df = (
        tables["articles"].filter(_is_created_after(after))
        if after
        else tables["articles"]
    )
    scores_df = text_models.apply_model(
        articles_df, read_table(tables.spark, f"{output}/review_model")
    )
    scores_table = StoredTable(tables.spark, f"{output}/later_scores", ["pmid"])
    scores_table.upsert(scores_df, scores_table.last_version() + 1)
    return JobResult(scores_table.read())


def score_later_articles(
    tables: Tables, output: str, review_date: date = REVIEW_DATE
) -> JobResult:
    """Train and save the review model, score articles after ``review_date``, and report AUC against their ratings."""
    store_review_model(tables, output, review_date)
    scores_df = screening.with_label(
        apply_review_model(tables, output, review_date).table, tables["ratings"]
    )
    return JobResult(
        scores_df.select("pmid", "label", "p_interest"),
        {"auc": area_under_roc(scores_df, "p_interest", "label")},
    )


def find_topics(tables: Tables, output: str) -> JobResult:
    """Write the topics of the rejected abstracts with their top terms, and each article's topic assignment."""
    assignments_df = topics.assign_topics(tables["articles"], tables["ratings"])
    topics_df = write_table(topics.describe_topics(assignments_df), f"{output}/topics")
    members_df = write_table(
        assignments_df.select("pmid", "topic"), f"{output}/topic_members"
    )
    return JobResult(attach(members_df, topics_df, ["topic"]))


def _fit_and_score(examples_df: DataFrame, path_prefix: str) -> JobResult:
    model_df = write_table(text_models.train(examples_df), f"{path_prefix}_model")
    scores_df = write_table(
        text_models.score(examples_df, model_df), f"{path_prefix}_scores"
    )
    return JobResult(
        scores_df, {"held_out_auc": area_under_roc(scores_df, "p_interest", "label")}
    )


def _is_created_after(cutoff_date: date) -> Column:
    return coalesce(col("create_date") > cutoff_date, lit(False))


def _count_hits(hits_df: DataFrame, searches: Sequence[Search]) -> dict[str, int]:
    return {search.name: 0 for search in searches} | dict(
        hits_df.groupBy("search_name").count().collect()
    )
