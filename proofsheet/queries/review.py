"""Literature review queries: searches, screening, exclusion terms and relevance models."""

from pyspark.sql import DataFrame, SparkSession

from proofsheet.literature import hits, screening, search, term_models, terms
from proofsheet.plans import literature_jobs, review_file_jobs
from proofsheet.queries.running import get_job_table
from proofsheet.sources.tables import Tables


def literature_review_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the articles matching the predefined searches, with their screening status and queue rank."""
    return get_job_table(literature_jobs.review_literature, spark, data_dir)


def export_screening_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the articles in all export files, with their status from the rating sheets and their queue rank."""
    return get_job_table(review_file_jobs.screen_exports, spark, data_dir)


def run_saved_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the articles matching each saved search, with their status and whether they are new to that search."""
    return get_job_table(literature_jobs.run_saved_searches, spark, data_dir)


def merge_exports_into_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the corpus with new and corrected articles upserted from all tagged exports."""
    return get_job_table(review_file_jobs.update_corpus, spark, data_dir)


def search_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the articles matching each predefined search."""
    tables = Tables(spark, data_dir)
    return search.search_corpus(tables["articles"]).select(
        "search_name", "pmid", "title", "publication_year"
    )


def count_search_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hits per saved search and export."""
    tables = Tables(spark, data_dir)
    return hits.count_hits(tables["search_hits"])


def pool_search_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per exported article, with the searches that found it."""
    return get_job_table(literature_jobs.pool_searches, spark, data_dir)


def search_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pairwise overlap between saved search results."""
    tables = Tables(spark, data_dir)
    return hits.search_overlap(tables["search_hits"])


def search_export_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find articles added or dropped between consecutive exports of each saved search."""
    tables = Tables(spark, data_dir)
    return hits.diff_consecutive_exports(tables["search_hits"])


def screening_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exported articles at each screening stage."""
    return get_job_table(literature_jobs.track_screening, spark, data_dir)


def search_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the accepted article count, hit rate and recall of each saved search."""
    tables = Tables(spark, data_dir)
    return screening.search_yield(tables["search_hits"], tables["ratings"])


def new_literature_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accepted articles that the database does not cite yet, each with a proposed reference code."""
    return get_job_table(literature_jobs.export_new_literature, spark, data_dir)


def score_by_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank articles by the total weight of exclusion terms in their abstracts, lowest first."""
    tables = Tables(spark, data_dir)
    return terms.rank_articles(
        tables["articles"], terms.normalise_terms(tables["exclusion_terms"])
    )


def exclusion_term_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rejected, accepted and unlabelled articles that each exclusion term would filter out."""
    tables = Tables(spark, data_dir)
    return terms.evaluate_terms(
        tables["articles"],
        tables["ratings"],
        terms.normalise_terms(tables["exclusion_terms"]),
    )


def screening_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recall of relevant articles by the percentage of top-ranked abstracts screened."""
    tables = Tables(spark, data_dir)
    return terms.compute_recall_curve(
        tables["articles"],
        tables["ratings"],
        terms.normalise_terms(tables["exclusion_terms"]),
    )


def mine_exclusion_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 words most strongly associated with rejected abstracts."""
    tables = Tables(spark, data_dir)
    return terms.mine_terms(tables["articles"], tables["ratings"])


def approx_frequent_rejected_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent bigrams in rejected abstracts."""
    tables = Tables(spark, data_dir)
    return terms.find_frequent_rejected_phrases(tables["articles"], tables["ratings"])


def predict_interest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each unrated abstract's relevance probability from its exclusion terms."""
    tables = Tables(spark, data_dir)
    normalised_terms = terms.normalise_terms(tables["exclusion_terms"])
    return term_models.predict_interest(
        tables["articles"], tables["ratings"], normalised_terms
    )


def fit_term_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit exclusion term weights to the ratings."""
    return get_job_table(literature_jobs.fit_term_weights, spark, data_dir)


def abstract_interest_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each article's out-of-fold relevance probability from its title and abstract."""
    return get_job_table(literature_jobs.model_abstracts, spark, data_dir)


def title_interest_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each title's out-of-fold probability of passing title screening."""
    return get_job_table(literature_jobs.model_titles, spark, data_dir)


def score_later_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the relevance of articles after the review date using a saved model trained on earlier articles."""
    return get_job_table(literature_jobs.score_later_articles, spark, data_dir)


def rejected_abstract_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rejected article's topic, with the topic's size and top terms."""
    return get_job_table(literature_jobs.find_topics, spark, data_dir)
