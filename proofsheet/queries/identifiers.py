"""Queries for reference codes and their mapping to PMIDs and DOIs."""

from pyspark.sql import DataFrame, SparkSession

from proofsheet.citations import identifier_map, reference_codes
from proofsheet.plans import citation_jobs
from proofsheet.queries.running import get_job_table
from proofsheet.sources.tables import Tables


def audit_identifier_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find identifier map rows with a duplicate reference code, PMID or DOI."""
    return get_job_table(citation_jobs.audit_identifiers, spark, data_dir)


def backfill_identifier_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing identifiers from the corpus and add a row for each cited code missing from the map."""
    return get_job_table(citation_jobs.backfill_identifiers, spark, data_dir)


def shared_doi_ignoring_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find identifier map rows with a duplicate DOI, ignoring case and surrounding spaces."""
    tables = Tables(spark, data_dir)
    return identifier_map.find_duplicate_dois(tables["identifier_map"])


def identifier_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each identifier map row to a connected component based on shared identifiers."""
    tables = Tables(spark, data_dir)
    return identifier_map.identifier_clusters(tables["identifier_map"])


def resolve_reference_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each sheet row's reference code to a PMID and DOI, and report the resolution status."""
    tables = Tables(spark, data_dir)
    return identifier_map.resolve_references(
        tables["curated"].select("row_ord", "reference"), tables["identifier_map"]
    )


def suggest_pmids_for_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest missing PMIDs for the identifier map by matching reference codes to corpus articles."""
    tables = Tables(spark, data_dir)
    return identifier_map.suggest_pmids(tables["identifier_map"], tables["articles"])


def verify_map_against_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each mapped PMID refers to an article with a matching reference code and DOI."""
    tables = Tables(spark, data_dir)
    return identifier_map.verify_against_articles(
        tables["identifier_map"], tables["articles"]
    )


def parse_reference_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every reference code in use into year, author prefixes and suffix."""
    tables = Tables(spark, data_dir)
    reference_dfs = (
        tables[name].select("reference") for name in ("curated", "baseline")
    )
    return reference_codes.parse_codes(
        *reference_dfs, tables["identifier_map"].select("reference_code")
    )


def derive_reference_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive a candidate reference code for each article and count the articles that share it."""
    tables = Tables(spark, data_dir)
    return reference_codes.count_code_collisions(tables["articles"])


def reference_typo_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest typo corrections for sheet references that are missing from the identifier map."""
    tables = Tables(spark, data_dir)
    return reference_codes.find_typo_candidates(
        tables["curated"], tables["identifier_map"]
    )
