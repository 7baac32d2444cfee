"""Queries for the printed table catalog, curation worklists and measurement profiling."""

from pyspark.sql import DataFrame, SparkSession

from proofsheet.curation import catalog, profiles, reports, sheet, suggestions
from proofsheet.plans import sheet_jobs
from proofsheet.queries.running import get_job_table
from proofsheet.sources.tables import Tables


def build_table_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per printed table, with its baseline table code or, failing that, its manual code."""
    return get_job_table(sheet_jobs.build_catalog, spark, data_dir)


def missing_codes_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the printed tables that still need a table code."""
    return get_job_table(sheet_jobs.export_missing_codes, spark, data_dir)


def missing_comments_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the printed tables whose comment has not been transcribed yet."""
    return get_job_table(sheet_jobs.export_missing_comments, spark, data_dir)


def merge_worklists_into_side_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the code and comment tables with the open worklist entries appended."""
    return get_job_table(sheet_jobs.merge_worklists, spark, data_dir)


def publish_curated_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the measurements of all valid printed tables, enriched with code, comment and identifiers."""
    return get_job_table(sheet_jobs.publish_release, spark, data_dir)


def baseline_table_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the distinct table codes extracted from the baseline URLs."""
    tables = Tables(spark, data_dir)
    return catalog.summarise_table_codes(tables["baseline"])


def enrich_positioned_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each positioned row with its baseline attributes and table code."""
    tables = Tables(spark, data_dir)
    return catalog.enrich_rows(
        sheet.positioned_rows(tables["curated"]),
        tables["baseline"],
        tables["manual_codes"],
    )


def side_row_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find code and comment rows that match no printed table or conflict with the catalog."""
    tables = Tables(spark, data_dir)
    catalog_df = catalog.build_catalog(
        sheet_jobs.load_printed_tables(tables), tables["manual_codes"]
    )
    return catalog.side_row_conflicts(
        catalog_df, tables["manual_codes"], tables["table_comments"]
    )


def suggest_table_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a code for each printed table that still needs one."""
    tables = Tables(spark, data_dir)
    missing_codes_df = catalog.tables_missing_code(
        sheet_jobs.load_printed_tables(tables), tables["manual_codes"]
    )
    return suggestions.suggest_table_codes(missing_codes_df, tables["baseline"])


def suggest_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a printed table for each row whose position columns are all null."""
    tables = Tables(spark, data_dir)
    return suggestions.suggest_positions(tables["curated"], tables["baseline"])


def table_code_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of printed tables and baseline table codes that do not map one-to-one."""
    tables = Tables(spark, data_dir)
    return suggestions.find_table_code_conflicts(
        sheet.positioned_rows(tables["curated"]), tables["baseline"]
    )


def measurement_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find equilibrium constants that are outliers relative to the median of their printed table."""
    tables = Tables(spark, data_dir)
    return suggestions.find_outlier_constants(sheet.positioned_rows(tables["curated"]))


def curation_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count coded, commented and spellchecked printed tables per page, per part and overall."""
    tables = Tables(spark, data_dir)
    printed_tables_df = sheet_jobs.load_printed_tables(tables)
    return reports.curation_progress(
        printed_tables_df, tables["manual_codes"], tables["table_comments"]
    )


def comment_spelling_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find possible misspellings: words in unchecked comments that appear in no spellchecked comment."""
    tables = Tables(spark, data_dir)
    return reports.find_possible_misspellings(tables["table_comments"])


def reaction_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise measurement counts, publication counts and experimental conditions per reaction."""
    tables = Tables(spark, data_dir)
    return profiles.reaction_coverage(tables["curated"], tables["baseline"])


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values and approximate distinct counts for the sheet and baseline columns."""
    tables = Tables(spark, data_dir)
    return profiles.profile_columns(
        curated=tables["curated"], baseline=tables["baseline"]
    )


def approx_measurement_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of each measurement per enzyme class."""
    tables = Tables(spark, data_dir)
    return profiles.compute_measurement_quantiles(tables["curated"])
