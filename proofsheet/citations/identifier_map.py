"""The mapping between reference codes, pmids and DOIs, in which each identifier should be unique."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from proofsheet.citations.reference_codes import with_derived_code
from proofsheet.functions.codes import code_stem, doi_key
from proofsheet.operators.components import cluster_rows
from proofsheet.operators.groups import find_duplicate_rows, find_duplicate_values
from proofsheet.operators.joins import attach, drop_listed, pair_join
from proofsheet.operators.reshape import union_all
from proofsheet.workspace import store

IDENTIFIER_COLUMNS = ("reference_code", "pmid", "doi")


def find_duplicate_identifiers(identifier_map: DataFrame) -> DataFrame:
    """Return one row per map row and duplicated identifier, using exact matching."""
    return find_duplicate_values(identifier_map, IDENTIFIER_COLUMNS).select(
        "row_ord", "column_name", "n_rows", *IDENTIFIER_COLUMNS
    )


def find_duplicate_dois(identifier_map: DataFrame) -> DataFrame:
    """Return rows that share a DOI, ignoring case and leading or trailing spaces."""
    with_doi_key = identifier_map.withColumn("doi_key", doi_key(col("doi"))).dropna(
        subset="doi_key"
    )
    return find_duplicate_rows(
        with_doi_key, ["doi_key"], count_distinct("doi").alias("n_spellings")
    ).drop("first_row_ord")


def identifier_clusters(identifier_map: DataFrame) -> DataFrame:
    """Label each row with its connected component of shared identifiers, so related conflicts can be fixed together."""
    clustered = cluster_rows(
        identifier_map, [[name] for name in IDENTIFIER_COLUMNS], "cluster_row"
    )
    cluster_sizes = clustered.groupBy("cluster_row").agg(
        count("*").alias("n_rows"),
        count_distinct("reference_code").alias("n_codes"),
        count_distinct("pmid").alias("n_pmids"),
        count_distinct("doi").alias("n_dois"),
    )
    return attach(
        clustered.select("row_ord", "cluster_row"), cluster_sizes, ["cluster_row"]
    )


def resolve_references(df: DataFrame, identifier_map: DataFrame) -> DataFrame:
    """Look up the ``pmid`` and ``doi`` for each row's ``reference``; ``status`` gives the reason if unresolved."""
    entry = struct("pmid", "doi")
    entries = identifier_map.groupBy(col("reference_code").alias("reference")).agg(
        F.min(entry).alias("entry"), (F.min(entry) != F.max(entry)).alias("ambiguous")
    )
    is_empty = isnull("entry.pmid") & isnull("entry.doi")
    lookup = entries.select(
        "reference",
        when(col("ambiguous"), "ambiguous")
        .when(is_empty, "no_identifier")
        .otherwise("resolved")
        .alias("status"),
        *(
            when(~col("ambiguous"), col("entry")[name]).alias(name)
            for name in ("pmid", "doi")
        ),
    )
    unmatched_status = when(isnull("reference"), "no_reference").otherwise("unmapped")
    return attach(df, lookup, ["reference"]).withColumn(
        "status", coalesce("status", unmatched_status)
    )


def suggest_pmids(identifier_map: DataFrame, articles: DataFrame) -> DataFrame:
    """For each map row without a pmid, return all unmapped articles whose derived code matches the row's code stem."""
    candidates = store(
        drop_listed(_select_article_identifiers(articles), identifier_map, ["pmid"])
    )
    candidate_counts = candidates.groupBy("code").agg(count("*").alias("n_candidates"))
    missing_pmid = identifier_map.filter(isnull("pmid")).drop("pmid")
    with_counts = attach(
        missing_pmid.withColumn("code", code_stem(col("reference_code"))),
        candidate_counts,
        ["code"],
        "inner",
    )
    pairs = pair_join(with_counts, candidates, ["code"])
    return pairs.select(
        "row_ord", "pmid", "reference_code", "n_candidates", _doi_matches()
    )


def verify_against_articles(
    identifier_map: DataFrame, articles: DataFrame
) -> DataFrame:
    """For each map row with a pmid, check whether its code and DOI match that article's; null means unknown."""
    corpus = _select_article_identifiers(articles).withColumn("in_corpus", lit(True))
    return attach(identifier_map.dropna(subset="pmid"), corpus, ["pmid"]).select(
        "row_ord",
        "reference_code",
        "pmid",
        isnotnull("in_corpus").alias("in_corpus"),
        col("code").alias("derived_code"),
        (code_stem(col("reference_code")) == col("code")).alias("code_agrees"),
        _doi_matches(),
    )


def backfill(
    identifier_map: DataFrame, articles: DataFrame, baseline: DataFrame
) -> DataFrame:
    """Fill missing pmids and DOIs from the corpus, and insert a row for each cited code missing from the map.

    ``action`` records the operation applied to each row. Existing values are never overwritten.
    """
    with_doi = articles.select(
        "pmid", "doi", doi_key(col("doi")).alias("doi_key")
    ).dropna(subset="doi_key")
    doi_by_pmid = with_doi.select("pmid", col("doi").alias("corpus_doi"))
    pmid_by_doi = with_doi.groupBy("doi_key").agg(
        when(count("*") == 1, F.min("pmid")).alias("corpus_pmid")
    )
    map_with_doi_key = identifier_map.withColumn("doi_key", doi_key(col("doi")))

    should_fill_doi = isnull("doi_key") & isnotnull("corpus_doi")
    should_fill_pmid = isnull("pmid") & isnotnull("corpus_pmid")
    updated = attach(
        attach(map_with_doi_key, doi_by_pmid, ["pmid"]), pmid_by_doi, ["doi_key"]
    ).select(
        "row_ord",
        "reference_code",
        coalesce("pmid", "corpus_pmid").alias("pmid"),
        when(should_fill_doi, col("corpus_doi")).otherwise(col("doi")).alias("doi"),
        when(should_fill_doi, "doi_filled")
        .when(should_fill_pmid, "pmid_filled")
        .otherwise("kept")
        .alias("action"),
    )
    cited_codes = (
        baseline.select(col("reference").alias("reference_code")).dropna().distinct()
    )
    inserted = drop_listed(cited_codes, identifier_map, ["reference_code"]).withColumn(
        "action", lit("inserted")
    )
    return union_all(updated, inserted)


def _select_article_identifiers(articles: DataFrame) -> DataFrame:
    return with_derived_code(articles).select(
        "pmid", "code", col("doi").alias("article_doi")
    )


def _doi_matches() -> Column:
    return (doi_key(col("doi")) == doi_key(col("article_doi"))).alias("doi_agrees")
