"""Incremental updates to the article corpus."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, isnotnull, isnull, max_by, struct, when


def upsert_records(articles: DataFrame, records: DataFrame) -> DataFrame:
    """Upsert exported ``records`` into the corpus and add the ``action`` taken on each article.

    Each field takes the latest non-null value for its pmid and falls back to the existing value, so a sparse export
    never overwrites data with nulls. Records have the columns of ``articles`` and are ordered by ``exported_at``,
    ``file_id`` and ``record_nr``.
    """
    fields = articles.drop("pmid").columns
    order_key = struct("exported_at", "file_id", "record_nr")
    latest_values = struct(
        *(max_by(name, when(isnotnull(name), order_key)).alias(name) for name in fields)
    )
    updates = (
        records.filter(isnotnull("pmid"))
        .groupBy("pmid")
        .agg(latest_values.alias("exported"))
    )
    joined = articles.select("pmid", struct(*fields).alias("known")).join(
        updates, "pmid", "full"
    )

    merged = [
        coalesce(f"exported.{name}", f"known.{name}").alias(name) for name in fields
    ]
    action = (
        when(isnull("known"), "inserted")
        .when(struct(*merged) != joined.known, "updated")
        .otherwise("kept")
    )
    return joined.select("pmid", *merged, action.alias("action"))
