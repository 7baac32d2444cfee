"""Parse reference codes and derive them from articles. Derived codes are match candidates, never unique keys."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    get,
    isnotnull,
    length,
    lit,
    split_part,
    substr,
    substring,
    zeroifnull,
)

from proofsheet.functions.cells import empty_to_null
from proofsheet.functions.codes import (
    split_author_names,
    code_stem,
    surname_prefix,
    reference_code,
)
from proofsheet.operators.joins import attach
from proofsheet.operators.neighbours import find_best_single_edit_matches
from proofsheet.operators.reshape import union_all
from proofsheet.workspace import materialize


def parse_codes(*code_dfs: DataFrame) -> DataFrame:
    """Parse each distinct code in the single-column DataFrames into its parts; ``fits`` is false if it is malformed."""
    codes = union_all(*(df.toDF("code") for df in code_dfs)).dropna()
    code_counts = (
        codes.groupBy("code")
        .agg(count("*").alias("n_uses"))
        .withColumn("stem", code_stem(col("code")))
    )
    prefixes = substr("stem", lit(3))
    return code_counts.select(
        "code",
        isnotnull("stem").alias("fits"),
        substring("stem", 1, 2).cast("int").alias("short_year"),
        split_part(prefixes, lit("/"), lit(1)).alias("first_prefix"),
        empty_to_null(split_part(prefixes, lit("/"), lit(2))).alias("second_prefix"),
        substr("code", length("stem") + 1).alias("suffix"),
        "n_uses",
    )


def with_derived_code(articles: DataFrame) -> DataFrame:
    """Add a ``code`` derived from each article's year and first two authors, or null if none can be derived."""
    with_author_names = articles.withColumn(
        "_names", split_author_names(col("authors"))
    )
    prefixes = (surname_prefix(get("_names", i)) for i in (0, 1))
    return with_author_names.withColumn(
        "code", reference_code(col("publication_year"), *prefixes)
    ).drop("_names")


def count_code_collisions(articles: DataFrame) -> DataFrame:
    """Return each article's derived code and ``n_sharing``, the number of articles with that code."""
    codes = with_derived_code(articles).select("pmid", "code")
    return attach(
        codes, codes.groupBy("code").agg(count("*").alias("n_sharing")), ["code"]
    )


def find_typo_candidates(sheet: DataFrame, identifier_map: DataFrame) -> DataFrame:
    """For each unmapped sheet reference, suggest the mapped code at edit distance 1 that the sheet uses most."""
    references = union_all(
        sheet.select("reference", lit(False).alias("mapped")),
        identifier_map.select(
            col("reference_code").alias("reference"), lit(True).alias("mapped")
        ),
    ).dropna()
    agg_exprs = count_if(~col("mapped")).alias("n_rows"), bool_or("mapped").alias(
        "mapped"
    )
    codes = materialize(references.groupBy("reference").agg(*agg_exprs))
    unmapped = codes.filter(~col("mapped"))
    best_matches = find_best_single_edit_matches(
        unmapped, codes.filter("mapped"), "reference", weight="n_rows"
    )
    return unmapped.join(best_matches, "reference", "left").select(
        "reference",
        "n_rows",
        zeroifnull("n_candidates").alias("n_candidates"),
        col("best").alias("suggested_code"),
    )
