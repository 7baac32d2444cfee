"""Removal of boilerplate lines shared by many sites, such as cookie notices and licence footers.

Boilerplate is detected by distinct site count, because a line repeated often within one site may be real content.
This module uses only built-in Spark expressions and counts lines by hash alone.
"""

from math import sqrt
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    btrim,
    col,
    count_distinct,
    explode,
    get,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    isnull,
    least,
    lit,
    regexp_extract_all,
    sequence,
    struct,
    transform,
    translate,
    xxhash64,
)

from proofsheet.llm.corpus import (
    KEY_BYTES,
    WORD_PATTERN,
    document_key,
    document_text,
    first_document,
    join_document_lookup,
    row_struct,
)
from proofsheet.llm.jaccard_join import SimilarityConfig
from proofsheet.llm.lines import (
    apply_removals,
    hash_lines,
    let,
    non_blank_lines,
    aggregate_removals_by_document,
)
from proofsheet.operators.joins import (
    attach,
    broadcast_if_small,
    flag_matching_keys,
    filter_by_keys,
)
from proofsheet.workspace import store

# Estimates within this many standard errors of the threshold are verified with an exact count.
_STANDARD_ERRORS = 8


def remove_boilerplate(
    docs: DataFrame,
    min_sites: int = 8,
    site_col: str = "source",
    sketch_bits: int = 10,
    drop_emptied: bool = False,
    keep_first: bool = False,
    drop_mirrors: SimilarityConfig | None = None,
) -> DataFrame:
    """Remove lines that appear on at least ``min_sites`` distinct sites from ``docs``.

    Lines are compared ignoring leading and trailing whitespace. Blank lines and null or empty texts are preserved.
    Rows left with no words are kept unless ``drop_emptied`` is set. A null site counts as one site, and duplicate rows
    do not increase the site count.

    A widely mirrored article would lose all of its lines. With ``keep_first``, each line is kept in the lowest-id
    document that contains it (nulls last), so the corpus retains one copy of the article.

    An edited mirror would be reduced to its edited lines and no longer be detectable as a near-duplicate. With
    ``drop_mirrors``, a row is dropped if its original text meets that similarity threshold against a document that
    retains one of its lines.
    """
    if drop_mirrors and not keep_first:
        raise ValueError("drop_mirrors needs keep_first.")
    lines = hash_lines(docs, site_col, _trim_whitespace)
    boilerplate = filter_by_keys(
        lines, find_cross_site_lines(lines, min_sites, sketch_bits), ["line_hash"]
    )
    if keep_first:
        first_docs = store(boilerplate.groupBy("line_hash").agg(first_document()))
        boilerplate = attach(lines, first_docs, ["line_hash"], "inner").filter(
            col("doc") != col("first")
        )
    removals = aggregate_removals_by_document(boilerplate)
    if drop_mirrors:
        mirrors = _find_mirror_documents(
            docs.select(document_key(site_col), document_text()),
            boilerplate,
            drop_mirrors,
        )
        removals = flag_matching_keys(removals, mirrors, ["doc"], "is_mirror")
    joined = join_document_lookup(
        docs.select(document_key(site_col), row_struct()), removals
    )
    if drop_mirrors:
        joined = joined.filter(isnull("is_mirror") | ~col("is_mirror"))
    if drop_emptied:
        n_lines = F.size(non_blank_lines(col("row.text")))
        joined = joined.filter(
            isnull("removed_lines") | (F.size("removed_lines") < n_lines)
        )
    return apply_removals(joined)


def find_cross_site_lines(
    lines: DataFrame, min_sites: int, sketch_bits: int
) -> DataFrame:
    """Return each ``line_hash`` found on at least ``min_sites`` sites, with ``n_sites`` and an ``is_exact`` flag.

    Each task shuffles one HyperLogLog sketch of at most 2 ** ``sketch_bits`` registers per line, regardless of the
    number of sites. An exact distinct count runs only for lines whose merged estimate is too close to the threshold.
    """
    margin = 1 + min_sites * _STANDARD_ERRORS * 1.04 / sqrt(1 << sketch_bits)
    n_sites = col("n_sites")
    estimate = hll_sketch_estimate(hll_sketch_agg("site", sketch_bits)).alias("n_sites")
    candidates = store(
        lines.groupBy("line_hash").agg(estimate).filter(n_sites >= min_sites - margin)
    )

    exceeds_margin = n_sites > min_sites + margin
    exact_counts = (
        filter_by_keys(lines, candidates.filter(~exceeds_margin), ["line_hash"])
        .groupBy("line_hash")
        .agg(count_distinct("site").alias("n_sites"), lit(True).alias("is_exact"))
        .filter(n_sites >= min_sites)
    )
    return store(
        candidates.filter(exceeds_margin)
        .withColumn("is_exact", lit(False))
        .unionByName(exact_counts)
    )


def _find_mirror_documents(
    texts: DataFrame, boilerplate: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each ``doc`` that is similar to the ``first`` document of one of its ``boilerplate`` lines.

    Each line contributes at most one candidate pair.
    """
    pairs = store(boilerplate.select("doc", "first").distinct())
    doc_keys = broadcast_if_small(
        pairs.select(explode(array("doc", "first")).alias("doc")).distinct(), KEY_BYTES
    )
    pair_texts = texts.join(doc_keys, "doc", "left_semi").dropDuplicates(["doc"])
    shingles = store(
        pair_texts.select(
            "doc", inline(array(_shingle_set(col("text"), similarity.shingle_words)))
        )
    )

    def join_both_sides(df: DataFrame, name: str) -> DataFrame:
        lookup = shingles.select("doc", name)
        return attach(
            attach(df, lookup, ["doc"], "inner"),
            lookup.toDF("first", f"first_{name}"),
            ["first"],
            "inner",
        )

    size = col("size")
    first_size = col("first_size")
    passes_size_filter = 100 * least(
        size, first_size
    ) >= similarity.min_percent * greatest(size, first_size)
    candidates = store(join_both_sides(pairs, "size").filter(passes_size_filter))
    n_shared = F.size(array_intersect("shingles", "first_shingles")).cast("bigint")
    is_similar = (100 + similarity.min_percent) * n_shared >= similarity.min_percent * (
        size + first_size
    )
    return store(
        join_both_sides(candidates, "shingles").filter(is_similar).select("doc")
    )


def _shingle_set(text: Column, width: int) -> Column:
    """Return a struct of the distinct hashed ``shingles`` and their count, ``size``.

    A text with fewer than ``width`` words produces a single shingle.
    """

    def hash_shingles(words: Column) -> Column:
        starts = sequence(lit(0), greatest(F.size(words) - width, lit(0)))
        return transform(
            starts,
            lambda start: xxhash64(
                *(get(words, start + offset) for offset in range(width))
            ),
        )

    words = regexp_extract_all(
        translate(text, ascii_uppercase, ascii_lowercase), lit(WORD_PATTERN), 0
    )
    shingles = array_distinct(let(words, hash_shingles))
    return let(
        shingles,
        lambda hashes: struct(
            hashes.alias("shingles"), F.size(hashes).cast("bigint").alias("size")
        ),
    )


def _trim_whitespace(line: Column) -> Column:
    return btrim(line, lit(" \t\v\f\r"))
