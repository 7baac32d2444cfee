"""Fuzzy matching of rows and strings that differ by exactly one edit, using equi-joins on blocking keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_remove,
    bit_xor,
    col,
    collect_set,
    count,
    desc,
    lead,
    length,
    levenshtein,
    lit,
    posexplode,
    sha2,
    split,
    struct,
    unhex,
    xxhash64,
)

from proofsheet.functions.predicates import is_distinct_from
from proofsheet.operators.joins import attach, join_null_safe, filter_by_keys, pair_join
from proofsheet.operators.ranking import add_global_row_number
from proofsheet.operators.reshape import row_case, explode_cases
from proofsheet.workspace import store

# Edit types that turn a known string into an unknown one: deletion, insertion and substitution.
_TOO_SHORT, _TOO_LONG, _REPLACED = range(3)


def find_pairs_differing_in_one_column(
    left: DataFrame, right: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Find row pairs that match on ``keys`` and differ in exactly one of ``columns``, using null-safe equality.

    Returns the two ``row_ord`` values as ``left_row`` and ``right_row``, then ``column_name``, ``left_value`` and
    ``right_value``. Rows are joined on leave-one-out *views*: one per column, made of the keys and all other columns.
    Most views have no match, so only their hashes are shuffled at first. Views whose hash occurs on both sides are then
    compared by value. Left rows are deduplicated for this step, so the cost scales with the number of true pairs rather
    than quadratically with the number of duplicates.
    """
    content_cols = [*keys, *columns]
    left, right = (rows.select("row_ord", *content_cols) for rows in (left, right))
    left_hashes, right_hashes = (
        _leave_one_out_hashes(rows, keys, columns) for rows in (left, right)
    )
    # The hash lists grow with the input, so always shuffle them. A shuffle hash join avoids sorting all the views.
    right_hits = store(
        filter_by_keys(right_hashes, left_hashes.hint("shuffle_hash"), ["view_hash"])
    )
    left_hits = filter_by_keys(
        left_hashes, right_hits.hint("shuffle_hash"), ["view_hash"]
    )
    left = store(_select_candidate_rows(left, left_hits)).withColumnRenamed(
        "row_ord", "left_row"
    )
    right = store(_select_candidate_rows(right, right_hits)).withColumnRenamed(
        "row_ord", "right_row"
    )

    left_views = _leave_one_out(left, content_cols, columns, "left_value").distinct()
    right_views = _leave_one_out(right, ["right_row", *keys], columns, "right_value")
    # Identical rows also match here, but only once per distinct left row.
    near_matches = pair_join(left_views, right_views, [*keys, "column_name", "others"])
    near_matches = store(
        near_matches.filter(
            is_distinct_from(col("left_value"), col("right_value"))
        ).drop("others")
    )
    pairs = pair_join(
        left.select("left_row", *content_cols), near_matches, content_cols
    )
    return pairs.select(
        "left_row", "right_row", "column_name", "left_value", "right_value"
    )


def _leave_one_out_hashes(
    rows: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return ``row_ord``, the omitted column's index (``left_out``) and ``view_hash`` for each leave-one-out view."""
    hashes = (
        xxhash64(lit(index), "_keys", *columns[:index], *columns[index + 1 :])
        for index in range(len(columns))
    )
    with_key_hash = rows.withColumn("_keys", xxhash64(lit(0), *keys))
    return with_key_hash.select(
        "row_ord", posexplode(array(*hashes)).alias("left_out", "view_hash")
    )


def _select_candidate_rows(rows: DataFrame, hits: DataFrame) -> DataFrame:
    """Keep rows that have a view in ``hits``, adding the indices of those views as ``_hits``."""
    hits_per_row = hits.groupBy("row_ord").agg(collect_set("left_out").alias("_hits"))
    return join_null_safe(rows, hits_per_row.hint("shuffle_hash"), ["row_ord"])


def _leave_one_out(
    rows: DataFrame, keep: Sequence[str], columns: Sequence[str], value_col: str
) -> DataFrame:
    """Explode ``_hits`` into rows of the ``keep`` columns, the omitted ``column_name``, its value and ``others``."""

    def build_view(index: int, name: str) -> Column:
        other_cols = [other for other in columns if other != name]
        others = struct(
            *(
                col(other).alias(f"_{position}")
                for position, other in enumerate(other_cols)
            )
        )
        return row_case(
            array_contains("_hits", index),
            column_name=name,
            **{value_col: col(name)},
            others=others,
        )

    return explode_cases(
        rows, keep, (build_view(index, name) for index, name in enumerate(columns))
    )


def find_best_single_edit_matches(
    unknown: DataFrame, known: DataFrame, text: str, weight: str
) -> DataFrame:
    """Match unknown strings to known strings at Levenshtein distance 1.

    The ``text`` values must be unique within each input and disjoint between them. Each matched unknown string gets its
    match count as ``n_candidates`` and the match with the highest ``weight`` as ``best``, with ties broken by lowest
    ``text``. Each true pair shares exactly one join key, so known strings are aggregated per key and pairs are never
    enumerated. Keys are 128-bit hashes, and the cost is linear in string length.
    """
    known = add_global_row_number(known, [desc(weight), text], "rank")
    unknown = unknown.select(text, unhex(sha2(text, 256)).alias("digest"))
    candidates_by_key = (
        _edit_keys(known, text, "rank", whole=_TOO_LONG, shortened=_TOO_SHORT)
        .groupBy("slot", "rest")
        .agg(count("*").alias("n_candidates"), F.min("rank").alias("rank"))
    )
    unknown_keys = _edit_keys(
        unknown, text, "digest", whole=_TOO_SHORT, shortened=_TOO_LONG
    )
    match_stats = (
        attach(unknown_keys, candidates_by_key, ["slot", "rest"], "inner")
        .groupBy("digest")
        .agg(F.sum("n_candidates").alias("n_candidates"), F.min("rank").alias("rank"))
    )
    best_matches = attach(
        unknown.join(match_stats, "digest"),
        known.select("rank", col(text).alias("best")),
        ["rank"],
        "inner",
    )
    return best_matches.filter(levenshtein(text, "best", threshold=1) == 1).select(
        text, "n_candidates", "best"
    )


def _edit_keys(
    rows: DataFrame, text: str, id_col: str, whole: int, shortened: int
) -> DataFrame:
    """Return (``id_col``, ``slot``, ``rest``) rows, where ``rest`` hashes the prefix and suffix at an edit position.

    A position is either a gap between characters (slot ``whole``) or an omitted character. Prefix characters are hashed
    with their offset from the start and suffix characters with their offset from the end, so every ``rest`` can be
    computed from two cumulative XORs.
    """
    characters = array_append(array_remove(split(text, ""), ""), "")
    with_length = rows.select(id_col, text, length(text).alias("length"))
    positions = with_length.select(
        id_col, "length", posexplode(characters).alias("at", "character")
    )
    position_window = Window.partitionBy(id_col).orderBy("at")

    def hash_context(omit_character: bool) -> Column:
        hash_parts = []
        for seed in ("low", "high"):
            prefix_char_hash = xxhash64(lit(seed), "character", "at")
            suffix_char_hash = xxhash64(
                lit(seed), "character", col("at") - col("length") - 1
            )
            prefix_hash = (
                bit_xor(prefix_char_hash)
                .over(position_window)
                .bitwiseXOR(prefix_char_hash)
            )
            suffix_hash = bit_xor(suffix_char_hash).over(
                Window.partitionBy(id_col).orderBy(desc("at"))
            )
            hash_parts.append(
                prefix_hash.bitwiseXOR(suffix_hash)
                .bitwiseXOR(suffix_char_hash if omit_character else 0)
                .alias(seed)
            )
        return struct(*hash_parts)

    # Deleting any character from a run of identical characters gives the same string, so only the last one is used.
    is_run_end = col("character") != lead("character").over(position_window)
    with_hashes = positions.withColumns(
        {
            "around_gap": hash_context(False),
            "around_character": hash_context(True),
            "ends_run": is_run_end,
        }
    )
    keys = [
        row_case(lit(True), slot=lit(whole), rest=col("around_gap")),
        row_case(
            col("character") != "", slot=lit(_REPLACED), rest=col("around_character")
        ),
        row_case(col("ends_run"), slot=lit(shortened), rest=col("around_character")),
    ]
    return explode_cases(with_hashes, [id_col], keys)
