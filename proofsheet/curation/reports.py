"""Reports on curation progress, outstanding issues and the curators responsible for them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bool_or,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    grouping,
    isnotnull,
    isnull,
    lit,
    size,
    sort_array,
    when,
    zeroifnull,
)

from proofsheet.curation import group_rules, row_rules
from proofsheet.curation.catalog import with_manual_codes
from proofsheet.curation.reconcile import find_changed_rows
from proofsheet.curation.sheet import is_marked, is_positioned, positioned_rows
from proofsheet.curation.waivers import WAIVER_KEYS
from proofsheet.functions.cells import folded, empty_to_null
from proofsheet.functions.text import words
from proofsheet.model import NATURAL_KEY, TABLE_KEY
from proofsheet.operators.joins import (
    attach,
    drop_listed,
    join_null_safe,
    filter_by_keys,
)
from proofsheet.operators.reshape import union_all


def curation_progress(
    tables: DataFrame, manual_codes: DataFrame, table_comments: DataFrame
) -> DataFrame:
    """Count coded, commented and spellchecked tables from ``summarise_printed_tables`` by page, by part and overall."""
    comments = table_comments.groupBy(*TABLE_KEY).agg(
        bool_or(_is_spellchecked()).alias("spellchecked")
    )
    progress = with_manual_codes(tables, manual_codes).join(
        comments, list(TABLE_KEY), "left"
    )
    # A rollup of empty input has no grand total. An all-null row guarantees one without affecting the counts.
    placeholder_row = tables.sparkSession.range(1).select()
    totals = (
        union_all(progress, placeholder_row)
        .rollup("part_nr", "page")
        .agg(
            (grouping("part_nr") == 1).alias("is_total"),
            count("table_nr").alias("n_tables"),
            zeroifnull(F.sum("n_rows")).alias("n_rows"),
            zeroifnull(F.sum("n_added")).alias("n_added"),
            count(empty_to_null(col("table_code"))).alias("n_coded"),
            count("spellchecked").alias("n_listed"),
            count_if("spellchecked").alias("n_spellchecked"),
        )
        .filter(col("is_total") | isnotnull("part_nr"))
    )
    level = when(col("is_total"), "all").when(isnull("page"), "part").otherwise("page")
    return totals.select(level.alias("level"), "*").drop("is_total")


def baseline_coverage(sheet: DataFrame, baseline: DataFrame) -> DataFrame:
    """Count baseline rows by publication and status. A duplicated id takes the status of its most advanced row."""
    id_status = sheet.groupBy("id").agg(
        bool_or(is_positioned()).alias("placed"), bool_or(is_marked()).alias("marked")
    )
    status_conditions = {
        "n_without_id": isnull("id"),
        "n_positioned": col("placed"),
        "n_marked": ~col("placed") & col("marked"),
        "n_open": ~col("placed") & ~col("marked"),
        "n_deleted": isnotnull("id") & isnull("placed"),
    }
    counts = (
        count_if(condition).alias(name) for name, condition in status_conditions.items()
    )
    return (
        attach(baseline, id_status, ["id"])
        .groupBy("reference")
        .agg(count("*").alias("n_rows"), *counts)
    )


def curator_scorecard(
    sheet: DataFrame, baseline: DataFrame, waivers: DataFrame | None = None
) -> DataFrame:
    """Count each curator's rows, including how many violate a row rule or differ from the baseline."""
    findings = union_all(
        row_rules.find_row_rule_violations(sheet, waivers, ["row_ord", "curator"]),
        group_rules.find_duplicate_ids(positioned_rows(sheet)).select(
            "row_ord", "curator"
        ),
    )
    state_flags = {
        "n_rows": lit(True),
        "n_positioned": is_positioned(),
        "n_marked": is_marked(),
        "n_added": isnull("id"),
    }
    # Union the three sets of flags to avoid row-level joins back to the sheet.
    all_flags = union_all(
        sheet.withColumns(state_flags).select("curator", *state_flags),
        findings.select("row_ord", "curator")
        .distinct()
        .select("curator", lit(True).alias("n_flagged")),
        find_changed_rows(sheet, baseline).select(
            "curator", lit(True).alias("n_changed")
        ),
    )
    counts = (
        count_if(name).alias(name) for name in (*state_flags, "n_flagged", "n_changed")
    )
    return all_flags.groupBy(folded(col("curator")).alias("curator")).agg(*counts)


def waiver_usage(
    waivers: DataFrame, sheet: DataFrame, baseline: DataFrame
) -> DataFrame:
    """Count the findings suppressed by each distinct waiver. Waivers that suppress none can be removed."""
    positioned = positioned_rows(sheet)
    n_pages = F.max("page").cast("bigint") - F.min("page") + 1
    rule_aggregations = {
        "marked_without_id": (row_rules.marked_without_id(sheet), count("*")),
        "table_sequence": (
            group_rules.find_invalid_table_sequences(positioned),
            count("*"),
        ),
        "missing_page": (positioned, n_pages - count_distinct("page")),
        "reentered_row": (
            _count_reentries(sheet, filter_by_keys(baseline, waivers, ["id"])),
            F.sum("n_added"),
        ),
    }
    finding_counts = union_all(
        *(
            df.dropna(subset=WAIVER_KEYS[rule])
            .groupBy(
                lit(rule).alias("rule"),
                *(col(key).alias(f"_{key}") for key in WAIVER_KEYS[rule]),
            )
            .agg(count_expr.alias("n_hidden"))
            for rule, (df, count_expr) in rule_aggregations.items()
        )
    )
    # Join each waiver on its rule's key columns, with all other keys set to null.
    join_keys = {
        f"_{key}": when(
            col("rule").isin(
                [rule for rule, keys in WAIVER_KEYS.items() if key in keys]
            ),
            col(key),
        )
        for keys in WAIVER_KEYS.values()
        for key in keys
    }
    distinct_waivers = (
        waivers.groupBy(*waivers.columns)
        .agg(count("*").alias("n_copies"))
        .withColumns(join_keys)
    )
    return (
        join_null_safe(distinct_waivers, finding_counts, ["rule", *join_keys], "left")
        .drop(*join_keys)
        .fillna(0, "n_hidden")
    )


def find_possible_misspellings(table_comments: DataFrame) -> DataFrame:
    """Unchecked comments with their ``suspects``: the words of letters only that no spellchecked comment uses."""
    comments = table_comments.withColumn("words", words(col("comment")))
    word = explode(array_distinct("words")).alias("word")
    vocabulary = comments.filter(_is_spellchecked()).select(word)
    unchecked = comments.filter(~_is_spellchecked()).withColumn(
        "n_words", size("words").cast("bigint")
    )
    alphabetic_words = unchecked.select("row_ord", *TABLE_KEY, "n_words", word).filter(
        ~col("word").rlike(r"\p{N}")
    )
    return (
        drop_listed(alphabetic_words, vocabulary, ["word"])
        .groupBy("row_ord", *TABLE_KEY)
        .agg(
            sort_array(collect_list("word")).alias("suspects"),
            F.max("n_words").alias("n_words"),
        )
    )


def _is_spellchecked() -> Column:
    return folded(col("manually_spellchecked")) == "yes"


def _count_reentries(sheet: DataFrame, baseline: DataFrame) -> DataFrame:
    """Return baseline rows that match added sheet rows on the natural key, with the match count in ``n_added``."""
    added_counts = (
        sheet.filter(isnull("id"))
        .groupBy(*NATURAL_KEY)
        .agg(count("*").alias("n_added"))
    )
    return join_null_safe(baseline, added_counts, NATURAL_KEY)
