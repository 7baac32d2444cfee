"""Rejecting documents that are too short, repeat themselves, or consist mostly of their host's template.

A host's template is found by counting on how many of its documents each line stands. Everything here is a built-in
expression, and lines are counted by their hashes alone.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_size,
    bool_or,
    coalesce,
    col,
    count_distinct,
    get,
    inline,
    least,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from proofsheet.llm.corpus import (
    WORD_PATTERN,
    document_key,
    document_text,
    join_document_lookup,
    row_struct,
)
from proofsheet.llm.lines import (
    apply_removals,
    hash_lines,
    let,
    non_blank_lines,
    aggregate_removals_by_document,
)
from proofsheet.operators.joins import attach, filter_by_keys
from proofsheet.workspace import store

WINDOW_WORDS = 5
SYMBOL_PATTERN = "[#*$%&|<>]"


@dataclass(frozen=True)
class QualityRules:
    """The limits of the rules. A value exactly at its limit passes.

    A line is template if it stands on more than ``max_line_docs`` documents of its host, and also on more than
    ``max_line_percent`` of those that have any word. That share spares short lines, which recur by chance on a large
    host. A long line does not, so on more than ``max_long_line_docs`` documents it is template whatever its share. A
    line is long if it has more than ``max_short_line_words`` runs of letters or, as not every script has spaces, more
    than ``max_short_line_letters`` letters. A document is depleted if template lines make up more than
    ``max_removed_percent`` of its characters.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    max_line_docs: int = 3
    max_line_percent: float = 1.0
    max_removed_percent: int = 50
    host: str = "source"
    max_long_line_docs: int = 10
    max_short_line_words: int = 4
    max_short_line_letters: int = 20


def evaluate_documents(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, its ``text_statistics``, what it loses as template, and the verdict.

    ``base_failed`` tells that the text has too few words or too many repeated ones, as a null or empty one has.
    ``kept`` is true if it neither failed nor is ``depleted``. Lines are compared by their letters in lower case, with
    all numbers alike. Rows with a null host form one host. Rows of a host that have the same text count as one
    document, whatever their ids, so a page that was fetched many times does not become its own template.
    """
    return _with_quality_flags(docs, rules).select(
        "doc.doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "depleted",
        coalesce(array_size("removed_lines"), lit(0))
        .cast("bigint")
        .alias("n_removed_lines"),
        "removed_chars",
    )


def apply_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """The rows that ``judge_documents`` keeps, without their template lines."""
    return apply_removals(_with_quality_flags(docs, rules).filter("kept"))


def _with_quality_flags(docs: DataFrame, rules: QualityRules) -> DataFrame:
    lines = hash_lines(
        docs, rules.host, _normalise_line, is_long=lambda line: _is_long(line, rules)
    )
    removals = aggregate_removals_by_document(
        filter_by_keys(lines, _find_template_lines(lines, rules), ["site", "line_hash"])
    )
    # As a generator's output, the statistics are computed once; no later filter can be rewritten to compute them again.
    measured = docs.select(
        document_key(rules.host),
        row_struct(),
        inline(array(text_statistics(document_text()))),
    )

    n_words = col("n_words")
    failed = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    depleted = 100 * col("removed_chars") > rules.max_removed_percent * col("n_chars")
    return (
        join_document_lookup(measured, removals)
        .fillna({"removed_chars": 0})
        .withColumns(
            {"base_failed": failed, "depleted": depleted, "kept": ~failed & ~depleted}
        )
    )


def _normalise_line(line: Column) -> Column:
    return regexp_replace(
        regexp_replace(lower(line), r"[^\p{L}\p{N}]+", ""), "[0-9]+", "0"
    )


def _is_long(line: Column, rules: QualityRules) -> Column:
    """The patterns stop at the first word or letter over the limit, and so read only the start of a paragraph."""
    many_words = rf"(?:\P{{L}}*+\p{{L}}++){{{rules.max_short_line_words + 1}}}"
    many_letters = rf"(?:\P{{L}}*+\p{{L}}){{{rules.max_short_line_letters + 1}}}"
    return line.rlike(rf"\A(?:{many_words}|{many_letters})")


def _find_template_lines(lines: DataFrame, rules: QualityRules) -> DataFrame:
    n_texts = count_distinct("doc.content")
    hosts = lines.groupBy("site").agg(n_texts.alias("host_docs"))
    spread = lines.groupBy("site", "line_hash").agg(
        n_texts.alias("n_docs"), bool_or("is_long").alias("is_long")
    )
    repeated = attach(
        spread.filter(col("n_docs") > rules.max_line_docs), hosts, ["site"], "inner"
    )
    by_share = 100 * col("n_docs") > rules.max_line_percent * col("host_docs")
    by_number = col("is_long") & (col("n_docs") > rules.max_long_line_docs)
    return store(repeated.filter(by_share | by_number))


def text_statistics(text: Column) -> Column:
    """A struct of counts for a non-null text, whose words are the runs of anything but ASCII white space.

    ``n_chars`` and ``word_chars`` count code points in the text and in its ``n_words`` words, and ``n_symbols`` those
    that match ``SYMBOL``. ``n_dup_lines`` counts the lines with a word that equal an earlier line. ``n_repeat_words``
    counts the words inside any five-word window that occurs more than once, first occurrences included.
    """

    def counts(words: Column) -> Column:
        values = {
            "n_chars": length(text),
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_dup_lines": let(non_blank_lines(text), _count_duplicates),
            "n_repeat_words": when(size(words) <= WINDOW_WORDS, 0).otherwise(
                let(_hash_word_windows(words), _count_repeated_words)
            ),
        }
        return struct(
            *(value.cast("bigint").alias(name) for name, value in values.items())
        )

    return let(regexp_extract_all(text, lit(WORD_PATTERN), 0), counts)


def _count_duplicates(values: Column) -> Column:
    return size(values) - size(array_distinct(values))


def _hash_word_windows(words: Column) -> Column:
    starts = sequence(lit(0), size(words) - WINDOW_WORDS)
    return transform(
        starts,
        lambda start: xxhash64(*(words[start + step] for step in range(WINDOW_WORDS))),
    )


def _count_repeated_words(windows: Column) -> Column:
    """Sorting puts equal windows side by side, so the work is n log n in the length of the text."""

    def repeated_starts(ordered: Column) -> Column:
        def has_twin(entry: Column, place: Column) -> Column:
            before = get(ordered, place - 1)
            after = get(ordered, place + 1)
            return (entry["window"] == before["window"]) | (
                entry["window"] == after["window"]
            )

        return sort_array(F.filter(ordered, has_twin)["start"])

    def n_covered(starts: Column) -> Column:
        gains = transform(
            starts,
            lambda start, place: least(
                start - get(starts, place - 1), lit(WINDOW_WORDS)
            ),
        )
        return aggregate(gains, lit(0), lambda total, gain: total + gain)

    entries = transform(
        windows,
        lambda window, start: struct(window.alias("window"), start.alias("start")),
    )
    return when(_count_duplicates(windows) == 0, 0).otherwise(
        let(let(sort_array(entries), repeated_starts), n_covered)
    )
