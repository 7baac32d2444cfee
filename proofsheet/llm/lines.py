"""Taking documents apart into lines and putting them together again, with built-in expressions only."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    col,
    collect_list,
    isnull,
    length,
    lit,
    posexplode,
    sequence,
    size,
    split,
    transform,
    when,
    xxhash64,
)

from proofsheet.llm.corpus import WORD_PATTERN, document_key, document_text
from proofsheet.workspace import store


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` computed once per row even where ``body`` uses it for every array element."""
    return transform(array(value), body)[0]


def non_blank_lines(text: Column) -> Column:
    """The lines of a text that are not blank."""
    return F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))


def hash_lines(
    docs: DataFrame,
    site: str,
    normalise: Callable[[Column], Column],
    **measures: Callable[[Column], Column]
) -> DataFrame:
    """A stored table of the lines that have a word: ``doc``, ``site``, ``line_nr``, ``line_hash`` and ``n_chars``.

    Lines end at line feeds. All rows whose ``site`` is null count as one site. Each of ``measures`` adds a column.
    """
    # Hashed in a step of its own, as beside the generator the key would be computed again for every line.
    keyed = docs.select(
        document_key(site), xxhash64(site).alias("site"), document_text()
    )
    lines = keyed.select(
        "doc", "site", posexplode(split("text", "\n")).alias("line_nr", "line")
    )
    line = col("line")
    columns = {"line_hash": xxhash64(normalise(line)), "n_chars": length(line)}
    columns |= {name: measure(line) for name, measure in measures.items()}
    return store(
        lines.filter(line.rlike(WORD_PATTERN)).withColumns(columns).drop("line")
    )


def aggregate_removals_by_document(unwanted: DataFrame) -> DataFrame:
    """From some of the ``hashed_lines``, a lookup of each ``doc``'s ``removed_lines`` and ``removed_chars``."""
    removals = (
        unwanted.select("doc", "line_nr", "n_chars")
        .distinct()
        .groupBy("doc")
        .agg(
            collect_list("line_nr").alias("removed_lines"),
            F.sum("n_chars").alias("removed_chars"),
        )
    )
    return store(removals)


def apply_removals(rows: DataFrame) -> DataFrame:
    """Unpack ``row`` with its ``removed_lines`` cut out of the text. Where those are null, the row is untouched."""

    def remaining(lines: Column) -> Column:
        kept = array_except(sequence(lit(0), size(lines) - 1), "removed_lines")
        return array_join(transform(kept, lambda line_nr: lines[line_nr]), "\n")

    text = col("row.text")
    shortened = when(isnull("removed_lines"), text).otherwise(
        let(split(text, "\n"), remaining)
    )
    return rows.select(col("row").withField("text", shortened).alias("row")).select(
        "row.*"
    )
