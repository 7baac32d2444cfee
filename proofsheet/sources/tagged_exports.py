"""Parser for the search service's tagged text export, which unlike its CSV export includes abstracts.

A record is a sequence of lines such as ``TI  - A title``: a tag padded to four characters, a dash and a value. Long
values continue on lines indented by six spaces, any other line is ignored, and every record starts with its ``PMID``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    col,
    concat,
    get,
    isnotnull,
    isnull,
    lit,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    rtrim,
    split,
    substring_index,
    transform,
    trim,
    when,
)

from proofsheet.functions.cells import (
    empty_to_null,
    slashed_date,
    unsigned_bigint,
    unsigned_int,
)
from proofsheet.sources.downloads import file_text, search_name

TAGGED_KIND = "search_tagged"

_FIRST_TAG = "PMID-"
_END_OF_TAG = r"(?=[ \n]|\z)"


def tagged_records(files: DataFrame) -> DataFrame:
    """Parse the valid tagged exports in ``review_files`` into one row per record, with its search and ``record_nr``.

    A repeated field takes its first non-empty value, and ``authors`` lists individual and group authors in source
    order. Missing, empty or unparseable values become null.
    """
    exports = _decode_exports(files).filter(isnull("problem"))
    records = split(
        regexp_replace("text", r"\A[ \n]+", ""), rf"\n(?={_FIRST_TAG}{_END_OF_TAG})"
    )
    projected = exports.select(
        "file_id", search_name(), col("fetched_at").alias("exported_at"), "text"
    )
    exploded = projected.select(
        *projected.drop("text").columns, posexplode(records).alias("at", "record")
    )
    record_nr = (col("at") + 1).cast("bigint").alias("record_nr")
    return exploded.select(
        "file_id", record_nr, "search_name", "exported_at", *_article_fields()
    )


def find_unusable_exports(files: DataFrame) -> DataFrame:
    """Return the tagged exports that cannot be parsed, each with its ``problem``."""
    return _decode_exports(files).filter(isnotnull("problem")).drop("text")


def read_tagged_exports(spark: SparkSession, path: str) -> DataFrame:
    """Read tagged files of any size into the ``articles`` layout; text that is not a record gets a null ``pmid``.

    The start of a record serves as the line separator, so Spark can split one large export across tasks.
    """
    chunks = spark.read.text(path, lineSep=f"\n{_FIRST_TAG}").filter(
        col("value").rlike(r"[^\s﻿]")
    )
    # The separator consumes the leading tag of every record except the first in each file.
    stripped = regexp_replace("value", rf"\A﻿?{_FIRST_TAG}|\r(?=\n|\z)", "")
    records = chunks.select(concat(lit(_FIRST_TAG), stripped).alias("record"))
    return records.select(*_article_fields()).withColumn(
        "authors", format_authors(col("authors"))
    )


def format_authors(names: Column) -> Column:
    """Join an array of names in the corpus format, ``Abc A, Def B.``, or return null if it is empty."""
    return concat(empty_to_null(array_join(names, ", ")), lit("."))


def _decode_exports(files: DataFrame) -> DataFrame:
    text = col("text")
    problem = when(text.isNull(), "not valid UTF-8").when(
        ~text.rlike(rf"\A(?: *+\n)*+{_FIRST_TAG}{_END_OF_TAG}"),
        "does not start with a PMID field",
    )
    exports = files.filter(col("kind") == TAGGED_KIND)
    return exports.withColumn(
        "text", regexp_replace(file_text(), r"\r\n", "\n")
    ).withColumn("problem", problem)


def _article_fields() -> list[Column]:
    def first_value(tag: str) -> Column:
        return get(_tag_values(tag), 0)

    raw_doi = get(
        F.filter(_tag_values("LID", "AID"), lambda value: value.endswith(" [doi]")), 0
    )
    return [
        unsigned_bigint(first_value("PMID")).alias("pmid"),
        first_value("TI").alias("title"),
        first_value("AB").alias("abstract"),
        _tag_values("AU", "CN").alias("authors"),
        first_value("TA").alias("journal"),
        unsigned_int(
            regexp_extract(first_value("DP"), r"\A[0-9]{4}(?![0-9])", 0)
        ).alias("publication_year"),
        slashed_date(substring_index(first_value("CRDT"), " ", 1)).alias("create_date"),
        rtrim(regexp_replace(raw_doi, r"\[doi\]\z", "")).alias("doi"),
    ]


def _tag_values(*tags: str) -> Column:
    """Extract the record's non-empty values for any of the ``tags``, joining continuation lines with a space."""
    tag_pattern = (
        rf"(?<![^\n])(?:{'|'.join(tag.ljust(4) for tag in tags)})-{_END_OF_TAG}"
    )
    fields = regexp_extract_all(
        "record", lit(rf"{tag_pattern}([^\n]*+(?:\n {{6}}[^\n]*+)*+)")
    )
    values = transform(
        fields, lambda lines: trim(regexp_replace(lines, r"(?<! ) *+\n[ \n]*", " "))
    )
    return array_remove(values, "")
