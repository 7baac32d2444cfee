"""Synthetic documents for testing the corpus operators."""

import random
import re
from collections import Counter

from pyspark.sql.functions import lit

SCHEMA = "doc_id bigint, text string, source string"
# Names that the operators use for their internal columns.
CONFLICTING_COLUMN_NAMES = (
    "doc row row_id id node root site line line_nr line_hash removed_lines removed_chars n_words n_shingles kept stays "
    "score held_out is_training spans rank start ids copies first a.b"
).split()


def split_on_whitespace(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text):
    return (text or "").encode().lower().decode()


def random_text(seed, n_words):
    """Generate random words, so that texts with different seeds share no passage."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghiklmnoprstué", k=rng.randint(2, 8)))
        for _ in range(n_words)
    )


def edge_case_rows():
    """Return rows covering nulls in every column, blank and very long texts, unusual characters, duplicate rows and ids."""
    return [
        (1, None, "a"),
        (2, "", None),
        (3, " \t\r\n\v\f", "a"),
        (None, random_text("no id", 90), "b"),
        (None, None, None),
        (4, random_text("twice", 90), "b"),
        (4, random_text("twice", 90), "b"),
        (5, random_text("first", 30), "a"),
        (5, random_text("second", 30), None),
        (6, "İß Ǆ \x00 😀 漢字 é ▁ <s> <|endoftext|>\x85\x1c it's  1,5\r\n", "c"),
        (7, "\n".join(random_text(line, 20) for line in range(900)), "c"),
        (-8, "x" * 3000, "c"),
        (1 << 62, "One", "c"),
    ]


def documents(spark, rows, num_partitions=3):
    """Build a DataFrame from (id, text) or (id, text, source) rows, with extra columns to expose name collisions."""
    df = spark.createDataFrame([(*row, None)[:3] for row in rows], SCHEMA).repartition(
        num_partitions
    )
    return df.withColumns(
        {name: lit(f"extra {name}") for name in CONFLICTING_COLUMN_NAMES}
    )


def to_multiset(rows):
    return Counter(map(tuple, rows))
