"""Five-stage pipeline that turns raw documents into packed training sequences. Each stage reads the previous output.

Every stage takes a session, the documents and the input table directory. All but the last preserve their input
columns. The first stage filters out null or empty text; later stages pass it through unchanged, and it is packed as
just the end token. The third stage removes duplicate rows. See ``proofsheet.llm`` for the other edge cases.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from proofsheet.llm.boilerplate import remove_boilerplate
from proofsheet.llm.corpus import read_table
from proofsheet.llm.decontamination import drop_contaminated, add_long_lines_as_items
from proofsheet.llm.jaccard_join import SimilarityConfig, drop_near_duplicates
from proofsheet.llm.packing import pack_documents
from proofsheet.llm.quality_rules import apply_quality_rules
from proofsheet.llm.queries import PACKING_TOKENIZER, tokenizer_path
from proofsheet.workspace import store


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short, repetitive and low-content documents, and strip each source's template text from the rest."""
    return _update_char_counts(apply_quality_rules(docs))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines shared by many sources, keeping each in its first document, and drop documents left empty.

    Also drop near-duplicates of that first document, which the next stage could not detect once the lines are removed.
    """
    return _update_char_counts(
        remove_boilerplate(
            docs, drop_emptied=True, keep_first=True, drop_mirrors=SimilarityConfig()
        )
    )


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the lowest id per cluster linked by 80 percent five-word shingle similarity."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a ``benchmark`` item, or a long line from one that remains after line filtering."""
    return drop_contaminated(
        docs, add_long_lines_as_items(read_table(spark, sf_dir, "benchmark"))
    )


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into chunks packed into 1024-token sequences, each with its token ids and their checksum."""
    return pack_documents(docs, tokenizer_path(PACKING_TOKENIZER)).withColumn(
        "ids_crc32", crc32("ids")
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_copies", near_copies),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``. Each result is written as Parquet below ``spark.checkpoint.dir``."""
    docs = read_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs


def _update_char_counts(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars``, if the column exists, after lines have been removed from the text."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )
