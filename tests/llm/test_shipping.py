"""Tests that the corpus operators run on executors without this package installed."""

import os
import subprocess
import sys
from pathlib import Path

import proofsheet

SCRIPT = """
import sys
sys.path.insert(0, sys.argv[1])
from proofsheet.llm import queries
from proofsheet.session import build_session

spark = build_session({"spark.master": "local[2]", "spark.sql.shuffle.partitions": "2"})
for name in sys.argv[3:]:
    assert getattr(queries, name)(spark, sys.argv[2]).collect()
"""
QUERIES = """
    benchmark_contamination context_tree_scores packed_pieces personal_data_spans document_token_counts
    repeated_passage_removal importance_sample near_copy_classes
""".split()


def test_queries_run_without_package_on_executors(tmp_path):
    arguments = [
        Path(proofsheet.__file__).parents[1],
        Path(os.environ["TEST_DATA_DIR"]) / "sf0.001",
        *QUERIES,
    ]
    environment = os.environ | {"PYTHONPATH": ""}
    subprocess.run(
        [sys.executable, "-c", SCRIPT, *arguments],
        cwd=tmp_path,
        env=environment,
        check=True,
        timeout=600,
    )
