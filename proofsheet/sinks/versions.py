"""Versioned output folders and the table commit log.

Existing versions are immutable. Each write goes to a new folder such as ``000000000007-full-3fa9c2d1`` and takes effect
only once it is complete. An interrupted run therefore leaves the previous version current, and nothing is deleted.

A stream adds thousands of folders a day, too many to list. Each table write therefore ends with a small numbered commit
file that lists the table's current folders, and the latest commit is found by binary search.
"""

import json
import re
import uuid
from bisect import bisect_left
from collections.abc import Iterator

from pyspark.sql import SparkSession

from proofsheet import filesystem

# The writer option that controls whether Spark writes a _SUCCESS marker on completion.
SUCCESS_MARKER_OPTION = "mapreduce.fileoutputcommitter.marksuccessfuljobs"

_SUCCESS_PATH_PATTERN = re.compile(r".*/(\d+)-[a-z]+-\w+/_SUCCESS")


def new_version_folder_name(version: int, kind: str) -> str:
    """Generate a unique folder name for the given version."""
    return f"{version:012d}-{kind}-{uuid.uuid4().hex[:8]}"


def next_version_folder(spark: SparkSession, path: str) -> str:
    """Return a new folder path that sorts after all completed versions under ``path``, for manually browsed output."""
    matches = (
        _SUCCESS_PATH_PATTERN.fullmatch(marker)
        for marker in filesystem.find_paths(spark, f"{path}/*/_SUCCESS")
    )
    return f"{path}/{new_version_folder_name(max((int(match[1]) + 1 for match in matches if match), default=0), 'full')}"


def read_commits(spark: SparkSession, path: str) -> Iterator[dict]:
    """Lazily yield the commits of the table at ``path``, latest first."""
    for commit_id in reversed(range(_count_commits(spark, path))):
        yield json.loads(filesystem.read_text(spark, _commit_path(path, commit_id)))


def write_commit(spark: SparkSession, path: str, commit: dict) -> None:
    """Commit a new state for the table at ``path``."""
    filesystem.create_text_file(
        spark, _commit_path(path, _count_commits(spark, path)), json.dumps(commit)
    )


def _count_commits(spark: SparkSession, path: str) -> int:
    def is_missing(commit_id: int) -> bool:
        return not filesystem.exists(spark, _commit_path(path, commit_id))

    upper_bound = 0
    while not is_missing(upper_bound):
        upper_bound = 2 * upper_bound + 1
    return bisect_left(
        range(upper_bound), True, lo=(upper_bound + 1) // 2, key=is_missing
    )


def _commit_path(path: str, commit_id: int) -> str:
    return f"{path}/_notes/{commit_id:012d}.json"
