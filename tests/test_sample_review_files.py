"""Compare the review jobs with pure-Python reference implementations on the sample files."""

import re
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from proofsheet.plans import literature_jobs
from proofsheet.queries import intake, review
from proofsheet.sources.tables import Tables
from tests.support.tables import to_multiset


def read_rows(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def reference_parse_records(content):
    """Parse a tagged export into one list of (tag, value) pairs per record, or return [] if it is unusable."""
    try:
        lines = re.split(r"\r?\n", content.decode("utf-8-sig"))
    except UnicodeDecodeError:
        return []
    records, in_field = [], False
    for line in lines:
        if (
            re.fullmatch(r"[A-Z]{2,4} *", line[:4])
            and line[4:6] in ("-", "- ")
            and (records or line[:4] == "PMID")
        ):
            records += [[]] * (line[:4] == "PMID")
            records[-1].append((line[:4].strip(), [line[5:]]))
            in_field = True
        elif in_field and line.startswith(" " * 6):
            records[-1][-1][1].append(line)
        elif line.strip(" ") and not records:
            return []
        else:
            in_field = False
    return [
        [
            (tag, " ".join(filter(None, (part.strip(" ") for part in parts))))
            for tag, parts in record
        ]
        for record in records
    ]


def reference_parse_article(fields):
    def get_values(*tags):
        return [value for tag, value in fields if tag in tags and value]

    pmid, title, abstract, journal, year, create_date = (
        (get_values(tag) or [None])[0] for tag in "PMID TI AB TA DP CRDT".split()
    )
    pmid = (
        int(pmid) if re.fullmatch("[0-9]+", pmid or "") and int(pmid) < 2**63 else None
    )
    year = int(year[:4]) if re.match("[0-9]{4}(?![0-9])", year or "") else None
    try:
        create_date = datetime.strptime(
            re.match(r"\d{4}/\d\d/\d\d(?= |$)", create_date)[0], "%Y/%m/%d"
        ).date()
    except (TypeError, ValueError):
        create_date = None
    doi = next(
        (
            value[:-6].rstrip(" ")
            for value in get_values("LID", "AID")
            if value.endswith(" [doi]")
        ),
        None,
    )
    return (
        pmid,
        title,
        abstract,
        get_values("AU", "CN"),
        journal,
        year,
        create_date,
        doi,
    )


@pytest.fixture(scope="module")
def records(sample_folder):
    return [
        (
            file["file_id"],
            record_nr,
            file["file_name"].partition("/")[0],
            file["fetched_at"],
            *reference_parse_article(fields),
        )
        for file in read_rows(sample_folder, "review_files")
        if file["kind"] == "search_tagged"
        for record_nr, fields in enumerate(
            reference_parse_records(file["content"]), start=1
        )
    ]


def test_tagged_exports_match_reference(spark, sample_folder, records):
    assert records
    assert to_multiset(
        intake.ingest_tagged_search_exports(spark, sample_folder).collect()
    ) == to_multiset(records)


def test_merged_corpus_matches_reference(spark, sample_folder, records):
    existing = {
        article["pmid"]: list(article.values())[1:]
        for article in read_rows(sample_folder, "articles")
    }
    merged = dict(existing)
    for _, _, _, _, pmid, *fields in sorted(
        records, key=lambda record: (record[3], *record[:2])
    ):
        fields[2] = ", ".join(fields[2]) + "." if fields[2] else None
        if pmid is not None:
            merged[pmid] = [
                old if new is None else new
                for old, new in zip(merged.get(pmid, fields), fields)
            ]
    expected = [
        (
            pmid,
            *fields,
            (
                "kept"
                if existing.get(pmid) == fields
                else "updated" if pmid in existing else "inserted"
            ),
        )
        for pmid, fields in merged.items()
    ]
    assert to_multiset(
        review.merge_exports_into_corpus(spark, sample_folder).collect()
    ) == to_multiset(expected)


def test_model_auc_on_later_articles_exceeds_threshold(spark, sample_folder, tmp_path):
    assert (
        literature_jobs.score_later_articles(
            Tables(spark, sample_folder), str(tmp_path)
        ).figures["auc"]
        > 0.8
    )
