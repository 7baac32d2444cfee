"""Tests for the fitted models: held-out accuracy, label leakage and degenerate input."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, pmod, when

from proofsheet.literature import text_models
from proofsheet.operators.reshape import create_literal_table
from proofsheet.plans import literature_jobs
from proofsheet.queries import review, review_sql
from proofsheet.queries.shared_sql import LATEST_RATINGS
from proofsheet.sinks.tables import read_table
from proofsheet.sources.tables import Tables
from tests.support.tables import to_multiset, run_sql, write_tables


def write_corpus(folder, abstracts_and_labels, **extra_tables):
    articles = [
        {"pmid": pmid, "abstract": text}
        for pmid, (text, _) in enumerate(abstracts_and_labels)
    ]
    ratings = [
        {"pmid": pmid, "abstract_rating": label}
        for pmid, (_, label) in enumerate(abstracts_and_labels)
    ]
    return write_tables(folder, articles=articles, ratings=ratings, **extra_tables)


@pytest.mark.parametrize(
    ("job", "pmids", "rating", "least_auc"),
    [
        (literature_jobs.model_abstracts, "articles", "abstract_rating", 0.85),
        (
            literature_jobs.model_titles,
            "(SELECT pmid FROM articles UNION SELECT pmid FROM search_hits WHERE pmid IS NOT NULL)",
            "title_rating",
            0.7,
        ),
    ],
    ids=["abstracts", "titles"],
)
def test_text_models_predict_held_out_ratings(
    spark, sample_folder, tmp_path, job, pmids, rating, least_auc
):
    outcome = job(Tables(spark, sample_folder), str(tmp_path))
    rows = outcome.table.collect()

    labels_sql = f"""SELECT pmid, if({rating} IN (0, 1), {rating}, NULL) AS label, if(label IS NULL, NULL, pmid % 5)
        FROM {pmids} LEFT JOIN {LATEST_RATINGS} USING (pmid)"""
    assert to_multiset(row[:3] for row in rows) == to_multiset(
        run_sql(labels_sql, sample_folder)[1]
    )
    assert all(0 <= row.p_interest <= 1 for row in rows)

    accepted_scores, rejected_scores = (
        np.array([row.p_interest for row in rows if row.label == label])
        for label in (1, 0)
    )
    auc = (np.sign(accepted_scores[:, None] - rejected_scores).mean() + 1) / 2
    assert outcome.figures["held_out_auc"] == pytest.approx(auc)
    assert auc > least_auc


def test_labels_do_not_leak_into_scores_of_their_own_fold(spark, awkward_folder):
    tables = Tables(spark, awkward_folder)
    examples_df = text_models.build_abstract_examples(
        tables["articles"], tables["ratings"]
    )
    in_fold = pmod("pmid", lit(5)) == 2
    flipped_df = examples_df.withColumn(
        "label", when(in_fold, 1 - col("label")).otherwise(col("label"))
    )

    before, after = (
        text_models.score(df, text_models.train(df)).orderBy("pmid").collect()
        for df in (examples_df, flipped_df)
    )
    assert {
        old.fold for old, new in zip(before, after) if old.p_interest != new.p_interest
    } == {0, 1, 3, 4, None}


def test_stored_model_scores_new_texts(spark, tmp_path):
    folder = write_corpus(
        tmp_path / "input", [("Equilibrium data", 1), ("Mouse data", 0)] * 10
    )
    literature_jobs.model_abstracts(Tables(spark, folder), str(tmp_path))

    new_texts_df = create_literal_table(
        spark, pmid=[1, 2, 3], text=["EQUILIBRIUM", "mouse", None]
    )
    model_df = read_table(spark, str(tmp_path / "abstract_model"))
    scored_df = text_models.score(
        new_texts_df.withColumn("label", lit(None).cast("int")), model_df
    )
    relevant_score, irrelevant_score, null_text_score = (
        row.p_interest for row in scored_df.orderBy("pmid").collect()
    )
    assert relevant_score > null_text_score == 0.5 > irrelevant_score


def test_title_prefers_corpus_and_falls_back_to_latest_export(spark, tmp_path):
    labelled_titles = dict(enumerate([("Equilibrium", 1), ("Mouse", 0)] * 10, start=10))
    titles = {1: "mouse", 2: None, -4: None} | {
        pmid: title for pmid, (title, _) in labelled_titles.items()
    }
    exports = [
        (1, "equilibrium", 0),
        (2, "EQUILIBRIUM", 0),
        (3, "equilibrium", 0),
        (3, "mouse", 1),
        (None, "mouse", 0),
    ]
    folder = write_tables(
        tmp_path,
        articles=[{"pmid": pmid, "title": title} for pmid, title in titles.items()],
        ratings=[
            {"pmid": pmid, "title_rating": label}
            for pmid, (_, label) in labelled_titles.items()
        ],
        search_hits=[
            dict(zip(["pmid", "title", "exported_at"], hit), search_name="a")
            for hit in exports
        ],
    )
    scores = dict(
        review.title_interest_model(spark, folder)
        .select("pmid", "p_interest")
        .collect()
    )
    assert scores.keys() == {3, *titles}
    assert scores[1] == scores[3] < scores[-4] == 0.5 < scores[2]


def test_single_class_input_yields_scores_but_no_weights(spark, tmp_path):
    folder = write_corpus(
        tmp_path,
        [("mouse", 0), (None, 0), ("mouse", None)],
        exclusion_terms=[{"term": "mouse"}],
    )
    assert [
        0 < row.p_interest < 0.5
        for row in review.abstract_interest_model(spark, folder).collect()
    ] == [True] * 3
    assert to_multiset(review.fit_term_weights(spark, folder).collect()) == to_multiset(
        [("mouse", 1, None), ("(intercept)", 2, None)]
    )


@pytest.fixture
def unmatched_folder(tmp_path):
    return write_corpus(
        tmp_path, [("a", 0), ("b", 0), ("c", 1)], exclusion_terms=[{"term": "mouse"}]
    )


@pytest.fixture
def separable_folder(tmp_path):
    terms = [{"term": term} for term in ("mouse", "rat", "data")]
    return write_corpus(
        tmp_path, [("mouse rat data", 0)] * 30 + [("data", 1)], exclusion_terms=terms
    )


@pytest.mark.parametrize(
    "folder",
    ["sample_folder", "awkward_folder", "unmatched_folder", "separable_folder"],
)
def test_term_weights_match_newtons_method(spark, request, folder):
    folder = request.getfixturevalue(folder)
    feature_names = [
        "(intercept)",
        *(term for term, _ in run_sql(f"FROM {review_sql.TERMS}", folder)[1]),
    ]
    matches = set(
        run_sql(f"SELECT pmid, term FROM {review_sql.TERM_MATCHES}", folder)[1]
    )
    labelled = run_sql(
        f"SELECT pmid, label FROM {review_sql.LABELLED_ARTICLES} WHERE label IS NOT NULL",
        folder,
    )[1]
    features = np.array(
        [
            [1.0, *((pmid, term) in matches for term in feature_names[1:])]
            for pmid, _ in labelled
        ]
    )
    is_rejected = np.array([label == 0 for _, label in labelled])

    l2_penalty = np.diag([0.0] + [0.01] * (len(feature_names) - 1))
    weights = np.zeros(len(feature_names))
    for _ in range(25):
        probs = 1 / (1 + np.exp(-features @ weights))
        gradient = (
            features.T @ (probs - is_rejected) / len(labelled) + l2_penalty @ weights
        )
        weights -= np.linalg.solve(
            features.T * probs * (1 - probs) @ features / len(labelled) + l2_penalty,
            gradient,
        )

    fitted = review.fit_term_weights(spark, folder).collect()
    assert to_multiset(row[:2] for row in fitted) == to_multiset(
        zip(feature_names, map(int, features.sum(axis=0)))
    )
    assert {row.term: row.weight for row in fitted} == pytest.approx(
        dict(zip(feature_names, weights)), abs=0.002
    )


def test_matching_handles_thousands_of_terms(spark, tmp_path):
    terms = [{"term": f"word{number} ends"} for number in range(2500)]
    folder = write_corpus(
        tmp_path,
        [(" ".join(row["term"] for row in terms[::2]), 0), ("word1", 1)],
        exclusion_terms=terms,
    )
    rows = review.exclusion_term_review(spark, folder).collect()
    assert to_multiset(rows) == to_multiset(
        run_sql(review_sql.EXCLUSION_TERM_REVIEW, folder)[1]
    )
    assert sum(row.n_rejected for row in rows) == 1250


def test_topic_model_recovers_synthetic_subjects(spark, tmp_path):
    rng = random.Random(0)

    def generate_abstract(subject):
        subject_words = [f"{subject}{rng.randrange(12)}" for _ in range(6)]
        return " ".join(
            subject_words + [f"common{rng.randrange(40)}" for _ in range(25)]
        )

    subjects = rng.choices(["mouse", "plant", "virus", "soil"], k=400)
    labelled_abstracts = [
        *((generate_abstract(subject), 0) for subject in subjects),
        (None, 0),
        *((generate_abstract("keq"), 1) for _ in range(400)),
    ]
    rows = review.rejected_abstract_topics(
        spark, write_corpus(tmp_path, labelled_abstracts)
    ).collect()

    assert sorted(row.pmid for row in rows) == list(range(401))
    rows_by_topic = defaultdict(list)
    for row in rows:
        rows_by_topic[row.topic].append(row)
    assert [row.pmid for row in rows_by_topic.pop(None)] == [400]
    for topic_rows in rows_by_topic.values():
        [(subject, n_articles)] = Counter(
            subjects[row.pmid] for row in topic_rows
        ).most_common()
        assert topic_rows[0].n_articles == n_articles
        assert all(word.startswith(subject) for word in topic_rows[0].typical_words[:3])
