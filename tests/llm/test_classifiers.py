"""Tests for the toxicity and quality classifiers: held-out accuracy and small cases with known results."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from jobmart.llm.boosted_trees import fit_forest
from jobmart.llm.pu_learning import compute_risk_gradients
from jobmart.llm.queries import quality_scores, toxicity_scores
from jobmart.llm.text_statistics import STATISTICS, compute_text_statistics
from jobmart.llm.toxicity import fit_toxicity_model
from tests.llm.support import (
    read_documents,
    assign_fold,
    make_documents_df,
    prose,
    write_corpus,
)
from tests.support import assert_same_rows, collect_sorted_rows, get_sample_folder

parametrize_reports = pytest.mark.parametrize(
    ("report", "label", "folds", "held_out", "threshold"),
    [(toxicity_scores, "toxic", 5, 0, 0.5), (quality_scores, "quality", 4, 2, 0.7)],
)


@parametrize_reports
def test_every_row_has_score_and_prediction(
    spark, corpus, report, label, folds, held_out, threshold
):
    scores_df = report(spark, corpus)
    expected = [
        (doc_id, assign_fold(doc_id, folds) == held_out, True, True)
        for doc_id, _ in read_documents(corpus)
    ]
    check_exprs = ("score BETWEEN 0 AND 1", f"predicted = int(score >= {threshold})")
    assert_same_rows(scores_df.selectExpr("doc_id", "held_out", *check_exprs), expected)


@parametrize_reports
def test_held_out_accuracy_is_high_for_both_classes(
    spark, report, label, folds, held_out, threshold
):
    folder = get_sample_folder("sf0.1")
    held_out_df = (
        report(spark, folder)
        .where("held_out")
        .join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    )
    positive_rate_by_label = dict(held_out_df.groupBy(label).avg("predicted").collect())
    assert positive_rate_by_label[0] < 0.04 and positive_rate_by_label[1] > 0.85


@parametrize_reports
def test_held_out_labels_do_not_affect_scores(
    spark, sample_corpus, tmp_path, report, label, folds, held_out, threshold
):
    labels = [
        (
            row["doc_id"],
            *[row[label] ^ (assign_fold(row["doc_id"], folds) == held_out)] * 2,
        )
        for row in pq.read_table(f"{sample_corpus}/labels.parquet").to_pylist()
    ]
    flipped_corpus = write_corpus(
        tmp_path, documents=read_documents(sample_corpus), labels=labels
    )
    assert_same_rows(
        report(spark, flipped_corpus), collect_sorted_rows(report(spark, sample_corpus))
    )


def test_unlabelled_toxic_documents_are_not_learned_as_negatives(spark):
    # The insults are made up for the test. Only a fifth of the documents containing one are labelled positive.
    texts = [
        prose(seed) + (" Snarfblat!" if seed % 4 == 0 else "") for seed in range(400)
    ]
    model = fit_toxicity_model(
        make_documents_df(spark, texts),
        spark.range(0, 400, 20).toDF("doc_id"),
        prior=0.25,
    )
    unseen_texts = [prose(500), "", f"{prose(501, 20_000)} “snarfblat”"]
    assert (model.predict(pa.array(unseen_texts)) >= 0.5).tolist() == [
        False,
        False,
        True,
    ]


def test_rare_insult_increases_toxicity_score(spark):
    # The insults are made up for the test. The rare one appears in only two of the twenty labelled positives.
    insults = [" Grolpwitz!"] * 2 + [" Snarfblat!"] * 18 + [""] * 380
    texts = [prose(seed) + insult for seed, insult in enumerate(insults)]
    model = fit_toxicity_model(
        make_documents_df(spark, texts), spark.range(20).toDF("doc_id"), prior=0.05
    )
    empty_score, labelled_score, clean_score, toxic_score = model.predict(
        pa.array(["", texts[0], prose(500), prose(500) + insults[0]])
    )
    assert labelled_score > empty_score and toxic_score > clean_score
    assert model.predict(pa.array([prose(501, 20_000)]))[0] < 0.5


def test_gradient_is_reversed_when_risk_is_negative():
    positive = np.array([1.0, 0.0])
    unlabelled = np.array([0.0, 1.0])
    assert np.sign(
        compute_risk_gradients(np.array([0.5, 0.5]), positive, unlabelled, 0.3)
    ).tolist() == [-1, 1]
    assert np.sign(
        compute_risk_gradients(np.array([0.9, 0.1]), positive, unlabelled, 0.3)
    ).tolist() == [1, -1]


def test_forest_learns_feature_interaction_and_matches_manual_traversal():
    rows = np.random.default_rng(0).normal(size=(3000, 4))
    labels = (rows[:, 0] > 0.5) ^ (rows[:, 1] > 0)
    forest = fit_forest(rows[:2000], labels[:2000].astype(int))
    assert ((forest.predict(rows[2000:]) > 0.5) == labels[2000:]).mean() > 0.97

    def iter_leaf_values(row):
        for features, thresholds, leaves in zip(*forest[:3], strict=True):
            node = 0
            while node < len(features):
                node = 2 * node + (2 if row[features[node]] > thresholds[node] else 1)
            yield leaves[node - len(features)]

    margins = np.array([forest.bias + sum(iter_leaf_values(row)) for row in rows[:20]])
    assert forest.predict(rows[:20]) == pytest.approx(1 / (1 + np.exp(-margins)))


def test_forest_predicts_one_half_without_training_data():
    assert fit_forest(np.empty((0, 3)), np.empty(0)).predict(
        np.ones((2, 3))
    ) == pytest.approx([0.5, 0.5])


def test_computes_statistics_for_empty_and_short_text():
    rows = compute_text_statistics(pa.array(["", "Go go #\nthe\nthe"]))
    empty_stats, text_stats = (dict(zip(STATISTICS, row, strict=True)) for row in rows)
    assert set(empty_stats.values()) == {0}
    assert {
        name: text_stats[name]
        for name in ("bytes", "words", "lines", "longest_word", "mean_word_length")
    } == {
        "bytes": 15,
        "words": 5,
        "lines": 3,
        "longest_word": 3,
        "mean_word_length": 2.2,
    }
    ratio_names = (
        "symbols",
        "stop_words",
        "distinct_words",
        "commonest_word",
        "doubled_words",
        "repeated_lines",
    )
    assert [text_stats[f"share_of_{name}"] for name in ratio_names] == [
        1 / 15,
        0.4,
        0.6,
        0.4,
        0.4,
        1 / 3,
    ]
