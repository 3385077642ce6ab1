import zlib

import numpy as np

from shelfmark.llm.boosted_trees import fit_forest, logistic
from shelfmark.llm.quality_classifier import score_quality, train_quality_model
from shelfmark.llm.queries import quality_scores
from shelfmark.llm.tables import read_corpus_table
from tests.llm.corpus import documents, prose, with_conflicting_columns
from tests.support import create_df, collect_sorted_rows

LABEL_SCHEMA = "doc_id long, quality int"


def test_forest_learns_ring_boundary_and_matches_per_row_traversal():
    samples = np.random.default_rng(0).normal(size=(6000, 3))
    labels = (np.abs(np.hypot(samples[:, 0], samples[:, 2]) - 1.2) < 0.5).astype(float)
    forest = fit_forest(samples[:5000], labels[:5000])
    scores = forest.probabilities(samples[5000:])
    assert np.mean((scores >= 0.5) == labels[5000:]) > 0.93
    for sample, score in zip(samples[5000:5020], scores):
        margin = forest.bias
        for features, thresholds, leaves in zip(
            forest.features, forest.thresholds, forest.leaves
        ):
            node = 0
            while node < len(features):
                node = 2 * node + (
                    2 if sample[features[node]] > thresholds[node] else 1
                )
            margin += leaves[node - len(features)]
        assert np.isclose(score, logistic(margin))


def test_held_out_accuracy(spark, small_data):
    scored_df = quality_scores(spark, small_data).join(
        read_corpus_table(spark, small_data, "labels"), "doc_id"
    )
    rows = collect_sorted_rows(scored_df, "doc_id", "held_out", "predicted", "quality")
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, held_out, *_ in rows
    )
    for label in (0, 1):
        predictions = [
            predicted
            for _, held_out, predicted, quality in rows
            if held_out and quality == label
        ]
        assert predictions.count(label) > 0.85 * len(predictions)


def test_handles_edge_case_documents_and_labels(spark):
    # Every other document is synthetic spam.
    rows = [
        (seed, prose(seed, 30) if seed % 2 else "$$$ win " * seed)
        for seed in range(1, 80)
    ]
    edge_cases = [
        (1, prose(1, 30)),
        (None, prose(1, 30)),
        (90, None),
        (91, ""),
        (92, prose(0, 400_000)),
    ]
    labels = [
        *((doc_id, doc_id % 2) for doc_id, _ in rows),
        (1, 1),
        (2, None),
        (None, 0),
        (3, 7),
        (500, 0),
    ]
    input_df = with_conflicting_columns(documents(spark, rows + edge_cases))
    model = train_quality_model(input_df, create_df(spark, LABEL_SCHEMA, labels), 60)
    scored_rows = collect_sorted_rows(score_quality(input_df, model), "doc_id", "score")
    scores = dict(scored_rows)
    assert len(scored_rows) == len(rows + edge_cases) and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert (
        scores[None] == scores[1] > 0.9 > 0.1 > scores[2] and scores[90] == scores[91]
    )


def test_handles_empty_labels_and_documents(spark):
    model = train_quality_model(
        documents(spark, []), create_df(spark, LABEL_SCHEMA, [])
    )
    assert collect_sorted_rows(
        score_quality(documents(spark, [(1, "text")]), model)
    ) == [(1, 0.5, 1)]
    assert score_quality(documents(spark, []), model).isEmpty()
