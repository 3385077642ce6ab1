"""Document quality scoring with boosted trees trained on text statistics."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.llm.boosted_trees import BoostingParams, Forest, fit_forest
from shelfmark.llm.frames import select_id_and_text, transform_columns
from shelfmark.llm.text_statistics import STATISTICS, text_statistics
from shelfmark.operators.kernels import to_list_array

TRAINING_ROWS = 50_000


def is_held_out() -> Column:
    """Flag a deterministic third of the ids as the holdout set. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3).eqNullSafe(1)


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    training_rows: int = TRAINING_ROWS,
    boosting_params: BoostingParams = BoostingParams(),
) -> Forest:
    """Train a model to predict ``labels.quality`` on at most ``training_rows`` labelled documents, sampled by hash.

    Labels other than 0 and 1, with a null id or with no matching document are ignored. Labels for the same
    id are averaged, and duplicate documents count once. With no valid labels, the model always scores 0.5.
    """
    valid_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
    )
    valid_labels = valid_labels.join(documents.select("doc_id"), "doc_id", "left_semi")
    sampled_labels = F.broadcast(
        valid_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_rows)
    )
    features = transform_columns(
        select_id_and_text(documents).join(sampled_labels, "doc_id"),
        ["text"],
        "statistics array<float>",
        lambda texts: [to_list_array(text_statistics(texts))],
    )
    training_table = (
        features.groupBy("doc_id", "label")
        .agg(F.max("statistics").alias("statistics"))
        .toArrow()
        .sort_by("doc_id")
    )
    feature_matrix = np.asarray(pc.list_flatten(training_table["statistics"])).reshape(
        -1, len(STATISTICS)
    )
    return fit_forest(
        feature_matrix, np.asarray(training_table["label"]), boosting_params
    )


def score_quality(documents: DataFrame, model: Forest) -> DataFrame:
    """Replace ``text`` with ``score``, the probability of good quality, and ``predicted``, 1 if ``score >= 0.5``.

    The score depends only on the full text, so identical texts get the same score regardless of id.
    Null text is treated as empty. Other columns pass through unless an output column has the same
    name. Empty input produces an empty result.
    """

    def score_batch(texts: pa.Array) -> list:
        scores = model.probabilities(text_statistics(texts))
        return [scores, (scores >= 0.5).astype(np.int32)]

    return transform_columns(
        documents, ["text"], "score double, predicted int", score_batch
    )
