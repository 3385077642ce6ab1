"""Latent semantic analysis: low-dimensional text embeddings learned from word co-occurrence.

The leading singular vectors of the TF-IDF matrix are found by subspace iteration, as described by
Halko, Martinsson and Tropp (2011). Words are hashed into a fixed number of terms, so the model has
the same size for any corpus, and each pass is one scan of the documents.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from shelfmark.functions.text import fold_case
from shelfmark.operators.filters import filter_without_pushdown
from shelfmark.operators.kernels import TfidfMatrix, to_list_array
from shelfmark.schemas import DOUBLE, INT, struct_of
from shelfmark.sources.scratch import materialize

# Han text is written without spaces, so each of its characters counts as a word.
WORD = r"\p{IsHan}|[\p{L}\p{M}\p{N}&&\P{IsHan}]+"
TERM_BUCKETS = 2**17
OVERSAMPLING_DIMS = 16
POWER_ITERATIONS = 4
VALUES_PER_BLOCK = 8192
TASKS_PER_PARTIAL_SUM = 256
MODEL_SCHEMA = struct_of(term=INT, weight=DOUBLE, axes=ArrayType(DOUBLE))


@dataclass(frozen=True)
class TextModel:
    """An LSA model with a sorted vocabulary, IDF weights and one row of ``axes`` per component.

    Words that hash to the same bucket become one term, so a larger vocabulary needs more
    ``buckets``. Case, punctuation and repeated whitespace are ignored.
    """

    buckets: int
    vocabulary: np.ndarray
    weights: np.ndarray
    axes: np.ndarray

    @classmethod
    def learn(
        cls,
        rows: DataFrame,
        key: str,
        text: str,
        size: int,
        passes: int = POWER_ITERATIONS,
        buckets: int = TERM_BUCKETS,
    ) -> tuple[Self, DataFrame]:
        """Fit a model with ``size`` dimensions and return it with the embeddings of the training rows."""
        documents = materialize(_extract_terms(rows, key, text, buckets))
        doc_freqs = (
            documents.select(F.explode(F.array_distinct("terms")).alias("term"))
            .groupBy("term")
            .count()
        )
        doc_freqs = doc_freqs.toArrow().sort_by("term")
        vocabulary = np.asarray(doc_freqs["term"])
        weights = np.log((documents.count() + 1) / np.asarray(doc_freqs["count"]))
        components = _compute_top_components(
            documents, vocabulary, weights, size, passes, np.random.default_rng(0)
        )
        model = cls(buckets, vocabulary, weights, components)
        return model, model._embed_terms(documents, key)

    @classmethod
    def from_rows(cls, rows: DataFrame, buckets: int, size: int) -> Self:
        table = rows.toArrow().sort_by("term")
        components = np.asarray(pc.list_flatten(table["axes"])).reshape(-1, size).T
        return cls(
            buckets, np.asarray(table["term"]), np.asarray(table["weight"]), components
        )

    def to_rows(self, spark: SparkSession) -> DataFrame:
        columns = [self.vocabulary, self.weights, to_list_array(self.axes.T)]
        return spark.createDataFrame(
            pa.table(columns, MODEL_SCHEMA.names), MODEL_SCHEMA
        )

    def embed(self, rows: DataFrame, key: str, text: str) -> DataFrame:
        """Return an L2-normalized ``embedding`` for each row whose text contains a letter and a known term."""
        return filter_without_pushdown(
            self._embed_terms(_extract_terms(rows, key, text, self.buckets), key),
            "embedding IS NOT NULL",
        )

    def _embed_terms(self, documents: DataFrame, key: str) -> DataFrame:
        broadcast_model = documents.sparkSession.sparkContext.broadcast(
            (self.vocabulary, self.weights, self.axes)
        )

        @F.arrow_udf("array<float>")
        def embed(batch: pa.Array) -> pa.Array:
            known_terms, term_weights, components = broadcast_model.value
            vectors = (
                TfidfMatrix(batch, known_terms, term_weights).project(components).T
            )
            norms = np.linalg.norm(vectors, axis=1, keepdims=True)
            unit_vectors = to_list_array(
                (vectors / np.where(norms > 0, norms, 1)).astype(np.float32)
            )
            return pc.if_else(norms[:, 0] > 0, unit_vectors, None)

        return documents.select(key, embed("terms").alias("embedding"))


def embed_texts(
    rows: DataFrame,
    key: str,
    text: str,
    size: int,
    passes: int = POWER_ITERATIONS,
    buckets: int = TERM_BUCKETS,
) -> DataFrame:
    """Return an L2-normalized ``embedding`` with ``size`` dimensions for each row whose text contains a letter."""
    return TextModel.learn(rows, key, text, size, passes, buckets)[1]


def _extract_terms(rows: DataFrame, key: str, text: str, buckets: int) -> DataFrame:
    words = F.regexp_extract_all(fold_case(text), F.lit(WORD), 0)
    terms = F.transform(
        words, lambda word: F.pmod(F.xxhash64(word), buckets).cast("int")
    )
    return rows.filter(F.col(text).rlike(r"\p{L}")).select(key, terms.alias("terms"))


def _compute_top_components(
    documents: DataFrame,
    vocabulary: np.ndarray,
    weights: np.ndarray,
    size: int,
    passes: int,
    rng: np.random.Generator,
) -> np.ndarray:
    """Return the top ``size`` right singular vectors of the TF-IDF matrix, one per row.

    A small amount of noise is added so that a text orthogonal to all of them still gets a nonzero embedding.
    """
    result = rng.standard_normal((size, len(vocabulary))) * 1e-6
    if not len(vocabulary):
        return result
    sketch = rng.standard_normal((size + OVERSAMPLING_DIMS, len(vocabulary)))
    for _ in range(passes):
        basis = np.linalg.qr(sketch.T)[0].T
        sketch = _apply_gram_matrix(documents, vocabulary, weights, basis)
    components = (np.linalg.eigh(sketch @ basis.T)[1].T[::-1] @ basis)[:size]
    # An eigenvector's sign is arbitrary; fixing it makes the embeddings deterministic.
    signs = np.sign(
        np.take_along_axis(
            components, np.abs(components).argmax(axis=1, keepdims=True), axis=1
        )
    )
    result[: len(components)] += components * signs
    return result


def _apply_gram_matrix(
    documents: DataFrame, vocabulary: np.ndarray, weights: np.ndarray, basis: np.ndarray
) -> np.ndarray:
    """Compute ``basis @ X.T @ X`` for the TF-IDF matrix ``X``, summing per task and then by block across tasks."""
    broadcast_model = documents.sparkSession.sparkContext.broadcast(
        (vocabulary, weights, np.ascontiguousarray(basis))
    )

    def compute_partial_sum(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        known_terms, term_weights, basis_vectors = broadcast_model.value
        total = np.zeros_like(basis_vectors)
        for batch in batches:
            matrix = TfidfMatrix(batch["terms"], known_terms, term_weights)
            total += matrix.combine(matrix.project(basis_vectors))
        blocks = np.pad(total.ravel(), (0, -total.size % VALUES_PER_BLOCK)).reshape(
            -1, VALUES_PER_BLOCK
        )
        yield pa.record_batch(
            {"block": np.arange(len(blocks)), "numbers": to_list_array(blocks)}
        )

    def merge_partial_sums(table: pa.Table) -> pa.Table:
        total = (
            np.asarray(pc.list_flatten(table["numbers"]))
            .reshape(len(table), -1)
            .sum(axis=0, keepdims=True)
        )
        return pa.table({"block": table["block"][:1], "numbers": to_list_array(total)})

    schema = "block bigint, numbers array<double>"
    partial_sums = documents.select("terms").mapInArrow(compute_partial_sum, schema)
    if documents.rdd.getNumPartitions() > TASKS_PER_PARTIAL_SUM:
        partition_groups = partial_sums.withColumn(
            "team", F.floor(F.spark_partition_id() / TASKS_PER_PARTIAL_SUM)
        )
        partial_sums = partition_groups.groupBy("block", "team").applyInArrow(
            merge_partial_sums, schema
        )
    blocks = (
        partial_sums.groupBy("block")
        .applyInArrow(merge_partial_sums, schema)
        .toArrow()
        .sort_by("block")
    )
    broadcast_model.unpersist()
    return np.asarray(pc.list_flatten(blocks["numbers"]))[: basis.size].reshape(
        basis.shape
    )
