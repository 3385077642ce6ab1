"""Exact Jaccard similarity self-join on the word shingles of documents.

1. Deduplicate identical shingle sets, keeping the smallest document id as the representative.
2. Generate PartEnum signatures for the representatives. Prune each document's most frequent signatures
   as far as the recall guarantee allows, so that widely shared passages do not generate candidates.
3. Partition candidates into size-bounded blocks of similar documents, and probe other blocks that
   share a signature. Each task compares one block with a bounded shard of the documents probing it.
4. Each task returns an edge count and a local component per document. Pairs are never materialized as rows.

Shingles are compared as 64-bit hashes.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfmark.llm.arrays import (
    list_array,
    list_lengths,
    mix64,
    parent_row_indices,
    row_sums,
)
from shelfmark.llm.frames import (
    select_id_and_text,
    deduplicate_by_id,
    transform_columns,
)
from shelfmark.llm.part_enum import PartEnum
from shelfmark.llm.repeated_keys import find_duplicate_key_records
from shelfmark.llm.shingles import shingle_sets
from shelfmark.operators.components import connected_components_by_label
from shelfmark.operators.joins import broadcast_if_small, salted_join
from shelfmark.operators.kernels import component_roots
from shelfmark.sources.scratch import materialize

SHINGLE_WORDS = 5
SIMILARITY_THRESHOLD = 0.8
BLOCK_SHINGLES = 2**19
# Minimum document weight in shingles, so that the block size also bounds the number of documents.
MIN_WEIGHT = 2**9
_COLUMNS_PER_PRODUCT = 2**11


def cluster_near_duplicates(
    documents: DataFrame,
    words: int = SHINGLE_WORDS,
    similarity: float = SIMILARITY_THRESHOLD,
    block: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Cluster documents whose ``words``-word shingle sets have a Jaccard similarity of at least ``similarity``.

    Returns ``doc_id, n_shingles, component_id, n_links`` per document, where ``component_id`` is the
    smallest id in its connected component and ``n_links`` counts the other documents it matches directly.
    ``block`` is the number of shingles on each side of a comparison and does not affect the result.

    Text is split on ASCII whitespace, matched case-insensitively for A-Z, and never truncated. Text
    shorter than ``words`` words yields one shingle; null or blank text yields none and matches nothing.
    Rows with a null id are dropped, and duplicate ids resolve to the greatest text. Other columns are
    ignored. Empty input returns an empty result.
    """
    join = _BlockedJoin(
        deduplicate_by_id(select_id_and_text(documents)),
        words,
        PartEnum(similarity),
        block,
    )
    links = join.all_links()
    link_counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    components = link_counts.join(
        connected_components_by_label(links), "node", "left"
    ).withColumnRenamed("node", "original")
    return salted_join(
        join.members, components, "original", "doc_id", "left"
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(leader, original) AS component_id",
        "copies - 1 + coalesce(links, 0) AS n_links",
    )


def drop_near_duplicates(
    documents: DataFrame,
    words: int = SHINGLE_WORDS,
    similarity: float = SIMILARITY_THRESHOLD,
    block: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return the full row with the smallest id in each cluster defined by :func:`cluster_near_duplicates`.

    Edge counts are not needed, so documents already known to be connected are not compared. This keeps
    the cost linear even for very large clusters of near-duplicates.
    """
    documents = deduplicate_by_id(documents)
    join = _BlockedJoin(
        select_id_and_text(documents), words, PartEnum(similarity), block
    )
    duplicate_ids = join.copies.union(
        connected_components_by_label(join.connecting_links()).select("node")
    )
    return documents.join(broadcast_if_small(duplicate_ids), "doc_id", "left_anti")


class _BlockedJoin:
    """Partition join candidates into blocks and compare them within and across blocks.

    Each comparison task is keyed by its target block (``host``) and a shard of probing documents (``share``).
    """

    def __init__(self, texts: DataFrame, words: int, scheme: PartEnum, block: int):
        self._words = words
        self._scheme = scheme
        self._block = block
        self.members = materialize(_group_identical_sets(texts, words, scheme))
        self.copies = self.members.filter("doc_id != original").select("doc_id")
        unique_sets = self.members.filter("doc_id = original")
        unique_texts = texts.join(
            broadcast_if_small(self.copies), "doc_id", "left_anti"
        )
        self._probes = materialize(_probes(unique_texts, unique_sets, words, scheme))
        self._homes = materialize(_homes(self._probes, unique_sets, block))
        self._candidates = texts.join(
            broadcast_if_small(self._homes.select("doc_id", "copies")), "doc_id"
        )
        self._residents = self._homes.selectExpr("doc_id", "home AS host")

    def all_links(self) -> DataFrame:
        """Find all links, comparing each pair that shares a signature exactly once."""
        probes = self._probes.join(broadcast_if_small(self._homes), "doc_id")
        block_index = probes.selectExpr("key", "home AS host").distinct()
        cross_probes = salted_join(
            probes, block_index, "key", "doc_id", count_in=self._probes
        ).filter("home < host")
        return self._compare(
            _self_join_assignments(self._residents).union(self._visiting(cross_probes))
        )

    def connecting_links(self) -> DataFrame:
        """Find enough links to recover the connected components.

        Each block is first compared with itself and its ``hub`` document, which merges most of a dense
        cluster into one local component (``side``). For each signature, only the documents outside the
        largest component then probe other blocks.
        """
        local_links = self._compare(
            _self_join_assignments(
                self._residents.union(self._homes.select("hub", "home")).distinct()
            )
        )
        labels = local_links.groupBy(F.col("node").alias("doc_id")).agg(
            F.min("label").alias("side")
        )
        labeled = materialize(
            self._homes.join(labels, "doc_id", "left").withColumn(
                "side", F.coalesce("side", "doc_id")
            )
        )
        probes = self._probes.join(broadcast_if_small(labeled), "doc_id")
        key_stats = probes.groupBy("key", "side").count().groupBy("key")
        key_stats = key_stats.agg(
            F.max(F.struct("count", "side"))["side"].alias("largest"),
            F.count("*").alias("sides"),
        )
        unresolved = salted_join(
            probes,
            key_stats.filter("sides > 1"),
            "key",
            "doc_id",
            count_in=self._probes,
        )
        block_index = probes.selectExpr("key", "home AS host").distinct()
        cross_probes = salted_join(
            unresolved.filter("side != largest"),
            block_index,
            "key",
            "doc_id",
            count_in=self._probes,
        )
        return local_links.union(
            self._compare(self._visiting(cross_probes.filter("home != host")))
        )

    def _visiting(self, cross_probes: DataFrame) -> DataFrame:
        """Build task assignments by sharding the probing documents and replicating the target block per shard."""
        sharded = _split_by_weight(
            materialize(cross_probes.select("doc_id", "weight", "host").distinct()),
            "host",
            self._block,
        )
        replicated = salted_join(
            sharded.select("host", "share").distinct(), self._residents, "host", "share"
        )
        probe_assignments = sharded.selectExpr(
            "doc_id", "host", "share", "false AS resident"
        )
        return probe_assignments.union(
            replicated.selectExpr("doc_id", "host", "share", "true")
        )

    def _compare(self, seats: DataFrame) -> DataFrame:
        return materialize(_links(seats, self._candidates, self._words, self._scheme))


def _self_join_assignments(block_members: DataFrame) -> DataFrame:
    return block_members.selectExpr("doc_id", "host", "-1 AS share", "true AS resident")


def _group_identical_sets(texts: DataFrame, words: int, scheme: PartEnum) -> DataFrame:
    """Return each document's set size, representative id (``original``) and total group size (``copies``)."""

    def profile_shingles(column: pa.Array) -> list:
        shingles, offsets = shingle_sets(column, words)
        sizes = np.diff(offsets)
        hash_parts = [
            row_sums(hashes, offsets).view(np.int64)
            for hashes in (shingles, mix64(shingles))
        ]
        return [
            sizes,
            *hash_parts,
            np.column_stack(
                [scheme.spare(sizes, step) for step in scheme.STEPS]
            ).tolist(),
        ]

    profiles = materialize(
        transform_columns(
            texts,
            ["text"],
            "n_shingles long, low long, high long, spare array<int>",
            profile_shingles,
        )
    )
    empty_set_key = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(0)
    profiles = profiles.withColumn(
        "content", F.struct("low", "high", empty_set_key.alias("alone"))
    )
    groups = profiles.groupBy("content").agg(
        F.min("doc_id").alias("original"), F.count("*").alias("copies")
    )
    members = salted_join(profiles, groups, "content", "doc_id")
    return members.select("doc_id", "n_shingles", "spare", "original", "copies")


def _probes(
    texts: DataFrame, unique_sets: DataFrame, words: int, scheme: PartEnum
) -> DataFrame:
    """Return ``key, doc_id`` for the signatures used as join keys in candidate generation.

    Uses prefix filtering: signatures are ordered globally by frequency, and each set drops its most
    frequent ones. The rarest signature shared by two similar sets is never dropped from either.
    """

    def generate_signatures(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        shingles, offsets = shingle_sets(batch["text"], words)
        for step in scheme.STEPS:
            rows, groups, keys = scheme.signatures(shingles, offsets, step)
            slots = (2 * groups + step).astype(np.int32)
            columns = [
                keys.view(np.int64),
                batch["doc_id"].take(rows),
                slots,
                np.zeros(len(keys), bool),
            ]
            yield pa.record_batch(columns, ["key", "doc_id", "slot", "repeats"])

    total_shingles = unique_sets.agg(F.sum("n_shingles")).first()[0] or 0
    expected_keys = int(total_shingles * scheme.parts * (1 / scheme.threshold - 1))
    shared_keys = materialize(
        find_duplicate_key_records(
            texts, generate_signatures, "key long, doc_id long, slot int", expected_keys
        )
    )
    with_counts = salted_join(
        shared_keys,
        shared_keys.groupBy("key").agg(F.count("*").alias("uses")),
        "key",
        "doc_id",
    )
    with_counts = with_counts.join(
        unique_sets.select("doc_id", "spare"), "doc_id"
    ).withColumn("step", F.col("slot") % 2)

    frequency_order = F.desc("uses"), "key"
    rank = F.row_number().over(
        Window.partitionBy("doc_id", "step", "slot").orderBy(*frequency_order)
    )
    with_costs = with_counts.withColumn(
        "cost", rank.isin(scheme.costly_ranks()).cast("int")
    )
    cumulative_cost = F.sum("cost").over(
        Window.partitionBy("doc_id", "step").orderBy(*frequency_order)
    )
    return (
        with_costs.withColumn("given_up", cumulative_cost)
        .filter("given_up > spare[step]")
        .select("key", "doc_id")
    )


def _homes(probes: DataFrame, unique_sets: DataFrame, block: int) -> DataFrame:
    """Assign each candidate to a block (``home``) by the smallest id it shares a signature with (``hub``)."""
    key_hubs = (
        probes.groupBy("key")
        .agg(F.min("doc_id").alias("hub"), F.count("*").alias("uses"))
        .filter("uses > 1")
    )
    doc_hubs = (
        salted_join(probes, key_hubs, "key", "doc_id")
        .groupBy("doc_id")
        .agg(F.min("hub").alias("hub"))
    )
    weights = unique_sets.select(
        "doc_id", "copies", F.greatest("n_shingles", F.lit(MIN_WEIGHT)).alias("weight")
    )
    sharded = _split_by_weight(
        materialize(doc_hubs.join(weights, "doc_id")), "hub", block
    )
    return sharded.select(
        "doc_id", "copies", "weight", "hub", F.xxhash64("hub", "share").alias("home")
    )


def _split_by_weight(rows: DataFrame, key: str, target_weight: int) -> DataFrame:
    """Hash-partition each key's documents into enough shards to keep their ``weight`` near ``target_weight``."""
    shard_counts = rows.groupBy(key).agg(
        F.ceil(F.sum("weight") / target_weight).alias("shares")
    )
    return salted_join(rows, shard_counts, key, "doc_id").withColumn(
        "share", F.pmod(F.xxhash64("doc_id", key), "shares")
    )


def _links(
    seats: DataFrame, candidates: DataFrame, words: int, scheme: PartEnum
) -> DataFrame:
    """Return each matched document (``node``), its component ``label`` and its edge count per task in ``seats``."""

    def compare_block(table: pa.Table) -> pa.Table:
        table = table.sort_by("doc_id")
        is_target = np.asarray(table["resident"])
        copies = np.asarray(table["copies"])
        target_indices = np.flatnonzero(is_target)
        probe_indices = (
            target_indices if is_target.all() else np.flatnonzero(~is_target)
        )
        sizes = list_lengths(table["shingles"])
        overlaps = _intersection_sizes(
            table["shingles"].take(probe_indices),
            table["shingles"].take(target_indices),
        )
        is_similar = scheme.is_similar(
            overlaps, sizes[probe_indices, None] + sizes[target_indices]
        )
        rows, columns = np.nonzero(
            np.triu(is_similar, 1) if is_target.all() else is_similar
        )
        left = probe_indices[rows]
        right = target_indices[columns]
        degrees = np.bincount(left, copies[right], len(table)) + np.bincount(
            right, copies[left], len(table)
        )
        labels = table["doc_id"].take(component_roots(left, right, len(table)))
        return pa.table(
            [table["doc_id"], labels, degrees.astype(np.int64)],
            ["node", "label", "links"],
        ).filter(degrees > 0)

    def to_shingle_sets(column: pa.Array) -> list:
        shingles, offsets = shingle_sets(column, words)
        return [list_array(shingles.view(np.int64), offsets)]

    task_inputs = seats.join(
        transform_columns(
            candidates, ["text"], "shingles array<long>", to_shingle_sets
        ),
        "doc_id",
    )
    return task_inputs.groupBy("host", "share").applyInArrow(
        compare_block, "node long, label long, links long"
    )


def _intersection_sizes(left: pa.ChunkedArray, right: pa.ChunkedArray) -> np.ndarray:
    """Compute pairwise intersection sizes of the left and right sets by multiplying incidence matrices."""
    left_elements = pc.unique(pc.list_flatten(left))
    common = left_elements.filter(pc.is_in(left_elements, pc.list_flatten(right)))
    counts = np.zeros((len(left), len(right)), np.int64)
    for left_matrix, right_matrix in zip(
        _incidence_matrices(left, common), _incidence_matrices(right, common)
    ):
        counts += (left_matrix @ right_matrix.T).astype(np.int64)
    return counts


def _incidence_matrices(
    sets: pa.ChunkedArray, elements: pa.Array
) -> Iterator[np.ndarray]:
    """Yield the set-by-element incidence matrix in column chunks of bounded size."""
    rows = parent_row_indices(list_lengths(sets))
    columns = np.asarray(pc.index_in(pc.list_flatten(sets), elements).fill_null(-1))
    for start in range(0, len(elements), _COLUMNS_PER_PRODUCT):
        matrix = np.zeros(
            (len(sets), min(_COLUMNS_PER_PRODUCT, len(elements) - start)), np.float32
        )
        in_chunk = (columns >= start) & (columns < start + _COLUMNS_PER_PRODUCT)
        matrix[rows[in_chunk], columns[in_chunk] - start] = 1
        yield matrix
