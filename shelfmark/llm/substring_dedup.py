"""Exact substring deduplication with suffix arrays.

A *window* is a substring of ``width`` bytes within one document.

1. Anchors filter out windows that cannot be duplicates, which is most of the text in most corpora.
2. Excerpts containing the candidate windows are partitioned into shards of bounded size, with similar
   excerpts co-located. Each shard's suffix array and LCP array identify the duplicates within it.
3. If a window may also occur in other shards, its first occurrence in the shard is shuffled, in suffix
   array order, to its anchor's bucket. Each bucket merges the shards' sorted runs by binary search.
4. A skewed (``crowded``) anchor has too many windows for one bucket and is salted across several. The
   first occurrences in each of those are reshuffled individually by content hash and merged again.

Hashes are used only for partitioning. Window equality is always checked on the actual bytes.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.llm.anchors import (
    SPAN_SCHEMA,
    stretches,
    window_hashes,
    expected_windows_per_span,
)
from shelfmark.llm.arrays import (
    binary_array,
    byte_view,
    changes,
    list_array,
    list_lengths,
    mix64,
    lengths_to_offsets,
    parent_row_indices,
    concat_ranges,
    row_sums,
    run_offsets,
    text_chunks,
)
from shelfmark.llm.frames import (
    select_id_and_text,
    deduplicate_by_id,
    transform_columns,
)
from shelfmark.llm.repeated_keys import (
    bundle,
    bundled_schema,
    unbundle,
    find_duplicate_key_records,
)
from shelfmark.llm.suffix_array import compute_lcp_array, merge_runs, sort_suffixes
from shelfmark.operators.joins import salted_join
from shelfmark.sources.scratch import materialize

WINDOW_BYTES = 100
SHARD_BYTES = 2**19
# Long documents are split into excerpts of about this size before sharding.
EXCERPT_BYTES = 2**16
WINDOWS_PER_BUCKET = 2**18

# A range of consecutive windows in one document. A fragment adds their text, their ranks in a sorted
# run (``places``), and whether identical windows may be in other buckets (``crowded``).
_WINDOWS_SCHEMA = "doc_id long, start int, windows int"
_FRAGMENT_SCHEMA = f"{_WINDOWS_SCHEMA}, text binary, places array<int>, crowded boolean"
_RESULT_SCHEMA = "text string, kept_bytes binary, n_bytes long, n_removed long, removed array<struct<start: long, end: long>>"


def remove_repeats(
    documents: DataFrame,
    width: int = WINDOW_BYTES,
    shard: int = SHARD_BYTES,
    bucket: int = WINDOWS_PER_BUCKET,
) -> DataFrame:
    """Remove every byte covered by a window that also occurs earlier, ordering by ``doc_id`` and then byte offset.

    Windows are compared on the original input and may overlap. Each document keeps its row and gains
    ``kept_bytes``, ``n_bytes`` (original size), ``n_removed`` and ``removed`` (maximal removed byte ranges).
    ``text`` is decoded from the kept bytes, dropping any partial UTF-8 characters. ``shard`` (bytes per
    shard) and ``bucket`` (windows per bucket) bound task memory and do not affect the result.

    Null text is treated as empty and stays null. Texts are never truncated. Rows with a null id are
    dropped, and for duplicate ids the row with the greatest text is kept. Other columns pass through
    unless an output column has the same name. Empty input produces an empty result.
    """
    if not 0 < width <= EXCERPT_BYTES:
        raise ValueError(
            f"a window has between 1 and {EXCERPT_BYTES} bytes, not {width}"
        )
    documents = deduplicate_by_id(documents)
    duplicates = _find_duplicate_windows(
        select_id_and_text(documents), width, shard, bucket
    )
    spans_by_doc = duplicates.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct("start", "windows"))).alias("removed")
    )
    with_spans = documents.drop("removed").join(
        materialize(spans_by_doc), "doc_id", "left"
    )
    return transform_columns(
        with_spans,
        ["text", "removed"],
        _RESULT_SCHEMA,
        partial(_remove_duplicate_spans, width=width),
    )


def _find_duplicate_windows(
    texts: DataFrame, width: int, shard: int, bucket: int
) -> DataFrame:
    estimated_spans = (
        texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ) // expected_windows_per_span(width)
    candidates = materialize(
        find_duplicate_key_records(
            texts, partial(stretches, width=width), SPAN_SCHEMA, estimated_spans
        )
    )
    n_buckets = (candidates.agg(F.sum("windows")).first()[0] or 0) // bucket + 1

    def search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for excerpts in text_chunks(batches, "excerpt", shard):
            yield from _Shard(excerpts, width).findings(
                n_buckets, crowd=(bucket + 1) // 2
            )

    def merge(runs: pa.Table) -> pa.Table:
        return pa.Table.from_batches(_merge_bucket(runs, width, n_buckets))

    def merge_and_flatten(runs: pa.Table) -> pa.Table:
        return pa.table(unbundle(merge(runs)).select(["doc_id", "start", "windows"]))

    # Rebalance to spread a skewed anchor's excerpts across many tasks.
    sorted_excerpts = (
        _extract_excerpts(texts, candidates, width)
        .hint("rebalance", "key")
        .sortWithinPartitions("key", "doc_id", "base")
    )
    shard_results = sorted_excerpts.mapInArrow(
        search_shards, bundled_schema(_FRAGMENT_SCHEMA)
    )
    merged = shard_results.groupBy("bucket").applyInArrow(
        merge, bundled_schema(_FRAGMENT_SCHEMA)
    )
    return merged.groupBy("bucket").applyInArrow(merge_and_flatten, _WINDOWS_SCHEMA)


def _extract_excerpts(texts: DataFrame, candidates: DataFrame, width: int) -> DataFrame:
    """Extract the bytes covering the candidate spans, tagging each span with its anchor's global window count (``total``)."""
    with_totals = salted_join(
        candidates,
        candidates.groupBy("key").agg(F.sum("windows").alias("total")),
        "key",
        "doc_id",
    )
    sections = with_totals.groupBy(
        "doc_id", F.floor(F.col("start") / EXCERPT_BYTES).alias("section")
    ).agg(
        F.min("key").alias("key"),
        F.min("start").alias("base"),
        F.max(F.col("start") + F.col("windows") + (width - 1)).alias("end"),
        F.collect_list(F.struct("start", "windows", "key", "total")).alias("stretches"),
    )
    excerpt = (
        F.col("text")
        .cast("binary")
        .substr(F.col("base") + 1, F.col("end") - F.col("base"))
    )
    with_text = materialize(sections.drop("section")).join(texts, "doc_id")
    return with_text.select(
        "key", "doc_id", "base", "stretches", excerpt.alias("excerpt")
    )


class _Shard:
    """The candidate windows in a batch of excerpts, indexed in corpus order, and the bytes they cover."""

    def __init__(self, excerpts: pa.RecordBatch, width: int):
        excerpts = excerpts.sort_by([("doc_id", "ascending"), ("base", "ascending")])
        data, offsets = byte_view(excerpts["excerpt"])
        rows = parent_row_indices(list_lengths(excerpts["stretches"]))
        spans = excerpts["stretches"].flatten()
        spans = spans.take(np.lexsort([np.asarray(spans.field("start")), rows]))
        starts, self.counts, self.keys, self.totals = map(np.asarray, spans.flatten())
        buffer_starts = offsets[rows] + starts - np.asarray(excerpts["base"])[rows]
        lengths = np.minimum(
            self.counts + width - 1, np.diff(buffer_starts, append=len(data))
        )

        self.width = width
        self.data = data[concat_ranges(buffer_starts, lengths)]
        self.positions = concat_ranges(lengths_to_offsets(lengths)[:-1], self.counts)
        self.doc_ids = np.repeat(np.asarray(excerpts["doc_id"])[rows], self.counts)
        self.starts = concat_ranges(starts, self.counts)

    def findings(self, n_buckets: int, crowd: int) -> Iterator[pa.RecordBatch]:
        """Yield bundles of the duplicates within this shard (without text) and of the runs still to be merged.

        Windows are bucketed by anchor so that adjacent windows can share their text. Each anchor is salted
        across one bucket per ``crowd`` windows, and a span is never split between buckets unless it
        yields multiple fragments.
        """
        ranks = self._first_places()
        duplicates = _confirmed_duplicate_fragments(
            self.doc_ids[ranks < 0], self.starts[ranks < 0]
        )
        yield bundle(duplicates, mix64(np.asarray(duplicates["doc_id"])) % n_buckets)

        _, anchor_ids = np.unique(self.keys, return_inverse=True)
        in_other_shards = np.bincount(anchor_ids, self.counts)[anchor_ids] < self.totals
        unresolved = np.flatnonzero(
            (ranks >= 0) & np.repeat(in_other_shards, self.counts)
        )
        span_ids = parent_row_indices(self.counts)[unresolved]
        # Split fragments at span boundaries, because the next span's bytes may be in another excerpt.
        fragments, bounds = _group_consecutive_windows(
            self.doc_ids[unresolved], self.starts[unresolved], changes(span_ids)
        )
        first_windows = unresolved[bounds[:-1]]
        span_ids = span_ids[bounds[:-1]]
        lengths = np.diff(bounds) + self.width - 1
        text = binary_array(
            self.data[concat_ranges(self.positions[first_windows], lengths)],
            lengths_to_offsets(lengths),
        )
        n_salts = (self.totals[span_ids] - 1) // crowd + 1
        salts = (
            mix64(
                mix64(self.doc_ids[first_windows]).view(np.int64)
                + self.starts[first_windows]
            ).view(np.int64)
            % n_salts
        )
        fragments = _build_fragments(
            fragments,
            text,
            list_array(ranks[unresolved], bounds),
            pa.array(n_salts > 1),
        )
        yield bundle(fragments, (self.keys[span_ids] % n_buckets + salts) % n_buckets)

    def _first_places(self) -> np.ndarray:
        """Return each window's rank in suffix order if it is a first occurrence, or -1 if it is a duplicate."""
        suffixes, group_ids = sort_suffixes(self.data, self.width)
        substring_ids = np.cumsum(
            compute_lcp_array(self.data, suffixes, group_ids, self.width) < self.width
        )
        window_by_position = np.full(len(self.data), -1, np.int32)
        window_by_position[self.positions] = np.arange(len(self.positions))
        window_ids = window_by_position[suffixes]
        first_occurrences = np.minimum.reduceat(
            window_ids[window_ids >= 0],
            np.flatnonzero(changes(substring_ids[window_ids >= 0])),
        )
        ranks = np.full(len(self.positions), -1, np.int32)
        ranks[first_occurrences] = np.arange(len(first_occurrences))
        return ranks


def _merge_bucket(
    bundles: pa.Table, width: int, n_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Merge a bucket's sorted runs and yield bundles of known duplicates, new duplicates and unresolved windows.

    First occurrences in skewed (``crowded``) fragments remain unresolved. They are emitted as one sorted
    run of single windows, bucketed by content hash so that identical windows are co-located.
    """
    records = unbundle(bundles)
    bucket_id = bundles["bucket"][0].as_py()
    known_duplicates = records.filter(records["text"].is_null())
    yield bundle(known_duplicates, np.full(len(known_duplicates), bucket_id))

    records = records.append_column(
        "run", pa.array(parent_row_indices(list_lengths(bundles["doc_id"])))
    )
    fragments = records.filter(records["text"].is_valid()).sort_by(
        [("doc_id", "ascending"), ("start", "ascending")]
    )
    if not len(fragments):
        return
    data, offsets = byte_view(fragments["text"])
    counts = np.asarray(fragments["windows"])
    run_ids = np.repeat(np.asarray(fragments["run"]), counts)
    run_order = np.lexsort([np.asarray(fragments["places"].flatten()), run_ids])
    windows = sliding_window_view(data, width)
    positions = concat_ranges(offsets[:-1], counts)
    duplicate_indices = merge_runs(
        windows[positions[run_order]],
        np.cumsum(changes(run_ids[run_order])) - 1,
        run_order,
    )
    doc_ids = np.repeat(np.asarray(fragments["doc_id"]), counts)
    starts = concat_ranges(np.asarray(fragments["start"]), counts)
    new_duplicates = _confirmed_duplicate_fragments(
        doc_ids[duplicate_indices], starts[duplicate_indices]
    )
    yield bundle(new_duplicates, np.full(len(new_duplicates), bucket_id))

    is_unresolved = np.repeat(np.asarray(fragments["crowded"]), counts)
    is_unresolved[duplicate_indices] = False
    unresolved = np.flatnonzero(is_unresolved)
    if not len(unresolved):
        return
    unresolved = unresolved[
        np.argsort(windows[positions[unresolved]].view(f"S{width}").ravel())
    ]
    single_windows, bounds = _group_consecutive_windows(
        doc_ids[unresolved], starts[unresolved], breaks=True
    )
    text = binary_array(windows[positions[unresolved]].ravel(), bounds * width)
    ranks = list_array(np.arange(len(unresolved), dtype=np.int32), bounds)
    single_windows = _build_fragments(
        single_windows, text, ranks, pa.repeat(False, len(unresolved))
    )
    yield bundle(
        single_windows, window_hashes(data, width)[positions[unresolved]] % n_buckets
    )


def _build_fragments(
    windows: pa.RecordBatch, text: pa.Array, ranks: pa.Array, is_skewed: pa.Array
) -> pa.RecordBatch:
    return (
        windows.append_column("text", text)
        .append_column("places", ranks)
        .append_column("crowded", is_skewed)
    )


def _confirmed_duplicate_fragments(
    doc_ids: np.ndarray, starts: np.ndarray
) -> pa.RecordBatch:
    """Build fragments with null text for windows already confirmed as duplicates."""
    duplicates, _ = _group_consecutive_windows(doc_ids, starts)
    dtypes = pa.binary(), pa.list_(pa.int32()), pa.bool_()
    return _build_fragments(
        duplicates, *(pa.nulls(len(duplicates), dtype) for dtype in dtypes)
    )


def _group_consecutive_windows(
    doc_ids: np.ndarray, starts: np.ndarray, breaks: np.ndarray | bool = False
) -> tuple[pa.RecordBatch, np.ndarray]:
    """Collapse consecutive windows, given in corpus order, into ranges. Return the ranges and their offsets in the input."""
    is_range_start = (
        changes(doc_ids) | changes(starts - np.arange(len(starts))) | breaks
    )
    bounds = run_offsets(is_range_start)
    columns = [
        doc_ids[is_range_start],
        starts[is_range_start].astype(np.int32),
        np.diff(bounds).astype(np.int32),
    ]
    return pa.record_batch(columns, ["doc_id", "start", "windows"]), bounds


def _remove_duplicate_spans(texts: pa.Array, repeats: pa.Array, width: int) -> list:
    data, offsets = byte_view(texts)
    rows = parent_row_indices(list_lengths(repeats))
    starts, window_counts = (
        np.asarray(field, np.int64) for field in repeats.flatten().flatten()
    )
    ends = starts + window_counts + width - 1
    is_span_start = changes(rows) | (starts > np.roll(ends, 1))
    rows = rows[is_span_start]
    starts = starts[is_span_start]
    ends = ends[np.roll(is_span_start, -1)]

    span_offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
    n_removed = row_sums(ends - starts, span_offsets)
    boundaries = (np.column_stack([starts, ends]) + offsets[rows, None]).ravel()
    keep_mask = np.repeat(
        np.arange(len(boundaries) + 1) % 2 == 0,
        np.diff(boundaries, prepend=0, append=len(data)),
    )
    kept_bytes = binary_array(data[keep_mask], offsets - lengths_to_offsets(n_removed))
    decoded_texts = pa.array(
        [raw.decode(errors="ignore") for raw in kept_bytes.to_pylist()],
        mask=np.asarray(texts.is_null()),
    )
    spans = list_array(
        pa.StructArray.from_arrays([starts, ends], ["start", "end"]), span_offsets
    )
    return [decoded_texts, kept_bytes, np.diff(offsets), n_removed, spans]
