r"""Format conversations as training text, with a loss mask over assistant messages.

Each turn uses this template::

    ### user:
    Hello.</turn>

In roles and texts, a backslash is escaped as ``\\``, ``###`` as ``\h`` and ``</turn>`` as
``\e``; in roles, a newline is also escaped as ``\n``. Content therefore cannot inject a turn
delimiter, and the original round-trips exactly.
"""

import hashlib
import re
from collections.abc import Iterable, Iterator
from itertools import batched, chain, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfmark.llm.arrays import (
    CHUNK_BYTES,
    binary_array,
    byte_view,
    chunks,
    list_array,
    list_lengths,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
)
from shelfmark.llm.frames import transform_columns

HEADER_START, HEADER_END, FOOTER = "### ", ":\n", "</turn>\n"
TEXT_ESCAPES = {"\\": r"\\", "###": r"\h", "</turn>": r"\e"}
ROLE_ESCAPES = TEXT_ESCAPES | {"\n": r"\n"}
TRAINED_ROLE = "assistant"
TURNS_PER_SECTION = 1024
PART_BYTES = 2**20

_ORIGINALS = {escape: original for original, escape in ROLE_ESCAPES.items()}
_MASKED_TEXT_SCHEMA = "text string, loss_mask array<struct<start: long, end: long>>"
_PART_SCHEMA = (
    f"conv_id long, section long, part long, whole boolean, {_MASKED_TEXT_SCHEMA}"
)
_DIGEST_SCHEMA = "n_turns long, turns_sha256 binary, loss_chars long, loss_sha256 binary, formatted_chars long"
_DIGESTS_PER_BATCH = 10_000


def format_conversations(
    turns: DataFrame,
    turns_per_section: int = TURNS_PER_SECTION,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Format ``conv_id, turn, role, text`` rows as ``text`` with a ``loss_mask`` of code point ranges.

    A typical conversation produces one row, flagged as ``whole``. A very long one produces several,
    to be concatenated in ``section, part`` order. Sections are turn number ranges distributed across
    tasks, each split at turn boundaries into parts of about ``part_bytes``. Turns are never truncated.

    A null text or role is treated as empty. Null turn numbers sort last, ties are broken by role
    and text, and duplicate rows are kept. Rows with a null ``conv_id`` form one conversation.
    Other columns are ignored, and empty input produces an empty result.
    """
    turn_number = F.coalesce(F.col("turn").cast("long"), F.lit(2**63 - 1))
    message_cols = (
        F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")
    )
    conv_id = F.col("conv_id").cast("long")
    section = F.floor(turn_number / turns_per_section)
    keyed_turns = turns.select(
        F.struct(conv_id.alias("conv_id"), section.alias("section")).alias("place"),
        F.struct(turn_number.alias("turn"), *message_cols).alias("row"),
    )
    turn_bytes = (
        F.octet_length("row.role")
        + F.octet_length("row.text")
        + len(HEADER_START + HEADER_END + FOOTER)
    )
    running_window = (
        Window.partitionBy("place")
        .orderBy("row")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    parts = keyed_turns.withColumn(
        "part",
        F.floor((F.sum(turn_bytes).over(running_window) - turn_bytes) / part_bytes),
    )
    parts = parts.groupBy("place", "part")
    parts = parts.agg(
        F.sort_array(F.collect_list("row")).alias("turns"),
        F.sum(turn_bytes).alias("size"),
    )
    # The parts are already partitioned by the join key, so only the counts are shuffled.
    counts = keyed_turns.groupBy("place.conv_id").agg(
        F.min("place").alias("place"), F.count("*").alias("n_turns")
    )
    is_whole = F.size("turns").eqNullSafe(F.col("n_turns")).alias("whole")
    parts = parts.join(counts, "place", "left").select(
        "place.*", "part", is_whole, "turns", "size"
    )

    def format_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(
            batches, lambda batch: np.asarray(batch["size"]), CHUNK_BYTES
        ):
            text, mask = _build_texts_and_masks(chunk["turns"])
            yield chunk.drop_columns(["turns", "size"]).append_column(
                "text", text
            ).append_column("loss_mask", mask)

    return parts.mapInArrow(format_batches, _PART_SCHEMA)


def parse_turns(text: str) -> list[tuple[str, str]]:
    """Parse a formatted conversation into ``(role, text)`` pairs."""
    split_turns = (
        turn.removeprefix(HEADER_START).partition(HEADER_END)
        for turn in text.split(FOOTER)[:-1]
    )
    return [(unescape(role), unescape(content)) for role, _, content in split_turns]


def unescape(text: str) -> str:
    return re.sub(r"\\.", lambda match: _ORIGINALS[match[0]], text)


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Parse formatted conversations and compute digests for validation against the source.

    ``turns_sha256`` hashes the role and text of every turn, each followed by a newline. ``loss_chars`` and
    ``loss_sha256`` cover the unescaped text in the loss mask. Single-part conversations are hashed before
    the shuffle, so their text is not shuffled again. Multi-part conversations must be hashed in order,
    so their parts are streamed through a single task.
    """
    schema = StructType.fromDDL(f"conv_id long, {_DIGEST_SCHEMA}")

    def digest_whole_conversations(
        texts: pa.Array, masks: pa.Array, whole_flags: pa.Array
    ) -> list:
        parts = zip(whole_flags.to_pylist(), zip(texts.to_pylist(), masks.to_pylist()))
        return list(
            zip(
                *(
                    (None, None, _compute_digest([part])) if is_whole else (*part, None)
                    for is_whole, part in parts
                )
            )
        )

    def get_digest(parts: Iterator[dict]) -> Iterable:
        if (first := next(parts))["digest"]:
            return first["digest"].values()
        return _compute_digest(
            (part["text"], part["loss_mask"]) for part in chain([first], parts)
        )

    def finalize_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (part for batch in batches for part in batch.to_pylist())
        digests = (
            (conv_id, *get_digest(group))
            for conv_id, group in groupby(parts, lambda part: part["conv_id"])
        )
        for rows in batched(digests, _DIGESTS_PER_BATCH):
            yield pa.record_batch(list(zip(*rows)), schema=to_arrow_schema(schema))

    prehashed = transform_columns(
        formatted,
        ["text", "loss_mask", "whole"],
        f"{_MASKED_TEXT_SCHEMA}, digest struct<{_DIGEST_SCHEMA}>",
        digest_whole_conversations,
    )
    sorted_parts = prehashed.repartition("conv_id").sortWithinPartitions(
        "conv_id", "section", "part"
    )
    hex_cols = {name: F.lower(F.hex(name)) for name in ("turns_sha256", "loss_sha256")}
    return sorted_parts.mapInArrow(finalize_digests, schema).withColumns(hex_cols)


def _build_texts_and_masks(conversations: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Build the formatted text and loss mask for each list of turns.

    Each turn has five segments. A prefix sum of their lengths gives each segment's offset in a shared
    buffer, and each segment type is then copied for all turns in one vectorized assignment.
    """
    turns = conversations.flatten()
    turn_offsets = lengths_to_offsets(list_lengths(conversations))
    header_start, header_end, footer = (
        pa.repeat(text, len(turns)) for text in (HEADER_START, HEADER_END, FOOTER)
    )
    role = _escape(turns.field("role"), ROLE_ESCAPES)
    content = _escape(turns.field("text"), TEXT_ESCAPES)
    segments = header_start, role, header_end, content, footer
    num_segments = len(segments)

    byte_offsets = lengths_to_offsets(
        np.column_stack([pc.binary_length(segment) for segment in segments]).ravel()
    )
    buffer = np.frombuffer(pa.allocate_buffer(int(byte_offsets[-1])), np.uint8)
    for index, segment in enumerate(segments):
        data, offsets = byte_view(segment)
        buffer[concat_ranges(byte_offsets[index:-1:num_segments], np.diff(offsets))] = (
            data
        )
    texts = binary_array(buffer, byte_offsets[turn_offsets * num_segments]).view(
        pa.string()
    )

    char_offsets = lengths_to_offsets(
        np.column_stack([pc.utf8_length(segment) for segment in segments]).ravel()
    )
    text_starts = np.repeat(
        char_offsets[turn_offsets[:-1] * num_segments], np.diff(turn_offsets)
    )
    *_, content_starts, content_ends = (
        char_offsets[:-1].reshape(-1, num_segments).T - text_starts
    )
    is_trained = np.asarray(pc.equal(turns.field("role"), TRAINED_ROLE))
    spans = pa.StructArray.from_arrays(
        [content_starts[is_trained], content_ends[is_trained]], ["start", "end"]
    )
    return texts, list_array(
        spans, lengths_to_offsets(row_sums(is_trained, turn_offsets))
    )


def _escape(texts: pa.Array, escapes: dict[str, str]) -> pa.Array:
    for original, escape in escapes.items():
        texts = pc.replace_substring(texts, original, escape)
    return texts


def _compute_digest(parts: Iterable[tuple[str, list[dict]]]) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = 0
    loss_chars = 0
    formatted_chars = 0
    for text, loss_mask in parts:
        turns = parse_turns(text)
        loss_text = "".join(
            unescape(text[span["start"] : span["end"]]) for span in loss_mask
        )
        turns_hash.update(
            "".join(f"{role}\n{content}\n" for role, content in turns).encode()
        )
        loss_hash.update(loss_text.encode())
        n_turns = n_turns + len(turns)
        loss_chars = loss_chars + len(loss_text)
        formatted_chars = formatted_chars + len(text)
    return n_turns, turns_hash.digest(), loss_chars, loss_hash.digest(), formatted_chars
