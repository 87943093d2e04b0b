"""Exact substring deduplication with sharded suffix arrays.

A suffix array over the whole corpus would not fit in one task, and comparing all pairs of shards
would be quadratic. Text is therefore hashed into *buckets* (``n_lanes`` of them) by its anchors
(:mod:`ballast.llm.anchors`), which co-locates identical windows. Documents are shuffled once, into
*partitions* of a few megabytes, and partitions and buckets then exchange messages of packed arrays:

1. Partitions send their anchor counts. Buckets reply with the anchors found in multiple documents.
2. Partitions send the deduplicated segments around those anchors. Buckets build suffix arrays over
   them (:mod:`ballast.llm.suffix_array`) and reply with the windows found in an earlier document.
3. Partitions remove those windows.

Hashes are used only for routing. Every removal is based on an exact byte comparison.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length

from ballast.llm.anchors import MIN_SPAN, WindowRuns, split_at_anchors, explode_windows
from ballast.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    is_run_start,
    concat_ranges,
    slice_by_size,
)
from ballast.llm.frames import hash_bucket, repartition_by_group
from ballast.llm.suffix_array import find_min_owners

_NO_ID = np.iinfo(np.int64).max
_MIN_PART_BYTES = 1 << 18
_NUM_HASH_SLOTS = 1 << 16

_MESSAGE_HEADER_SCHEMA = "receiver INT, sender LONG"
_COUNTS_SCHEMA = f"{_MESSAGE_HEADER_SCHEMA}, anchor BINARY, n_docs BINARY"
_SHARED_ANCHORS_SCHEMA = f"{_MESSAGE_HEADER_SCHEMA}, anchor BINARY, is_hot BINARY"
_PIECES_SCHEMA = f"{_MESSAGE_HEADER_SCHEMA}, start BINARY, n_windows BINARY, owner BINARY, text BINARY, settled BINARY"
_REPEATS_SCHEMA = f"{_MESSAGE_HEADER_SCHEMA}, runs BINARY"
_SPANS_TYPE = "ARRAY<STRUCT<start: LONG, end: LONG>>"
_RESULT_SCHEMA = f"id LONG, n_bytes LONG, n_removed LONG, removed {_SPANS_TYPE}, kept BINARY, n_rows LONG"


def remove_repeated_passages(
    docs: DataFrame,
    *,
    span: int = 50,
    part_bytes: int = 8 << 20,
    shard_bytes: int = 1 << 19,
    hot_documents: int = 4096,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove every ``span``-byte substring that also occurs in a document with a smaller id.

    Each output row has the integer id, ``n_bytes``, ``n_removed``, ``removed`` (the maximal removed
    ranges, as end-exclusive byte offsets) and ``kept``, the remaining UTF-8 bytes. ``kept`` is binary
    because a removal can split a multi-byte character. Substrings are matched against the original
    input and never cross document boundaries.

    Null text is treated as empty, and text is never truncated. Duplicates within a document, or among
    rows with the same id, are retained. Null ids sort last. Duplicate input rows each produce an
    output row. Other columns are ignored, and empty input produces empty output.

    The remaining size parameters affect performance only. ``part_bytes`` is the target text size per
    partition and ``shard_bytes`` per suffix array. To mitigate skew, text around an anchor that occurs
    in at least ``hot_documents`` documents is spread across all buckets.
    """
    if span < MIN_SPAN:
        raise ValueError(f"span must be at least {MIN_SPAN} bytes")
    texts = docs.select(
        col(id_col).cast("long").alias("id"), col(text_col).cast("binary").alias("text")
    )
    texts, n_bytes = _collapse_skewed_duplicates(texts, part_bytes)
    n_cores = docs.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(
        1, math.ceil(n_bytes / part_bytes), min(n_cores, n_bytes // _MIN_PART_BYTES)
    )
    stages = _DedupStages(span, n_partitions, shard_bytes, hot_documents)

    # All three passes over the documents reuse this shuffle.
    partitioned_df = repartition_by_group(
        texts.withColumn("part", hash_bucket(n_partitions, "id", "text").cast("int")),
        "part",
        n_partitions,
    )

    def group_by_receiver(messages: DataFrame) -> GroupedData:
        return repartition_by_group(messages, "receiver", n_partitions).groupBy(
            "receiver"
        )

    def apply_per_bucket(
        messages: DataFrame, stage_fn: Callable, schema: str
    ) -> DataFrame:
        return group_by_receiver(messages).applyInArrow(
            lambda received: stage_fn(received), schema
        )

    def apply_per_partition(
        messages: DataFrame, stage_fn: Callable, schema: str
    ) -> DataFrame:
        cogrouped = partitioned_df.groupBy("part").cogroup(group_by_receiver(messages))
        return cogrouped.applyInArrow(
            lambda partition, received: stage_fn(partition, received), schema
        )

    counts = partitioned_df.groupBy("part").applyInArrow(
        lambda partition: stages.count_anchors(partition), _COUNTS_SCHEMA
    )
    segments = apply_per_partition(
        apply_per_bucket(counts, stages.find_shared_anchors, _SHARED_ANCHORS_SCHEMA),
        stages.send_pieces,
        _PIECES_SCHEMA,
    )
    result = apply_per_partition(
        apply_per_bucket(segments, stages.find_repeats, _REPEATS_SCHEMA),
        stages.cut_out,
        _RESULT_SCHEMA,
    )
    return _expand_duplicates(result).withColumnRenamed("id", id_col)


def _collapse_skewed_duplicates(
    texts: DataFrame, part_bytes: int
) -> tuple[DataFrame, int]:
    """Collapse duplicate rows that would skew a partition, recording each row's count in ``n_rows``.

    Also returns the corpus size in bytes. Sizes are aggregated per hash slot to bound the data
    collected to the driver. Only rows in skewed slots are shuffled.
    """
    slot = hash_bucket(_NUM_HASH_SLOTS, "id", "text")
    slot_sizes = (
        texts.groupBy(slot.alias("slot"))
        .agg(F.sum(octet_length("text")).alias("n"))
        .fillna(0)
        .toArrow()
    )
    n_bytes = int(slot_sizes["n"].to_numpy().sum())
    skewed_slots = slot_sizes.filter(
        pc.field("n") > max(part_bytes, 16 * n_bytes // _NUM_HASH_SLOTS)
    )["slot"].to_pylist()
    uncollapsed_df = texts.withColumn("n_rows", lit(1).cast("long"))
    if not skewed_slots:
        return uncollapsed_df, n_bytes
    collapsed_df = texts.filter(slot.isin(skewed_slots)).groupBy("id", "text").count()
    return uncollapsed_df.filter(~slot.isin(skewed_slots)).union(collapsed_df), n_bytes


def _expand_duplicates(df: DataFrame) -> DataFrame:
    """Repeat each row ``n_rows`` times, exploding in two steps to limit the array size."""
    chunks_df = df.selectExpr(
        "*", f"explode(sequence(0, n_rows - 1, {_NUM_HASH_SLOTS})) AS done"
    )
    return chunks_df.selectExpr(
        "*", f"explode(sequence(1, least(n_rows - done, {_NUM_HASH_SLOTS})))"
    ).select(df.columns[:-1])


class _Partition:
    """A partition's documents, sorted so that offsets into their concatenated bytes match across passes."""

    def __init__(self, table: pa.Table) -> None:
        table = table.sort_by([("id", "ascending"), ("text", "ascending")])
        self.number = table["part"][0].as_py()
        self.ids = table["id"]
        self.n_rows = table["n_rows"]
        self.data, self.offsets = flatten_bytes(table["text"])

    def owners(self, starts: np.ndarray) -> np.ndarray:
        return self.ids.fill_null(_NO_ID).to_numpy()[
            np.searchsorted(self.offsets, starts, "right") - 1
        ]

    def texts(self, segments: WindowRuns, span: int) -> pa.Array:
        lengths = segments.n_windows + span - 1
        chunks = [
            self.data[concat_ranges(segments.start[batch], lengths[batch])]
            for batch in slice_by_size(lengths, 1 << 20)
        ]
        return to_binary_array(
            np.concatenate([self.data[:0], *chunks]), lengths_to_offsets(lengths)
        )


@dataclass(frozen=True)
class _DedupStages:
    span: int
    n_lanes: int
    shard_bytes: int
    hot_documents: int

    def count_anchors(self, docs: pa.Table) -> pa.Table:
        """Send each anchor in a partition to its bucket, with its document count capped at 255."""
        partition = _Partition(docs)
        segments = split_at_anchors(partition.data, partition.offsets, self.span)
        keys = self._keys(segments.anchor)
        order = np.argsort(keys)
        keys = keys[order]
        doc_ids = partition.owners(segments.start)[order]
        group_starts = np.flatnonzero(is_run_start(keys))
        # Counting document id changes can overcount, but only when the true count exceeds 1, so it is harmless.
        n_docs = np.add.reduceat(
            (is_run_start(keys) | is_run_start(doc_ids)).astype(np.int64), group_starts
        )
        anchors = keys[group_starts].astype(np.uint32)
        n_docs = np.minimum(n_docs, 255).astype(np.uint8)
        return _pack_messages(
            partition.number, keys[group_starts] >> 32, anchor=anchors, n_docs=n_docs
        )

    def find_shared_anchors(self, counts: pa.Table) -> pa.Table:
        """Find a bucket's anchors that occur in multiple documents and return them to their partitions."""
        anchors, senders = _unpack_column(counts, "anchor", np.uint32)
        anchor_idx = np.unique(anchors, return_inverse=True)[1]
        n_docs = np.bincount(anchor_idx, _unpack_column(counts, "n_docs", np.uint8)[0])[
            anchor_idx
        ]
        is_shared = n_docs > 1
        bucket_id = counts["receiver"][0].as_py()
        is_hot = (n_docs[is_shared] >= self.hot_documents).astype(np.uint8)
        return _pack_messages(
            bucket_id, senders[is_shared], anchor=anchors[is_shared], is_hot=is_hot
        )

    def send_pieces(self, docs: pa.Table, shared_anchors: pa.Table) -> pa.Table:
        """Send a partition's segments that have a shared anchor to their buckets.

        Identical segments are sent only for the document with the smallest id. The rest are known
        duplicates, so only their positions are forwarded, in the ``settled`` column, through the
        bucket with the same id as the partition.
        """
        partition = _Partition(docs)
        anchors, bucket_ids = _unpack_column(shared_anchors, "anchor", np.uint32)
        shared_keys = (bucket_ids.astype(np.uint64) << 32) | anchors
        hot_keys = shared_keys[
            _unpack_column(shared_anchors, "is_hot", np.uint8)[0] > 0
        ]
        segments = split_at_anchors(partition.data, partition.offsets, self.span)
        segments, duplicates = self._firsts(
            partition, segments.take(_is_in(self._keys(segments.anchor), shared_keys))
        )
        is_hot = _is_in(self._keys(segments.anchor), hot_keys)
        windows, duplicate_windows = self._firsts(
            partition, explode_windows(partition.data, segments.take(is_hot), self.span)
        )
        segments = segments.take(~is_hot).extended(windows)
        duplicates = duplicates.extended(duplicate_windows)

        segment_messages = _pack_messages(
            partition.number,
            self._keys(segments.anchor) >> 32,
            start=segments.start.astype(np.int32),
            n_windows=segments.n_windows.astype(np.int32),
            owner=partition.owners(segments.start),
            text=partition.texts(segments, self.span),
        )
        runs = _merge_adjacent_runs(
            np.zeros(len(duplicates.start), np.int64),
            duplicates.start,
            duplicates.n_windows,
        )[1]
        duplicate_messages = _pack_messages(
            partition.number, np.full(len(runs), partition.number), settled=runs
        )
        return pa.concat_tables(
            [segment_messages, duplicate_messages], promote_options="default"
        )

    def find_repeats(self, messages: pa.Table) -> pa.Table:
        """Send each partition its runs of windows that also occur in a document with a smaller id."""
        starts, senders = _unpack_column(messages, "start", np.int32)
        n_windows = _unpack_column(messages, "n_windows", np.int32)[0]
        doc_ids = _unpack_column(messages, "owner", np.int64)[0]
        known_runs, known_run_senders = _unpack_column(messages, "settled", np.int64)
        runs = [known_runs]
        receivers = [known_run_senders]
        if len(starts):
            texts = to_binary_array(
                _unpack_texts(messages, "text"),
                lengths_to_offsets(n_windows + self.span - 1),
            )
            # Dictionary codes follow first occurrence, so sorting first orders them by document id.
            order = np.argsort(doc_ids, kind="stable")
            starts = starts[order]
            senders = senders[order]
            n_windows = n_windows[order]
            doc_ids = doc_ids[order]
            encoded = texts.take(order).dictionary_encode()
            codes = encoded.indices.to_numpy()
            first_idx = np.unique(codes, return_index=True)[1]
            min_doc_ids = find_min_owners(
                *flatten_bytes(encoded.dictionary),
                doc_ids[first_idx],
                self.span,
                self.shard_bytes,
            )
            window_offsets = lengths_to_offsets(n_windows[first_idx])
            for batch in slice_by_size(n_windows, 1 << 20):
                segment_idx = np.repeat(
                    np.arange(batch.start, batch.stop), n_windows[batch]
                )
                is_duplicate = (
                    min_doc_ids[
                        concat_ranges(window_offsets[codes[batch]], n_windows[batch])
                    ]
                    < doc_ids[segment_idx]
                )
                positions = concat_ranges(starts[batch], n_windows[batch])[is_duplicate]
                batch_receivers, batch_runs = _merge_adjacent_runs(
                    senders[segment_idx[is_duplicate]],
                    positions,
                    np.ones_like(positions),
                )
                runs.append(batch_runs)
                receivers.append(batch_receivers)
        return _pack_messages(
            messages["receiver"][0].as_py(),
            np.concatenate(receivers),
            runs=np.concatenate(runs),
        )

    def cut_out(self, docs: pa.Table, duplicate_runs: pa.Table) -> pa.Table:
        """Remove the duplicate windows from a partition's documents."""
        partition = _Partition(docs)
        runs = np.sort(_unpack_column(duplicate_runs, "runs", np.int64)[0])
        starts = runs >> 32
        running_max_end = np.maximum.accumulate(
            starts + (runs & 0xFFFF_FFFF) + self.span - 1
        )
        doc_idx = np.searchsorted(partition.offsets, starts, "right") - 1
        is_range_start = is_run_start(doc_idx)
        is_range_start[1:] |= starts[1:] > running_max_end[:-1]
        starts = starts[is_range_start]
        ends = running_max_end[np.roll(is_range_start, -1)]
        doc_idx = doc_idx[is_range_start]

        boundaries = np.concatenate(
            [[0], np.column_stack([starts, ends]).ravel(), [len(partition.data)]]
        )
        keep_mask = np.repeat(
            np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries)
        )
        n_bytes = np.diff(partition.offsets)
        n_removed = np.bincount(doc_idx, ends - starts, len(n_bytes)).astype(np.int64)
        spans = pa.StructArray.from_arrays(
            [starts - partition.offsets[doc_idx], ends - partition.offsets[doc_idx]],
            ["start", "end"],
        )
        removed = pa.ListArray.from_arrays(
            np.searchsorted(doc_idx, np.arange(len(n_bytes) + 1)), spans
        )
        kept = to_binary_array(
            partition.data[keep_mask], lengths_to_offsets(n_bytes - n_removed)
        ).cast(pa.binary())
        counts = {"n_bytes": n_bytes, "n_removed": n_removed}
        return pa.table(
            {
                "id": partition.ids,
                **counts,
                "removed": removed,
                "kept": kept,
                "n_rows": partition.n_rows,
            }
        )

    def _keys(self, anchors: np.ndarray) -> np.ndarray:
        """Build routing keys: the bucket id in the high 32 bits, the anchor's key within it in the low 32."""
        return ((anchors >> 32) % self.n_lanes << 32) | (anchors & 0xFFFF_FFFF)

    def _firsts(
        self, partition: _Partition, segments: WindowRuns
    ) -> tuple[WindowRuns, WindowRuns]:
        """Split segments into originals and duplicates, preserving text order in both.

        A segment is a duplicate if an identical one in the partition has a smaller document id.
        """
        codes = (
            partition.texts(segments, self.span).dictionary_encode().indices.to_numpy()
        )
        doc_ids = partition.owners(segments.start)
        is_first = doc_ids == doc_ids[np.unique(codes, return_index=True)[1]][codes]
        return segments.take(is_first), segments.take(~is_first)


def _is_in(keys: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    return pc.is_in(pa.array(keys), pa.array(value_set)).to_numpy(zero_copy_only=False)


def _merge_adjacent_runs(
    groups: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge adjacent runs within each group. Each merged run is packed as ``start << 32 | length``."""
    is_range_start = is_run_start(groups)
    ends = starts + lengths
    is_range_start[1:] |= starts[1:] != ends[:-1]
    return groups[is_range_start], (starts[is_range_start] << 32) | (
        ends[np.roll(is_range_start, -1)] - starts[is_range_start]
    )


def _pack_messages(
    sender: int, receivers: np.ndarray, **columns: np.ndarray | pa.Array
) -> pa.Table:
    """Build one row per receiver, packing its values for each column into a single binary value.

    Text columns are compressed here, which achieves about twice the ratio of shuffle compression.
    """
    order = np.argsort(receivers, kind="stable")
    receivers = receivers[order].astype(np.int32)
    group_starts = np.flatnonzero(is_run_start(receivers))
    bounds = np.append(group_starts, len(order))
    packed = {
        "receiver": receivers[group_starts],
        "sender": np.full(len(group_starts), sender, np.int64),
    }
    for name, values in columns.items():
        if isinstance(values, np.ndarray):
            packed[name] = to_binary_array(values[order], bounds).cast(pa.binary())
        else:
            data, offsets = flatten_bytes(values.take(order))
            packed[name] = pa.array(
                [
                    _compress(data[start:end])
                    for start, end in pairwise(offsets[bounds])
                ],
                pa.binary(),
            )
    return pa.table(packed)


def _compress(data: np.ndarray) -> bytes:
    return len(data).to_bytes(4, "little") + pa.compress(data, "zstd", asbytes=True)


def _unpack_texts(messages: pa.Table, name: str) -> np.ndarray:
    """Decompress a packed text column and return its concatenated bytes."""
    packed = messages[name].drop_null().to_pylist()
    texts = (
        pa.decompress(value[4:], int.from_bytes(value[:4], "little"), "zstd")
        for value in packed
    )
    return np.frombuffer(b"".join(texts), np.uint8)


def _unpack_column(
    messages: pa.Table, name: str, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values of a packed column and the sender of each value."""
    data, offsets = flatten_bytes(messages[name])
    values = data.view(dtype)
    return values, np.repeat(
        messages["sender"].to_numpy(), np.diff(offsets) // values.itemsize
    )
