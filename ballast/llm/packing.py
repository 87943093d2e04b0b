"""Pack tokenized documents into training sequences, splitting only those that exceed the sequence length."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
)
from pyspark.sql.types import LongType, StructField, StructType

from ballast.llm.arrays import to_binary_array, concat_ranges, slice_by_size
from ballast.llm.bin_completion import pack_bins
from ballast.llm.frames import hash_bucket
from ballast.llm.tokens import Encoder
from ballast.sources.workspace import materialize_with_aggregates

_BYTES_PER_CHUNK = 4 << 20


def tokenize_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    max_length: int = 4096,
    end_id: int = 1,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each full text, append ``end_id``, and split the result into pieces of ``max_length`` tokens.

    Returns one row per piece with the id, ``piece`` (0-based), ``start`` (token offset in the document),
    ``length`` and ``ids``, encoded as little-endian uint32. The last piece may be shorter. A null or
    empty text produces only ``end_id``. Each row is a separate document, even if its id is null or
    duplicated. Other columns are ignored, and empty input returns no rows.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in batches:
            encoder = encoder or Encoder(tokenizer_json)
            for chunk in slice_by_size(
                pc.binary_length(batch["text"]).to_numpy(), _BYTES_PER_CHUNK
            ):
                yield _split_into_pieces(
                    batch["id"][chunk],
                    *encoder.encode(batch["text"][chunk]),
                    max_length,
                    end_id,
                )
            # Python workers are reused across tasks and would otherwise retain their largest buffers.
            pa.default_memory_pool().release_unused()

    texts = docs.select(
        col(id_col).alias("id"), coalesce(text_col, lit("")).alias("text")
    )
    fields = StructType.fromDDL("piece INT, start LONG, length LONG, ids BINARY").fields
    return texts.mapInArrow(
        tokenize_partition, StructType([texts.schema["id"], *fields])
    ).withColumnRenamed("id", id_col)


def pack_pieces(
    pieces: DataFrame,
    *,
    max_length: int = 4096,
    shard_pieces: int = 8192,
    steps_per_piece: int = 20,
    id_col: str = "doc_id",
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within it, using as few sequences as possible.

    The input needs the id, ``piece`` and a ``length`` from 1 to ``max_length``; other columns pass
    through. Pieces are randomly partitioned into shards of about ``shard_pieces``, which gives each
    shard the corpus's length distribution and wastes half a sequence per shard on average. Each shard
    is packed by :func:`ballast.llm.bin_completion.pack_bins` with a search budget of ``steps_per_piece``
    steps per piece. Pieces of equal length are placed in id order. Duplicate rows are all placed, and
    are spread across the shards. Existing ``sequence_id`` and ``offset`` columns are replaced.
    """
    pieces = pieces.drop("sequence_id", "offset")
    aliases = [f"c{i}" for i in range(len(pieces.columns))]
    length_alias, id_alias, piece_alias = (
        aliases[pieces.columns.index(name)] for name in ("length", id_col, "piece")
    )
    # Materialize the row ids so that a retried task assigns rows to the same shards.
    indexed, stats = materialize_with_aggregates(
        pieces.toDF(*aliases).withColumn("row", monotonically_increasing_id()),
        n=count("*"),
        n_misfits=count_if(
            ~coalesce(col(length_alias).between(1, max_length), lit(False))
        ),
    )
    if stats["n_misfits"]:
        raise ValueError(
            f"{stats['n_misfits']} pieces have no length from 1 to {max_length}"
        )

    def pack_shard(table: pa.Table) -> pa.Table:
        table = table.sort_by([(id_alias, "ascending"), (piece_alias, "ascending")])
        sequence_numbers, offsets = _assign_placements(
            table[length_alias].to_pylist(), max_length, steps_per_piece
        )
        sequence_ids = (table["shard"][0].as_py() << 32) + sequence_numbers
        return (
            table.select(aliases)
            .append_column("sequence_id", [sequence_ids])
            .append_column("offset", [offsets])
        )

    placement_fields = [
        StructField("sequence_id", LongType()),
        StructField("offset", LongType()),
    ]
    sharded = indexed.select(
        *aliases,
        hash_bucket(max(1, math.ceil(stats["n"] / shard_pieces)), "row").alias("shard"),
    )
    packed = sharded.groupBy("shard").applyInArrow(
        pack_shard, StructType(sharded.schema.fields[:-1] + placement_fields)
    )
    return packed.toDF(*pieces.columns, "sequence_id", "offset")


def assemble_sequences(
    packed_pieces: DataFrame, *, id_col: str = "doc_id"
) -> DataFrame:
    """Combine packed pieces, which must still have their ``ids`` column, into one row per sequence.

    Returns ``sequence_id``, the concatenated ``ids``, and the ``doc_ids`` and ``offsets`` of the pieces.
    """
    sorted_pieces = sort_array(
        collect_list(struct("offset", col(id_col).alias("id"), "ids"))
    )
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def _split_into_pieces(
    doc_ids: pa.Array,
    token_ids: np.ndarray,
    offsets: np.ndarray,
    max_length: int,
    end_id: int,
) -> pa.RecordBatch:
    token_ids = np.insert(token_ids, offsets[1:], end_id)
    offsets = offsets + np.arange(len(offsets))
    n_pieces = -(-np.diff(offsets) // max_length)
    doc_idx = np.repeat(np.arange(len(n_pieces)), n_pieces)
    piece_idx = concat_ranges(np.zeros_like(n_pieces), n_pieces)
    bounds = np.append(offsets[doc_idx] + piece_idx * max_length, len(token_ids))
    token_bytes = to_binary_array(token_ids.astype("<u4"), bounds).cast(pa.binary())
    columns = [
        doc_ids.take(doc_idx),
        piece_idx.astype(np.int32),
        piece_idx * max_length,
        np.diff(bounds),
        token_bytes,
    ]
    return pa.RecordBatch.from_arrays(
        columns, ["id", "piece", "start", "length", "ids"]
    )


def _assign_placements(
    lengths: list[int], max_length: int, steps_per_piece: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sequence number and offset of each piece."""
    rows_by_length = defaultdict(list)
    for row in reversed(range(len(lengths))):
        rows_by_length[lengths[row]].append(row)
    sequence_numbers, offsets = np.empty((2, len(lengths)), np.int64)
    for sequence_number, bin_lengths in enumerate(
        pack_bins(lengths, max_length, steps_per_piece * len(lengths))
    ):
        offset = 0
        for length in bin_lengths:
            row = rows_by_length[length].pop()
            sequence_numbers[row], offsets[row] = sequence_number, offset
            offset += length
    return sequence_numbers, offsets
