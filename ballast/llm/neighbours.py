"""Approximate nearest neighbour search by inner product, using one robust-pruned graph per shard.

Vectors are partitioned into cells by norm and direction, and large cells are split into shards. A
query probes only its top-ranked cells. The number of probes required depends on the data: a few if
the vectors are clustered, regardless of the number of clusters, and a large fraction of the cells if
they are unstructured. It is therefore estimated from a sample of queries whose exact neighbours are
computed by brute force.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    exists,
    explode,
    expr,
    forall,
    inline,
    lit,
    struct,
    xxhash64,
)

from ballast.llm.arrays import lengths_to_offsets, is_run_start, concat_ranges
from ballast.llm.frames import broadcast_if_small, hash_bucket, repartition_by_group
from ballast.llm.pruned_graph import beam_search, build_graph
from ballast.llm.vector_cells import (
    Cells,
    inner_products,
    rank_cells,
    to_polar,
    relative_norms,
)
from ballast.sources.workspace import materialize, materialize_with_aggregates

_ROWS_PER_CHUNK = 1024


class VectorIndex(NamedTuple):
    """A vector index made of three DataFrames, which can be saved as ordinary tables.

    ``cells`` has one row per cell. ``nodes`` has one row per distinct vector, with its smallest id
    and its graph edges. ``copies`` lists every id of the vectors that have more than one.
    """

    cells: DataFrame
    nodes: DataFrame
    copies: DataFrame


def build_index(
    vectors: DataFrame,
    *,
    shard_size: int = 6000,
    sample_size: int = 32_768,
    degree: int = 32,
    beam: int = 64,
    relaxation: float = 1.2,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> VectorIndex:
    """Build an index of all valid rows, in shards of about ``shard_size`` distinct vectors.

    Cells are fitted on at most ``sample_size`` vectors, which supports up to ``sample_size / 16``
    cells. Duplicate vectors share one node, so they cannot skew a cell or a task. Rows are skipped if
    the integer id is null or the vector is null, zero, or has a null or non-finite component. Shorter
    vectors are zero-padded. Other columns are ignored, and empty input produces an empty index.
    """
    valid_df = _select_valid_vectors(vectors, id_col, vector_col)
    n_distinct = valid_df.agg(approx_count_distinct(xxhash64("vector"))).first()[0]
    sample = (
        _to_padded_matrix(_sample_distinct_vectors(valid_df, sample_size)["vector"])
        if n_distinct
        else np.ones((1, 1))
    )
    cell_model = Cells.fit(sample, max(1, math.ceil(n_distinct / shard_size)))

    @arrow_udf("cell INT, log_length DOUBLE")
    def assign_cells(batch: pa.Array) -> pa.Array:
        directions, log_norms = to_polar(_to_padded_matrix(batch))
        return pa.StructArray.from_arrays(
            [cell_model.assign(directions, log_norms), log_norms],
            ["cell", "log_length"],
        )

    distinct = valid_df.groupBy("vector").agg(
        F.min("id").alias("id"), F.max("id").alias("last_id")
    )
    assigned = materialize(distinct.select("*", inline(array(assign_cells("vector")))))
    cell_stats = assigned.groupBy("cell").agg(
        count("*").alias("n_nodes"),
        count_if(col("id") < col("last_id")).alias("n_copied"),
        F.min("log_length").alias("log_shortest"),
        F.max("log_length").alias("log_longest"),
    )
    cell_stats = cell_stats.toArrow().sort_by("cell")
    n_shards = np.maximum(
        1, np.round(cell_stats["n_nodes"].to_numpy() / shard_size)
    ).astype(np.int64)
    centroids = _to_list_array(
        cell_model.centres[cell_stats["cell"].to_numpy()].ravel(),
        np.full(len(cell_stats), sample.shape[1]),
    )
    cells = cell_stats.append_column("n_shards", [n_shards]).append_column(
        "centre", centroids
    )

    def build_shard_graph(table: pa.Table) -> pa.Table:
        table = table.sort_by("draw")
        directions = to_polar(_to_padded_matrix(table["vector"]))[0]
        # Put the most central vector first, as the entry point for searches.
        order = np.roll(
            np.arange(len(table)), -np.argmax(directions @ directions.mean(axis=0))
        )
        graph = build_graph(directions[order], degree, beam, relaxation)
        nodes = (
            table.select(node_cols)
            .take(order)
            .append_column("node", [np.arange(len(graph), dtype=np.int32)])
        )
        return nodes.append_column(
            "neighbours",
            _to_list_array(graph[graph < len(graph)], (graph < len(graph)).sum(axis=1)),
        )

    node_cols = ["cell", "shard", "id", "vector"]
    sharded = _with_cell_values(
        assigned, cells, n_shards=n_shards, first=lengths_to_offsets(n_shards)[:-1]
    )
    sharded = sharded.withColumn("shard", hash_bucket(col("n_shards"), "vector"))
    sharded = sharded.select(
        *node_cols,
        xxhash64("vector", "id").alias("draw"),
        expr("INT(first + shard) AS task"),
    )
    schema = f"{sharded.select(node_cols).schema.toNullable().toDDL()}, node INT, neighbours ARRAY<INT>"
    nodes = (
        repartition_by_group(sharded, "task", max(1, int(n_shards.sum())))
        .groupBy("task")
        .applyInArrow(build_shard_graph, schema)
    )
    duplicate_keys = broadcast_if_small(
        assigned.filter("id < last_id").select(_key()),
        2 * sum(cells["n_copied"].to_pylist()),
    )
    copies = valid_df.select(_key(), "id").join(duplicate_keys, "key", "left_semi")
    return VectorIndex(
        vectors.sparkSession.createDataFrame(cells), materialize(nodes), copies
    )


def find_nearest_neighbours(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    *,
    probes: int | None = None,
    beam: int = 128,
    block_size: int = 4096,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Find each query's approximate top ``k`` indexed rows by inner product, excluding its own id.

    Returns ``query_id``, ``rank`` (1-based), the neighbour's id and ``score``, which is computed in
    double precision from the original vectors. Ties are broken by the smaller id. If there are fewer
    than ``k`` candidates, all are returned. Invalid queries (see :func:`build_index`) produce no rows.
    Duplicate ids on either side are deduplicated, keeping the best score. Other columns are ignored,
    and an empty index or query table returns no rows.

    Each query searches its top ``probes`` cells (by default from :func:`estimate_probes`), and more if
    those contain too few vectors; a value as large as the index probes every cell. Each shard's
    queries are searched in blocks of about ``block_size``. A wider ``beam`` improves recall.
    """
    cells = index.cells.toArrow().sort_by("cell")
    valid_queries = _select_valid_vectors(queries, id_col, vector_col).distinct()
    if not len(cells):
        return valid_queries.limit(0).selectExpr(
            "id AS query_id", "0 AS rank", f"id AS `{id_col}`", "0D AS score"
        )
    probes = probes or estimate_probes(
        index, valid_queries, k, id_col="id", vector_col="vector"
    )

    @arrow_udf("array<int>")
    def select_probe_cells(batch: pa.Array) -> pa.Array:
        chunks = []
        for start in range(0, len(batch), _ROWS_PER_CHUNK):
            order = _rank_cells_for_queries(
                cells, _to_padded_matrix(batch[start : start + _ROWS_PER_CHUNK])
            )
            n_nodes = cells["n_nodes"].to_numpy()[order]
            is_probed = (np.arange(len(cells)) < probes) | (
                np.cumsum(n_nodes, axis=1) - n_nodes <= k
            )
            chunks.append(
                _to_list_array(
                    cells["cell"].to_numpy()[order[is_probed]], is_probed.sum(axis=1)
                )
            )
        return pa.concat_arrays(chunks)

    routed = materialize(
        valid_queries.withColumn("cell", select_probe_cells("vector"))
    ).withColumn("cell", explode("cell"))
    query_counts = dict(routed.groupBy("cell").count().collect())
    n_blocks = np.array(
        [
            math.ceil(query_counts.get(cell, 0) / block_size)
            for cell in cells["cell"].to_pylist()
        ]
    )
    task_offsets = lengths_to_offsets(n_blocks * cells["n_shards"].to_numpy())
    nodes, routed = (
        _with_cell_values(
            df,
            cells,
            n_shards=cells["n_shards"],
            n_blocks=n_blocks,
            first=task_offsets[:-1],
        ).filter("n_blocks > 0")
        for df in (_with_smallest_ids(index, k + 1), routed)
    )
    nodes = nodes.selectExpr("*", "explode(sequence(0, n_blocks - 1)) AS block")
    routed = routed.selectExpr("*", "explode(sequence(0, n_shards - 1)) AS shard")
    routed = routed.withColumn("block", hash_bucket(col("n_blocks"), "id", "vector"))
    task = expr("INT(first + shard * n_blocks + block) AS task")
    shards, blocks = (
        repartition_by_group(
            df.select(task, *columns), "task", max(1, int(task_offsets[-1]))
        ).groupBy("task")
        for df, columns in (
            (nodes, ("node", "ids", "vector", "neighbours")),
            (routed, ("id", "vector")),
        )
    )

    def search(shard: pa.Table, block: pa.Table) -> pa.Table:
        return _search_shard(shard.sort_by("node"), block, k, max(beam, 2 * (k + 1)))

    candidates = shards.cogroup(blocks).applyInArrow(
        search, "query_id LONG, id LONG, score DOUBLE"
    )
    best_scores = (
        candidates.repartition("query_id")
        .groupBy("query_id", "id")
        .agg(F.max("score").alias("score"))
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "id")
    )
    return best_scores.select(
        "query_id", rank.alias("rank"), col("id").alias(id_col), "score"
    ).filter(col("rank") <= k)


def estimate_probes(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    *,
    target_recall: float = 0.98,
    sample_size: int = 256,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> int:
    """Estimate how many cells to probe to cover ``target_recall`` of the queries' exact top ``k`` vectors.

    At most ``sample_size`` queries are compared with every node, in a single pass over the index.
    """
    cells = index.cells.toArrow().sort_by("cell")
    if len(cells) < 2 or not len(
        sample := _sample_distinct_vectors(
            _select_valid_vectors(queries, id_col, vector_col), sample_size
        )
    ):
        return 1
    directions = to_polar(_to_padded_matrix(sample["vector"]))[0]
    query_ids = sample["id"].to_numpy()

    def compute_partition_top_k(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        scores = np.full((len(sample), k), -np.inf)
        cell_ids = np.zeros((len(sample), k), np.int32)
        for batch in batches:
            batch_scores = inner_products(
                directions, _to_padded_matrix(batch["vector"])
            )
            scores = np.hstack(
                [
                    scores,
                    np.where(
                        query_ids[:, None] == batch["id"].to_numpy(),
                        -np.inf,
                        batch_scores,
                    ),
                ]
            )
            cell_ids = np.hstack(
                [
                    cell_ids,
                    np.broadcast_to(batch["cell"].to_numpy(), batch_scores.shape),
                ]
            )
            top_k = np.argpartition(-scores, k - 1, axis=1)[:, :k]
            scores = np.take_along_axis(scores, top_k, 1)
            cell_ids = np.take_along_axis(cell_ids, top_k, 1)
        is_valid = scores > -np.inf
        yield pa.record_batch(
            {
                "query": np.nonzero(is_valid)[0],
                "score": scores[is_valid],
                "cell": cell_ids[is_valid],
            }
        )

    scored = index.nodes.select("id", "cell", "vector").mapInArrow(
        compute_partition_top_k, "query LONG, score DOUBLE, cell INT"
    )
    rank = F.row_number().over(
        Window.partitionBy("query").orderBy(desc("score"), "cell")
    )
    ground_truth = scored.withColumn("rank", rank).filter(col("rank") <= k).toArrow()
    cell_ranks = np.argsort(
        _rank_cells_for_queries(cells, _to_padded_matrix(sample["vector"])), axis=1
    )
    probe_ranks = cell_ranks[
        ground_truth["query"].to_numpy(),
        np.searchsorted(cells["cell"].to_numpy(), ground_truth["cell"].to_numpy()),
    ]
    return (
        int(np.quantile(probe_ranks, target_recall, method="higher")) + 1
        if len(probe_ranks)
        else 1
    )


def _select_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Select ``id`` and ``vector`` from valid rows. Single precision is preserved to halve the data transferred."""
    dtype = (
        "array<float>"
        if dict(df.dtypes)[vector_col] == "array<float>"
        else "array<double>"
    )
    projected = df.select(
        col(id_col).cast("long").alias("id"),
        col(vector_col).cast(dtype).alias("vector"),
    )
    is_finite = forall("vector", lambda value: F.abs(value) < math.inf)
    return projected.filter(
        col("id").isNotNull() & is_finite & exists("vector", lambda value: value != 0)
    )


def _key() -> Column:
    """Return a 128-bit hash key that identifies a vector."""
    return struct(
        *(xxhash64(lit(half), "vector").alias(half) for half in ("high", "low"))
    ).alias("key")


def _sample_distinct_vectors(valid_df: DataFrame, size: int) -> pa.Table:
    """Collect ``id`` and ``vector`` for the distinct vectors with the smallest hashes.

    Only the hashes are shuffled to select them.
    """
    hashed = valid_df.withColumn("draw", _key()["high"])
    smallest_hashes = broadcast_if_small(
        hashed.select("draw").distinct().orderBy("draw").limit(size), size
    )
    sample = (
        hashed.join(smallest_hashes, "draw", "left_semi")
        .groupBy("draw", "vector")
        .agg(F.min("id").alias("id"))
    )
    return sample.toArrow().sort_by("draw")


def _with_cell_values(
    df: DataFrame, cells: pa.Table, **columns: np.ndarray | pa.ChunkedArray
) -> DataFrame:
    """Add per-cell columns with a broadcast join. The number of cells is bounded by the sample size."""
    lookup_df = df.sparkSession.createDataFrame(
        pa.table({"cell": cells["cell"], **columns})
    )
    return df.join(broadcast(lookup_df), "cell")


def _rank_cells_for_queries(cells: pa.Table, queries: np.ndarray) -> np.ndarray:
    log_norm_bounds = (
        cells[name].to_numpy() for name in ("log_shortest", "log_longest")
    )
    return rank_cells(
        to_polar(queries)[0], _to_padded_matrix(cells["centre"]), *log_norm_bounds
    )


def _with_smallest_ids(index: VectorIndex, n: int) -> DataFrame:
    """Return the nodes, each with its ``n`` smallest ``ids``.

    All ids of a vector have the same score, so the larger ones can never appear in the results.
    """
    copies = index.copies.distinct()
    # Salt the first pass to avoid skew from vectors with very many ids.
    for partition_cols in (["key", hash_bucket(1024, "id")], ["key"]):
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy("id")
        )
        copies = copies.withColumn("place", row_number).filter(col("place") <= n)
    ids_by_key = copies.groupBy("key").agg(collect_list("id").alias("ids"))
    ids_by_key, stats = materialize_with_aggregates(
        ids_by_key, n_values=F.sum(F.size("ids") + 2)
    )
    nodes = index.nodes.select("*", _key()).join(
        broadcast_if_small(ids_by_key, stats["n_values"] or 0), "key", "left"
    )
    return nodes.withColumn("ids", coalesce("ids", array("id")))


def _search_shard(shard: pa.Table, block: pa.Table, k: int, beam: int) -> pa.Table:
    if not len(shard) or not len(block):
        return pa.schema(
            {"query_id": pa.int64(), "id": pa.int64(), "score": pa.float64()}
        ).empty_table()
    vectors = _to_padded_matrix(shard["vector"])
    queries, (directions, log_norms) = _to_padded_matrix(
        block["vector"], vectors.shape[1]
    ), to_polar(vectors)
    points = directions * relative_norms(log_norms)[:, None]
    graph = _to_padded_matrix(shard["neighbours"], 1, len(shard))
    # Seed the beam with the largest-norm vectors, which are the likeliest matches for any query direction.
    entry_points = np.union1d(0, np.argsort(-log_norms, kind="stable")[: beam - 1])
    candidates = beam_search(
        points, graph, to_polar(queries)[0][:, : vectors.shape[1]], beam, entry_points
    )

    query_idx = np.nonzero(candidates < len(shard))[0]
    node_idx = candidates[candidates < len(shard)]
    # Sum in a fixed order so that a pair's score does not depend on batching.
    scores = np.zeros(len(node_idx))
    for query_components, node_components in zip(queries.T, vectors.T):
        scores += query_components[query_idx] * node_components[node_idx]

    n_ids = pc.list_value_length(shard["ids"]).to_numpy()
    ids = pc.list_flatten(shard["ids"]).to_numpy()[
        concat_ranges(lengths_to_offsets(n_ids)[node_idx], n_ids[node_idx])
    ]
    query_ids = block["id"].take(np.repeat(query_idx, n_ids[node_idx]))
    pairs = pa.table(
        {"query_id": query_ids, "id": ids, "score": np.repeat(scores, n_ids[node_idx])}
    )
    best = pairs.filter(pc.field("query_id") != pc.field("id")).group_by(
        ["query_id", "id"], use_threads=False
    )
    best = best.aggregate([("score", "max")]).rename_columns({"score_max": "score"})
    best = best.sort_by(
        [("query_id", "ascending"), ("score", "descending"), ("id", "ascending")]
    )
    is_query_start = is_run_start(best["query_id"].to_numpy())
    return best.filter(
        np.arange(len(best))
        - np.flatnonzero(is_query_start)[np.cumsum(is_query_start) - 1]
        < k
    )


def _to_padded_matrix(
    list_array: pa.Array | pa.ChunkedArray, min_width: int = 1, padding: int = 0
) -> np.ndarray:
    """Convert a list array to a matrix with padded rows, casting floats to double precision."""
    lengths = pc.list_value_length(list_array).to_numpy()
    values = pc.list_flatten(list_array).to_numpy()
    dtype = float if values.dtype.kind == "f" else values.dtype
    matrix = np.full((len(lengths), lengths.max(initial=min_width)), padding, dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def _to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(lengths_to_offsets(lengths), values)
