"""A Parquet table that supports concurrent upserts and stays readable during writes."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat,
    count,
    find_in_set,
    floor,
    lit,
    pmod,
    unix_date,
    xxhash64,
)
from pyspark.sql.types import IntegralType, StructType

from ballast.functions.sql_text import quoted
from ballast.operators.latest import get_latest_per_key
from ballast.sources import files, sorted_keys
from ballast.sources.tables import create_local_df

# Reads merge all changes since the last snapshot, so compact once this many change folders are pending.
MAX_PENDING_COMMITS = 32
# Compact changes into the snapshot only if the affected partitions are at most this many times their size.
MAX_REWRITE_RATIO = 8
# Consecutive ids are co-located in runs of this length, so that recent ids fall into few partitions.
IDS_PER_RUN = 1 << 16

_SNAPSHOTS, _CHANGES = "snapshots", "changes"


def hash_partitioner(n_partitions: int = 1024) -> Callable[[Column], Column]:
    """Return a hash partitioner for integer ids. The partition count cannot change once a table has a snapshot."""
    return lambda key: pmod(xxhash64(floor(key / IDS_PER_RUN)), lit(n_partitions))


def by_day(key: Column) -> Column:
    """Assign one partition per date, with a separate partition for null dates."""
    return coalesce(unix_date(key), lit(-(2**31)))


class TableState(NamedTuple):
    """A commit's manifest: the folder of each snapshot partition, and the change folders added since.

    ``n_bytes`` estimates the table's size as the total size of the initial rows and all changes.
    """

    number: int = 0
    snapshot: dict[str, str] | None = None
    changes: Sequence[str] = ()
    n_bytes: int = 0


class KeyedTable:
    """A merge-on-read table made up of a snapshot and folders of changed rows.

    An upsert writes only its own rows, so its cost is independent of the table's size. It writes them
    to a unique folder, then claims the next commit number for a small manifest that lists the table's
    folders. Concurrency is optimistic: one writer gets each number, and the others retry with the next.
    There are no locks, so an interrupted writer blocks no one and leaves the table unchanged. Committed
    folders are immutable, so writes never affect running reads.

    For each key, the row with the greatest ``precedence`` columns wins, with ties going to the
    latest write. Applying the same changes again is therefore idempotent. The initial rows may
    have duplicate or null keys; a change replaces all rows with its key.

    ``part`` maps the first key column of a large table to a partition number. A new snapshot then rewrites
    only the partitions that changed. Scattered keys affect all of them, so the rewrite is deferred until the
    changes are large enough relative to those partitions. Until then, changes are only merged with each other.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        keys: Sequence[str],
        precedence: Sequence[str] = (),
        part: Callable[[Column], Column] | None = None,
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.keys = list(keys)
        self.precedence = list(precedence)
        self.part = None if part is None else part(col(self.keys[0])).cast("long")

    def state(self) -> TableState:
        """Return the latest committed state. Commit numbers have no gaps, so binary search avoids a folder listing."""

        def is_unclaimed(number: int) -> bool:
            return not files.exists(self.spark, self._commit_file(number))

        upper_bound = 1
        while not is_unclaimed(upper_bound):
            upper_bound *= 2
        latest_commit = upper_bound // 2 + bisect_left(
            range(upper_bound // 2 + 1, upper_bound), True, key=is_unclaimed
        )
        return (
            TableState(**files.read_json(self.spark, self._commit_file(latest_commit)))
            if latest_commit
            else TableState()
        )

    def start_with(self, df: DataFrame) -> None:
        """Write the initial snapshot, unless the table already has one. Missing columns are filled with null."""
        if self.state().snapshot is not None:
            return
        folder, partition_folders = self._write_snapshot(df)
        n_bytes = files.size_in_bytes(self.spark, folder.path)

        def set_initial_snapshot(current: TableState) -> TableState | None:
            return (
                current._replace(
                    snapshot=partition_folders, n_bytes=current.n_bytes + n_bytes
                )
                if current.snapshot is None
                else None
            )

        self._commit(folder, set_initial_snapshot)

    def upsert(
        self,
        changes: DataFrame,
        *,
        if_still: TableState | None = None,
        per: str | None = None,
    ) -> DataFrame | None:
        """Atomically upsert rows, which must have non-null keys, and return them as written.

        If the changes were derived from a :meth:`state`, pass it as ``if_still``. If another writer has
        committed since, nothing is applied and ``None`` is returned. If the changes were derived independently
        for each value of a column, pass its name as ``per`` so that upserts of other values do not conflict.
        """
        folder = files.UniqueFolder(self.spark, f"{self.path}/{_CHANGES}")
        sorted_keys.write_sorted(self._typed(changes), folder.path, self.keys)
        n_bytes = files.size_in_bytes(self.spark, folder.path)
        written_df = self.spark.read.schema(self.schema).parquet(folder.path)

        def has_conflict(current: TableState) -> bool:
            new_folders = current.changes[len(if_still.changes) :]
            # Each upsert adds one folder. After any other kind of commit, the folders no longer identify what changed.
            if per is None or len(new_folders) != current.number - if_still.number:
                return True
            return (
                not self._read(_CHANGES, new_folders)
                .join(written_df, per, "left_semi")
                .isEmpty()
            )

        def append_changes(current: TableState) -> TableState | None:
            if (
                if_still is not None
                and current.number != if_still.number
                and has_conflict(current)
            ):
                return None
            return current._replace(
                changes=[*current.changes, folder.name],
                n_bytes=current.n_bytes + n_bytes,
            )

        committed = self._commit(folder, append_changes)
        if committed is None:
            return None
        if len(committed.changes) >= MAX_PENDING_COMMITS:
            self.compact(MAX_REWRITE_RATIO)
        return written_df

    def read(self, state: TableState | None = None) -> DataFrame:
        """Read the table as of ``state``, by default the latest. The result is empty if nothing was ever written."""
        state = state or self.state()
        return self._merge(self._snapshot(state), self._changes(state))

    def lookup(self, lookup_df: DataFrame) -> DataFrame:
        """Return the current rows whose first key appears in ``lookup_df``, which is evaluated several times.

        The scan is pruned to the matching partitions and key range. A few integer keys scattered
        across a large table cost one Parquet page read each (:mod:`ballast.sources.sorted_keys`).
        """
        key, state = self.keys[0], self.state()
        keys_df = lookup_df.select(key).dropna()
        partition_expr = lit(0) if self.part is None else self.part
        partition_ids, min_key, max_key, n_keys = keys_df.agg(
            collect_set(partition_expr), F.min(key), F.max(key), count(key)
        ).first()
        key_filter = col(key).between(min_key, max_key)
        if isinstance(
            self.schema[key].dataType, IntegralType
        ) and sorted_keys.should_use_key_lookup(n_keys, state.n_bytes):
            key_filter = sorted_keys.build_key_filter(
                key, list({row[key] for row in keys_df.collect()})
            )

        def filter_by_keys(df: DataFrame | None) -> DataFrame | None:
            return (
                None
                if df is None
                else df.filter(key_filter).join(keys_df.distinct(), key, "left_semi")
            )

        return self._merge(
            filter_by_keys(self._snapshot(state, partition_ids)),
            filter_by_keys(self._changes(state)),
        )

    def compact(self, max_ratio: float | None = None) -> None:
        """Compact the pending changes into a new snapshot. Changes committed concurrently stay pending.

        If that would rewrite over ``max_ratio`` times their size, merge the latest changes into one folder instead.
        """
        base_state = self.state()
        if not base_state.changes:
            return
        changes = self._changes(base_state)
        affected_partitions = (
            None
            if self.part is None
            else changes.agg(collect_set(self.part)).first()[0]
        )
        if max_ratio is not None:
            sizes = self._sizes(_CHANGES, base_state.changes)
            if sum(
                self._sizes(
                    _SNAPSHOTS, self._partitions(base_state, affected_partitions)
                )
            ) > max_ratio * sum(sizes):
                return self._merge_latest(base_state, sizes)
        folder, partition_folders = self._write_snapshot(
            self._merge(self._snapshot(base_state, affected_partitions), changes)
        )

        def apply_compaction(current: TableState) -> TableState | None:
            if (
                current.snapshot != base_state.snapshot
                or current.changes[: len(base_state.changes)] != base_state.changes
            ):
                return None
            return current._replace(
                snapshot=(current.snapshot or {}) | partition_folders,
                changes=current.changes[len(base_state.changes) :],
            )

        self._commit(folder, apply_compaction)

    def _merge_latest(self, base_state: TableState, sizes: Sequence[int]) -> None:
        """Merge the latest change folders into one.

        Older folders larger than all later ones combined are skipped, so a row is rewritten only as its folder doubles.
        """
        n_skipped = next(
            (n for n in range(len(sizes) // 2) if sizes[n] <= sum(sizes[n + 1 :])),
            len(sizes) // 2,
        )
        deduplicated_df = self._winners(
            self._changes(base_state._replace(changes=base_state.changes[n_skipped:]))
        )
        folder = files.UniqueFolder(self.spark, f"{self.path}/{_CHANGES}")
        sorted_keys.write_sorted(
            deduplicated_df.repartitionByRange(*self.keys), folder.path, self.keys
        )

        def replace_merged_folders(current: TableState) -> TableState | None:
            if current.changes[: len(sizes)] != base_state.changes:
                return None
            return current._replace(
                changes=[
                    *current.changes[:n_skipped],
                    folder.name,
                    *current.changes[len(sizes) :],
                ]
            )

        self._commit(folder, replace_merged_folders)

    def _commit(
        self,
        folder: files.UniqueFolder,
        update_state: Callable[[TableState], TableState | None],
    ) -> TableState | None:
        """Apply ``update_state`` to the latest state and commit, retrying if another writer commits first.

        If ``update_state`` returns ``None``, abort and delete the folder.
        """
        while (proposed := update_state(self.state())) is not None:
            proposed = proposed._replace(number=proposed.number + 1)
            if files.draft_json(
                self.spark, self._commit_file(proposed.number), proposed._asdict()
            ).claim():
                return proposed
        folder.discard()
        return None

    def _commit_file(self, number: int) -> str:
        return f"{self.path}/commits/{number:010d}.json"

    def _merge(
        self, snapshot_df: DataFrame | None, changes: DataFrame | None
    ) -> DataFrame:
        if changes is None:
            return (
                create_local_df(self.spark, [], self.schema)
                if snapshot_df is None
                else snapshot_df.select(self.schema.names)
            )
        if snapshot_df is None:
            return self._winners(changes)
        has_precedence_value = (
            col(self.precedence[0]).isNotNull() if self.precedence else lit(False)
        )
        candidates_df = changes.unionByName(
            snapshot_df.filter(has_precedence_value), allowMissingColumns=True
        )
        unchanged_df = snapshot_df.filter(~has_precedence_value).join(
            changes, self.keys, "left_anti"
        )
        return self._winners(candidates_df).unionByName(unchanged_df)

    def _winners(self, df: DataFrame) -> DataFrame:
        return get_latest_per_key(df, self.keys, [*self.precedence, "commit"]).select(
            self.schema.names
        )

    def _changes(self, state: TableState) -> DataFrame | None:
        if not state.changes:
            return None
        commit_order = find_in_set(
            concat(lit(files.UniqueFolder.PREFIX), "write"),
            lit(",".join(state.changes)),
        )
        return self._read(_CHANGES, state.changes).select(
            *self.schema.names, commit_order.alias("commit")
        )

    def _snapshot(
        self, state: TableState, partition_ids: Sequence[int] | None = None
    ) -> DataFrame | None:
        folders = self._partitions(state, partition_ids)
        return (
            self._read(_SNAPSHOTS, folders).select(self.schema.names)
            if folders
            else None
        )

    def _partitions(
        self, state: TableState, partition_ids: Sequence[int] | None
    ) -> list[str]:
        partition_folders = state.snapshot or {}
        names = (
            partition_folders
            if self.part is None or partition_ids is None
            else partition_folders.keys() & {f"part={part}" for part in partition_ids}
        )
        return [f"{partition_folders[name]}/{name}" for name in sorted(names)]

    def _sizes(self, kind: str, folders: Sequence[str]) -> list[int]:
        return [
            files.size_in_bytes(self.spark, f"{self.path}/{kind}/{folder}")
            for folder in folders
        ]

    def _read(self, kind: str, folders: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(
            StructType(list(self.schema)).add("write", "string")
        )
        base_path = f"{self.path}/{kind}"
        return reader.option("basePath", base_path).parquet(
            *(f"{base_path}/{folder}" for folder in folders)
        )

    def _typed(self, df: DataFrame, optional: bool = False) -> DataFrame:
        return df.selectExpr(
            *(
                f"CAST({'NULL' if optional and field.name not in df.columns else quoted(field.name)} "
                f"AS {field.dataType.simpleString()}) AS {quoted(field.name)}"
                for field in self.schema
            )
        )

    def _write_snapshot(
        self, df: DataFrame
    ) -> tuple[files.UniqueFolder, dict[str, str]]:
        """Write a snapshot and return its folder and a mapping from each written partition to the folder's name.

        An unpartitioned table has a single partition with an empty name.
        """
        typed_df = self._typed(df, optional=True)
        folder = files.UniqueFolder(self.spark, f"{self.path}/{_SNAPSHOTS}")
        if self.part is None:
            sorted_keys.write_sorted(typed_df, folder.path, self.keys)
            return folder, {"": folder.name}
        partitioned_df = typed_df.withColumn("part", self.part).hint(
            "rebalance", "part"
        )
        sorted_keys.write_sorted(partitioned_df, folder.path, self.keys, "part")
        return folder, dict.fromkeys(
            files.list_names(self.spark, folder.path, "part=*"), folder.name
        )
