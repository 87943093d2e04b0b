"""Test point lookups of uniformly distributed keys in a growing table."""

from __future__ import annotations

from pyspark.sql.functions import col, lit, xxhash64

from ballast.sources import keyed_table, sorted_keys
from ballast.sources.keyed_table import KeyedTable, hash_partitioner
from tests.support import assert_rows_equal, collect_sorted_rows, settings_of, table

# Hadoop does not count the bytes of vectored reads, and would read 64 KB ahead of each 8 KB page.
READ_METRICS_SETTINGS = {
    "parquet.hadoop.vectored.io.enabled": "false",
    "io.file.buffer.size": "4096",
    "fs.file.impl.disable.cache": "true",
}


def make_hashed_keys_df(spark, start: int, stop: int):
    return spark.range(start, stop).select(
        xxhash64("id").alias("key"), col("id").alias("value")
    )


def get_bytes_read(spark) -> int:
    return sum(
        stats.getBytesRead()
        for stats in spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
    )


def test_lookup_reads_similar_bytes_from_8x_larger_table(spark, tmp_path):
    bytes_read = []
    for n_rows in (500_000, 4_000_000):
        store = KeyedTable(
            spark,
            str(tmp_path / str(n_rows)),
            "key LONG, value LONG",
            ["key"],
            part=hash_partitioner(4),
        )
        store.start_with(make_hashed_keys_df(spark, 0, n_rows))
        with settings_of(spark, READ_METRICS_SETTINGS):
            bytes_before = get_bytes_read(spark)
            assert_rows_equal(
                store.lookup(make_hashed_keys_df(spark, -5, 15)),
                collect_sorted_rows(make_hashed_keys_df(spark, 0, 15)),
            )
            bytes_read.append(get_bytes_read(spark) - bytes_before)
    assert (
        0 < bytes_read[1] < 1.5 * bytes_read[0]
        and bytes_read[1] < store.state().n_bytes / 20
    )


def test_lookup_with_key_pushdown_matches_scan(spark, tmp_path, monkeypatch):
    schema = "key LONG, value STRING"
    min_key = -(2**63)
    max_key = 2**63 - 1
    store = KeyedTable(spark, str(tmp_path), schema, ["key"], part=hash_partitioner(2))
    store.start_with(
        table(
            spark,
            schema,
            [(min_key, "a"), (-1, "b"), (-1, "c"), (5, "d"), (6, "e"), (None, "f")],
        )
    )
    store.upsert(table(spark, schema, [(5, "changed"), (max_key, "added")]))
    lookup_keys_df = table(
        spark, "key LONG", [(key,) for key in (min_key, -1, 5, 5, 7, max_key, None)]
    )
    expected = [
        (min_key, "a"),
        (-1, "b"),
        (-1, "c"),
        (5, "changed"),
        (max_key, "added"),
    ]
    assert_rows_equal(store.lookup(lookup_keys_df), expected)
    monkeypatch.setattr(sorted_keys, "BYTES_PER_KEY", 0)
    assert_rows_equal(store.lookup(lookup_keys_df), expected)


def test_snapshot_compaction_is_deferred_until_enough_changes_accumulate(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_table, "MAX_PENDING_COMMITS", 4)
    store = KeyedTable(
        spark, str(tmp_path), "key LONG, value LONG", ["key"], part=hash_partitioner(4)
    )
    store.start_with(make_hashed_keys_df(spark, 0, 100_000))
    initial_state = store.state()
    expected = dict(collect_sorted_rows(make_hashed_keys_df(spark, 0, 100_000)))

    def upsert_range(start: int, stop: int, value: int) -> None:
        updates_df = (
            make_hashed_keys_df(spark, start, stop)
            .withColumn("value", lit(value))
            .coalesce(1)
        )
        expected.update(collect_sorted_rows(store.upsert(updates_df)))

    upsert_range(0, 3000, 9)
    [largest_commit] = store.state().changes
    # Later upserts use smaller values to verify that precedence follows write order, not value.
    for i in range(6):
        upsert_range(10 * i - 20, 10 * i, -i)
        assert len(store.state().changes) < 4
    assert (store.state().snapshot, store.state().changes[0]) == (
        initial_state.snapshot,
        largest_commit,
    )
    assert dict(store.read().collect()) == expected
    lookup_keys_df = make_hashed_keys_df(spark, -20, 60)
    assert_rows_equal(
        store.lookup(lookup_keys_df),
        [(key, expected[key]) for key, _ in lookup_keys_df.collect()],
    )

    upsert_range(20, 30_000, -7)
    assert not store.state().changes
    assert dict(store.read().collect()) == expected
