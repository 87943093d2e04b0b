"""Tests for CSV I/O, keyed tables and the shared directory. Edge-case strings are synthetic."""

from __future__ import annotations

import itertools
import math
import re
from pathlib import Path
from types import SimpleNamespace

import pytest
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, spark_partition_id

from ballast.sources import csv_folders, keyed_table
from ballast.sources.csv_folders import read_csv, read_parquet_or_csv, write_csv
from ballast.sources.keyed_table import KeyedTable, hash_partitioner
from ballast.sources.tables import store
from ballast.sources.workspace import make_unique_path, get_shared_dir
from tests.support import assert_rows_equal, collect_sorted_rows, table

COLUMN_TYPES = {"text": "string", "n": "bigint", "x": "double", "last": "string"}
SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in COLUMN_TYPES.items())
CHARACTERS = 'a ,"\\\r\n\t#\x00\ufeffé😀N'
TEXTS = st.none() | st.text(st.sampled_from(CHARACTERS), max_size=6)
ROWS = st.tuples(
    TEXTS, st.none() | st.integers(-(2**63), 2**63 - 1), st.none() | st.floats(), TEXTS
)


# Shrinking is disabled because every example runs a Spark job.
@settings(
    max_examples=6,
    phases=[Phase.generate],
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(ROWS, min_size=100, max_size=100))
def test_csv_round_trip_is_lossless(spark, rows):
    output_dir = make_unique_path(spark, "csv")
    rows = [*rows, (None,) * 4, ("", 0, math.nan, "")]
    write_csv(table(spark, SCHEMA, rows), output_dir)
    assert_rows_equal(read_csv(spark, output_dir, COLUMN_TYPES), rows, tolerance=0)


def test_csv_round_trip_preserves_short_strings_in_first_and_last_columns(
    spark, tmp_path
):
    texts = [
        "".join(chars)
        for n in range(4)
        for chars in itertools.product(CHARACTERS, repeat=n)
    ]
    rows = [(text, index, None, text) for index, text in enumerate(texts)]
    write_csv(table(spark, SCHEMA, rows), str(tmp_path))
    assert_rows_equal(read_csv(spark, str(tmp_path), COLUMN_TYPES), rows)


def test_write_csv_overwrites_output_and_adds_header_to_each_file(spark, tmp_path):
    write_csv(spark.range(100), str(tmp_path), n_files=5)
    write_csv(spark.range(10), str(tmp_path), n_files=2)
    assert [path.read_text().split()[0] for path in tmp_path.glob("*.csv")] == [
        "id",
        "id",
    ]
    assert_rows_equal(
        read_csv(spark, str(tmp_path), {"id": "int"}), [(i,) for i in range(10)]
    )


def test_writers_refuse_to_overwrite_non_output_paths(spark, tmp_path):
    existing_file = tmp_path / "train.csv"
    existing_file.write_text("id\n1\n")
    for write, path in itertools.product((write_csv, store), (tmp_path, existing_file)):
        with pytest.raises(FileExistsError):
            write(spark.range(3), str(path))
    assert existing_file.read_text() == "id\n1\n"


@pytest.mark.parametrize(
    "foreign",
    [
        "thesis.txt",
        "metadata",
        "a=b",
        "part-1.txt",
        ".git/config",
        "day=1/notes.txt",
        "stages/_todo",
    ],
)
def test_unrelated_file_in_output_dir_prevents_overwrite(spark, tmp_path, foreign):
    output_dir = tmp_path / "out[1]"
    (output_dir / foreign).parent.mkdir(parents=True)
    for name in (foreign, "_SUCCESS", "part-00000.csv"):
        (output_dir / name).write_text("kept")
    paths_before = sorted(output_dir.rglob("*"))
    for write in (write_csv, store):
        with pytest.raises(FileExistsError):
            write(spark.range(3), str(output_dir))
    assert sorted(output_dir.rglob("*")) == paths_before


def test_partitioned_output_is_overwritten_unless_it_is_also_the_input(spark, tmp_path):
    path = str(tmp_path / "two words")
    for day in ("a:b", "c"):
        df = store(spark.range(3).withColumn("day", lit(day)), path, partition_by="day")
    with pytest.raises(FileExistsError, match="would destroy"):
        write_csv(df, path)
    assert_rows_equal(df, [(i, "c") for i in range(3)])


@pytest.mark.parametrize("name", ['"Doe, ""J"""', '"two\nlines"', '"bare\rreturn"'])
def test_large_csv_is_parsed_in_parallel_without_shuffle(
    spark, tmp_path, monkeypatch, name
):
    monkeypatch.setattr(csv_folders, "BYTES_PER_TASK", 10_000)
    path = tmp_path / "list.csv"
    names = ['Joe "Red" Smith'] * 2999 + [name]
    path.write_bytes(
        (
            "id,name\n" + "".join(f"{i},{text}\n" for i, text in enumerate(names))
        ).encode()
    )
    spark.conf.set("spark.sql.files.maxPartitionBytes", 10_000)
    try:
        df = read_csv(spark, str(path), {"id": "int"})
        assert df.select(spark_partition_id()).distinct().count() > 3
        assert not re.search(
            r"\bExchange", df._jdf.queryExecution().executedPlan().toString()
        )
        assert_rows_equal(
            df, [*enumerate(names[:-1]), (2999, name[1:-1].replace('""', '"'))]
        )
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_external_csv_columns_are_matched_by_header(spark, tmp_path):
    path = tmp_path / "list.csv"
    path.write_bytes(b'Other,SibSp,PassengerId\r\n"a\r\nb",3.0,7\r\nc,"",8\r\n')
    df = read_parquet_or_csv(
        spark, str(path), {"passenger_id": "bigint", "sibsp": "int", "absent": "int"}
    )
    assert df.dtypes == [
        ("Other", "string"),
        ("sibsp", "int"),
        ("passenger_id", "bigint"),
    ]
    assert_rows_equal(df.drop("Other"), [(3, 7), (None, 8)])


def test_read_csv_infers_schema_when_no_types_are_given(spark, tmp_path):
    (tmp_path / "list.csv").write_text("a,b,c\n1,,x\n,2.5,\n")
    df = read_csv(spark, str(tmp_path))
    assert [dtype for _, dtype in df.dtypes] == ["int", "double", "string"]
    assert_rows_equal(df, [(1, None, "x"), (None, 2.5, None)])


@pytest.mark.usefixtures("foreign_session")
def test_read_csv_fails_on_invalid_cast(spark, tmp_path):
    (tmp_path / "list.csv").write_text("a\n1\nNA\n")
    with pytest.raises(Exception, match="column a holds a value that is no int: NA"):
        read_csv(spark, str(tmp_path), {"a": "int"}).collect()


def test_read_csv_fails_on_mismatched_headers(spark, tmp_path):
    (tmp_path / "one.csv").write_text("a,b\n1,2\n")
    (tmp_path / "two.csv").write_text("b,a\n1,2\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv(spark, str(tmp_path), {"a": "int", "b": "int"}).collect()


def test_file_format_is_detected_in_partitioned_directories(spark, tmp_path):
    df = spark.range(4).withColumn("day", lit(1))
    df.write.partitionBy("day").parquet(str(tmp_path / "columnar"))
    df.write.partitionBy("day").csv(str(tmp_path / "text"), header=True)
    for name in ("columnar", "text"):
        assert_rows_equal(
            read_parquet_or_csv(spark, str(tmp_path / name), {"id": "bigint"}).select(
                "id"
            ),
            collect_sorted_rows(df.select("id")),
        )


class TestKeyedTable:
    SCHEMA = "key INT, value STRING, version INT"

    def open(self, spark, path, precedence=("version",)):
        return KeyedTable(spark, str(path), self.SCHEMA, ["key"], precedence)

    def rows(self, spark, *rows):
        return table(spark, self.SCHEMA, rows)

    def test_upsert_replaces_all_rows_for_matching_keys_only(self, spark, tmp_path):
        target = self.open(spark, tmp_path)
        assert target.read().isEmpty()
        initial_rows = [(1, "a"), (1, "b"), (2, "c"), (2, "c"), (None, "d")]
        target.start_with(table(spark, "key INT, value STRING", initial_rows))
        target.upsert(self.rows(spark, (1, "new", 5), (3, "added", 1)))
        target.start_with(self.rows(spark, (9, "ignored", None)))
        unchanged_rows = [(2, "c", None), (2, "c", None), (None, "d", None)]
        assert_rows_equal(
            self.open(spark, tmp_path).read(),
            [(1, "new", 5), (3, "added", 1), *unchanged_rows],
        )

    def test_stale_upsert_is_ignored_after_compaction(
        self, spark, tmp_path, monkeypatch
    ):
        monkeypatch.setattr(keyed_table, "MAX_PENDING_COMMITS", 2)
        target = self.open(spark, tmp_path)
        for change in [(1, "newer", 5), (2, "other", 1), (1, "older", 4)]:
            target.upsert(self.rows(spark, change))
        assert_rows_equal(target.read(), [(1, "newer", 5), (2, "other", 1)])
        assert spark.read.parquet(*map(str, tmp_path.glob("snapshots/*"))).count() == 2

    def test_last_write_wins_without_precedence(self, spark, tmp_path):
        target = self.open(spark, tmp_path, precedence=())
        for value in ("z", "a"):
            target.upsert(self.rows(spark, (1, value, None)))
        assert_rows_equal(target.read(), [(1, "a", None)])

    def test_uncommitted_write_is_not_visible_and_can_be_retried(self, spark, tmp_path):
        target = self.open(spark, tmp_path)
        target.upsert(self.rows(spark, (1, "first", 1)))
        target.upsert(self.rows(spark, (1, "half", 2), (2, "half", 2)))
        max(tmp_path.glob("commits/*.json")).unlink()
        assert_rows_equal(target.read(), [(1, "first", 1)])
        target.upsert(self.rows(spark, (1, "whole", 2)))
        assert_rows_equal(target.read(), [(1, "whole", 2)])

    def test_compaction_is_incremental_and_lookup_prunes_partitions(
        self, spark, tmp_path, monkeypatch
    ):
        monkeypatch.setattr(keyed_table, "MAX_PENDING_COMMITS", 2)
        target = KeyedTable(
            spark,
            str(tmp_path),
            self.SCHEMA,
            ["key"],
            ["version"],
            part=lambda key: key % 4,
        )
        expected = {key: (key, "start", None) for key in range(8)}
        target.start_with(self.rows(spark, *expected.values()))
        for change in [
            (1, "a", 2),
            (5, "b", 1),
            (2, "c", 1),
            (1, "older", 1),
            (11, "added", 1),
        ]:
            target.upsert(self.rows(spark, change))
            expected[change[0]] = expected[1] if change[1] == "older" else change
        written_partitions = (
            sorted(int(part.name[5:]) for part in path.glob("part=*"))
            for path in tmp_path.glob("snapshots/*")
        )
        assert sorted(written_partitions) == [[0, 1, 2, 3], [1], [1, 2]]
        assert_rows_equal(target.read(), expected.values())

        matched_df = target.lookup(
            self.rows(spark, (1, "", 0), (1, "", 0), (11, "", 0), (99, "", 0))
        )
        assert_rows_equal(matched_df, [expected[1], expected[11]])
        assert sorted(
            re.findall(r"/part=(\d+)/", " ".join(matched_df.inputFiles()))
        ) == ["1", "3"]
        assert target.lookup(self.rows(spark)).isEmpty()

        # A compaction interrupted before its commit must not affect reads.
        target.compact()
        max(tmp_path.glob("commits/*.json")).unlink()
        assert_rows_equal(target.read(), expected.values())

    def test_partitioned_table_can_be_initialized_empty_or_with_null_keys(
        self, spark, tmp_path
    ):
        for name, initial_rows in (("empty", []), ("null", [(None, "kept", None)])):
            target = KeyedTable(
                spark,
                str(tmp_path / name),
                self.SCHEMA,
                ["key"],
                part=hash_partitioner(),
            )
            target.start_with(self.rows(spark, *initial_rows))
            assert_rows_equal(target.read(), initial_rows)
            target.upsert(self.rows(spark, (1, "new", 1)))
            target.compact()
            assert_rows_equal(target.read(), [*initial_rows, (1, "new", 1)])

    def test_initial_load_does_not_overwrite_earlier_upserts(self, spark, tmp_path):
        target = self.open(spark, tmp_path)
        target.upsert(self.rows(spark, (1, "changed", 1)))
        target.start_with(self.rows(spark, (1, "start", None), (2, "start", None)))
        assert_rows_equal(target.read(), [(1, "changed", 1), (2, "start", None)])


def _make_fake_session(master, conf):
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=lambda _: None
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_shared_dir_uses_configured_checkpoint_dir():
    assert (
        get_shared_dir(
            _make_fake_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )


def test_shared_dir_config_is_optional_only_in_local_mode():
    assert Path(get_shared_dir(_make_fake_session("local[2]", {}))).is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(_make_fake_session("yarn", {}))


@pytest.mark.parametrize("n_rows", [0, 3, 1000])
def test_single_csv_file_is_written_without_shuffle(spark, tmp_path, n_rows):
    output_dir = tmp_path / "new place" / "one"
    df = spark.range(0, n_rows, numPartitions=7).selectExpr(
        "id", """concat('é,"', chr(10), id) AS text"""
    )
    write_csv(spark.range(50), str(output_dir), n_files=1)
    write_csv(df, str(output_dir), n_files=1)

    (part_file,) = output_dir.glob("part-*")
    # A shuffle into a single partition would not have preserved the row order.
    assert (
        part_file.read_bytes()
        == ("id,text\n" + "".join(f'{n},"é,""\n{n}"\n' for n in range(n_rows))).encode()
    )
    assert read_csv(spark, str(output_dir), {"id": "bigint"}).count() == n_rows
    assert list(output_dir.parent.iterdir()) == [output_dir]


def test_failed_single_file_write_preserves_previous_output(spark, tmp_path):
    output_dir = tmp_path / "one"
    write_csv(spark.range(5), str(output_dir), n_files=1)
    with pytest.raises(Exception, match="no such row"):
        write_csv(
            spark.range(9).selectExpr(
                "IF(id = 7, raise_error('no such row'), id) AS id"
            ),
            str(output_dir),
            n_files=1,
        )
    assert read_csv(spark, str(output_dir)).count() == 5
