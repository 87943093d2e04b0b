"""Parallel parsing of large CSV files whose values contain line breaks.

Spark reads a multi-line CSV file in a single task, because a task that starts mid-file cannot tell whether
it is inside quotes. Here each byte range is first scanned for both possible starting quote states. A prefix
scan over those summaries, a few bytes each, then resolves the actual starting state of every range. Records
are assembled and parsed within their partition; only those that span a range boundary are shuffled.

Each file may use LF, CRLF or bare CR line endings, and may be compressed with bzip2, whose blocks are
decompressed independently. Other codecs, such as gzip, are not splittable. For those, a single task only
decompresses the file, and its lines are repartitioned into ranges for other tasks to parse.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql.functions import (
    array,
    array_join,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    desc,
    explode,
    first,
    from_csv,
    inline,
    lag,
    last,
    lead,
    lit,
    lower,
    raise_error,
    replace,
    sort_array,
    split,
    struct,
    substr,
    to_json,
    when,
)
from pyspark.sql.types import StructType

from ballast.functions import csv_quotes
from ballast.functions.sql_text import quoted
from ballast.sources import files
from ballast.sources.line_ranges import RANGE_KEY, repartition_lines, read_lines
from ballast.sources.tables import create_local_df
from ballast.sources.workspace import materialize, materialize_with_aggregates

# An autoscaling cluster has few cores at planning time, so assume at least this many.
MIN_CORES = 256

_UNSPLITTABLE_EXTENSIONS = (
    ".deflate",
    ".gz",
    ".gzip",
    ".lz4",
    ".snappy",
    ".zst",
    ".zstd",
)
# Assumed typical and maximum compression ratios of unsplittable files. Data beyond the maximum goes to the last range.
_USUAL_PACKING, _MAX_PACKING = 3, 24
# Bytes sampled from each file to detect its line ending, and the number of files sampled concurrently.
_HEAD_BYTES, _OPEN_FILES = 1 << 16, 32
# from_csv treats this Unicode noncharacter as a record terminator.
_RECORD_END = "\uffff"


def can_split(spark: SparkSession, path: str, range_bytes: int) -> bool:
    """Return whether any file is large enough to split into more than two ranges."""
    threshold_bytes = 2 * range_bytes
    return (
        files.size_in_bytes(spark, path) > threshold_bytes
        and not _list_large_files(spark, path, threshold_bytes).isEmpty()
    )


def should_split(spark: SparkSession, path: str) -> bool:
    """Return whether any file exceeds one core's share of the input and would cause a straggler task.

    Range-based reading costs several times as much as Spark's native reader, which suits many similarly sized files.
    """
    bytes_per_core = files.size_in_bytes(spark, path) // max(
        MIN_CORES, spark.sparkContext.defaultParallelism
    )
    return not _list_large_files(spark, path, bytes_per_core).isEmpty()


def read_in_ranges(
    spark: SparkSession,
    path: str,
    range_bytes: int,
    options: Mapping[str, str],
    infer_types: bool,
) -> DataFrame:
    """Read multi-line CSV with headers, one range per task, returning the same rows as Spark with these options.

    A file that ends inside quotes raises an error, since its remainder would otherwise be parsed as one value.
    """
    partition_cols = spark.read.text(path).columns[1:]
    data_cols = [
        name
        for name in spark.read.options(**options).csv(path, header=True).columns
        if name not in partition_cols
    ]
    partition_aliases = {f"folder_{i}": name for i, name in enumerate(partition_cols)}
    lines = _read_all_lines(
        spark,
        path,
        range_bytes,
        [col(quoted(name)).alias(alias) for alias, name in partition_aliases.items()],
    )
    records = _assemble_records(
        lines.withColumn("line", col("line").cast("binary")),
        list(partition_aliases),
        path,
    )
    # Prepend a dummy field so that no record is treated as blank or as starting with a byte order mark.
    records = records.withColumn("text", concat(lit("0,"), col("text").cast("string")))
    dtypes = _infer_types(records, options)[1:] if infer_types else []
    return _parse_records(
        records,
        data_cols,
        dtypes or ["string"] * len(data_cols),
        options,
        list(partition_aliases),
    ).toDF(*data_cols, *partition_cols)


def _list_large_files(
    spark: SparkSession, path: str, threshold_bytes: int
) -> DataFrame:
    """List files above the size threshold, with ``path``, ``length`` and the ``file_path`` that a scan reports."""
    listing = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    return listing.filter(col("length") > threshold_bytes).select(
        "path", "length", "_metadata.file_path"
    )


def _read_all_lines(
    spark: SparkSession, path: str, range_bytes: int, extra_cols: Sequence[Column]
) -> DataFrame:
    """Read the lines of all files, splitting each multi-range file on its detected line ending.

    Only the first bytes of multi-range files are sampled here. There are no more such files than splits,
    whose number is bounded. The line ending of a single-range file is detected by the task that reads it.
    """

    def detect_layout(file: Row) -> dict:
        head = files.read_first_bytes(spark, file["path"], _HEAD_BYTES)
        line_end = "\r" if csv_quotes.has_bare_cr(head) else "\n"
        lines_per_byte = (head.count(line_end.encode()) + 1) / (len(head) + 1)
        return {
            "file_path": file["file_path"],
            "kind": (line_end, file["path"].endswith(_UNSPLITTABLE_EXTENSIONS)),
            "lines_per_range": math.ceil(_USUAL_PACKING * range_bytes * lines_per_byte),
            "n_ranges": math.ceil(
                _MAX_PACKING / _USUAL_PACKING * file["length"] / range_bytes
            ),
        }

    large_files = _list_large_files(spark, path, range_bytes).collect()
    with ThreadPoolExecutor(_OPEN_FILES) as pool:
        nondefault_layouts = [
            layout
            for layout in pool.map(detect_layout, large_files)
            if layout["kind"] != ("\n", False)
        ]
    lines = read_lines(
        spark,
        path,
        range_bytes,
        *extra_cols,
        only=~_file_path_filter(nondefault_layouts),
    )
    for line_end, is_unsplittable in sorted(
        {layout["kind"] for layout in nondefault_layouts}
    ):
        group_layouts = [
            layout
            for layout in nondefault_layouts
            if layout["kind"] == (line_end, is_unsplittable)
        ]
        group_lines = read_lines(
            spark,
            path,
            range_bytes,
            *extra_cols,
            line_end=line_end,
            only=_file_path_filter(group_layouts),
        )
        if is_unsplittable:
            layouts_df = create_local_df(
                spark,
                group_layouts,
                "file_path STRING, lines_per_range LONG, n_ranges LONG",
            )
            group_lines = repartition_lines(
                group_lines,
                layouts_df,
                math.ceil(sum(file["length"] for file in large_files) / range_bytes),
            )
        # In a file with bare CRs, Spark also treats LF as a line ending.
        lines = lines.union(
            group_lines.withColumn("line", explode(split("line", "\n")))
            if line_end == "\r"
            else group_lines
        )
    # Decompressing bzip2 on every pass would cost more than materializing its lines.
    bzip2_bytes = sum(
        file["length"] for file in large_files if file["path"].endswith(".bz2")
    )
    return (
        materialize(lines)
        if 2 * bzip2_bytes > sum(file["length"] for file in large_files)
        else lines
    )


def _file_path_filter(layouts: Sequence[Mapping]) -> Column:
    return (
        col("_metadata.file_path").isin([layout["file_path"] for layout in layouts])
        if layouts
        else lit(False)
    )


def _assemble_records(
    lines: DataFrame, passthrough_cols: Sequence[str], path: str
) -> DataFrame:
    """Assemble lines into records with ``text``, ``is_header`` and the passthrough columns."""
    start_states, counts = materialize_with_aggregates(
        _compute_range_start_states(
            lines.mapInArrow(
                csv_quotes.summarize_ranges, csv_quotes.RANGE_SUMMARY_SCHEMA
            )
        ),
        n_crossed=count_if("starts_open"),
        n_cut=count_if("ends_open"),
    )
    if counts["n_cut"] > counts["n_crossed"]:
        raise ValueError(f"a file of {path} ends inside a quoted value")
    # Safe to broadcast: there are at most two rows per split, and the number of splits is bounded.
    lines_with_state = lines.join(
        broadcast(start_states.drop("ends_open")), RANGE_KEY, "left"
    )
    schema = StructType(
        [
            *lines_with_state.drop("line").schema,
            *StructType.fromDDL(csv_quotes.FRAGMENT_SCHEMA),
        ]
    )
    is_complete = ~col("continues") & ~col("is_cut")
    columns = ["text", "is_header", *passthrough_cols]
    records = (
        lines_with_state.mapInArrow(csv_quotes.join_lines, schema)
        .filter(is_complete)
        .select(*columns)
    )
    if not counts["n_crossed"]:
        return records

    spanned_range_lines = lines_with_state.join(
        broadcast(start_states.filter("starts_open OR ends_open")),
        RANGE_KEY,
        "left_semi",
    )
    fragments = spanned_range_lines.mapInArrow(csv_quotes.join_lines, schema).filter(
        ~is_complete
    )
    file_window = Window.partitionBy("file_id").orderBy(
        "range_start", desc("continues")
    )
    numbered_fragments = fragments.withColumn(
        "record_no", count_if(~col("continues")).over(file_window)
    )
    sorted_texts = sort_array(
        collect_list(struct("range_start", col("text").cast("string").alias("text")))
    )["text"]
    reassembled_records = numbered_fragments.groupBy(
        "file_id", "record_no", *passthrough_cols
    ).agg(
        array_join(sorted_texts, "\n").cast("binary").alias("text"),
        bool_or("is_header").alias("is_header"),
    )
    return records.union(materialize(reassembled_records.select(*columns)))


def _compute_range_start_states(summaries: DataFrame) -> DataFrame:
    """Resolve the start states in multi-range files with a prefix scan. Ranges compose like the lines within one."""
    file_window = Window.partitionBy("file_id").orderBy("range_start")
    opens = col("opens")
    stays_open = col("stays_open")
    parity_df = summaries.withColumn(
        "flipped", count_if(opens & ~stays_open).over(file_window) % 2 == 1
    )
    base_state = last(
        when(opens == stays_open, opens != col("flipped")), ignorenulls=True
    ).over(file_window)
    states_df = parity_df.withColumn(
        "ends_open", coalesce(base_state, lit(False)) != col("flipped")
    ).select(
        *RANGE_KEY,
        "ends_open",
        lag("ends_open", default=False).over(file_window).alias("starts_open"),
        first("is_crlf").over(file_window).alias("is_crlf"),
        bool_or("has_text")
        .over(file_window.rowsBetween(Window.unboundedPreceding, -1))
        .alias("follows_header"),
        lead("range_start").over(file_window).alias("next_start"),
    )
    return states_df.filter("range_start > 0 OR next_start > 0 OR ends_open").drop(
        "next_start"
    )


def _infer_types(records: DataFrame, options: Mapping[str, str]) -> list[str]:
    """Infer column types with Spark's schema inference. Only the JVM reader accepts a Dataset of records."""
    spark = records.sparkSession
    string_encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    text_dataset = getattr(records.filter("NOT is_header").select("text")._jdf, "as")(
        string_encoder
    )
    inferred_jdf = spark.read.options(**options, inferSchema=True)._jreader.csv(
        text_dataset
    )
    return [dtype for _, dtype in DataFrame(inferred_jdf, spark).dtypes]


def _parse_records(
    records: DataFrame,
    data_cols: Sequence[str],
    dtypes: Sequence[str],
    options: Mapping[str, str],
    passthrough_cols: Sequence[str],
) -> DataFrame:
    """Parse data records into fields. Headers are validated against ``data_cols`` and dropped."""
    fields = [f"field_{i}" for i in range(len(data_cols))]
    placeholder = lit(uuid.uuid4().hex)

    def parse_as(types: Sequence[str]) -> Column:
        schema = ", ".join(
            ["added STRING", *map(" ".join, zip(fields, types, strict=True))]
        )
        return from_csv(replace("text", lit(_RECORD_END), placeholder), schema, options)

    actual_header = lower(
        to_json(parse_as(["string"] * len(data_cols)).dropFields("added"))
    )
    expected_header = lower(
        to_json(
            struct(*(lit(name).alias(field) for name, field in zip(data_cols, fields)))
        )
    )
    error_message = concat(
        lit(f"the header of a file is not {','.join(data_cols)} but "),
        substr("text", lit(3)),
    )
    row = when(~col("is_header"), array(parse_as(dtypes))).when(
        actual_header != expected_header, raise_error(error_message)
    )
    values = (
        replace(field, placeholder, lit(_RECORD_END)) if dtype == "string" else field
        for field, dtype in zip(fields, dtypes)
    )
    return records.select(inline(row), *passthrough_cols).select(
        *values, *passthrough_cols
    )
