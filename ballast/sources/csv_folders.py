"""Lossless reading and writing of CSV files and directories with header rows."""

from __future__ import annotations

import shutil
import uuid
from collections.abc import Mapping, Sequence
from itertools import accumulate
from pathlib import Path

from pyspark.sql import DataFrame, Row, SparkSession

from ballast.functions.csv_text import has_unclosed_quote_sql
from ballast.functions.sql_text import literal, quoted
from ballast.operators.columns import normalize_column_names
from ballast.sources import csv_ranges, files
from ballast.sources.line_ranges import choose_range_size

# Maximum input split size per task when reading multiline CSV.
BYTES_PER_TASK = 32 * 1024 * 1024


def write_csv(rows: DataFrame, path: str, *, n_files: int | None = None) -> None:
    """Write CSV files with headers, one per partition unless ``n_files`` is set.

    Overwrites any existing output in the directory. Nulls are written as empty fields and empty
    strings as quoted empty fields. Whitespace is preserved. On a local or mounted file system,
    single-file output is written in parallel and temporarily needs twice the disk space. Other
    file systems allow only one writer per file.
    """
    files.require_safe_to_overwrite(rows.sparkSession, path, rows)
    if n_files == 1 and (local_dir := files.to_local_path(rows.sparkSession, path)):
        _write_one_file(rows, Path(local_dir))
    else:
        _write_files(rows.repartition(n_files) if n_files else rows, path)


def read_csv(
    spark: SparkSession,
    path: str,
    types: Mapping[str, str] | None = None,
    *,
    multiline: bool | None = None,
    range_bytes: int | None = None,
) -> DataFrame:
    """Read a CSV file or directory with header rows.

    Columns listed in ``types`` are matched by header, renamed and cast to the given type. A value
    that cannot be cast fails the job; other columns remain strings. Without ``types``, Spark infers
    the schema in an extra pass. Mismatched headers across files raise an error instead of misaligning columns.

    Spark cannot split multiline CSV files. If ``multiline`` is not set, a parallel scan detects them
    by looking for a line with an unclosed quote. Large multiline files, even compressed ones, are
    parsed in byte ranges of up to ``range_bytes`` (:mod:`ballast.sources.csv_ranges`) with the same
    result. If there are enough files to use every core, they are read without splitting unless
    ``range_bytes`` is given.
    """
    if multiline is None:
        multiline = (
            not spark.read.text(path).filter(has_unclosed_quote_sql("value")).isEmpty()
        )
    options = {
        "escape": '"',
        # Defaults to the NUL character, which would then be dropped from quoted values.
        "charToEscapeQuoteEscaping": '"',
        "multiLine": str(multiline).lower(),
        "mode": "FAILFAST",
        # Use a random sentinel: with the default, quoted empty strings are also read as null.
        "nullValue": uuid.uuid4().hex,
    }
    range_size = (
        choose_range_size(spark, path, range_bytes or BYTES_PER_TASK)
        if multiline
        else None
    )
    has_large_file = multiline and csv_ranges.can_split(spark, path, range_size)
    if has_large_file and (range_bytes or csv_ranges.should_split(spark, path)):
        df = csv_ranges.read_in_ranges(
            spark, path, range_size, options, infer_types=types is None
        )
    else:
        df = spark.read.options(**options).csv(
            path, header=True, inferSchema=types is None, enforceSchema=False
        )
    if types is None:
        return df
    df = normalize_column_names(df, types)
    return df.selectExpr(
        *(_strict_cast_sql(name, types.get(name, "string")) for name in df.columns)
    )


def read_parquet_or_csv(
    spark: SparkSession,
    path: str,
    types: Mapping[str, str],
    *,
    multiline: bool | None = None,
) -> DataFrame:
    """Read ``path`` as Parquet if it is or contains Parquet files, otherwise as CSV with headers."""
    if _is_parquet(spark, path):
        return normalize_column_names(spark.read.parquet(path), types)
    return read_csv(spark, path, types, multiline=multiline)


def column_names(spark: SparkSession, path: str) -> list[str]:
    """Return the column names of a :func:`read_parquet_or_csv` input before normalization."""
    if _is_parquet(spark, path):
        return spark.read.parquet(path).columns
    return spark.read.csv(path, header=True, escape='"').columns


def _write_files(rows: DataFrame, path: str, header: bool = True) -> None:
    rows.write.csv(
        path,
        mode="overwrite",
        header=header,
        escape='"',
        lineSep="\n",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def _write_one_file(rows: DataFrame, folder: Path) -> None:
    """Write and concatenate part files in a sibling staging directory before replacing any existing output."""

    def write_parts(df: DataFrame, output_dir: Path, header: bool) -> list[Path]:
        _write_files(df, f"file:{output_dir}", header)
        return sorted(output_dir.glob("part-*"))

    staging_dir = folder.with_name(f".{folder.name}.{uuid.uuid4().hex}")
    staging_dir.mkdir(parents=True)
    try:
        parts = write_parts(rows.limit(0), staging_dir / "header", True) + write_parts(
            rows, staging_dir / "rows", False
        )
        _concatenate_parts(rows.sparkSession, parts, staging_dir / "whole")
        # Let Spark overwrite the existing output and name the file. Its checksum covers only the header, so delete it.
        (output_file,) = write_parts(rows.limit(0), folder, True)
        output_file.with_name(f".{output_file.name}.crc").unlink(missing_ok=True)
        (staging_dir / "whole").replace(output_file)
    finally:
        shutil.rmtree(staging_dir, ignore_errors=True)


def _concatenate_parts(
    spark: SparkSession, parts: Sequence[Path], output_file: Path
) -> None:
    """Concatenate part files in parallel, with one task copying each part to its byte offset in the output."""
    *offsets, total_size = accumulate(
        (part.stat().st_size for part in parts), initial=0
    )
    with output_file.open("xb") as target:
        target.truncate(total_size)

    def copy_part(row: Row) -> None:
        with parts[row.id].open("rb") as source, output_file.open("r+b") as target:
            target.seek(offsets[row.id])
            shutil.copyfileobj(source, target)

    spark.range(0, len(parts), numPartitions=len(parts)).foreach(copy_part)


def _is_parquet(spark: SparkSession, path: str) -> bool:
    return (files.first_data_file(spark, path) or "").endswith(".parquet")


def _strict_cast_sql(name: str, dtype: str) -> str:
    column = quoted(name)
    if dtype == "string":
        return column
    # Tools that represent missing values as NaN write integers as floats, e.g. 3.0.
    without_zero_fraction = rf"regexp_replace({column}, '\\.0*$', '')"
    error_message = f"concat({literal(f'column {name} holds a value that is no {dtype}: ')}, {column})"
    return (
        f"IF(trim({column}) != '', coalesce(try_cast({column} AS {dtype}), "
        f"try_cast({without_zero_fraction} AS {dtype}), raise_error({error_message})), NULL) AS {column}"
    )
