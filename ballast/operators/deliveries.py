"""Parse and validate delivered CSV files, each with its own header.

Every function that takes ``files`` accepts either one row per file (``file_id``, ``delivered_at``,
``csv_text``) or one row per line, as read from a folder by :mod:`ballast.sources.delivery_folder`.

Line 1 is the header, and columns are matched by exact name. Fields are comma-separated, may be
double-quoted and are never trimmed. Quotes that close inside a field are treated as literal text.
Multiline values are not supported.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    expr,
    first,
    get,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
)

from ballast.functions import csv_text
from ballast.functions.sql_text import literal, quoted
from ballast.operators.columns import get_existing_columns
from ballast.operators.latest import get_latest_per_key
from ballast.operators.records import Field, project_with_pushdown_barrier
from ballast.sources.line_ranges import RANGE_KEY
from ballast.sources.workspace import materialize_with_aggregates

OK = "ok"
# Deduplication order: for each id, the line that sorts last by these columns is kept.
DELIVERY_ORDER = ("delivered_at", "file_id", "line_no")
LARGE_FILE_BYTES = 4 * 1024 * 1024
MAX_BROADCAST_RANGES = 500_000

_TYPES_NARROWEST_FIRST = ("int", "bigint", "double", "string")


@dataclass(frozen=True)
class DeliverySchema:
    """The fields to read from delivered files, and the names of the id and label columns."""

    fields: Sequence[Field]
    key: str
    label: str

    def holds_sql(self, column: str) -> str:
        """Return SQL that checks whether a file's ``header`` contains the source field for ``column``."""
        field_name = next(field.name for field in self.fields if field.column == column)
        return f"array_contains(header, {literal(field_name)})"

    def missing_sql(self) -> str:
        """Return SQL for a comma-separated list of the required fields missing from a file's ``header``."""
        required = ", ".join(
            literal(field.name) for field in self.fields if field.required
        )
        return f"concat_ws(',', filter(array({required}), name -> NOT array_contains(header, name)))"


def check_headers(files: DataFrame, schema: DeliverySchema) -> DataFrame:
    """Validate each file's header and report whether the file is usable for training, scoring or nothing."""
    headers_df = (
        files
        if _has_whole_files(files)
        else _summarize_ranges(files).filter("range_start = 0")
    )
    checks_df = _with_header(headers_df).selectExpr(
        "file_id",
        "size(header) AS n_columns",
        f"{schema.holds_sql(schema.key)} AS has_id",
        f"{schema.holds_sql(schema.label)} AS has_label",
        f"{schema.missing_sql()} AS missing_columns",
    )
    usable_for_sql = "CASE WHEN missing_columns != '' THEN 'nothing' WHEN has_label THEN 'training' ELSE 'scoring' END"
    return checks_df.withColumn("usable_for", expr(usable_for_sql))


def parse_lines(files: DataFrame, schema: DeliverySchema) -> DataFrame:
    """Parse each non-empty data line into its source location, ``line``, ``status``, ``has_label`` and fields.

    The status is ``bad_header`` (a required column is missing), ``bad_shape`` (malformed quoting or
    a field count that differs from the header's), ``bad_value`` (a field cannot be cast to its type)
    or ``ok``. Fields are null if they are empty, absent or on a line that is not ``ok``.
    """
    field_names_sql = ", ".join(literal(field.name) for field in schema.fields)
    lines_df = _extract_data_lines(
        files,
        "size(header) AS n_columns",
        f"{schema.holds_sql(schema.label)} AS has_label",
        f"{schema.missing_sql()} = '' AS header_ok",
        f"transform(array({field_names_sql}), name -> INT(array_position(header, name)) - 1) AS positions",
    )
    unquoted_df = lines_df.selectExpr(
        "*",
        *(
            f"nullif({csv_text.unquote_sql(f'get(raw_fields, positions[{i}])')}, '') AS text_{i}"
            for i in range(len(schema.fields))
        ),
    )
    typed_df = unquoted_df.selectExpr(
        "*",
        *(
            f"{csv_text.try_cast_sql(f'text_{i}', f.dtype)} AS value_{i}"
            for i, f in enumerate(schema.fields)
        ),
    )
    cast_failed_sql = " OR ".join(
        f"(text_{i} IS NOT NULL AND value_{i} IS NULL)"
        for i in range(len(schema.fields))
    )
    status_sql = (
        f"CASE WHEN NOT header_ok THEN 'bad_header' WHEN NOT well_shaped THEN 'bad_shape' "
        f"WHEN {cast_failed_sql} THEN 'bad_value' ELSE '{OK}' END"
    )
    metadata_cols = ["file_id", "delivered_at", "line_no", "line", "has_label"]
    value_exprs = {field.column: f"value_{i}" for i, field in enumerate(schema.fields)}
    return project_with_pushdown_barrier(
        typed_df, metadata_cols, {"status": status_sql, **value_exprs}
    ).selectExpr(
        *metadata_cols,
        "status",
        *(
            f"IF(status = '{OK}', {quoted(name)}, NULL) AS {quoted(name)}"
            for name in value_exprs
        ),
    )


def get_latest_valid_lines(lines_df: DataFrame, key: str) -> DataFrame:
    """Return the most recently delivered valid line for each non-null id."""
    valid_df = lines_df.filter((col("status") == OK) & col(key).isNotNull())
    return get_latest_per_key(valid_df.drop("line", "status"), [key], DELIVERY_ORDER)


def infer_column_types(files: DataFrame) -> DataFrame:
    """Infer the narrowest type for each column of each file, and count its non-empty and empty values.

    Malformed lines and repeated headers are ignored. A column with no values is inferred as string.
    """
    # Headers can be arbitrarily long, so compare each line against the header's hash instead of a copy.
    lines_df = _extract_data_lines(
        files,
        "size(header) AS n_columns",
        "xxhash64(header_line) AS header_digest",
        first_line=1,
    )
    include_line_sql = (
        "well_shaped AND (line_no = 1 OR xxhash64(line) != header_digest)"
    )
    fields_df = lines_df.selectExpr(
        "file_id",
        "line_no",
        f"posexplode(IF({include_line_sql}, raw_fields, NULL)) AS (position, raw)",
    )
    unquoted_df = fields_df.withColumn("field", expr(csv_text.unquote_sql("raw")))
    unquoted_df = unquoted_df.withColumn(
        "text", expr("IF(line_no > 1, nullif(field, ''), NULL)")
    )
    type_cases_sql = " ".join(
        f"WHEN {csv_text.try_cast_sql('text', dtype)} IS NOT NULL THEN {width}"
        for width, dtype in enumerate(_TYPES_NARROWEST_FIRST)
    )
    # Only the header row has a name, so each column yields one group for its values and one for its name.
    stats_df = unquoted_df.groupBy(
        "file_id", "position", expr("IF(line_no = 1, field, NULL) AS name")
    ).agg(
        expr(f"max(CASE {type_cases_sql} END) AS width"),
        count("text").alias("n_values"),
        expr("count_if(line_no > 1 AND text IS NULL) AS n_empty"),
    )
    inferred_type = get(lit(list(_TYPES_NARROWEST_FIRST)), F.max("width"))
    return stats_df.groupBy("file_id", (col("position") + 1).alias("column_no")).agg(
        F.max("name").alias("column_name"),
        coalesce(inferred_type, lit("string")).alias("inferred_type"),
        *(F.sum(name).alias(name) for name in ("n_values", "n_empty")),
    )


def _has_whole_files(files: DataFrame) -> bool:
    return "csv_text" in files.columns


def _with_header(files: DataFrame) -> DataFrame:
    """Parse ``header_line`` into a ``header`` array, which is empty if the line is empty or badly quoted."""
    if _has_whole_files(files):
        files = files.withColumn(
            "header_line", expr(csv_text.first_line_sql("csv_text"))
        )
    raw_names_sql = csv_text.split_raw_fields_sql("header_line")
    is_valid_sql = f"header_line != '' AND {csv_text.is_well_quoted_sql('header_line', raw_names_sql)}"
    names_sql = f"transform({raw_names_sql}, raw -> {csv_text.unquote_sql('raw')})"
    return files.withColumn("header", expr(f"IF({is_valid_sql}, {names_sql}, array())"))


def _extract_data_lines(
    files: DataFrame, *header_exprs: str, first_line: int = 2
) -> DataFrame:
    """Return ``line_no``, ``line``, ``raw_fields``, ``well_shaped`` and ``header_exprs`` per non-empty line."""
    line_filter = f"line_no >= {first_line} AND line != ''"
    lines_df = (
        _split_files_into_lines(files, header_exprs, line_filter)
        if _has_whole_files(files)
        else _add_line_numbers(files, header_exprs).filter(line_filter)
    )
    well_shaped_sql = f"{csv_text.is_well_quoted_sql('line', 'raw_fields')} AND size(raw_fields) = n_columns"
    return lines_df.withColumn(
        "raw_fields", expr(csv_text.split_raw_fields_sql("line"))
    ).withColumn("well_shaped", expr(well_shaped_sql))


def _split_files_into_lines(
    files: DataFrame, header_exprs: Sequence[str], line_filter: str
) -> DataFrame:
    """Explode whole files into lines. Only lines from large files are repartitioned before parsing."""
    with_header_df = _with_header(files).selectExpr(
        *get_existing_columns(files, ["file_id", "delivered_at"]),
        "csv_text",
        *header_exprs,
    )
    metadata_cols = [name for name in with_header_df.columns if name != "csv_text"]

    def explode_lines(df: DataFrame) -> DataFrame:
        lines_df = df.selectExpr(
            *metadata_cols,
            f"posexplode({csv_text.split_lines_sql('csv_text')}) AS (i, line)",
        )
        return lines_df.selectExpr(*metadata_cols, "i + 1 AS line_no", "line").filter(
            line_filter
        )

    is_large = octet_length("csv_text") > LARGE_FILE_BYTES
    repartitioned_df = explode_lines(with_header_df.filter(is_large)).repartition(
        "file_id", "line_no"
    )
    return explode_lines(with_header_df.filter(~is_large)).unionByName(repartitioned_df)


def _add_line_numbers(lines_df: DataFrame, header_exprs: Sequence[str]) -> DataFrame:
    """Number each line from its position in its byte range plus the line count of the preceding ranges.

    Only one summary row per range is shuffled. If there are too many ranges to broadcast, the lines
    are shuffled by range, so a large file is still distributed across many tasks.
    """
    file_window = Window.partitionBy("file_id").orderBy("range_start")
    range_stats_df = _summarize_ranges(lines_df).withColumns(
        {
            "last_line_no": F.sum("n_lines").over(file_window),
            "header_line": first("header_line").over(file_window),
        }
    )
    ranges_df, metrics = materialize_with_aggregates(
        _with_header(range_stats_df).selectExpr(
            *RANGE_KEY,
            "last_line_no",
            "last_line_no - last_row AS shift",
            *header_exprs,
        ),
        n_ranges=count("*"),
        n_too_long=count_if(col("last_line_no") >= 2**31),
    )
    if metrics["n_too_long"]:
        raise ValueError("a delivered file has more lines than an integer can number")
    ranges_df = (
        broadcast(ranges_df)
        if metrics["n_ranges"] <= MAX_BROADCAST_RANGES
        else ranges_df
    )
    joined_df = _add_row_index(lines_df).join(ranges_df, RANGE_KEY)
    return joined_df.withColumn("line_no", expr("INT(row + shift)")).drop(
        "range_start", "row", "shift", "last_line_no"
    )


def _summarize_ranges(lines_df: DataFrame) -> DataFrame:
    """Return ``n_lines`` and ``last_row`` per range, plus ``header_line`` for each file's first range."""
    indexed_df = _add_row_index(lines_df).withColumn(
        "line", expr("IF(range_start = 0, line, NULL)")
    )
    return indexed_df.groupBy(*RANGE_KEY).agg(
        count("*").alias("n_lines"),
        F.max("row").alias("last_row"),
        min_by("line", "row").alias("header_line"),
    )


def _add_row_index(lines_df: DataFrame) -> DataFrame:
    """Add a ``row`` index that is consecutive within a partition and reproducible if the task is rerun."""
    return lines_df.withColumn("row", monotonically_increasing_id())
