"""Validate landed extracts against their control counts and the source catalog."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_join,
    array_max,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    get,
    isnotnull,
    lit,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from lakeferry.functions.parsing import with_pushdown_barrier, parse_unsigned_int
from lakeferry.functions.paths import LAKE_ROOT
from lakeferry.functions.values import zero_if_null
from lakeferry.operators.control import CONTROL_COLUMN
from lakeferry.operators.joins import lookup_join
from lakeferry.plans.lake.extracts import (
    field_text,
    one_row_per_line,
    raw_fields,
    with_headers,
)
from lakeferry.plans.lake.layout import list_extract_files
from lakeferry.sources.text import FIELD_SEPARATOR


def check_extracts(
    listing: DataFrame, column_catalog: DataFrame, lake_root: str = LAKE_ROOT
) -> DataFrame:
    """Validate the header, row count and required fields of each extract, returning one row per extract.

    An extract is compared with the latest catalog scan on or before its load date. A line is valid if it has as
    many fields as the header and ends with a control count. Malformed content never makes the check itself fail.
    """
    files = list_extract_files(listing, lake_root).filter(isnotnull("load_date"))
    files_with_layout = lookup_join(
        _with_scan_date(files, column_catalog),
        _get_expected_layouts(column_catalog),
        {
            "scan_date": "scan_date",
            "schema_name": "table_schema",
            "entity_name": "table_name",
        },
    )
    actual_header = array_join(
        transform(raw_fields("header"), field_text), FIELD_SEPARATOR, ""
    )
    files_with_header = with_headers(files_with_layout).withColumns(
        {
            "header_ok": coalesce(actual_header == col("expected_header"), lit(False)),
            "width": size(raw_fields("header")),
        }
    )
    lines_by_file = _validate_lines(files_with_header).groupBy("file_path", "header_ok")
    counts = lines_by_file.agg(
        count("stated").alias("good_rows"),
        (count_if("is_line") - count("stated")).alias("bad_rows"),
        F.max("stated").alias("qc_count"),
        F.min("stated").alias("least_stated"),
        zero_if_null(F.sum(when(isnotnull("stated"), col("gaps")))).alias("gaps"),
    )
    good_rows = col("good_rows")
    header_ok = col("header_ok")
    counts_match = (zero_if_null("qc_count") == good_rows) & (
        zero_if_null("least_stated") == good_rows
    )
    return counts.withColumns(
        {
            "null_violations": when(header_ok, col("gaps")),
            "passed": header_ok
            & (col("bad_rows") == 0)
            & (col("gaps") == 0)
            & counts_match,
        }
    ).drop("least_stated", "gaps")


def _validate_lines(files: DataFrame) -> DataFrame:
    """Return each line's control count (`stated`, null if invalid) and number of empty required fields (`gaps`).

    A file with no data lines still produces one row.
    """
    lines = one_row_per_line(files.drop("header", "expected_header"), keep_files=True)
    control_count = when(
        size("fields") == col("width"),
        parse_unsigned_int(try_element_at("fields", lit(-1))),
    )
    return lines.withColumn("fields", with_pushdown_barrier(raw_fields("line"))).select(
        "file_path",
        "header_ok",
        isnotnull("fields").alias("is_line"),
        control_count.alias("stated"),
        size(F.filter("required", lambda index: get("fields", index) == "")).alias(
            "gaps"
        ),
    )


def _with_scan_date(files: DataFrame, column_catalog: DataFrame) -> DataFrame:
    """Add the latest `scan_date` on or before the load date. The collected array has at most one entry per day."""
    files_with_scans = files.withColumn(
        "scans", column_catalog.agg(collect_set("scan_date")).scalar()
    )
    effective_scan_date = array_max(
        F.filter("scans", lambda scan_date: scan_date <= col("load_date"))
    )
    return files_with_scans.withColumn("scan_date", effective_scan_date).drop("scans")


def _get_expected_layouts(column_catalog: DataFrame) -> DataFrame:
    """Return the expected header and the zero-based indices of the `required` fields for each scan and table."""
    columns = sort_array(
        collect_list(struct("ordinal_position", "column_name", "is_nullable"))
    )
    header_names = array_append(columns["column_name"], CONTROL_COLUMN)
    required_indices = transform(
        columns, lambda column, index: when(column["is_nullable"] == "NO", index)
    )
    return column_catalog.groupBy("scan_date", "table_schema", "table_name").agg(
        array_join(header_names, FIELD_SEPARATOR).alias("expected_header"),
        array_compact(required_indices).alias("required"),
    )
