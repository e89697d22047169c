"""Column expressions for file paths and the data lake's directory layout."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    left,
    length,
    lit,
    octet_length,
    regexp_replace,
    replace,
    sha2,
    substring_index,
    when,
)

from lakeferry.functions.values import as_column

LAKE_ROOT = "/lake"
MAINTENANCE_FOLDER = "#MAINTENANCE"
_MAX_NAME_BYTES = 255
_TRUNCATED_PREFIX_CHARS = 40


def file_name(path: Column | str) -> Column:
    """Return the part of the path after the last slash."""
    return substring_index(path, "/", -1)


def parent_dir(path: Column | str) -> Column:
    """Return the part of the path before the last slash."""
    return _substring_before_last(path, "/")


def file_stem(name: Column | str) -> Column:
    """Return the part of the file name before the last dot."""
    return _substring_before_last(name, ".")


def file_extension(name: Column | str) -> Column:
    """Return the part of the file name after the last dot, or null if there is no dot."""
    return when(as_column(name).contains("."), substring_index(name, ".", -1))


def join_path(base: Column | str, *segments: Column | str) -> Column:
    """Join path segments with slashes. Return null if any segment is null."""
    return concat(base, *(concat(lit("/"), segment) for segment in segments))


def date_partition_path(date_col: Column | str) -> Column:
    """Format a date or `timestamp_ntz` as a yyyy/MM/dd partition path."""
    return replace(as_column(date_col).cast("date").cast("string"), lit("-"), lit("/"))


def sanitize_path_segment(name: Column | str) -> Column:
    """Convert an untrusted name to a single safe path segment.

    Names that exceed the file system's length limit or allow path traversal become a truncated prefix plus a hash.
    """
    name = as_column(name)
    is_unsafe = (
        name.isin("", ".", "..")
        | name.rlike(r"[/\x00]")
        | (octet_length(name) > _MAX_NAME_BYTES)
    )
    prefix = regexp_replace(left(name, lit(_TRUNCATED_PREFIX_CHARS)), r"[/\x00]", "_")
    return when(is_unsafe, concat(prefix, lit("~"), sha2(name, 256))).otherwise(name)


def _substring_before_last(text: Column | str, delimiter: str) -> Column:
    return left(text, length(text) - length(substring_index(text, delimiter, -1)) - 1)
