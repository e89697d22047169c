"""Lossless reading and writing of delimited text files with headers.

Null is written as an empty field and the empty string as `""`. Fields containing the separator, a quote
or a line break are quoted, and embedded quotes are doubled. Binary values are hex-encoded.
"""

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    isnull,
    lit,
    nullif,
    regexp_replace,
    unhex,
    when,
)
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

from lakeferry.functions.values import quoted_col
from lakeferry.sources.storage import escape_glob

FIELD_SEPARATOR = "\x01"

_WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    # Cap the file size: files with multiline fields aren't splittable, so each is read by a single task.
    "maxRecordsPerFile": 1_000_000,
}
# In a single-column table, null would be an empty line, which readers skip, so this marker is written instead.
# Values that look like the marker are escaped with an extra backslash.
_SINGLE_COLUMN_NULL_MARKER = r"\N"


def write_text(df: DataFrame, path: str, separator: str) -> None:
    """Write part files, each with a header, to the empty folder `path`."""
    df = _convert_binary_columns(df, df.schema, F.hex)
    if len(df.columns) == 1:
        escaped = regexp_replace(df[0].try_cast("string"), r"\A(?=\\+N\z)", r"\\")
        df = df.select(
            coalesce(escaped, lit(_SINGLE_COLUMN_NULL_MARKER)).alias(df.columns[0])
        )
    df.write.options(sep=separator, **_WRITE_OPTIONS).csv(path, mode="append")


def read_text(
    spark: SparkSession,
    paths: list[str],
    separator: str,
    schema: StructType | None,
    single_line: bool = False,
) -> DataFrame:
    """Read delimited files, validating headers and values against `schema`. Without one, all columns are strings.

    A line break inside a field can only be distinguished from a record boundary by parsing from the start, so
    each file is read by one task. Set `single_line` if no record spans lines, so that large files can be split.
    """
    escaped_paths = [escape_glob(path) for path in paths]
    reader = _create_csv_reader(spark, separator, single_line).options(
        header=True, enforceSchema=False, mode="FAILFAST"
    )
    schema = schema or reader.csv(escaped_paths).schema
    if len(schema) == 1:
        (field,) = schema
        raw_df = reader.schema(StructType([StructField(field.name, StringType())])).csv(
            escaped_paths
        )
        unescaped = regexp_replace(
            nullif(raw_df[0], lit(_SINGLE_COLUMN_NULL_MARKER)), r"\A\\(?=\\+N\z)", ""
        )
        df = raw_df.select(unescaped.cast(field.dataType).alias(field.name))
    else:
        df = reader.schema(schema).csv(escaped_paths)
    return _convert_binary_columns(
        df, schema, lambda column: unhex(column.cast("string"))
    )


def read_records(spark: SparkSession, path: str, num_fields: int) -> DataFrame:
    """Read every U+0001-delimited record, including headers, into the array column `fields`.

    The array is null for records that don't have exactly `num_fields` fields.
    """
    names = [f"field{i}" for i in range(num_fields)]
    reader = _create_csv_reader(spark, FIELD_SEPARATOR).schema(
        ", ".join(f"{name} string" for name in [*names, "broken"])
    )
    records_df = reader.csv(escape_glob(path), columnNameOfCorruptRecord="broken")
    return records_df.select(when(isnull("broken"), array(*names)).alias("fields"))


def _create_csv_reader(
    spark: SparkSession, separator: str, single_line: bool = False
) -> DataFrameReader:
    # Spark reads an unquoted empty field as `nullValue`, then converts every `nullValue` to null. A random
    # sentinel that matches no real value preserves `""`, `NA` and `\N`.
    return spark.read.options(
        sep=separator, escape='"', multiLine=not single_line, nullValue=uuid.uuid4().hex
    )


def _convert_binary_columns(
    df: DataFrame, schema: StructType, convert: Callable[[Column], Column]
) -> DataFrame:
    converted = {
        field.name: convert(quoted_col(field.name))
        for field in schema
        if field.dataType == BinaryType()
    }
    return df.withColumns(converted) if converted else df
