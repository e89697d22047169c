"""Read and write datasets: directories of Parquet, U+0001-delimited text or CSV part files."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lakeferry.sources.storage import Folder, escape_glob
from lakeferry.sources.text import FIELD_SEPARATOR, read_text, write_text

PARQUET = "parquet"
DELIMITED = "delimited"
CSV = "csv"
FORMATS = (PARQUET, DELIMITED, CSV)

_SEPARATORS = {DELIMITED: FIELD_SEPARATOR, CSV: ","}
_SPARK_FILE_PREFIXES = ("part-", "_SUCCESS", "_temporary", "spark-staging")


def write_dataset(
    rows: DataFrame,
    path: str,
    data_format: str = PARQUET,
    check: Callable[[DataFrame], object] | None = None,
) -> DataFrame:
    """Write or overwrite a dataset and return a DataFrame of the written data.

    An existing dataset is replaced only after the new one is fully written and `check` has run on it without raising.
    Raises FileExistsError if the path contains anything other than Spark output files.
    """
    spark = rows.sparkSession
    folder = Folder(rows.sparkSession, path)
    existing_files = folder.names()
    if unexpected_files := [
        name
        for name in existing_files
        if not name.lstrip(".").startswith(_SPARK_FILE_PREFIXES)
    ]:
        raise FileExistsError(
            f"{path} is not a dataset: it holds {unexpected_files[0]}"
        )
    if existing_files or check:
        parent_path, _, name = folder.qualified().rpartition("/")
        parent = Folder(spark, parent_path)
        with parent.draft() as staging_name:
            staged_df = write_dataset(rows, parent / staging_name, data_format)
            if check:
                check(staged_df)
            parent.replace(staging_name, name)
    elif data_format == PARQUET:
        rows.write.parquet(path, mode="append")
    else:
        write_text(rows, path, _SEPARATORS[data_format])
    return read_dataset(spark, path, data_format, rows.schema)


def read_dataset(
    spark: SparkSession,
    paths: str | list[str],
    data_format: str = PARQUET,
    schema: StructType | str | None = None,
    one_record_per_line: bool = False,
) -> DataFrame:
    """Read all files in `paths`. See `read_text` for how `schema` and `one_record_per_line` apply to text formats."""
    paths = [paths] if isinstance(paths, str) else paths
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    if data_format == PARQUET:
        return (spark.read.schema(schema) if schema else spark.read).parquet(
            *map(escape_glob, paths)
        )
    return read_text(
        spark, paths, _SEPARATORS[data_format], schema, one_record_per_line
    )
