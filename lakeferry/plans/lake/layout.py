"""Locate files using the lake's directory layout.

    <lake root>/<site>/raw/<yyyy/MM/dd>/<schema>/<entity>/<FULL or DELTA>/<name>.csv
    <lake root>/<site>/landing/<name>
    <lake root>/<site>/outbox/<name>

An extract is a single file with unquoted fields or, when written by `upload`, a folder of part files with quoted fields.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    get,
    isnotnull,
    lit,
    octet_length,
    split,
    struct,
    substr,
    substring_index,
    when,
)

from lakeferry.functions.parsing import parse_date
from lakeferry.functions.paths import LAKE_ROOT, file_name, parent_dir
from lakeferry.functions.text import regex_full_match
from lakeferry.sources.storage import SUPERSEDED_DIR

FULL = "FULL"
DELTA = "DELTA"
CSV_EXTENSION = ".csv"

_DATED_FOLDER_PATTERN = "[^/]+/raw/[0-9]{4}/[0-9]{2}/[0-9]{2}"
_EXTRACT_PATTERN = rf"{_DATED_FOLDER_PATTERN}(?:/[^/]+){{4}}\.csv"
_PART_FILE_PATTERN = "/part-[^/]+"


def list_dated_files(listing: DataFrame, lake_root: str = LAKE_ROOT) -> DataFrame:
    """Return `file_path` and `size_bytes` for the files under any date partition of a raw zone.

    In a storage listing, a folder of part files counts as one file, and drafts and superseded copies are excluded.
    """
    files = _filter_by_path_pattern(
        listing, lake_root, f"{_DATED_FOLDER_PATTERN}/.+"
    ).filter(~col("is_dir"))
    if "source" not in listing.columns:
        return files.select("file_path", "size_bytes")
    relative_path = _relative_path(lake_root)
    files = files.filter(
        ~regex_full_match(
            relative_path, f"{_DATED_FOLDER_PATTERN}/(?:{SUPERSEDED_DIR}/|_draft-).+"
        )
    )
    logical_path = when(
        regex_full_match(relative_path, f"{_EXTRACT_PATTERN}/[^/]+"),
        parent_dir("file_path"),
    ).otherwise(col("file_path"))
    return files.groupBy(logical_path.alias("file_path")).agg(
        F.sum("size_bytes").alias("size_bytes")
    )


def list_extract_files(listing: DataFrame, lake_root: str = LAKE_ROOT) -> DataFrame:
    """Return all readable extract files with metadata parsed from their paths. `load_date` is null for invalid dates.

    Part files are flagged as `quoted` and use their extract's `file_path`. Listings with inline bodies have no part files.
    """
    if "source" in listing.columns:
        files = _filter_by_path_pattern(
            listing, lake_root, f"{_EXTRACT_PATTERN}(?:{_PART_FILE_PATTERN})?"
        ).filter(~col("is_dir"))
        files = files.withColumn(
            "quoted", ~regex_full_match(_relative_path(lake_root), _EXTRACT_PATTERN)
        )
        logical_path = when(col("quoted"), parent_dir("file_path")).otherwise(
            col("file_path")
        )
        files = files.withColumn("file_path", logical_path)
    else:
        files = _filter_by_path_pattern(listing, lake_root, _EXTRACT_PATTERN).filter(
            isnotnull("body")
        )
        files = files.withColumns(
            {"quoted": lit(False), "size_bytes": octet_length("body")}
        )
    segments = split(_relative_path(lake_root), "/")
    return files.withColumns(
        {
            "site": get(segments, 0),
            "load_date": parse_date(array_join(F.slice(segments, 3, 3), "-")),
            "schema_name": get(segments, 5),
            "entity_name": get(segments, 6),
            "load_method": get(segments, 7),
        }
    )


def list_entity_files(
    listing: DataFrame,
    schema_name: str,
    entity_name: str,
    load_method: str,
    lake_root: str = LAKE_ROOT,
) -> DataFrame:
    """Return the `list_extract_files` rows for one entity across all sites and days."""
    path_suffix = "/" + build_extract_path(schema_name, entity_name, load_method)
    files = list_extract_files(
        listing.filter(col("file_path").contains(path_suffix)), lake_root
    )
    return files.filter(col("file_path").endswith(path_suffix))


def build_extract_path(schema_name: str, entity_name: str, load_method: str) -> str:
    """Return an extract's path relative to its date partition."""
    return f"{schema_name}/{entity_name}/{load_method}/{entity_name}{CSV_EXTENSION}"


def list_site_files(
    listing: DataFrame, folder: str, lake_root: str = LAKE_ROOT
) -> DataFrame:
    """Return the files directly under each site's `folder`, with their `site` and `file_name`."""
    files = _filter_by_path_pattern(listing, lake_root, f"[^/]+/{folder}/[^/]+").filter(
        ~col("is_dir")
    )
    site = substring_index(_relative_path(lake_root), "/", 1)
    return files.withColumns({"site": site, "file_name": file_name("file_path")})


def get_last_csv_per_folder(listing: DataFrame) -> DataFrame:
    """Return the lexicographically last file in each folder among those whose name contains `.csv`."""
    files = listing.filter(~col("is_dir") & col("file_path").contains("/"))
    candidates = files.withColumn("file_name", file_name("file_path")).filter(is_csv())
    return (
        candidates.groupBy(parent_dir("file_path").alias("folder"))
        .agg(
            F.max(struct("file_name", "size_bytes", "modified_at")).alias("last"),
            count("*").alias("candidates"),
        )
        .select("folder", "last.*", "candidates")
    )


def is_csv() -> Column:
    """Check whether `file_name` contains `.csv`. Partners add suffixes, so the extension may appear anywhere."""
    return col("file_name").contains(CSV_EXTENSION)


def _filter_by_path_pattern(
    listing: DataFrame, lake_root: str, pattern: str
) -> DataFrame:
    in_lake = col("file_path").startswith(f"{lake_root}/")
    return listing.filter(
        in_lake & regex_full_match(_relative_path(lake_root), pattern)
    )


def _relative_path(lake_root: str) -> Column:
    return substr("file_path", lit(len(lake_root) + 2))
