"""Document keys and key-based filtering that tolerate null or duplicate ids."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import isnull, struct, xxhash64


def document_key() -> Column:
    """Return a composite key of the document id and text hash. Keys sort by id, with nulls last."""
    key = struct(isnull("doc_id"), "doc_id", xxhash64("text"))
    return key.cast("struct<unnamed:boolean, doc_id:bigint, text_hash:bigint>")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def filter_documents_by_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one row of `docs` per `document_key` in the single-column `keys`. The texts are shuffled once."""
    key_col = unique_column_name(docs, "key")
    return (
        docs.withColumn(key_col, document_key())
        .dropDuplicates([key_col])
        .join(keys.toDF(key_col), key_col, "left_semi")
        .drop(key_col)
    )
