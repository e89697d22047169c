"""Exact deduplication against a persistent index of SHA-256 digests, using only built-in Spark functions."""

import hashlib
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, sha2, unhex

from lakeferry.llm.documents import document_key, filter_documents_by_keys
from lakeferry.operators.joins import lookup_join
from lakeferry.sources.storage import Folder
from lakeferry.workspace import materialize_as_parquet

_LAYOUT_FILE = "layout.json"


class DigestIndex:
    """Persistent index that maps the digest of every text seen so far to the id of its canonical document.

    The index is a Parquet table under `path`, bucketed and sorted by digest. Incoming digests are repartitioned to
    match and sort-merge joined with it, so the index itself is never shuffled or rewritten. Later sessions can open
    it by path; concurrent writers are not supported. `buckets` is fixed at creation and defaults to the session's
    shuffle partition count. Allow roughly one bucket per ten million texts.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        folder = Folder(spark, path)
        if _LAYOUT_FILE not in folder:
            layout = {
                "buckets": buckets
                or int(spark.conf.get("spark.sql.shuffle.partitions"))
            }
            folder.create_text(_LAYOUT_FILE, json.dumps(layout))
        self.buckets = int(json.loads(folder.read_text(_LAYOUT_FILE))["buckets"])
        if buckets not in (None, self.buckets):
            raise ValueError(f"the index at {path} has {self.buckets} buckets")
        location = f"{folder.qualified()}/digests"
        self._spark = spark
        self._table = (
            f"digest_index_{hashlib.sha256(location.encode()).hexdigest()[:24]}"
        )
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._table} (digest BINARY, keep_id BIGINT) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION {{location}}",
            location=location,
        )

    def entries(self) -> DataFrame:
        """Refresh the table and return its current `digest` and `keep_id` rows."""
        self._spark.catalog.refreshTable(self._table)
        return self._spark.table(self._table)

    def add(self, docs: DataFrame) -> DataFrame:
        """Append new digests to the index and resolve each row to the canonical document for its text.

        Returns doc_id, its document `key`, keep_id, group_size (the number of rows in `docs` with that text), kept
        and digest. Texts are compared byte for byte, with null treated as empty. An indexed text retains its
        canonical document; for a new text, the largest id is chosen. The call is therefore idempotent and safe to
        retry after a failure. A null id is canonical only if the text has no other id, and duplicate rows all get
        the same result.
        """
        digest = unhex(sha2(coalesce("text", lit("")), 256))
        digests = materialize_as_parquet(
            docs.select(document_key().alias("key"), digest.alias("digest")), "digests"
        )
        groups = digests.groupBy("digest").agg(
            F.max("key.doc_id").alias("keep_id"), count("*").alias("group_size")
        )
        groups = materialize_as_parquet(groups, "digests")
        self._append(groups.select("digest", "keep_id"))
        canonical_ids = self._merged(groups.drop("keep_id"), "inner")
        is_canonical = col("key.doc_id").eqNullSafe(col("keep_id"))
        return lookup_join(digests, canonical_ids, ["digest"]).select(
            "key.doc_id",
            "key",
            "keep_id",
            "group_size",
            is_canonical.alias("kept"),
            "digest",
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """`add` the documents and return exactly one row per text whose canonical document is in `docs`."""
        canonical_keys = (
            self.add(docs)
            .filter("kept")
            .groupBy("digest")
            .agg(F.min("key").alias("key"))
        )
        return filter_documents_by_keys(docs, canonical_keys.select("key"))

    def compacted(self, path: str, buckets: int | None = None) -> "DigestIndex":
        """Write a compacted copy to `path` with one file per bucket. Each `add` appends another file per bucket."""
        compacted_index = DigestIndex(self._spark, path, buckets or self.buckets)
        compacted_index._append(self.entries())
        return compacted_index

    def _append(self, entries: DataFrame) -> None:
        self._merged(entries, "left_anti").write.insertInto(self._table)

    def _merged(self, df: DataFrame, how: str) -> DataFrame:
        return df.repartition(self.buckets, "digest").join(
            self.entries().hint("merge"), "digest", how
        )
