"""Exact de-duplication against a persistent index of text digests.

The index is a table bucketed and sorted by digest. A new batch of documents is
reduced to one row per digest, the digests that the index lacks are found with a
sort-merge anti-join (the index side is neither shuffled nor sorted again), and
appended. Everything runs on built-in DataFrame operations.

Texts are equal when they are identical after lower-casing A-Z; a null text
counts as empty. Of equal texts in one batch the row with the greatest doc_id
stays; a text that an earlier batch brought stays with the row of that batch.
Rows that repeat a doc_id and its text share one decision. Rows without doc_id
only stay where no equal text has one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edirecon.llm.tables import keep, without_ids
from edirecon.plans.warehouse import scratch_root

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def text_digest(text: Column) -> Column:
    """SHA-256 (32 bytes) of the text with A-Z in lower case."""
    return F.unhex(F.sha2(F.translate(F.coalesce(text, F.lit("")), UPPER, UPPER.lower()).cast("binary"), 256))


class DigestIndex:
    """Digests seen so far with the document that stays for each and its number of copies."""

    def __init__(self, spark: SparkSession, path: str, buckets: int = 64):
        """Open the index stored at ``path``, or start an empty one there.

        ``buckets`` must be the same each time; choose it so that a bucket of
        the final index (about 60 bytes a distinct text) fits in a task.
        """
        self.spark, self.path, self.buckets = spark, path, buckets
        self.table = "digest_index_" + uuid.uuid5(uuid.NAMESPACE_URL, path).hex
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table} (digest BINARY, keep_id BIGINT, group_size BIGINT) "
            f"USING parquet CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}'")

    @classmethod
    def fresh(cls, spark: SparkSession, buckets: int = 64) -> DigestIndex:
        """A new index below the shared checkpoint folder."""
        return cls(spark, f"{scratch_root(spark)}/digests-{uuid.uuid4().hex[:12]}", buckets)

    def missing(self, groups: DataFrame) -> DataFrame:
        """Rows of ``groups`` (one per digest) whose digest the index lacks."""
        return groups.hint("merge").join(self.spark.table(self.table), "digest", "left_anti")

    def append(self, groups: DataFrame) -> None:
        """Add one row per digest."""
        (groups.select("digest", "keep_id", "group_size").repartition(self.buckets, "digest")
         .write.mode("append").format("parquet").option("path", self.path)
         .bucketBy(self.buckets, "digest").sortBy("digest").saveAsTable(self.table))

    def rows(self) -> DataFrame:
        """All rows, read as plain files: a join with them may then split a digest that many
        documents share, which the fixed buckets would not allow."""
        return self.spark.read.schema("digest binary, keep_id bigint, group_size bigint").parquet(self.path)


def deduplicate(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    Adds the new texts to ``index``. ``group_size`` counts the copies in the batch
    that brought the text.
    """
    digests = keep(docs.select("doc_id", text_digest(docs["text"]).alias("digest")), "text-digests")
    groups = digests.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    index.append(index.missing(groups))
    found = index.rows().withColumnRenamed("digest", "known")
    return (digests.join(found, digests["digest"] == found["known"])
            .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                    F.lower(F.hex("digest")).alias("text_sha256")))


def without_copies(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """``docs`` without the documents whose text another one stands for; columns stay as they are.

    Of rows that repeat both doc_id and text one stays.
    """
    decisions = keep(deduplicate(docs, index), "exact-duplicates")
    repeated = decisions.where("kept and group_size > 1").groupBy("doc_id", "text_sha256").count().where("count > 1")
    if not repeated.isEmpty():
        docs = docs.dropDuplicates(["doc_id", "text"])
    return without_ids(docs, decisions.where("not kept").select("doc_id"))
