"""From raw documents to packed training sequences.

Each stage works on all that the stage before it kept, written as Parquet below the
shared checkpoint folder and read again, so a lost executor never repeats an earlier stage. All stages
but the last return documents with their columns unchanged:

1. toxicity: documents that the classifier rejects go;
2. exact duplicates: one of each group of equal texts stays, that with the greatest doc_id;
3. near duplicates: one of each SimHash group stays, that with the smallest doc_id;
4. benchmark overlap: documents that hold ten consecutive words of a benchmark item go;
5. packing: the rest is packed into sequences of the context length.

Documents with a null or empty text pass the filters like any other text; rows without
doc_id are never dropped by stages 2 to 4, which decide by id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from edirecon.llm import decontamination, exact_dedup, queries, simhash, toxicity
from edirecon.llm.tables import keep, read, without_ids


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    labels = read(spark, data_dir, "labels").where(~queries.in_fold(2, 4))
    return toxicity.acceptable(docs, toxicity.train(docs, labels))


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return exact_dedup.without_copies(docs, exact_dedup.DigestIndex.fresh(spark))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    groups = simhash.near_duplicates(docs, queries.SHINGLE_WORDS, queries.SIMHASH_BITS)
    return without_ids(docs, groups.where("component_id != doc_id").select("doc_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    overlap = decontamination.benchmark_overlap(docs, read(spark, data_dir, "benchmark"))
    return without_ids(docs, overlap.where("contaminated").select("doc_id"))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return queries.pack(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_exact_duplicates),
    ("near duplicates", drop_near_duplicates),
    ("benchmark overlap", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder; returns the packed sequences."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
