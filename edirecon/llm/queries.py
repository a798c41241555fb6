"""Each corpus operation applied to the tables of a data folder, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edirecon.llm import (byte_bpe, decontamination, exact_dedup, html_text, language_model, packing, pii, repeated_strings, simhash,
                          token_alignment, token_counts, toxicity)
from edirecon.llm.tables import keep, read

CONTEXT_TOKENS = 2048
SHINGLE_WORDS = 4
SIMHASH_BITS = 4


def in_fold(fold: int, folds: int) -> Column:
    """Whether a document belongs to the fold, by the CRC-32 of its id as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document: fingerprints of 4-word shingles within 4 bits."""
    return simhash.near_duplicates(read(spark, data_dir, "documents"), SHINGLE_WORDS, SIMHASH_BITS)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, and whether it exceeds the context length."""
    counts = token_counts.count_tokens(read(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact-duplicate decision for every document, against a new digest index."""
    return exact_dedup.deduplicate(read(spark, data_dir, "documents"), exact_dedup.DigestIndex.fresh(spark))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that lie in ten-word windows of the benchmark."""
    return decontamination.benchmark_overlap(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return html_text.extract(read(spark, data_dir, "pages"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels outside the held-out quarter."""
    docs = read(spark, data_dir, "documents")
    held_out = in_fold(2, 4)
    model = toxicity.train(docs, read(spark, data_dir, "labels").where(~held_out))
    return toxicity.score(docs, model).select("doc_id", held_out.alias("held_out"), "score",
                                              (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training sequences of all documents; exact copies and documents of one source never share one."""
    return pack(read(spark, data_dir, "documents"))


def pack(docs: DataFrame) -> DataFrame:
    """Pack documents into sequences of the context length; copies are told by a hash of their text."""
    counts = token_counts.count_tokens(docs.withColumn("cluster", F.xxhash64(F.lower("text"))),
                                       tokenizer_file("word_bpe_49k.json"), carry=("doc_id", "source", "cluster"))
    return packing.pack_documents(keep(counts, "token-counts"), CONTEXT_TOKENS)


def repeated_strings_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the 50-byte strings that earlier documents hold."""
    return repeated_strings.remove_repeats(read(spark, data_dir, "documents"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document."""
    return pii.find_personal_data(read(spark, data_dir, "documents"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under models that learn from all but a held-out tenth."""
    held_out = in_fold(0, 10)
    scores = language_model.score(read(spark, data_dir, "documents"), ~F.coalesce(held_out, F.lit(False)))
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a sentence-piece vocabulary lie over each other in every document."""
    return token_alignment.align_tokens(read(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"),
                                        tokenizer_file("piece_bpe_32k.model"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to."""
    decoded = byte_bpe.encode(read(spark, data_dir, "documents"), tokenizer_file("byte_bpe_multi_50k.tiktoken"), check=True)
    return decoded.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def run_digests(collapsed: DataFrame) -> DataFrame:
    """Most repetitive run of every document of :func:`periodic_runs.collapse_runs`, and digests of its runs and text."""
    more = "case when best is null or run.length * best.period > best.length * run.period then run else best end"
    none = "cast(null as struct<start:bigint,length:bigint,period:bigint>)"
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return collapsed.withColumn("best", F.expr(f"aggregate(runs, {none}, (best, run) -> {more})")).select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
