"""The operators over whole tables: each function takes the session and a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playstats.llm import (decontamination, fill_in_middle, filter_audit, language, lines, mixing, neighbours, quality,
                           sharding, simhash, token_counts, token_files)
from playstats.sources.storage import new_run_dir


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out() -> Column:
    """Whether a document is kept from learning, which a third are."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all documents into token files and list, from these, where each document lies."""
    path = new_run_dir(spark, "token-files")
    token_files.write_token_files(_table(spark, data_dir, "documents"), path, _tokenizer("byte_bpe_50k.json"))
    return token_files.with_ids_checksum(token_files.read_token_files(spark, path))


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and place of every document in a uniform shuffle into eight shards of equal row counts."""
    text = F.col("text")
    docs = _table(spark, data_dir, "documents").select(
        F.col("doc_id").cast("long"), sharding.text_size(text).alias("size"),
        F.crc32(F.coalesce(text, F.lit(""))).alias("text_crc32"), F.lit("rows").alias("law"))
    return sharding.shuffle_into_shards(docs).withColumn("grown_shard", F.lit(None).cast("int"))


def document_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, by profiles learnt from two thirds of the labelled ones."""
    docs = _table(spark, data_dir, "documents")
    profiles = language.learn_profiles(docs.where(~held_out()))
    return language.predict_language(docs, profiles).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and group of near duplicates of every document."""
    groups = simhash.near_duplicate_groups(_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", simhash.fingerprint_text(F.col("fingerprint")))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return neighbours.nearest_neighbours(_table(spark, data_dir, "embeddings"), "vec_id % 20 = 0", k=20)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learnt from two thirds of the labelled ones."""
    scored = quality.score_quality(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"), ~held_out())
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix by source weights takes."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "source")
    sizes = mixing.source_sizes(docs)
    targets = mixing.source_targets(sizes)
    counted = mixing.with_copies(docs, F.array("source"), targets)
    rows = spark.createDataFrame([(s, sizes[s], targets[s]) for s in sizes], "of string, source_size long, target double")
    size = mixing.word_count(F.col("text"))
    return (counted.join(F.broadcast(rows), F.col("source").eqNullSafe(F.col("of")))
            .select(F.col("doc_id").cast("long"), size.alias("size"), "source_size", "target",
                    (size * F.col("copies")).alias("taken")))


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in documents."""
    return decontamination.find_benchmark_overlaps(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of every document that repeat an earlier line of the corpus."""
    return lines.repeated_lines(_table(spark, data_dir, "documents"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, and whether it passes a context of 4,096."""
    counted = token_counts.with_prefix_counts(_table(spark, data_dir, "documents"), _tokenizer("piece_bpe_32k.model"))
    n = token_counts.tokens_of(F.col("prefix_tokens"))
    return counted.select("doc_id", "n_bytes", n.alias("n_tokens"), (n > 4096).alias("over_limit"))


def documents_with_middle_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document rearranged for fill-in-the-middle training, and put back, as digests."""
    out = fill_in_middle.rearranged(_table(spark, data_dir, "documents"))
    back = fill_in_middle.restored(F.col("text"), F.col("form"))
    return out.select("doc_id", F.col("units").alias("n"), "form", "prefix_chars", "middle_chars",
                      F.sha2("text", 256).alias("output_sha256"), F.sha2(back, 256).alias("restored_sha256"))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five quality filters remove from each source, for every order in which they may run."""
    counts = filter_audit.failure_counts(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))
    return filter_audit.audit(counts)
