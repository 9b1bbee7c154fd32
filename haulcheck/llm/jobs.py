"""Entry points of the text jobs: functions of ``(spark, data_dir)`` with production parameters.

``data_dir`` is a folder with the tables ``documents``, ``pages`` and
``embeddings``, each as ``{table}.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_run_dir
from . import (exact_topk, hilbert_shards, host_quality, html_extract, minhash_dedup, packing, phrases,
               source_mixing, substring_dedup, token_blocks, token_counts, url_rules)
from .tokens import share_tokenizer

#: Host, path and verdict of the url rules in force.
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"),
             ("org", "/fr/", "allow")]


def _read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document, how many repeat an earlier document's 50-word passage, and the digest of the rest."""
    return substring_dedup.repeat_report(_read(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page, without menus, adverts, comments and other boilerplate."""
    return html_extract.extract_pages(_read(spark, data_dir, "pages"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures of every document and whether it and its source pass the rules."""
    return host_quality.quality_report(_read(spark, data_dir, "documents"))


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as compact token files; returns place, length and checksum of each document read back."""
    path = new_run_dir(spark, "tokens")
    token_blocks.write_token_files(_read(spark, data_dir, "documents"), path,
                                   share_tokenizer(spark, "word_bpe_49k.json"), end_id=1)
    return token_blocks.read_token_files(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words taken from each document so that every source reaches its target share."""
    return source_mixing.mixing_report(_read(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five vectors most similar to every fiftieth one, exactly."""
    return exact_topk.exact_top_k(_read(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of near-duplicate documents for every document; the first of each group is kept."""
    found = minhash_dedup.near_duplicates(_read(spark, data_dir, "documents"), shingle=3, threshold=0.85)
    return found.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document, cut along a curve through source, language and length."""
    return hilbert_shards.shard_report(_read(spark, data_dir, "documents"), shards=8)


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which url rule decides about each page, and whether it allows or blocks it."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(_read(spark, data_dir, "pages"), rules)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document's tokens in training sequences of at most 1024 tokens."""
    return packing.packing_report(_read(spark, data_dir, "documents"),
                                  share_tokenizer(spark, "byte_bpe_50k.json"), end_id=0)


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    return phrases.collocations(_read(spark, data_dir, "documents"), least=30, longest=4, top=2000)


def text_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 1024 tokens."""
    return token_counts.count_tokens(_read(spark, data_dir, "documents"), share_tokenizer(spark, "byte_bpe_50k.json"),
                                     limit=1024)
