"""Training corpus from raw documents, in five stages.

Poor texts go, near copies go, passages that repeat go, sources are mixed to
their target weights, and the rest is packed into token sequences. Each stage
reads what the one before wrote, so a stopped run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from haulcheck.llm import host_quality, minhash_dedup, packing, source_mixing, substring_dedup
from haulcheck.llm.tokens import share_tokenizer
from haulcheck.session import store


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, from sources that pass them."""
    return host_quality.keep_good(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group that shares 80% of its five-word shingles."""
    return minhash_dedup.drop_near_duplicates(docs, shingle=5, threshold=0.8)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without passages of 50 words or more that an earlier document has; empty ones go."""
    left = substring_dedup.remove_repeats(docs.select("doc_id", "text", "lang", "source", "n_chars"))
    return substring_dedup.drop_emptied(left)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as its source's target weight asks for."""
    return source_mixing.take_mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, placed in sequences of at most 1024."""
    return packing.pack_documents(docs, share_tokenizer(spark, "byte_bpe_50k.json"), end_id=0)


STAGES = [
    ("quality rules", keep_good_texts),
    ("near duplicates", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("source weights", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), "stage").frame
    return docs
