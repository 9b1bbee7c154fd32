"""Token ids in compact files: patched frame-of-reference blocks.

A block of ids stores its minimum once and the differences to it in as few bits
as a chosen percentile of them needs. The few larger differences stand in a list
of exceptions with their positions. Files are Parquet tables of segments; a
segment holds whole documents, the blocks of their ids and the byte where each
block starts, so one block can be decoded alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .tokens import encoder

BLOCK = 1024
SEGMENT = 1 << 17
_HEAD = np.dtype([("least", "<u4"), ("n", "<u2"), ("exceptions", "<u2"), ("width", "u1")])
_SEGMENT_SCHEMA = ("part int, segment int, part_start long, doc_ids array<long>, lengths array<long>, "
                   "block_starts array<int>, blocks binary")


def encode_block(ids: np.ndarray, percentile: float = 95) -> bytes:
    """One block of at most ``BLOCK`` ids."""
    least = ids.min()
    delta = ids - least
    width = int(np.partition(delta, k := int((len(ids) - 1) * percentile / 100))[k]).bit_length()
    over = np.flatnonzero(delta >> np.uint32(width)) if width < 32 else np.empty(0, np.int64)
    head = np.array((least, len(ids), len(over), width), _HEAD)
    bits = np.unpackbits(delta.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, count=width, bitorder="little")
    return b"".join([head.tobytes(), np.packbits(bits, bitorder="little").tobytes(),
                     over.astype("<u2").tobytes(), delta[over].astype("<u4").tobytes()])


def decode_block(data: bytes, at: int = 0) -> np.ndarray:
    """The ids of the block that starts at byte ``at``."""
    least, n, exceptions, width = np.frombuffer(data, _HEAD, 1, at)[0].tolist()
    at += _HEAD.itemsize
    size = -(-n * width // 8)
    bits = np.unpackbits(np.frombuffer(data, np.uint8, size, at), count=n * width, bitorder="little")
    padded = np.zeros((n, 32), np.uint8)
    padded[:, :width] = bits.reshape(n, width)
    delta = np.packbits(padded, bitorder="little").view("<u4")
    at += size
    delta[np.frombuffer(data, "<u2", exceptions, at)] = np.frombuffer(data, "<u4", exceptions, at + 2 * exceptions)
    return delta + np.uint32(least)


def encode_ids(ids: np.ndarray) -> tuple[list[int], bytes]:
    """Blocks of an id sequence and the byte where each starts."""
    blocks = [encode_block(ids[i : i + BLOCK]) for i in range(0, len(ids), BLOCK)]
    return [0, *np.cumsum([len(b) for b in blocks[:-1]]).tolist()][: len(blocks)], b"".join(blocks)


def write_token_files(docs: DataFrame, path: str, tokenizer: Broadcast, end_id: int, id_col: str = "doc_id",
                      text_col: str = "text") -> None:
    """Encode every text, append ``end_id`` to each, and write the ids in ascending document order.

    ``path/segments`` holds the blocks, ``path/index`` the number of ids before
    each part. Documents are dealt to parts by id range, and a part streams its
    documents, so a task holds one segment at a time. A null text is empty.
    """
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        enc, part = encoder(tokenizer.value), TaskContext.get().partitionId()
        segment = start = held = 0
        ids, docs_in = [], []

        def flush() -> pd.DataFrame:
            starts, blocks = encode_ids(np.frombuffer(b"".join(ids), "<u4"))
            return pd.DataFrame({
                "part": [part], "segment": [segment], "part_start": [start], "doc_ids": [list(docs_in)],
                "lengths": [[len(x) // 4 for x in ids]], "block_starts": [starts], "blocks": [blocks]})

        for batch in batches:
            for doc, text in zip(batch["doc"], batch["text"]):
                ids.append(enc.ids(text or "") + end)
                docs_in.append(doc)
                held += len(ids[-1]) // 4
                if held >= SEGMENT:
                    yield flush()
                    segment, start, held = segment + 1, start + held, 0
                    ids.clear()
                    docs_in.clear()
        if ids:
            yield flush()

    docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text")).repartitionByRange("doc").sortWithinPartitions(
        "doc").mapInPandas(encode, _SEGMENT_SCHEMA).write.parquet(f"{path}/segments")
    spark = docs.sparkSession
    parts = _segments(spark, path).groupBy("part").agg(
        F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n)).alias("n"))
    # One row per part: the window is as small as the list of files.
    before = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts.select("part", F.coalesce(before, F.lit(0)).cast("long").alias("before")).write.parquet(f"{path}/index")


def _segments(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_SEGMENT_SCHEMA).parquet(f"{path}/segments")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, ids``: each document's ids as little-endian unsigned 32-bit integers."""

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                ids = np.concatenate([decode_block(row.blocks, at) for at in row.block_starts])
                ends = np.cumsum(row.lengths)
                starts = ends - row.lengths
                yield pd.DataFrame({"doc_id": row.doc_ids, "start": row.before + row.part_start + starts,
                                    "ids": [ids[a:b].tobytes() for a, b in zip(starts, ends)]})

    index = spark.read.schema("part int, before long").parquet(f"{path}/index")
    return _segments(spark, path).join(index, "part").drop("part", "segment").mapInPandas(
        decode, "doc_id long, start long, ids binary")
