"""Files of token ids: frequent ids take one byte, and sizes lie apart from the data.

Ids are replaced by their rank in the corpus, the most frequent id first, so
most take a single byte.  Each rank is written in one to four whole bytes,
lowest first; a separate stream of control bytes holds two bits for each rank,
its number of bytes less one.  A reader looks four sizes up for each control
byte and needs no loop over tokens.

The files are Parquet datasets under one folder: ``ranks`` names the id of
each rank, and ``blocks`` holds runs of documents in ascending key order:
``part`` and ``block`` give the order of the runs, ``keys`` and ``lengths``
describe their documents.  Spark's own writers commit them, so a lost executor
or a repeated task leaves no half-written file.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featurelab.llm.tables import read_text_table, small_enough
from featurelab.llm.word_tokens import WordEncoder, joined_bytes, load_tokenizer, part_starts, passages, string_array, word_starts
from featurelab.session import scratch_path, stored

MODEL_FILE = "word_bpe_49k.json"
END_ID = 1
BLOCK, PASSAGE = 1 << 20, 1 << 21
SIZES = np.array([[(control >> (2 * i) & 3) + 1 for i in range(4)] for control in range(256)], np.uint8)
MASKS = np.array([0, 0xFF, 0xFFFF, 0xFFFFFF, 0xFFFFFFFF], np.uint32)


LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def pack(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Control and data bytes of non-negative ranks below 2^32."""
    ranks = ranks.astype("<u4")
    size = 1 + (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    padded = np.zeros(-(-len(ranks) // 4) * 4, np.uint8)
    padded[:len(ranks)] = size - 1
    control = (padded.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8)
    return control.tobytes(), ranks.view(np.uint8).reshape(-1, 4)[np.arange(4) < size[:, None]].tobytes()


def unpack(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The ``count`` ranks that ``pack`` wrote."""
    size = SIZES[np.frombuffer(control, np.uint8)].ravel()[:count]
    at = np.cumsum(size, dtype=np.int64) - size
    spread = np.frombuffer(data + bytes(3), np.uint8).astype(np.uint32)
    found = spread[at]
    for i in (1, 2, 3):
        found |= spread[at + i] << np.uint32(8 * i)
    return found & MASKS[size]


@lru_cache(maxsize=2)
def _encoder(path: str) -> tuple[WordEncoder, list[str]]:
    """The encoder of words and the strings that the tokenizer takes for special tokens."""
    tokenizer = load_tokenizer(path)
    special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
    closes = np.array([(tokenizer.id_to_token(i) or "").endswith("</w>") for i in range(tokenizer.get_vocab_size())])

    def encode(words: list[str]) -> list[list[int]]:
        """Words of letters are encoded many at once; each ends with the one token that closes it."""
        found: list = [None] * len(words)
        letters = [i for i, w in enumerate(words) if w.strip().isalpha()]
        groups = [letters[at:at + 64] for at in range(0, len(letters), 64)]
        for group, e in zip(groups, tokenizer.encode_batch([" ".join([words[i] for i in g]) for g in groups], add_special_tokens=False)):
            ids = e.ids
            ends = (np.flatnonzero(closes[ids]) + 1).tolist()
            if len(ends) == len(group):  # otherwise a word falls into several parts
                for i, begin, end in zip(group, [0, *ends], ends):
                    found[i] = ids[begin:end]
        rest = [i for i, ids in enumerate(found) if ids is None]
        for i, e in zip(rest, tokenizer.encode_batch([words[i] for i in rest], add_special_tokens=False)):
            found[i] = e.ids
        return found

    return WordEncoder(encode), special


def encode_texts(texts: pa.Array, path: str, end_id: int = END_ID, kind: str = "<u4") -> list[bytes]:
    """Ids of every text as numbers of ``kind``, with ``end_id`` after the last."""
    (encoder, special), found = _encoder(path), [[] for _ in range(len(texts))]
    for rows, held in passages(texts, size=PASSAGE):
        data, offsets = joined_bytes(held)
        starts = word_starts(data, offsets, b" \n\r\t")
        if not any(mark in text for mark in special for text in held):
            # The vocabulary is in lower case and its tokens hold either letters, digits or marks.
            data, starts = LOWER[data], part_starts(data, starts)
        ids, counts = encoder(string_array(data, starts))
        bounds, ids = np.concatenate([[0], np.cumsum(counts)])[np.searchsorted(starts, offsets)], ids.astype(kind)
        for row, low, high in zip(rows, bounds, bounds[1:]):
            found[row].append(ids[low:high].tobytes())
    pa.default_memory_pool().release_unused()  # workers live on, and two of them share an executor's memory
    end = np.array([end_id], kind).tobytes()
    return [b"".join([*parts, end]) for parts in found]


def _id_counts(vocabulary: int, kind: str):
    """A function that counts the ids of a task's documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocabulary, np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                some = np.frombuffer(b"".join(batch.column(0).slice(at, 256).to_pylist()), kind)
                counts += np.bincount(some, minlength=vocabulary)
        ids = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(counts[ids], pa.int64())], names=["id", "count"])

    return run


def _blocks(ranks: np.ndarray, size: int, kind: str):
    """A function that packs sorted documents into blocks of at least ``size`` tokens, the last one apart."""

    width = np.dtype(kind).itemsize

    def block(part, number, keys, texts):
        control, data = pack(ranks[np.frombuffer(b"".join(texts), kind)])
        return pa.RecordBatch.from_pylist([{
            "part": part, "block": number, "keys": keys, "lengths": [len(t) // width for t in texts], "control": control, "data": data}], BLOCK_SCHEMA)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number, keys, texts, held = 0, 0, [], [], 0
        for batch in batches:
            for row in range(batch.num_rows):
                part, key, ids = (column[row].as_py() for column in batch.columns)
                keys.append(key)
                texts.append(ids)
                held += len(ids) // width
                if held >= size:
                    yield block(part, number, keys, texts)
                    number, keys, texts, held = number + 1, [], [], 0
        if keys:
            yield block(part, number, keys, texts)

    return run


BLOCK_SCHEMA = pa.schema([("part", pa.int32()), ("block", pa.int64()), ("keys", pa.list_(pa.int64())),
                          ("lengths", pa.list_(pa.int64())), ("control", pa.binary()), ("data", pa.binary())])
BLOCK_TYPE = "part int, block bigint, keys array<bigint>, lengths array<bigint>, control binary, data binary"


def write_token_files(docs: DataFrame, path: str, model_path: str | None = None, key: str = "doc_id", text: str = "text",
                      end_id: int = END_ID, block: int = BLOCK) -> None:
    """Encode ``text`` of all rows and write the ids under ``path`` in ascending order of ``key``, an integer.

    A null text counts as empty and gives only ``end_id``.  Null keys come
    first; rows with equal keys stay apart, ordered by their ids.  Other
    columns are left out.  ``model_path`` must be readable on all machines and defaults
    to ``MODEL_FILE`` in the folder that ``TOKENIZER_DIR`` names there.  Each
    text is encoded once; only one count for each vocabulary entry comes to
    the driver.
    """

    @F.arrow_udf("binary")
    def encoded(texts: pa.Array) -> pa.Array:
        return pa.array(encode_texts(texts, model_path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), end_id, kind), pa.binary())

    spark = docs.sparkSession
    vocabulary = max(load_tokenizer(model_path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)).get_vocab_size(), end_id + 1)
    kind = "<u2" if vocabulary <= 1 << 16 else "<u4"
    ids = docs.select(F.col(key).cast("bigint").alias("key"), encoded(F.col(text)).alias("ids"))
    ids = stored(ids, "token_ids", compression="zstd")
    counts = ids.select("ids").mapInArrow(_id_counts(vocabulary, kind), "id bigint, count bigint").groupBy("id").agg(F.sum("count").alias("count"))
    by_rank = [r["id"] for r in counts.orderBy(F.desc("count"), "id").collect()]
    ranks = np.zeros(max(by_rank, default=0) + 1, np.uint32)
    ranks[np.array(by_rank, np.int64)] = np.arange(len(by_rank))
    spark.createDataFrame(list(enumerate(by_rank)), "rank bigint, id bigint").coalesce(1).write.parquet(f"{path}/ranks")
    ordered = ids.repartitionByRange("key", "ids").sortWithinPartitions("key", "ids").select(F.spark_partition_id().alias("part"), "key", "ids")
    ordered.mapInArrow(_blocks(ranks, block, kind), BLOCK_TYPE).write.parquet(f"{path}/blocks")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``key``, ``start`` (ids of all documents before it) and ``ids`` (little-endian 32-bit) of every document under ``path``."""
    by_rank = np.array([r["id"] for r in spark.read.parquet(f"{path}/ranks").orderBy("rank").collect()], "<u4")
    blocks = spark.read.schema(BLOCK_TYPE).parquet(f"{path}/blocks")
    # One total for each writing task, then running totals inside a task's blocks.
    sizes = stored(blocks.select("part", "block", F.aggregate("lengths", F.lit(0).cast("bigint"), lambda a, n: a + n).alias("size")), "token_block_sizes")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = sizes.groupBy("part").agg(F.sum("size").alias("all")).select(F.col("part").alias("of"), F.coalesce(F.sum("all").over(before), F.lit(0)).alias("base"))
    inside = Window.partitionBy("part").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.withColumn("inside", F.coalesce(F.sum("size").over(inside), F.lit(0))).join(parts, F.col("part") == F.col("of")).select(
        "part", "block", (F.col("base") + F.col("inside")).alias("start"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                start, keys, lengths, control, data = (column[row].as_py() for column in batch.columns)
                ends = np.cumsum([0, *lengths])
                ids = by_rank[unpack(control, data, int(ends[-1]))]
                yield pa.RecordBatch.from_arrays([
                    pa.array(keys, pa.int64()), pa.array(start + ends[:-1], pa.int64()),
                    pa.array([ids[a:b].tobytes() for a, b in zip(ends, ends[1:])], pa.binary())], names=["key", "start", "ids"])

    return blocks.join(small_enough(stored(starts, "token_block_starts")), ["part", "block"]).select("start", "keys", "lengths", "control", "data").mapInArrow(
        decode, "key bigint, start bigint, ids binary")


def document_token_files(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Write the token ids of all documents, read them back, and return each document's place, length and checksum."""

    @F.arrow_udf("bigint")
    def checksum(ids: pa.Array) -> pa.Array:
        return pa.array([zlib.crc32(one.as_buffer()) for one in ids], pa.int64())

    path = scratch_path(spark, "token_files")
    write_token_files(read_text_table(spark, root, "documents", ["doc_id", "text"]), path, model_path)
    return read_token_files(spark, path).select(
        F.col("key").alias("doc_id"), "start", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), checksum("ids").alias("ids_crc32"))
