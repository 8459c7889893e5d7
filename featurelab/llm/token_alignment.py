"""Alignment of two tokenizers' tokens on the same texts, and how often their ids meet.

Both tokenizers cut a text into tokens that cover its bytes without a gap, so
each gives an ascending list of token ends.  The shorter list of a word is
looked up in the longer one by galloping: from the word's first token the
search doubles its step until it has passed the wanted end, then halves the
span.  All ends of a batch take each step together in NumPy.  Ends found in
both lists cut the tokens into groups; differences of neighbouring ranks tell
which tokens overlap.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelab.llm.tables import read_text_table
from featurelab.llm.word_tokens import WordEncoder, joined_bytes, load_tokenizer, part_starts, passages, string_array, word_starts
from featurelab.session import stored

BYTE_FILE, PIECE_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"
COMMON_PAIRS = 1 << 20


def gallop(wanted: np.ndarray, ends: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Number of ``ends`` below each ``wanted`` value; both ascend, and the answer is at least ``first``.

    ``ends`` must reach the largest wanted value.
    """
    low, high, step = first.copy(), first.copy(), 1
    active = np.flatnonzero(ends[high] < wanted)
    while len(active):
        low[active] = high[active] + 1
        high[active] = np.minimum(high[active] + step, len(ends) - 1)
        step *= 2
        active = active[ends[high[active]] < wanted[active]]
    active = np.flatnonzero(low < high)
    while len(active):
        middle = (low[active] + high[active]) // 2
        below = ends[middle] < wanted[active]
        low[active] = np.where(below, middle + 1, low[active])
        high[active] = np.where(below, high[active], middle)
        active = active[low[active] < high[active]]
    return low


def overlaps(a_ends: np.ndarray, b_ends: np.ndarray, a_words: np.ndarray, b_words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Token numbers of all overlapping pairs, and the last token of each group on either side.

    ``a_words`` and ``b_words`` count the tokens of each word; both lists end
    together at every word's end.
    """
    if len(a_ends) > len(b_ends):
        right, left, b_last, a_last = overlaps(b_ends, a_ends, b_words, a_words)
        order = np.lexsort((right, left))
        return left[order], right[order], a_last, b_last
    word_first = np.cumsum(b_words) - b_words
    rank = gallop(a_ends, b_ends, np.repeat(word_first, a_words))
    common = b_ends[rank] == a_ends
    # A token reaches from the one that holds its first byte to the one that holds its last.
    begin = np.concatenate([[0], (rank + common)[:-1]]) if len(rank) else rank
    count = rank - begin + 1
    left = np.repeat(np.arange(len(a_ends)), count)
    right = np.arange(len(left)) - np.repeat(np.cumsum(count) - count - begin, count)
    return left, right, np.flatnonzero(common), rank[common]


class Aligner:
    """Both tokenizers with the bytes of their tokens."""

    def __init__(self, byte_path: str, piece_path: str):
        from sentencepiece import SentencePieceProcessor

        first, second = load_tokenizer(byte_path, plain=True), SentencePieceProcessor(model_file=piece_path)
        self.a = WordEncoder(lambda words: [e.ids for e in first.encode_batch(words, add_special_tokens=False)])
        self.b = WordEncoder(lambda words: second.encode([w[1:] for w in words], num_threads=1))
        self.a_bytes = pa.array(_byte_level_entries(first), pa.large_binary())
        pieces = [(i, second.id_to_piece(i)) for i in range(second.vocab_size())]
        self.b_bytes = pa.array([bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i, p in pieces], pa.large_binary())
        self.sizes = [np.array([len(t) for t in side.to_pylist()], np.int64) for side in (self.a_bytes, self.b_bytes)]
        if len(self.a_bytes) * len(self.b_bytes) > 1 << 32:
            raise ValueError("the vocabularies are too large for pair numbers of 32 bits")
        ids = [str(i) for i in range(max(len(self.a_bytes), len(self.b_bytes)))]
        self.many, self.names = len(ids), pa.array([mark + i for mark in ",;|" for i in ids], pa.large_string())

    def align(self, texts: list[str]) -> Iterator[tuple | None]:
        """For each text: tokens of both sides, groups, the groups' text and the ids of all linked pairs.

        Every text begins with a space.  None stands for a text that either
        tokenizer does not give back byte for byte.
        """
        data, offsets = joined_bytes(texts)
        starts = word_starts(data, offsets)
        at, sides = np.searchsorted(starts, offsets), []
        for encoder, entries, cuts in ((self.a, self.a_bytes, part_starts(data, starts)), (self.b, self.b_bytes, starts)):
            ids, counts = encoder(string_array(data, cuts))
            counts = np.add.reduceat(counts, np.searchsorted(cuts, starts[:-1]))
            spelt = entries.take(pa.array(ids))
            bounds = np.concatenate([[0], np.cumsum(counts)])[at]
            byte_at = np.frombuffer(spelt.buffers()[1], np.int64)[:len(ids) + 1] if len(ids) else np.zeros(1, np.int64)
            sides.append((ids, counts, bounds, byte_at, memoryview(spelt.buffers()[2] or b"").cast("B")))
        whole = memoryview(data).cast("B")
        good = np.array([all(spelt[byte_at[bounds[i]]:byte_at[bounds[i + 1]]] == whole[offsets[i]:offsets[i + 1]]
                             for _, _, bounds, byte_at, spelt in sides) for i in range(len(texts))], bool)
        of_word = np.repeat(good, np.diff(at))
        (a, a_words), (b, b_words) = ((ids[np.repeat(of_word, counts)], counts[of_word]) for ids, counts, *_ in sides)
        left, right, a_last, b_last = overlaps(np.cumsum(self.sizes[0][a]), np.cumsum(self.sizes[1][b]), a_words, b_words)
        spelt_at, spelt = self._spell(a, b, a_last, b_last)
        pairs = a[left].astype(np.int64) * len(self.b_bytes) + b[right]
        size = np.where(good, np.stack([np.diff(bounds) for _, _, bounds, *_ in sides]), 0)
        a_end, b_end = np.cumsum(size, axis=1)
        cut_a, cut_links = np.concatenate([[0], a_end]), np.searchsorted(left, np.concatenate([[0], a_end]))
        cut_groups, cut_all = np.searchsorted(a_last, cut_a), np.concatenate([[0], a_end + b_end])
        for i, fine in enumerate(good):
            yield (int(size[0][i]), int(size[1][i]), int(cut_groups[i + 1] - cut_groups[i]), spelt[spelt_at[cut_all[i]]:spelt_at[cut_all[i + 1]]],
                   pairs[cut_links[i]:cut_links[i + 1]]) if fine else None

    def _spell(self, a: np.ndarray, b: np.ndarray, a_last: np.ndarray, b_last: np.ndarray) -> tuple[np.ndarray, memoryview]:
        """The groups as text, ``;a1,a2|b1`` for each, and where the text of each token begins."""
        if not len(a):
            return np.zeros(1, np.int64), memoryview(b"")
        a_group, b_group = np.diff(a_last, prepend=-1), np.diff(b_last, prepend=-1)
        a_place = np.arange(len(a)) + np.repeat(np.cumsum(b_group) - b_group, a_group)
        b_place = np.arange(len(b)) + np.repeat(np.cumsum(a_group), b_group)
        entry = np.empty(len(a) + len(b), np.int64)
        entry[a_place], entry[b_place] = a, b
        entry[a_place[a_last - a_group + 1]] += self.many
        entry[b_place[b_last - b_group + 1]] += 2 * self.many
        spelt = self.names.take(pa.array(entry))
        return np.frombuffer(spelt.buffers()[1], np.int64)[:len(entry) + 1], memoryview(spelt.buffers()[2]).cast("B")


def _byte_level_entries(tokenizer) -> list[bytes]:
    """Bytes of each vocabulary entry of a byte-level tokenizer.

    Such a vocabulary spells printable bytes as their own characters and the
    others, in ascending order, as characters from code point 256 on.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    value = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    special = tokenizer.get_added_tokens_decoder()
    names = (tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size()))
    return [name.encode() if i in special else bytes(value[c] for c in name) for i, name in enumerate(names)]


@lru_cache(maxsize=1)
def load_aligner(byte_path: str, piece_path: str) -> Aligner:
    return Aligner(byte_path, piece_path)


ALIGNED = pa.schema([("row", pa.int64()), ("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()),
                     ("n_links", pa.int64()), ("groups_sha256", pa.string()), ("pairs", pa.binary()), ("times", pa.binary())])
ALIGNED_TYPE = "row bigint, doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, pairs binary, times binary"


def _aligned_row(row: int, doc_id: int, parts: list) -> dict:
    """One output row from the alignments of a text's passages; a text without tokens gets zeros and an empty digest."""
    if None in parts or not parts:
        parts = []
    digest = hashlib.sha256()
    for i, (_, _, _, spelt, _) in enumerate(parts):
        digest.update(spelt if i else spelt[1:])
    pairs, times = np.unique(np.concatenate([np.zeros(0, np.int64), *(p[4] for p in parts)]), return_counts=True)
    return {"row": row, "doc_id": doc_id, "n_a": sum(p[0] for p in parts), "n_b": sum(p[1] for p in parts), "n_groups": sum(p[2] for p in parts),
            "n_links": int(times.sum()), "groups_sha256": digest.hexdigest() if parts else "",
            "pairs": pairs.astype("<u4").tobytes(), "times": times.astype("<u4").tobytes()}


def _align_batches(byte_path: str | None, piece_path: str | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folder = os.environ.get("TOKENIZER_DIR", "")
        aligner = load_aligner(byte_path or os.path.join(folder, BYTE_FILE), piece_path or os.path.join(folder, PIECE_FILE))
        for batch in batches:
            keys, texts = (batch.column(i).to_pylist() for i in (0, 1)), batch.column(2)
            keys, open_row, parts, out = list(zip(*keys)), None, [], []
            for rows, held in passages(texts):
                for row, found in zip(rows, aligner.align(held)):
                    if row != open_row and open_row is not None:
                        out.append(_aligned_row(*keys[open_row], parts))
                        parts = []
                    open_row = row
                    # Without text there is only the space that comes before it.
                    parts += [found] if texts[row].as_py() else []
                yield pa.RecordBatch.from_pylist(out, ALIGNED)
                out = []
            if open_row is not None:
                yield pa.RecordBatch.from_pylist([_aligned_row(*keys[open_row], parts)], ALIGNED)

    return run


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many documents of each batch hold each pair linked."""
    for batch in batches:
        pairs, docs = np.unique(np.frombuffer(b"".join(batch.column(0).to_pylist()), "<u4"), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(pairs, pa.int64()), pa.array(docs, pa.int64())], names=["pair", "n_docs"])


def align_tokenizers(docs: DataFrame, byte_path: str | None = None, piece_path: str | None = None, common: int = COMMON_PAIRS) -> DataFrame:
    """Groups and links between the tokens of a byte-level and a SentencePiece tokenizer for each row of ``docs``.

    The count of an id pair is the number of rows whose text has the two
    linked.  ``n_best`` counts a row's links whose pair has the highest count
    of all pairs with the same byte-level id; ``count_sum`` adds up the counts
    of all its links.  Null and empty texts, and those that a tokenizer does
    not give back byte for byte, have no tokens: zeros and an empty digest.
    Rows that repeat a ``doc_id`` are counted and returned each; columns other
    than ``doc_id`` and ``text`` are left out.

    The ``common`` most frequent pairs are sent to every task; the links of
    all other pairs meet their counts in a join.  Both paths are exact.
    """
    spark = docs.sparkSession
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    aligned = stored(rows.mapInArrow(_align_batches(byte_path, piece_path), ALIGNED_TYPE), "token_alignment", compression="zstd")
    size_b = _piece_count(piece_path)
    counts = aligned.select("pairs").mapInArrow(_document_counts, "pair bigint, n_docs bigint").groupBy("pair").agg(F.sum("n_docs").alias("n_docs"))
    counts = stored(counts.withColumn("a", F.floor(F.col("pair") / size_b)), "token_pair_counts")
    highest = counts.groupBy("a").agg(F.max("n_docs").alias("highest"))
    counts = stored(counts.join(highest, "a").select("pair", "n_docs", (F.col("n_docs") == F.col("highest")).alias("best")), "token_pair_counts")
    head = counts.orderBy(F.desc("n_docs"), "pair").limit(common).toPandas().sort_values("pair")
    shared = spark.sparkContext.broadcast((head["pair"].to_numpy(np.uint32), head["n_docs"].to_numpy(np.int64), head["best"].to_numpy(np.int64)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, n_docs, best = shared.value
        for batch in batches:
            *kept, per_row, per_row_times = batch.columns
            pairs, times = (np.frombuffer(b"".join(c.to_pylist()), "<u4") for c in (per_row, per_row_times))
            place = np.minimum(np.searchsorted(known, pairs), max(len(known) - 1, 0))
            found = known[place] == pairs if len(known) else np.zeros(len(pairs), bool)
            row = np.repeat(np.arange(batch.num_rows), [len(p.as_buffer()) // 4 for p in per_row])
            totals = [np.zeros(batch.num_rows, np.int64) for _ in range(2)]
            for total, value in zip(totals, (best, n_docs)):
                np.add.at(total, row[found], times[found] * value[place[found]])
            rest = np.flatnonzero(~found)
            cuts = np.searchsorted(row[rest], np.arange(batch.num_rows + 1))
            others = pa.StructArray.from_arrays([pa.array(pairs[rest], pa.int64()), pa.array(times[rest], pa.int64())], names=["pair", "times"])
            yield pa.RecordBatch.from_arrays([*kept, *map(pa.array, totals), pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), others)],
                                             names=[*ALIGNED.names[:-2], "n_best", "count_sum", "others"])

    plain = ALIGNED_TYPE[:ALIGNED_TYPE.index("pairs")]
    scored = aligned.mapInArrow(score, plain + "n_best bigint, count_sum bigint, others array<struct<pair:bigint,times:bigint>>")
    if len(head) == common:  # there may be pairs beyond the common ones
        scored = stored(scored, "token_alignment_scores")
        rare = scored.select("row", F.inline("others")).join(counts, "pair").groupBy("row").agg(
            F.sum(F.col("times") * F.col("best").cast("bigint")).alias("more_best"), F.sum(F.col("times") * F.col("n_docs")).alias("more"))
        scored = scored.join(rare, "row", "left").withColumns({
            "n_best": F.col("n_best") + F.coalesce("more_best", F.lit(0)), "count_sum": F.col("count_sum") + F.coalesce("more", F.lit(0))})
    return scored.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def _piece_count(piece_path: str | None) -> int:
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_file=piece_path or os.path.join(os.environ["TOKENIZER_DIR"], PIECE_FILE)).vocab_size()


def document_token_alignment(spark: SparkSession, root: str) -> DataFrame:
    """Alignment figures of every document."""
    return align_tokenizers(read_text_table(spark, root, "documents", ["doc_id", "text"]))
