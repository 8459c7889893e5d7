"""Token counts of whole texts under a SentencePiece model.

Texts of up to ``CHUNK`` characters are encoded at once.  A longer text is
encoded in chunks that overlap, and the token sequences are joined at a
boundary that both encodings have and that is certain to be one in the whole
text: where a space follows a character that is none, since no piece of the
vocabulary reaches across such a place.  If an overlap holds no such
boundary, it is widened, up to the whole text if need be.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelab.llm.tables import read_text_table

CHUNK, OVERLAP = 1 << 16, 256
MODEL_FILE = "piece_bpe_32k.model"
JOINT = re.compile("[^ ▁] ")
SPACES = (" ", "▁")  # a space and the mark that stands for it in the vocabulary


@lru_cache(maxsize=4)
def load_model(path: str):
    """The tokenizer and whether no piece of its vocabulary has a space mark after another character."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    pieces = (model.id_to_piece(i) for i in range(model.vocab_size()))
    return model, not any(a not in SPACES and b in SPACES for p in pieces for a, b in zip(p, p[1:]))


def _first_token_from(pieces, at: int) -> int | None:
    """Number of the token that begins at UTF-8 byte ``at``, if one does."""
    low, high = 0, len(pieces)
    while low < high:
        middle = (low + high) // 2
        low, high = (middle + 1, high) if pieces[middle].begin < at else (low, middle)
    return low if low < len(pieces) and pieces[low].begin == at else None


def count_long(model, text: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> int:
    """Tokens of ``text``, from encodings of overlapping chunks."""

    def size(a: int, b: int) -> int:
        return len(text[a:b].encode())

    total, skip, start, end = 0, 0, 0, min(chunk, len(text))
    pieces = model.encode(text[:end], return_type="proto").pieces
    while end < len(text):
        width = overlap
        while True:
            while end - width > start and not JOINT.search(text, end - width, end):
                width *= 4
            begin = max(start, end - width)
            # Without a joint in the whole chunk, twice as much is encoded next, so long texts stay cheap.
            after = min(end + (chunk if begin > start else max(chunk, end - start)), len(text))
            following = model.encode(text[begin:after], return_type="proto").pieces
            joints = (at for at in range(end - 1, begin, -1) if text[at] == " " and text[at - 1] not in SPACES)
            joint = next(((left, right) for at in joints if (left := _first_token_from(pieces, size(start, at))) is not None
                          and left >= skip and (right := _first_token_from(following, size(begin, at))) is not None), None)
            if joint:
                total += joint[0] - skip
                skip, start, end, pieces = joint[1], begin, after, following
                break
            if begin == start:  # nothing to join at in the whole chunk: encode it again together with what follows
                end = after
                pieces = following
                break
            width *= 4
    return total + len(pieces) - skip


def count_tokens(text: Column, model_path: str | None = None) -> Column:
    """Number of tokens of a text column, without begin, end or other added tokens; null counts as empty.

    ``model_path`` is read on the executors; it defaults to ``MODEL_FILE`` in
    the folder that ``TOKENIZER_DIR`` names there.
    """

    @F.arrow_udf("bigint")
    def count(texts: pa.Array) -> pa.Array:
        model, joinable = load_model(model_path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
        out = []
        for at in range(0, len(texts), 64):
            some = [t or "" for t in texts.slice(at, 64).to_pylist()]
            short = iter(model.encode([t for t in some if len(t) <= CHUNK or not joinable], num_threads=1))
            out += [count_long(model, t) if len(t) > CHUNK and joinable else len(next(short)) for t in some]
        return pa.array(out, pa.int64())

    return count(text)


def document_tokens(spark: SparkSession, root: str, limit: int = 4096, model_path: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than ``limit`` tokens."""
    docs = read_text_table(spark, root, "documents", ["doc_id", "text"])
    counted = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"), count_tokens(F.col("text"), model_path).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
