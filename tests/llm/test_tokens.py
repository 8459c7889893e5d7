"""Token files, tokenizer alignment and phrase mining against plain Python versions.  All texts are made up."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from featurelab.llm import collocations, token_alignment, token_files
from featurelab.llm.word_tokens import load_tokenizer

FOLD = {i: i + 32 for i in range(65, 91)}
ODD = [None, "", " ", "a  b", "  a\n", "x  y ​ z", "<|endoftext|> a </s> b", "it's  'll x'", "é ́ x", "日本 語 ab　 c",
       "\x00 a\x7f b", "a▁b ▁ c", "The quick, brown (fox) jumps 123 times.", "The quick, brown (fox) jumps 123 times.", "Déjà vu, “quoted” text", "ab " * 3000]


def _model(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@settings(max_examples=50, deadline=None)
@given(st.lists(st.integers(0, 2**32 - 1) | st.integers(0, 300), max_size=40))
def test_packed_ranks_come_back(ranks):
    control, data = token_files.pack(np.array(ranks, np.uint32))
    assert token_files.unpack(control, data, len(ranks)).tolist() == ranks
    assert len(control) == -(-len(ranks) // 4)


@pytest.mark.parametrize("block", [1, 1 << 20])
def test_token_files_hold_the_library_ids_in_order(spark, tmp_path, block):
    rows = [(1000 - i, t, i) for i, t in enumerate(ODD)] + [(7, "twice", 0), (7, "twice", 1), (None, "no key", 0)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, ids int").repartition(5)
    token_files.write_token_files(docs, str(tmp_path / "files"), block=block)
    found = sorted((r.start, r.key, r.ids) for r in token_files.read_token_files(spark, str(tmp_path / "files")).collect())
    tokenizer = load_tokenizer(_model(token_files.MODEL_FILE))
    wanted = [(k, np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 1], "<u4").tobytes())
              for k, t, _ in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0))]
    assert [(k, bytes(ids)) for _, k, ids in found] == wanted
    assert [start for start, *_ in found] == [0, *accumulate(len(ids) // 4 for _, ids in wanted)][:-1]


def test_token_files_of_an_empty_table_and_of_all_documents(spark, tmp_path, odd):
    token_files.write_token_files(spark.createDataFrame([], "doc_id int, text string"), str(tmp_path / "none"))
    assert token_files.read_token_files(spark, str(tmp_path / "none")).collect() == []
    tokenizer = load_tokenizer(_model(token_files.MODEL_FILE))
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{odd}/documents.parquet").collect()}
    for r in token_files.document_token_files(spark, odd).where("doc_id % 20 = 0").collect():
        ids = np.array([*tokenizer.encode(texts[r.doc_id], add_special_tokens=False).ids, 1], "<u4")
        assert (r.n_tokens, r.ids_crc32) == (len(ids), zlib.crc32(ids.tobytes()))


def _aligned(rows) -> list[tuple]:
    """Alignment rows by walking through both token lists of each text."""
    aligner = token_alignment.Aligner(_model(token_alignment.BYTE_FILE), _model(token_alignment.PIECE_FILE))
    spelt = [entries.to_pylist() for entries in (aligner.a_bytes, aligner.b_bytes)]
    found, counts = [], Counter()
    for key, text in rows:
        a, b = aligner.a.encode([" " + (text or "")])[0], aligner.b.encode([" " + (text or "")])[0]
        whole, links, groups = (" " + (text or "")).encode(), [], []
        if text and b"".join(spelt[0][i] for i in a) == b"".join(spelt[1][i] for i in b) == whole:
            ends = [list(accumulate(len(side[i]) for i in ids)) for side, ids in zip(spelt, (a, b))]
            i = j = from_a = from_b = 0
            while i < len(a):
                links.append((a[i], b[j]))
                x, y = ends[0][i], ends[1][j]
                i, j = i + (x <= y), j + (y <= x)
                if x == y:
                    groups.append(",".join(map(str, a[from_a:i])) + "|" + ",".join(map(str, b[from_b:j])))
                    from_a, from_b = i, j
        else:
            a = b = []
        counts.update(set(links))
        found.append((key, len(a), len(b), len(groups), links, hashlib.sha256(";".join(groups).encode()).hexdigest() if a else ""))
    best = defaultdict(int)
    for (x, _), n in counts.items():
        best[x] = max(best[x], n)
    return sorted((key, a, b, g, len(links), sum(counts[p] == best[p[0]] for p in links), sum(counts[p] for p in links), digest)
                  for key, a, b, g, links, digest in found)


@pytest.mark.parametrize("common", [3, 1 << 20])
def test_alignment_equals_a_walk_through_both_lists(spark, common):
    rows = list(enumerate(ODD)) + [(3, "a  b")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id int, text string, row int")
    assert sorted(map(tuple, token_alignment.align_tokenizers(docs, common=common).collect())) == _aligned(rows)
    assert token_alignment.align_tokenizers(docs.limit(0), common=common).collect() == []


def test_alignment_of_all_documents(spark, odd):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{odd}/documents.parquet").collect()]
    assert sorted(map(tuple, token_alignment.document_token_alignment(spark, odd).collect())) == _aligned(rows)


def _mined(rows, least: int = 30, best: int = 2000) -> list[tuple]:
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", (text or "").translate(FOLD)):
            words = re.findall("[^ \t]+", piece)
            total[lang or "und"] += len(words)
            for n in (1, 2, 3, 4):
                counts[lang or "und"].update(zip(*[words[i:] for i in range(n)]))
    out = []
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        longer = Counter()
        for p, a in frequent.items():
            for i in range(len(p)):
                for j in range(i + 2, len(p) + 1):
                    if j - i < len(p):
                        longer[p[i:j]] = max(longer[p[i:j]], a)
        kept = []
        for p, a in frequent.items():
            if 100 * longer[p] < 80 * a:
                score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                kept.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, left, right, total[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(kept)[:best])]
    return sorted(out)


def test_phrases_equal_plain_counts(spark, sf001):
    rows = [(r.lang, r.text) for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()]
    assert sorted(map(tuple, collocations.document_collocations(spark, sf001).collect())) == _mined(rows)


def test_phrases_of_odd_texts(spark, monkeypatch):
    monkeypatch.setattr(collocations, "PASSAGE", 64)  # long texts are cut between pieces
    rows = [("a", "One two three. one TWO\tthree, one two; x one two three four"), ("a", "é è é è é è, one two"), (None, "x y x y x y"), ("und", "x y"),
            ("a", None), ("b", ""), ("b", "\x00 \x00 \x00"), ("a", "one two three! " * 40), ("c", "up down " * 50)] * 2
    docs = spark.createDataFrame([(*r, 0) for r in rows], "lang string, text string, phrase int").repartition(3)
    assert sorted(map(tuple, collocations.collocations(docs, least=3, best=4).collect())) == _mined(rows, 3, 4)
    assert collocations.collocations(docs.limit(0)).collect() == []
