"""Scores, formats, counts and mixes of texts.  All texts, turns and URLs are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from featurelab.llm import chat, decontamination, language, mixing, token_counts, toxicity, url_filter
from featurelab.llm.words import word_hashes, word_spans


def test_language_of_held_out_documents(spark, sf001):
    rows = language.document_languages(spark, sf001).collect()
    known = {r.doc_id: (r.lang, r.text) for r in spark.read.parquet(os.path.join(sf001, "documents.parquet")).collect()}
    assert len(rows) == len(known) and all(0 <= r.score <= 1 for r in rows)
    held = [r for r in rows if r.held_out and known[r.doc_id][0] and known[r.doc_id][1]]
    assert np.mean([r.lang_pred == known[r.doc_id][0] for r in held]) > 0.97


def test_language_of_odd_texts(spark):
    model = language.fit_language_model([("a", "abc abd " * 50), ("b", "xyz xyw " * 50)])
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "12 !"), (4, "abc abd"), (5, "xyz " * 9000), (6, "xyz")], "doc_id int, text string")
    got = {r.doc_id: r.p.lang_pred for r in docs.select("doc_id", language.language_of(docs.text, model).alias("p")).collect()}
    assert got == {1: "und", 2: "und", 3: "und", 4: "a", 5: "b", 6: "b"}
    assert [r.doc_id for r in language.keep_identified(docs, model).collect()] == [4, 5, 6]
    assert language.keep_identified(docs, language.fit_language_model([])).collect() == []


def test_toxicity_gradient_matches_differences():
    words = toxicity.Words(pa.array(["a b c " * 15, "you rotten", None, "x y z w " * 9]))
    net = {k: v if k == "vocabulary" else v.astype(np.float64) for k, v in toxicity.new_network(words.distinct[1:]).items()}
    at = np.arange(len(words.text))
    labels = np.array([0, 1, 0, 1.0])[words.text]

    def loss() -> float:
        p = 0.5 + 0.5 * np.tanh(toxicity.forward(net, words.inputs(net), *words.window(at)).astype(float) / 2)
        return -(labels * np.log(p) + (1 - labels) * np.log(1 - p)).mean()

    for name, slope in toxicity.gradient(net, words, at, labels).items():
        i = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        value = net[name][i]
        sides = []
        for step in (0.01, -0.01):
            net[name][i] = value + step
            sides.append(loss())
        net[name][i] = value
        assert (sides[0] - sides[1]) / 0.02 == pytest.approx(slope[i], rel=0.02, abs=1e-6), name


def test_toxic_word_anywhere_in_a_long_text_counts():
    rng = random.Random(1)
    plain = lambda n: " ".join(f"w{rng.randrange(300)}" for _ in range(n))
    sample = [(i % 2, plain(60) + (" you rotten lump " if i % 2 else " ") + plain(60)) for i in range(300)]
    net = toxicity.fit_network(sample)
    texts = [plain(2000), plain(1500) + " Rotten lump. " + plain(700), plain(5), "", None]
    logits = toxicity.text_logits(net, toxicity.Words(pa.array(texts)), len(texts))
    assert logits[1] > 0 > logits[0] and logits[2] < 0 and np.isfinite(logits).all()


def test_windows_cover_every_word():
    for n in (0, 1, 31, 32, 33, 56, 57, 500):
        words = toxicity.Words(pa.array(["a " * n, "b"]))
        covered = {k for s, c, t in zip(words.start, words.length, words.text) if t == 0 for k in range(s, s + c)}
        assert covered == set(range(n))


def test_every_part_of_a_text_without_spaces_counts():
    plain = "".join(chr(0x4E00 + i) for i in range(150))  # one word of 450 bytes
    changed = [plain[:at] + "\u00df" + plain[at + 1:] for at in range(len(plain))]
    words = toxicity.Words(pa.array([plain, *changed]))
    logits = toxicity.text_logits(toxicity.new_network(words.distinct[:0]), words, 1 + len(changed))
    assert (logits[1:] != logits[0]).all()
    data, starts, ends, _, first = word_spans(pa.array([plain, "x" * 64, "x" * 65]), toxicity.WORD_BYTES)
    assert np.diff(first).tolist() == [8, 1, 2] and (ends - starts).max() == toxicity.WORD_BYTES
    held = {data[at:at + 3].tobytes() for a, b in zip(starts[:8], ends[:8]) for at in range(a, b - 2)}
    assert held == {plain.encode()[at:at + 3] for at in range(448)}


def test_conversations_read_back(spark):
    rng = random.Random(2)
    parts = ["<s>", "</s>", "<\\/s>", "[INST]", "[/INST]", "[\\\\INST]", "<<SYS>>", "<</SYS>>", "<|end|>", "<|turn|>", "<", "\\", "|", "s>", "\n", "é😀", " x "]
    rows = [(c, t, rng.choice(["user", "assistant", "assistant", "<|x", None]), rng.choice([None, ""] + ["".join(rng.choices(parts, k=9))] * 8)) for c in range(60) for t in range(rng.randrange(1, 9))]
    turns = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string").repartition(3)
    for r in chat.conversation_digests(turns).collect():
        own = [(role or "", text or "") for c, _, role, text in sorted(rows, key=lambda x: x[:2]) if c == r.conv_id]
        trained = "".join(text for role, text in own if role == "assistant")
        assert r.turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in own).encode()).hexdigest()
        assert (r.n_turns, r.loss_chars, r.loss_sha256) == (len(own), len(trained), hashlib.sha256(trained.encode()).hexdigest())
    formatted = " ".join(r.formatted for r in chat.format_conversations(turns).collect())
    assert not re.search(r"</?s>|\[/?INST\]|<</?SYS>>", formatted)


def test_chunked_token_counts_equal_whole_ones():
    model, joinable = token_counts.load_model(os.path.join(os.environ["TOKENIZER_DIR"], token_counts.MODEL_FILE))
    assert joinable
    rng = random.Random(5)
    for _ in range(150):
        text = "".join(rng.choices(["a", "the ", " ", "  ", "\n", "ß", "▁", "</s>", "word", "😀", "x" * 9, "\t", ". "], k=rng.randrange(1, 200)))
        for chunk, overlap in ((20, 4), (37, 8), (64, 16)):
            assert token_counts.count_long(model, text, chunk, overlap) == len(model.encode(text))
    assert token_counts.count_long(model, "x" * 3000, 100, 10) == len(model.encode("x" * 3000))


def test_targets_respect_limits_and_total():
    shares = mixing.share_targets([("b", 100), (None, 1000), ("a", 10), ("c", 5000)])
    assert [s for s, _, _ in shares] == ["a", "b", "c", None]
    assert sum(t for *_, t in shares) == pytest.approx(6110) and all(t <= 3 * n + 1e-6 for _, n, t in shares)
    assert shares[0][2] == 30 and shares[1][2] == 300 and mixing.share_targets([]) == []


def test_mix_comes_near_targets(spark):
    rng = random.Random(6)
    rows = [(i, "w " * rng.randrange(1, 60) if i % 50 else None, rng.choice(["a", "b", "b", "b", None]), i) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, copies int").repartition(6)
    mixed = mixing.mix_documents(docs).collect()
    assert sorted(mixed) == sorted(mixing.mix_documents(docs.repartition(2)).collect())
    size = {s: sum((t or "").count("w") for _, t, source, _ in rows if source == s) for s in ("a", "b", None)}
    for source, _, target in mixing.share_targets(list(size.items())):
        assert sum((r.text or "").count("w") for r in mixed if r.source == source) == pytest.approx(target, rel=0.02)
    assert max(r.copy for r in mixed) <= 3 and mixed[0].asDict().keys() == {"doc_id", "text", "source", "copies", "copy"}
    assert mixing.mix_documents(docs.limit(0)).collect() == []


def test_url_rules(spark):
    rules = [*url_filter.RULES, ("allow", "both.net", "/"), ("block", "both.net", "/"), ("allow", "deep.org", "/a/b/c")]
    want = {
        "http://x.org": (None, "allow"), "http://x.org/": ("org/", "allow"), "ftp://A.Example.ORG/es/1?q#f": ("example.org/es/", "block"), "//x": (None, "allow"),
        "https://example.org/en/19/x": ("example.org/en/1", "block"), "https://example.org/en/2": ("org/", "allow"), "https://notexample.org/es/": ("org/", "allow"),
        "http://a.com/fr/?": ("com/fr/", "allow"), "http://a.com/de/x": ("com/de/", "block"), "http://a.com/de": (None, "allow"), None: (None, "allow"),
        "http://both.net/x": ("both.net/", "block"), "a?u=http://x.org/://": ("org/", "allow"), "http://deep.org/a/b/cd/e": ("deep.org/a/b/c", "allow"), "": (None, "allow"),
    }
    pages = spark.createDataFrame([(u, "x") for u in want], "url string, rule string")
    assert {r.url: (r.rule, r.verdict) for r in url_filter.judge_urls(pages, rules).collect()} == want


def test_planted_benchmark_items_are_found(spark):
    rng = random.Random(7)
    some = lambda n: [f"v{rng.randrange(3000)}" for _ in range(n)]
    items = [(i, " ".join(some(rng.choice([3, 5, 15, 40, 80])))) for i in range(60)] + [(60, ""), (61, "a a a a a a a a")]
    index, texts, want = decontamination.index_benchmark(items), [], []
    for i, item in items:
        body = item.upper().split()
        if len(body) > 60:
            body[30] = "changed"
        texts.append("\n".join(some(50) + body + some(rng.randrange(90))))
        want.append([i] if body else [])
    texts += [" ".join(some(400)), None, "", items[7][1]]
    want += [[], [], [], [7]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = docs.select("doc_id", decontamination.benchmark_items_in(docs.text, index).alias("leaks")).collect()
    assert [[x.item_id for x in r.leaks] for r in sorted(got)] == want
    assert {r.doc_id for r in decontamination.without_leaks(docs, index).collect()} == {i for i, w in enumerate(want) if not w}


def test_items_with_other_blanks_to_fill_in_are_found():
    rng = random.Random(4)
    for blanks in (9, 40):
        for _ in range(60):
            words = [f"w{rng.randrange(10**6)}" for _ in range(12 * blanks + 16)]
            item, text = (" ".join(words[:50] + [mark] * blanks + words[50:]) for mark in ("____", "...."))
            hashes, _ = word_hashes(pa.array([text]))
            assert [x["item_id"] for x in decontamination.find_items(hashes, decontamination.index_benchmark([(7, item)]), 0.8)] == [7]


def test_fingerprint_index_misses_nothing_within_radius():
    rng = np.random.default_rng(8)
    for _ in range(200):
        a = rng.integers(0, 256, decontamination.BLOCKS).astype(np.uint8)
        b = np.packbits(np.unpackbits(a) ^ np.isin(np.arange(128), rng.permutation(128)[:decontamination.RADIUS]))
        assert decontamination._NEAR[a, b].any()
    hashes, _ = word_hashes(pa.array(["a b c"]))
    assert decontamination.weighted_similarity(hashes, hashes) == 1


def test_long_text_without_spaces_is_encoded_a_few_times_only():
    class Model:  # one token for each character; counts what it is given
        seen = 0

        def encode(self, text, return_type):
            from types import SimpleNamespace

            self.seen += len(text)
            at = [0]
            for c in text:
                at.append(at[-1] + len(c.encode()))
            return SimpleNamespace(pieces=[SimpleNamespace(begin=b) for b in at[:-1]])

    model, text = Model(), "字" * 200_000
    assert token_counts.count_long(model, text, chunk=1 << 12) == len(text)
    assert model.seen < 3 * len(text)
    mixed = ("字" * 9_000 + " ab ") * 5
    assert token_counts.count_long(model, mixed, chunk=1 << 12) == len(mixed)
