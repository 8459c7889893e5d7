"""Near-duplicate joins and line removal against plain Python versions on small, odd tables.  All texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute

from featurelab.llm import components, embedding_dedup, line_dedup, words

FOLD = {i: i + 32 for i in range(65, 91)}


def _classes(nodes, linked) -> dict:
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in linked:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def _shingles(text: str | None) -> frozenset:
    w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(FOLD))
    return frozenset(tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))) if w else frozenset()


def _edited_texts(seed: int, count: int) -> list[tuple[int, str | None]]:
    rng = random.Random(seed)
    rows: list[tuple[int, str | None]] = [(0, None), (1, ""), (2, " \n"), (3, "one two"), (4, "ONE\ttwo"), (5, "one two three"), (6, "\x00 é É 😀  x")]
    for size in (6, 14, 60, 300):
        base = [f"w{rng.randrange(400)}" for _ in range(size)]
        for _ in range(count):
            text = list(base)
            for _ in range(rng.randrange(1 + size // 25 + 2)):
                text[rng.randrange(size)] = f"W{rng.randrange(400)}"
            rows.append((len(rows), " ".join(text)))
    return rows + rows[-2:]


def test_word_hashes_follow_words():
    texts = [t for _, t in _edited_texts(1, 3)] + ["x" * (words.SLICE_BYTES + 5) + " y " + "z " * words.SLICE_BYTES]
    hashes, first = words.word_hashes(pa.array(texts))
    ours, seen = [re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(FOLD)) for t in texts], {}
    assert np.diff(first).tolist() == [len(w) for w in ours]
    assert all(seen.setdefault(w, h) == h for w, h in zip((w for t in ours for w in t), hashes.tolist()))
    assert len(set(seen.values())) == len(seen)


def test_fewer_links_connect_the_same_nodes(spark):
    rng = random.Random(5)
    links = [(n, rng.choice([1, 2, 3, 4, 5, 6])) for n in range(10, 200) for _ in range(6)] + [(300, 301), (302, 301), (7, 7)]
    fewer = components.fewer_links(components.fewer_links(spark.createDataFrame(links, "a bigint, b bigint"))).collect()
    nodes = {n for link in links for n in link}
    assert _classes(nodes, fewer) == _classes(nodes, links)
    assert len(fewer) < 250


def test_repeated_lines_equal_plain_version(spark):
    rng, lines = random.Random(3), [f"A line that documents share, number {i}" for i in range(12)] + ["short", "", " \t", "é" * 20, "É" * 20]
    rows = [(i, "\n".join(rng.choice(lines) + rng.choice(["", " ", "\r"]) for _ in range(rng.randrange(1, 150)))) for i in range(60)]
    rows += [(100, None), (101, ""), (102, lines[0].upper()), (103, "\n\n")]
    held = defaultdict(set)
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").translate(FOLD)
    for i, text in rows:
        for line in (text or "").split("\n"):
            held[key(line)].add(i)
    goes = lambda i, line: len(key(line)) >= 20 and len(held[key(line)]) >= 3 and i != max(held[key(line)])
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id bigint, text string, dropped int").repartition(4)
    got = {r.doc_id: r.text for r in line_dedup.dedup_lines(docs).collect()}
    assert {i: t or "" for i, t in got.items()} == {i: "\n".join(x for x in (t or "").split("\n") if not goes(i, x)) for i, t in rows}
    assert got[100] is None


def test_vector_classes_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "BLOCK", 20)
    rng = np.random.default_rng(5)
    base = rng.normal(size=(12, 16))
    rows = [(i, (base[i % 12] * 10.0 ** rng.integers(-3, 4) + rng.normal(size=16) * 0.0).tolist() if i % 4 == 0 else (base[i % 12] + rng.normal(size=16) * 0.15).tolist()) for i in range(90)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [None] + [1.0] * 15, [1.0, 0.0], [2.0, 0.0]]
    vectors = rows + [(100 + i, v) for i, v in enumerate(odd)] + [(200, rows[0][1]), (201, rows[0][1])]
    usable = {i: np.array(v) / np.linalg.norm(v) for i, v in vectors if v and all(x is not None and np.isfinite(x) for x in v) and any(v)}
    linked = [(i, j) for i in usable for j in usable if i != j and len(usable[i]) == len(usable[j]) and usable[i] @ usable[j] >= 0.95]
    count, want = Counter(i for i, _ in linked), _classes([i for i, _ in vectors], linked)
    got = embedding_dedup.near_vectors(spark.createDataFrame(vectors, "vec_id bigint, embedding array<double>")).collect()
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in got} == {i: (count[i], want[i], want[i] == i) for i, _ in vectors}


def test_components_of_chains_and_stars(spark):
    links = [(i + 1, i) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(500, 500)] + [(7, 6)]
    got = {r.node: r.component for r in components.connected_components(spark.createDataFrame(links + [(None, 3)], "a bigint, b bigint")).collect()}
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 140)}
