"""Toxicity scores from a small recurrent network written in NumPy.

Every word enters as its own vector, if at least ``WORD_TEXTS`` training
passages hold it, beside the mean vector of its byte trigrams.  A word of more
than ``WORD_BYTES`` bytes, such as a sentence in a script without spaces, enters
as several words, so all of it counts.  A bidirectional gated recurrent unit
reads windows of
``WINDOW`` words that overlap by ``OVERLAP``; attention pools each window's
states into one probability, and a text scores as its most toxic window.
Training fits the network on a bounded sample of labelled passages: first
every window carries its passage's label, then only the window that scores
highest does, since one insult makes a whole text toxic.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelab.llm.samples import labelled_sample, thin
from featurelab.llm.tables import fold, read_text_table
from featurelab.llm.words import _FOLDED, word_spans

WINDOW, OVERLAP = 32, 8
GRAM_BUCKETS = 1 << 12
WORD_TEXTS = 8
WORD_BYTES = 64
WIDTH, HIDDEN, ATTENTION = 8, 12, 8
WINDOWS_AT_ONCE = 2048


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _sum_by(index: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """Sums of the rows of ``values`` that share an index below ``size``."""
    out = np.zeros((size, values.shape[1]), np.float32)
    if len(index):
        order = np.argsort(index, kind="stable")
        first = np.flatnonzero(np.r_[True, np.diff(index[order]) > 0])
        out[index[order][first]] = np.add.reduceat(values[order], first)
    return out


def new_network(vocabulary: np.ndarray, seed: int = 3) -> dict[str, np.ndarray]:
    """Random starting weights; the names say what each array multiplies.

    ``vocabulary`` holds the sorted hashes of the words that have vectors.
    """
    rng = np.random.default_rng(seed)
    shapes = {"words": (len(vocabulary) + 1, WIDTH), "grams": (GRAM_BUCKETS, WIDTH), "attend": (2 * HIDDEN, ATTENTION), "focus": (ATTENTION,), "out": (2 * HIDDEN,)}
    for side in "fb":
        shapes |= {f"input_{side}": (2 * WIDTH, 3 * HIDDEN), f"state_{side}": (HIDDEN, 3 * HIDDEN)}
    net = {k: rng.normal(0, 0.1 if k in ("words", "grams") else shape[0] ** -0.5, shape).astype(np.float32) for k, shape in shapes.items()}
    return net | {"vocabulary": vocabulary, "bias_f": np.zeros(3 * HIDDEN, np.float32), "bias_b": np.zeros(3 * HIDDEN, np.float32), "out_bias": np.zeros(1, np.float32)}


class Words:
    """The distinct words of a batch of texts, and the windows of word numbers that cover every text."""

    def __init__(self, texts: pa.Array):
        data, starts, ends, hashes, first = word_spans(texts, WORD_BYTES)
        distinct, index, numbers = np.unique(hashes, return_index=True, return_inverse=True)
        self.distinct, self.texts_with = distinct, np.bincount(np.unique(
            np.repeat(np.arange(len(first) - 1), np.diff(first)) * len(distinct) + numbers) % max(len(distinct), 1), minlength=len(distinct))
        # Trigrams of each distinct word with one white-space byte on both sides.
        begin, size = starts[index], ends[index] - starts[index]
        self.gram_start = np.r_[0, np.cumsum(size)[:-1]].astype(np.int64) if len(size) else np.zeros(0, np.int64)
        self.gram_count = size
        at = np.repeat(begin - self.gram_start, size) + np.arange(size.sum())
        folded = _FOLDED[data].astype(np.uint32)
        before = np.where(at == np.repeat(begin, size), np.uint32(32), folded[at - 1]) if len(at) else at.astype(np.uint32)
        last = at == np.repeat(begin + size - 1, size)
        after = np.where(last, np.uint32(32), folded[np.minimum(at + 1, len(data) - 1)]) if len(at) else before
        code = (before << np.uint32(16) | folded[at] << np.uint32(8) | after) if len(at) else before
        self.gram = (code * np.uint32(2654435761) >> np.uint32(20)).astype(np.int64)
        self.numbers = np.r_[numbers, np.full(WINDOW, len(distinct))].astype(np.int64)
        counts = np.diff(first)
        windows = np.maximum(1, -(-(counts - OVERLAP) // (WINDOW - OVERLAP)))
        self.text = np.repeat(np.arange(len(counts)), windows)
        turn = np.arange(len(self.text)) - np.repeat(np.r_[0, np.cumsum(windows)[:-1]], windows)
        # The last window of a long text is moved back to end with the text.
        offset = np.minimum(turn * (WINDOW - OVERLAP), np.maximum(counts[self.text] - WINDOW, 0))
        self.start, self.length = first[self.text] + offset, np.minimum(counts[self.text], WINDOW)

    def known(self, vocabulary: np.ndarray) -> np.ndarray:
        """Each distinct word's place in the vocabulary; words outside share the place after its end."""
        at = np.searchsorted(vocabulary, self.distinct)
        return np.where(np.r_[vocabulary, np.uint64(0)][at] == self.distinct, at, len(vocabulary))

    def inputs(self, net: dict[str, np.ndarray]) -> np.ndarray:
        """Input vectors of the distinct words, with a zero row for padding."""
        x = np.zeros((len(self.distinct) + 1, 2 * WIDTH), np.float32)
        if len(self.distinct):
            x[:-1, :WIDTH] = net["words"][self.known(net["vocabulary"])]
            x[:-1, WIDTH:] = np.add.reduceat(net["grams"][self.gram], self.gram_start) / self.gram_count[:, None]
        return x

    def window(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Word numbers (steps by windows) of the given windows, and which of them are words."""
        steps = np.arange(WINDOW)[:, None]
        real = steps < self.length[at]
        return np.where(real, self.numbers[self.start[at] + steps], len(self.distinct)), real


def _run(net: dict, side: str, projected: np.ndarray, numbers: np.ndarray, real: np.ndarray, trace: list | None) -> np.ndarray:
    """States of one direction, indexed by step, unit and window; ``trace`` collects what the gradient needs."""
    h, recall = np.zeros((HIDDEN, numbers.shape[1]), np.float32), np.ascontiguousarray(net[f"state_{side}"].T)
    states, full = np.empty((WINDOW, *h.shape), np.float32), real.all(axis=1)
    for t in range(WINDOW) if side == "f" else range(WINDOW - 1, -1, -1):
        x, u = np.ascontiguousarray(projected[numbers[t]].T), recall @ h
        gates = _sigmoid(x[:2 * HIDDEN] + u[:2 * HIDDEN])
        z, r = gates[:HIDDEN], gates[HIDDEN:]
        new = np.tanh(x[2 * HIDDEN:] + r * u[2 * HIDDEN:])
        if trace is not None:
            trace.append((t, h, z, r, new, u[2 * HIDDEN:]))
        after = new + z * (h - new)
        h = states[t] = after if full[t] else np.where(real[t], after, h)  # padding leaves the state as it is
    return states


def forward(net: dict, words: np.ndarray, numbers: np.ndarray, real: np.ndarray, trace: dict | None = None) -> np.ndarray:
    """Logit of each window; ``words`` are input vectors, or the two directions' projections of them."""
    both = words if isinstance(words, tuple) else project(net, words)
    states = np.concatenate([_run(net, side, x, numbers, real, None if trace is None else trace.setdefault(side, []))
                             for side, x in zip("fb", both)], axis=1)
    hidden = np.tanh(net["attend"].T @ states)
    raw = np.where(real, np.einsum("a,tab->tb", net["focus"], hidden), np.float32(-1e9))
    weight = np.exp(raw - raw.max(axis=0)) * real
    weight /= np.maximum(weight.sum(axis=0), np.float32(1e-9))
    pooled = (weight[:, None] * states).sum(axis=0)
    if trace is not None:
        trace |= {"states": states, "hidden": hidden, "weight": weight, "pooled": pooled}
    return net["out"] @ pooled + net["out_bias"][0]


def project(net: dict, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What the distinct words add to the gates of both directions."""
    return tuple(inputs @ net[f"input_{side}"] + net[f"bias_{side}"] for side in "fb")


def gradient(net: dict, words: Words, at: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
    """Gradient of the mean log loss over the given windows."""
    inputs, (numbers, real), trace = words.inputs(net), words.window(at), {}
    d_logit = ((_sigmoid(forward(net, inputs, numbers, real, trace)) - labels) / len(at)).astype(np.float32)
    states, hidden, weight, pooled = (trace[k] for k in ("states", "hidden", "weight", "pooled"))
    grad = {"out": pooled @ d_logit, "out_bias": d_logit.sum(keepdims=True)}
    d_pooled = net["out"][:, None] * d_logit
    d_weight = (states * d_pooled).sum(axis=1)
    d_raw = weight * (d_weight - (weight * d_weight).sum(axis=0))
    grad["focus"] = (hidden * d_raw[:, None]).sum(axis=(0, 2))
    d_hidden = d_raw[:, None] * net["focus"][:, None] * (1 - hidden**2)
    grad["attend"] = (states @ d_hidden.transpose(0, 2, 1)).sum(axis=0)
    d_states = weight[:, None] * d_pooled + net["attend"] @ d_hidden
    d_inputs = np.zeros_like(inputs)
    for k, side in enumerate("fb"):
        d_h = np.zeros((HIDDEN, len(at)), np.float32)
        to_words = np.empty((WINDOW, len(at), 3 * HIDDEN), np.float32)
        grad[f"state_{side}"] = np.zeros_like(net[f"state_{side}"])
        for t, before, z, r, new, recalled in reversed(trace[side]):
            d_h = d_h + d_states[t, k * HIDDEN:(k + 1) * HIDDEN]
            live = d_h * real[t]
            d_new = live * (1 - z) * (1 - new**2)
            d_z = live * (before - new) * z * (1 - z)
            d_r = d_new * recalled * r * (1 - r)
            d_gates = np.concatenate([d_z, d_r, d_new * r])
            grad[f"state_{side}"] += before @ d_gates.T
            to_words[t] = np.concatenate([d_z, d_r, d_new]).T
            d_h = d_h - live + live * z + net[f"state_{side}"] @ d_gates
        d_projected = _sum_by(numbers.ravel(), to_words.reshape(-1, 3 * HIDDEN), len(inputs))
        grad[f"input_{side}"], grad[f"bias_{side}"] = inputs.T @ d_projected, d_projected.sum(axis=0)
        d_inputs += d_projected @ net[f"input_{side}"].T
    grad["words"] = _sum_by(words.known(net["vocabulary"]), d_inputs[:-1, :WIDTH], len(net["words"]))
    grad["words"][-1] = 0  # words outside the vocabulary have no vector of their own to learn
    grad["grams"] = _sum_by(words.gram, np.repeat(d_inputs[:-1, WIDTH:] / words.gram_count[:, None], words.gram_count, axis=0), GRAM_BUCKETS)
    return grad


def window_logits(net: dict, words: Words) -> np.ndarray:
    """Logits of all windows of a batch of texts."""
    inputs, out = project(net, words.inputs(net)), np.empty(len(words.text), np.float32)
    for at in range(0, len(out), WINDOWS_AT_ONCE):
        some = np.arange(at, min(at + WINDOWS_AT_ONCE, len(out)))
        out[some] = forward(net, inputs, *words.window(some))
    return out


def text_logits(net: dict, words: Words, texts: int) -> np.ndarray:
    """The highest window logit of each text."""
    out = np.full(texts, -np.inf, np.float32)
    np.maximum.at(out, words.text, window_logits(net, words))
    return out


def fit_network(sample: list[tuple[int, str]], epochs: int = 8, batch: int = 64, rate: float = 0.01, decay: float = 0.02, seed: int = 3) -> dict[str, np.ndarray]:
    """Train on ``(label, text)`` pairs by Adam with weight decay, ``batch`` texts at a time."""
    if not sample:
        return new_network(np.zeros(0, np.uint64), seed)
    whole = Words(pa.array([t for _, t in sample]))
    net = new_network(whole.distinct[whole.texts_with >= WORD_TEXTS], seed)
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(sample))
    batches = [[sample[i] for i in order[at:at + batch]] for at in range(0, len(order), batch)]
    batches = [(np.array([y for y, _ in some], np.float32), Words(pa.array([t for _, t in some]))) for some in batches]
    learned = [k for k in net if k != "vocabulary"]
    mean, square, step = {k: np.zeros_like(net[k]) for k in learned}, {k: np.zeros_like(net[k]) for k in learned}, 0
    for epoch in range(epochs):
        for i in rng.permutation(len(batches)):
            labels, words = batches[i]
            order = np.lexsort((-window_logits(net, words), words.text))
            at = order[np.r_[True, np.diff(words.text[order]) > 0]]
            if epoch < epochs // 4:  # at first every window of a toxic text counts
                at = np.union1d(at, np.flatnonzero(labels[words.text] == 1))
            step += 1
            found = gradient(net, words, at, labels[words.text[at]])
            for k in learned:
                mean[k] += 0.1 * (found[k] - mean[k])
                square[k] += 0.01 * (np.square(found[k]) - square[k])
                net[k] -= rate * ((mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-6) + decay * net[k])
    return net


def toxicity_of(text: Column, net: dict[str, np.ndarray]) -> Column:
    """Probability that a whole text is toxic; null and empty texts score as a window without words."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        logits = [text_logits(net, Words(texts.slice(at, 500)), len(texts.slice(at, 500))) for at in range(0, len(texts), 500)]
        return pa.array(_sigmoid(np.concatenate(logits).astype(np.float64)) if logits else np.zeros(0))

    return score(text)


def train_toxicity_network(docs: DataFrame, labels: DataFrame, per_class: int = 1500, passage_chars: int = 2000) -> dict[str, np.ndarray]:
    """Fit on at most ``per_class`` labelled passages of each class; one fifth of all documents is held out."""
    known = labels.where(F.col("toxic").isin(0, 1) & (fold(F.col("doc_id"), 5) != 0)).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    # Thinned labels are a few thousand rows, whatever the size of the table.
    drawn = docs.select("doc_id", "text").join(F.broadcast(thin(known, "toxic", "doc_id", per_class)), "doc_id")
    return fit_network(labelled_sample(drawn, "toxic", "text", "doc_id", per_class, passage_chars))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score and class of every document, with the fold held out from learning marked."""
    docs = read_text_table(spark, root, "documents", ["doc_id", "text"])
    net = train_toxicity_network(docs, read_text_table(spark, root, "labels", ["doc_id", "toxic"]))
    scored = docs.select("doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), toxicity_of(F.col("text"), net).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
