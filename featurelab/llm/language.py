"""Language identification with a string kernel.

A text is read in windows of ``WINDOW`` bytes.  Two windows are compared by
the blended-spectrum presence kernel: the number of hashed byte n-grams
(one to three bytes, A-Z lower-cased) that both hold, divided by the
geometric mean of how many each holds.  A bounded sample of labelled texts
gives the landmarks of a Nystroem approximation and the targets of a
one-versus-rest kernel ridge regression.  Scoring is one matrix product with
the landmarks and one with the class weights for each batch of windows; a
text's class scores are the mean over all of its windows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelab.llm.samples import labelled_sample, thin
from featurelab.llm.tables import fold, read_text_table, small_text_batches
from featurelab.llm.words import _FOLDED

WINDOW = 2048
BUCKET_BITS = 12
BATCH = 256
UNKNOWN = "und"


@dataclass(frozen=True)
class LanguageModel:
    """Languages, landmark windows (presence rows over their norm) and class weights of the kernel values."""

    languages: list[str]
    landmarks: np.ndarray
    weights: np.ndarray


def _windows(text: bytes) -> list[np.ndarray]:
    data = _FOLDED[np.frombuffer(text, np.uint8)].astype(np.uint32)
    return [data[at:at + WINDOW + 2] for at in range(0, max(len(data), 1), WINDOW)]


def _presence(windows: list[np.ndarray]) -> np.ndarray:
    """One row per window: 1 / sqrt(n) for each of its n hashed n-grams, else 0."""
    out = np.zeros((len(windows), 1 << BUCKET_BITS), np.float32)
    shift = np.uint32(32 - BUCKET_BITS)
    for row, b in zip(out, windows):
        two = b[:-1] << np.uint32(8) | b[1:]
        three = two[:-1] << np.uint32(8) | b[2:]
        for grams in (b + np.uint32(1 << 24), two + np.uint32(1 << 25), three + np.uint32(1 << 26)):
            row[grams * np.uint32(2654435761) >> shift] = 1
    return out / np.sqrt(np.maximum(out.sum(axis=1, keepdims=True), 1))


def fit_language_model(sample: list[tuple[str, str]], landmarks: int = 64, ridge: float = 1e-2, seed: int = 7) -> LanguageModel:
    """Fit on ``(language, text)`` pairs; without any pair every text is of unknown language."""
    languages = sorted({lang for lang, _ in sample})
    rows = [(languages.index(lang), w) for lang, text in sample for w in _windows(text.encode("utf-8", "replace")) if len(w)]
    if not rows:
        return LanguageModel([], np.zeros((0, 1 << BUCKET_BITS), np.float32), np.zeros((0, 0), np.float32))
    labels, seen = np.array([k for k, _ in rows]), _presence([w for _, w in rows])
    rng = np.random.default_rng(seed)
    each = max(1, landmarks // len(languages))
    chosen = np.concatenate([rng.permutation(np.flatnonzero(labels == k))[:each] for k in range(len(languages))])
    marks = seen[chosen]
    # Nystroem map: kernel values with the landmarks times the inverse root of the landmarks' own kernel.
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(np.float64))
    kept = values > 1e-6 * values.max()
    root = vectors[:, kept] / np.sqrt(values[kept])
    x = np.column_stack([(seen @ marks.T) @ root, np.ones(len(seen))])
    weight = 1 / np.bincount(labels)[labels]
    targets = np.eye(len(languages))[labels]
    gram = (x * weight[:, None]).T @ x + ridge / len(languages) * np.diag(np.r_[np.ones(x.shape[1] - 1), 0])
    solved = np.linalg.lstsq(gram, (x * weight[:, None]).T @ targets, rcond=None)[0]
    return LanguageModel(languages, marks, np.vstack([root @ solved[:-1], solved[-1:]]).astype(np.float32))


def score_languages(texts: pa.Array, model: LanguageModel) -> np.ndarray:
    """Class scores of whole texts, one row per text; the last batch of windows of a text may hold the next text's."""
    total = np.zeros((len(texts), len(model.languages)))
    weight = np.zeros((len(texts), 1))
    waiting: list[tuple[int, np.ndarray]] = []

    def score() -> None:
        kernel = _presence([w for _, w in waiting]) @ model.landmarks.T
        at, size = np.array([i for i, _ in waiting]), np.array([[max(len(w), 1)] for _, w in waiting])
        np.add.at(total, at, (kernel @ model.weights[:-1] + model.weights[-1]) * size)
        np.add.at(weight, at, size)
        waiting.clear()

    for i, text in enumerate(texts):
        if text.is_valid:
            for window in _windows(memoryview(text.as_buffer())):
                waiting.append((i, window))
                if len(waiting) == BATCH:
                    score()
    if waiting:
        score()
    return total / np.maximum(weight, 1)


def language_of(text: Column, model: LanguageModel) -> Column:
    """Struct ``lang_pred, score`` of a text column.

    Texts that are null or hold no letter get ``und`` with score 0, as does
    every text when the model knows no language.  Ties go to the language
    that sorts first.
    """
    nothing = F.struct(F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    if not model.languages:
        return nothing

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        scores = score_languages(texts, model)
        best = scores.argmax(axis=1)
        value = np.clip(scores[np.arange(len(best)), best], 0, 1)
        return pa.StructArray.from_arrays([pa.array(model.languages).take(pa.array(best)), pa.array(value)], ["lang_pred", "score"])

    return F.when(text.rlike(r"\p{L}"), predict(text)).otherwise(nothing)


def train_language_model(docs: DataFrame, per_language: int = 300, passage_chars: int = 4096) -> LanguageModel:
    """Fit on at most ``per_language`` labelled passages of each language; one third of all documents is held out."""
    learn = docs.where(fold(F.col("doc_id"), 3) != 1)
    return fit_language_model(labelled_sample(thin(learn, "lang", "doc_id", per_language), "lang", "text", "doc_id", per_language, passage_chars))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of every document, with the fold held out from learning marked."""
    docs = read_text_table(spark, root, "documents", ["doc_id", "text", "lang"])
    model = train_language_model(docs)
    return docs.select("doc_id", (fold(F.col("doc_id"), 3) == 1).alias("held_out"), language_of(F.col("text"), model).alias("found")).select(
        "doc_id", "held_out", "found.*")


def keep_identified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The documents whose language can be told; those without text or letters go."""
    small_text_batches(docs.sparkSession)
    return docs.where(language_of(F.col("text"), model)["lang_pred"] != UNKNOWN)
