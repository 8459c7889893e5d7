"""Bounded, reproducible samples of labelled rows for fitting classifiers on the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_CLASSES = 1000


def _draw(key: str):
    return F.pmod(F.xxhash64(F.col(key), F.lit(17)), F.lit(1 << 30))


def thin(rows: DataFrame, label: str, key: str, per_class: int) -> DataFrame:
    """Rows with a label, thinned by a hash of ``key`` to about twice ``per_class`` for each label value."""
    rows, scale = rows.where(F.col(label).isNotNull()), 1 << 30
    sizes = rows.groupBy(label).count().limit(MAX_CLASSES + 1).collect()
    if len(sizes) > MAX_CLASSES:
        raise ValueError(f"{label} has more than {MAX_CLASSES} values")
    if not sizes:
        return rows.limit(0)
    keep = F.create_map(*[F.lit(x) for r in sizes for x in (r[0], min(scale, 2 * per_class * scale // r[1] + scale // r[1]))])
    return rows.where(_draw(key) < F.element_at(keep, F.col(label)))


def labelled_sample(thinned: DataFrame, label: str, text: str, key: str, per_class: int, passage_chars: int) -> list[tuple]:
    """At most ``per_class`` ``(label, passage)`` pairs of each label value, from thinned rows.

    A passage is at most ``passage_chars`` characters long and starts at a
    hashed position of its text.  Rows with a null text are left out; repeated
    rows count once.
    """
    room = F.greatest(F.length(text) - passage_chars, F.lit(0)) + 1
    start = F.pmod(F.xxhash64(F.col(key), F.lit(23)), room) + 1
    drawn = thinned.where(F.col(text).isNotNull()).select(
        F.col(label), _draw(key).alias("draw"), F.substring(F.col(text), start.cast("int"), F.lit(passage_chars)).alias("passage"))
    found: dict = {}
    for r in sorted(set(map(tuple, drawn.collect())), key=lambda r: (str(r[0]), r[1], r[2])):
        found.setdefault(r[0], []).append((r[0], r[2]))
    return [pair for pairs in found.values() for pair in pairs[:per_class]]
