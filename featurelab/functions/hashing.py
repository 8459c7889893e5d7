"""Seeded, partition-independent hashing used for reproducible randomness.

``seeded_hash(seed, key)`` is the first 15 hex digits of
``md5(seed || ':' || key)`` read as a non-negative 60-bit BIGINT.  It depends
only on the seed and the key values, so samples, shuffles and splits built on
it do not change with partitioning or input order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HASH_BITS = 60


def key_text(*cols: Column | str) -> Column:
    """Canonical text of a (possibly composite) key; nulls are spelt ``\\N``."""
    parts = [F.coalesce(F.col(c).cast("string") if isinstance(c, str) else c.cast("string"), F.lit("\\N"))
             for c in cols]
    return parts[0] if len(parts) == 1 else F.concat_ws("\u0001", *parts)


def seeded_hash(seed: str | int | Column, *key: Column | str) -> Column:
    """Uniform 60-bit hash of ``key`` under ``seed`` as a BIGINT."""
    seed_col = seed if isinstance(seed, Column) else F.lit(str(seed))
    digest = F.md5(F.concat(seed_col.cast("string"), F.lit(":"), key_text(*key)))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")


def hash_bucket(h: Column, bits: int) -> Column:
    """Top ``bits`` bits of a 60-bit hash: buckets in hash order."""
    return F.shiftright(h, HASH_BITS - bits).cast("int")
