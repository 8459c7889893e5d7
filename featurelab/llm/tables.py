"""Readers for the text tables and small helpers shared by the text jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelab.sources.tables import table_path

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_text_table(spark: SparkSession, root: str, name: str, columns: Sequence[str]) -> DataFrame:
    """The named columns of table ``name`` under ``root``."""
    return spark.read.parquet(table_path(root, name)).select(*columns)


def small_text_batches(spark: SparkSession, rows: int = 1000) -> None:
    """Cap Arrow batches, so that neither Spark nor a Python worker holds many long texts at once."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(rows))


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and leave every other character as it is."""
    return F.translate(text, UPPER, LOWER)


def fold(key: Column, folds: int) -> Column:
    """Stable fold number of a key: CRC-32 of its text modulo ``folds``."""
    return F.crc32(key.cast("string").cast("binary")) % folds


def small_enough(side: DataFrame, rows: int = 1_000_000) -> DataFrame:
    """``side``, a stored table of a few numbers a row, marked for broadcast if it has at most ``rows`` rows."""
    return F.broadcast(side) if side.limit(rows + 1).count() <= rows else side
