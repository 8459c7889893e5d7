"""Monthly panel deliveries into a date-partitioned store.

Each delivery holds one month and replaces what the store has of it.  It is
written to a new folder ``fecha_dato=<month>/load=<number>``; readers take, for
each month, the highest load that finished.  Spark leaves ``_SUCCESS`` as the
last file of a finished write, so readers see either the former rows or all
new ones, and a load that stopped midway is passed over.  Replaced loads stay
on storage until the owner of the store removes them.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featurelab.plans.panel import type_panel_columns, typed_schema
from featurelab.sources.files import text_scan
from featurelab.sources.io import first_line, matching_paths
from featurelab.sources.tables import SCHEMAS

_LOAD = re.compile(r"fecha_dato=([0-9-]+)/load=([0-9]+)")


def _loads(spark: SparkSession, pattern: str) -> list[tuple[str, int]]:
    """(month, load number) of every path that fits ``pattern``."""
    found = (_LOAD.search(p) for p in matching_paths(spark, pattern))
    return [(m.group(1), int(m.group(2))) for m in found if m]


def load_month(delivery: DataFrame, month: str, store: str) -> str:
    """Type the raw panel rows of ``month`` and make them the store's rows of that month.

    A row of another month is an error.  Returns the folder written.
    """
    spark = delivery.sparkSession
    taken = [n for _, n in _loads(spark, f"{store}/fecha_dato={month}/load=*")]
    path = f"{store}/fecha_dato={month}/load={max(taken, default=0) + 1}"
    in_month = F.col("fecha_dato").eqNullSafe(F.lit(month).cast("date"))
    checked = delivery.where(F.assert_true(in_month, F.lit(f"a delivery of {month} holds rows of another month")).isNull())
    type_panel_columns(checked).drop("fecha_dato").write.parquet(path)
    return path


def read_store(spark: SparkSession, store: str) -> DataFrame:
    """The rows of the last finished load of every month."""
    schema = typed_schema()
    current: dict[str, int] = {}
    for month, number in _loads(spark, f"{store}/fecha_dato=*/load=*/_SUCCESS"):
        current[month] = max(number, current.get(month, 0))
    if not current:
        return spark.createDataFrame([], schema)
    paths = [f"{store}/fecha_dato={month}/load={number}" for month, number in sorted(current.items())]
    return spark.read.schema(schema).option("basePath", store).parquet(*paths).select(*schema.fieldNames())


def read_panel_text(spark: SparkSession, files: Iterable[str]) -> DataFrame:
    """Typed panel rows of comma-separated files, each field found by the header of its own file.

    Files may order their columns in any way and lack some, which are then
    null.  Files with the same header are read together.
    """
    schema, by_header = {f.name: f for f in SCHEMAS["bank_panel"].fields}, {}
    for path in files:
        header = tuple(name.strip(' "') for name in first_line(spark, path).split(","))
        by_header.setdefault(header, []).append(path)
    found = spark.createDataFrame([], typed_schema())
    for header, paths in sorted(by_header.items()):
        rows = text_scan(spark, paths, T.StructType([schema.get(name, T.StructField(name, T.StringType())) for name in header]), keep_blank=True)
        given = [F.col(name) if name in header else F.lit(None).cast(f.dataType).alias(name) for name, f in schema.items()]
        found = found.unionByName(type_panel_columns(rows.select(*given)))
    return found


def load_panel_text(spark: SparkSession, train_files: Iterable[str], test_files: Iterable[str], out: str) -> DataFrame:
    """Store the panel and its test snapshot from text files, partitioned by date, with their ``source``; return them read back."""
    parts = [read_panel_text(spark, files).withColumn("source", F.lit(source)) for source, files in (("train", train_files), ("test", test_files))]
    parts[0].unionByName(parts[1]).write.partitionBy("source", "fecha_dato").parquet(out)
    schema = T.StructType([T.StructField("source", T.StringType()), *typed_schema().fields])
    return spark.read.schema(schema).parquet(out).select(*schema.fieldNames())


def load_deliveries(spark: SparkSession, deliveries: Iterable[tuple[str, DataFrame]], store: str) -> DataFrame:
    """Load (month, raw rows) deliveries in the order they arrive and return the store's rows."""
    for month, delivery in deliveries:
        load_month(delivery, month, store)
    return read_store(spark, store)
