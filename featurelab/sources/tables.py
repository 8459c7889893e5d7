"""Declared schemas of the raw tables and a reader that enforces them."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Product flag columns of the customer panel, in stored column order.
PRODUCT_COLUMNS = [
    "ind_ahor_fin_ult1", "ind_aval_fin_ult1", "ind_cco_fin_ult1", "ind_cder_fin_ult1",
    "ind_cno_fin_ult1", "ind_ctju_fin_ult1", "ind_ctma_fin_ult1", "ind_ctop_fin_ult1",
    "ind_ctpp_fin_ult1", "ind_deco_fin_ult1", "ind_deme_fin_ult1", "ind_dela_fin_ult1",
    "ind_ecue_fin_ult1", "ind_fond_fin_ult1", "ind_hip_fin_ult1", "ind_plan_fin_ult1",
    "ind_pres_fin_ult1", "ind_reca_fin_ult1", "ind_tjcr_fin_ult1", "ind_valo_fin_ult1",
    "ind_viv_fin_ult1", "ind_nomina_ult1", "ind_nom_pens_ult1", "ind_recibo_ult1",
]

# Customer attributes of the panel as stored (raw text unless a date).
PANEL_ATTRIBUTES = [
    ("fecha_dato", T.DateType()), ("ncodpers", T.LongType()),
    ("ind_empleado", T.StringType()), ("pais_residencia", T.StringType()),
    ("sexo", T.StringType()), ("age", T.StringType()), ("fecha_alta", T.DateType()),
    ("ind_nuevo", T.StringType()), ("antiguedad", T.StringType()), ("indrel", T.StringType()),
    ("ult_fec_cli_1t", T.DateType()), ("indrel_1mes", T.StringType()),
    ("tiprel_1mes", T.StringType()), ("indresi", T.StringType()), ("indext", T.StringType()),
    ("conyuemp", T.StringType()), ("canal_entrada", T.StringType()), ("indfall", T.StringType()),
    ("tipodom", T.StringType()), ("cod_prov", T.StringType()), ("nomprov", T.StringType()),
    ("ind_actividad_cliente", T.StringType()), ("renta", T.StringType()),
    ("segmento", T.StringType()),
]


def _struct(fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "device_events": _struct([
        ("event_id", T.LongType()), ("device_id", T.LongType()), ("ts", T.TimestampNTZType()),
        ("longitude", T.DoubleType()), ("latitude", T.DoubleType()),
    ]),
    "app_events": _struct([
        ("event_id", T.LongType()), ("app_id", T.LongType()),
        ("is_installed", T.IntegerType()), ("is_active", T.IntegerType()),
    ]),
    "app_labels": _struct([("app_id", T.LongType()), ("label_id", T.IntegerType())]),
    "label_categories": _struct([("label_id", T.IntegerType()), ("category", T.StringType())]),
    "phone_models": _struct([
        ("device_id", T.LongType()), ("phone_brand", T.StringType()), ("device_model", T.StringType()),
    ]),
    "device_demographics": _struct([
        ("device_id", T.LongType()), ("gender", T.StringType()), ("age", T.IntegerType()),
        ("age_group", T.StringType()),
    ]),
    "scoring_devices": _struct([("device_id", T.LongType())]),
    "bank_panel": _struct(PANEL_ATTRIBUTES + [(c, T.IntegerType()) for c in PRODUCT_COLUMNS]),
    "panel_test": _struct(PANEL_ATTRIBUTES),
    "photos": _struct([
        ("path", T.StringType()), ("modification_time", T.TimestampNTZType()),
        ("length", T.LongType()), ("content", T.BinaryType()),
    ]),
    "photo_jpegs": _struct([
        ("path", T.StringType()), ("modification_time", T.TimestampNTZType()),
        ("length", T.LongType()), ("content", T.BinaryType()),
    ]),
    "photo_subjects": _struct([
        ("line_no", T.LongType()), ("subject", T.StringType()), ("classname", T.StringType()),
        ("img", T.StringType()),
    ]),
    "fold_scores": _struct(
        [("run_name", T.StringType()), ("fold", T.IntegerType()), ("img", T.StringType())]
        + [(f"c{i}", T.DoubleType()) for i in range(10)]
    ),
    "embeddings": _struct([
        ("vec_id", T.LongType()), ("embedding", T.ArrayType(T.FloatType())), ("label", T.IntegerType()),
    ]),
    "events": _struct([
        ("event_id", T.LongType()), ("ts", T.TimestampNTZType()), ("user_id", T.LongType()),
        ("event_type", T.StringType()), ("value", T.DoubleType()), ("props", T.StringType()),
    ]),
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``: ``<root>/<name>.parquet``."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str, with_order: bool = False, path: str | None = None) -> DataFrame:
    """Read table ``name`` from ``root``, or from ``path`` if given, with its declared schema.

    Photo listings may store the modification time with a zone; it is read as
    stored and the declared columns are selected.  With ``with_order`` the
    result carries ``_file`` and ``_row``: the source file and the row's
    position inside it, which together give the table's stored order without
    depending on how the scan is split into partitions.
    """
    schema = SCHEMAS[name]
    path = path or table_path(root, name)
    if name in ("photos", "photo_jpegs"):
        df = spark.read.parquet(path)
        df = df.select(
            F.col("path"), F.col("modification_time").cast(T.TimestampNTZType()).alias("modification_time"),
            F.col("length").cast("bigint").alias("length"), F.col("content"),
        )
    else:
        df = spark.read.schema(schema).parquet(path)
    if with_order:
        df = df.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    return df
