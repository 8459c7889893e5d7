"""Monthly bank customer panel: typing, cleaning, encoding, ranking products.

The panel holds one row per customer and snapshot month with 24 product
flags.  Jobs type and profile the raw text, build model features with
sentinels (-99) and a vocabulary shared by the training panel and the test
snapshot, and recommend to each test customer up to seven products they do
not already hold, either by segment popularity or by a forest for all products.

Stored order matters (the last snapshot of a customer, the training tail);
it is taken from each row's file and in-file position, never from the
partition layout of a scan.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featurelab.operators.encoding import exact_quantiles, ordinal_codes, unpivot_values
from featurelab.operators.ordering import last_by_order, smallest_by_hash, stored_index
from featurelab.operators.shared_forest import SharedForest, fit_shared_forest, load_forest, save_forest, target_probabilities
from featurelab.session import scratch_path, shared_store, stored
from featurelab.sources.io import materialize, source_fingerprint
from featurelab.sources.tables import PANEL_ATTRIBUTES, PRODUCT_COLUMNS, SCHEMAS, read_table, table_path

INT_COLUMNS = ("age", "ind_nuevo", "antiguedad", "indrel", "tipodom", "cod_prov", "ind_actividad_cliente")
DOUBLE_COLUMNS = ("renta",)
TEXT_ATTRIBUTES = tuple(n for n, t in PANEL_ATTRIBUTES if isinstance(t, T.StringType))
FEATURES = ("ind_empleado", "pais_residencia", "sexo", "age", "ind_nuevo", "antiguedad", "nomprov", "segmento",
            "canal_entrada", "renta", "ind_actividad_cliente")
NUMERIC_FEATURES = ("age", "ind_nuevo", "antiguedad", "renta", "ind_actividad_cliente")
TEXT_FEATURES = tuple(f for f in FEATURES if f not in NUMERIC_FEATURES)
SENTINEL = -99
INTEGER_TEXT = r"^-?[0-9]+$"
DECIMAL_TEXT = r"^-?[0-9]+(\.[0-9]+)?$"
TRAINING_ROWS = 600000
TOP_K = 7


# ---------------------------------------------------------------- typing

def _missing_to_null(c: Column) -> Column:
    t = F.trim(c)
    return F.when((t == "") | (F.upper(t) == "NA"), F.lit(None).cast("string")).otherwise(t)


def type_panel_columns(df: DataFrame) -> DataFrame:
    """Trim text, turn empty and NA tokens into null, and type numeric text."""
    out = []
    for name in df.columns:
        dtype = df.schema[name].dataType
        if not isinstance(dtype, T.StringType):
            out.append(F.col(name))
            continue
        t = _missing_to_null(F.col(name))
        if name in INT_COLUMNS:
            out.append(F.when(t.rlike(INTEGER_TEXT), t.try_cast("int")).alias(name))
        elif name in DOUBLE_COLUMNS:
            out.append(F.when(t.rlike(DECIMAL_TEXT), t.try_cast("double")).alias(name))
        else:
            out.append(t.alias(name))
    return df.select(*out)


def typed_panel(spark: SparkSession, root: str) -> DataFrame:
    return type_panel_columns(read_table(spark, root, "bank_panel"))


def store_typed_panel(spark: SparkSession, root: str, out: str | None = None) -> str:
    """Store the typed panel as Parquet partitioned by snapshot date."""
    out = out or scratch_path(spark, "panel_ingest")
    typed_panel(spark, root).write.partitionBy("fecha_dato").parquet(out)
    return out


def typed_schema() -> T.StructType:
    fields = []
    for f in SCHEMAS["bank_panel"].fields:
        if f.name in INT_COLUMNS:
            fields.append(T.StructField(f.name, T.IntegerType()))
        elif f.name in DOUBLE_COLUMNS:
            fields.append(T.StructField(f.name, T.DoubleType()))
        else:
            fields.append(f)
    return T.StructType(fields)


def read_typed_panel(spark: SparkSession, path: str) -> DataFrame:
    schema = typed_schema()
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def panel_ingest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Type the raw panel, store it partitioned by fecha_dato and read it back."""
    return read_typed_panel(spark, store_typed_panel(spark, root, out))


def panel_snapshot_month(spark: SparkSession, root: str, date: str = "2026-05-28",
                         stored: str | None = None) -> DataFrame:
    """One snapshot month of the stored panel; only that date's partition is read.

    Without ``stored``, the typed panel of the current source file is used,
    which the first job to need it stores for all later ones.
    """
    if stored:
        panel = read_typed_panel(spark, stored)
    else:
        files = source_fingerprint(spark, [table_path(root, "bank_panel")])
        panel = materialize(spark, lambda: typed_panel(spark, root), shared_store(spark, "panel"), {"source": root, "files": files},
                            partition_by=["fecha_dato"]).select(*typed_schema().fieldNames())
    return panel.where(F.col("fecha_dato") == F.lit(date).cast("date"))


# ---------------------------------------------------------------- profiling

def panel_non_null_counts(spark: SparkSession, root: str) -> DataFrame:
    """Present values per column of the typed panel and test snapshot."""
    parts = []
    for name in ("bank_panel", "panel_test"):
        df = type_panel_columns(read_table(spark, root, name))
        one = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(c).alias(c) for c in df.columns])
        parts.append(one.select(F.explode(F.array(*[
            F.struct(F.lit(name).alias("table_name"), F.lit(c).alias("column_name"),
                     F.col(c).cast("bigint").alias("non_null"), F.col("_rows").alias("rows"))
            for c in df.columns])).alias("_s")).select("_s.*"))
    return parts[0].unionByName(parts[1])


def panel_distinct_values(spark: SparkSession, root: str, limit: int = 500) -> DataFrame:
    """Per raw text column: its first ``limit`` distinct values in binary order and their number."""
    from pyspark.sql import Window

    raw = read_table(spark, root, "bank_panel")
    distinct = unpivot_values(raw, TEXT_ATTRIBUTES).where(F.col("value").isNotNull()).distinct()
    totals = distinct.groupBy("column_name").agg(F.count(F.lit(1)).alias("n_distinct"))
    ranked = (distinct.withColumn("rank", F.row_number().over(Window.partitionBy("column_name").orderBy("value")))
              .where(F.col("rank") <= limit))
    return ranked.join(totals, "column_name").select(
        "column_name", F.col("rank").cast("int").alias("rank"), "value", "n_distinct")


def panel_describe(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, sample deviation, extremes and interpolated quartiles per numeric column."""
    typed = typed_panel(spark, root)
    cols = list(INT_COLUMNS) + list(DOUBLE_COLUMNS) + PRODUCT_COLUMNS
    long = typed.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v")) for c in cols])).alias("_s")
    ).select("_s.*")
    moments = long.groupBy("column_name").agg(
        F.count("v").alias("count"), F.avg("v").alias("mean"), F.stddev_samp("v").alias("std"),
        F.min("v").alias("min"), F.max("v").alias("max"))
    quart = exact_quantiles(long, "column_name", "v", (0.25, 0.5, 0.75)).select(
        "column_name", F.col("q0").alias("q25"), F.col("q1").alias("q50"), F.col("q2").alias("q75"))
    names = spark.createDataFrame([(c,) for c in cols], "column_name string")
    return (names.join(moments, "column_name", "left").join(quart, "column_name", "left")
            .select("column_name", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"), "mean",
                    F.when(F.col("count") >= 2, F.col("std")).alias("std"),
                    "min", "q25", "q50", "q75", "max"))


def panel_bad_token_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose income text, trimmed, is not a decimal number."""
    parts = []
    for name in ("bank_panel", "panel_test"):
        df = read_table(spark, root, name)
        bad = F.col("renta").isNotNull() & ~F.trim(F.col("renta")).rlike(DECIMAL_TEXT)
        parts.append(df.where(bad).select(F.lit(name).alias("table_name"), "fecha_dato", "ncodpers", "renta"))
    return parts[0].unionByName(parts[1])


def panel_customer_sample(spark: SparkSession, root: str, n: int = 10000, seed: int = 42) -> DataFrame:
    """All panel rows of min(n, customers) customers drawn uniformly at random."""
    panel = read_table(spark, root, "bank_panel")
    chosen = smallest_by_hash(panel.select("ncodpers").distinct(), ["ncodpers"], seed, n)
    return panel.join(chosen, "ncodpers", "left_semi").select(*panel.columns)


# ---------------------------------------------------------------- features

def _clean_features(df: DataFrame) -> list[Column]:
    out = []
    for f in FEATURES:
        t = F.trim(F.col(f))
        missing = t.isNull() | (t == "") | (t == "NA")
        if f in NUMERIC_FEATURES:
            out.append(F.when(~missing & t.rlike(DECIMAL_TEXT), t.try_cast("double"))
                       .otherwise(F.lit(float(SENTINEL))).alias(f))
        else:
            out.append(F.when(missing, F.lit(str(SENTINEL))).otherwise(t).alias(f))
    return out


def clean_frames(train: DataFrame, test: DataFrame) -> DataFrame:
    """Cleaned features of train and test rows; train rows also have their ``row_index`` and product flags."""
    flags = F.array(*[F.coalesce(F.col(c), F.lit(0)).cast("int") for c in PRODUCT_COLUMNS])
    a = train.select(F.lit("train").alias("source"), "fecha_dato", "ncodpers", "row_index", flags.alias("targets"),
                     *_clean_features(train))
    b = test.select(F.lit("test").alias("source"), "fecha_dato", "ncodpers",
                    F.lit(None).cast("bigint").alias("row_index"), F.lit(None).cast("array<int>").alias("targets"),
                    *_clean_features(test))
    return a.unionByName(b)


def clean_rows(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned features of the panel, with stored row positions, and of the test snapshot."""
    return clean_frames(stored_index(read_table(spark, root, "bank_panel", with_order=True)),
                        read_table(spark, root, "panel_test"))


def panel_feature_clean(spark: SparkSession, root: str) -> DataFrame:
    """The 11 model features of panel and test rows with missing values as -99."""
    return clean_rows(spark, root).drop("row_index", "targets")


def shared_codes(clean: DataFrame) -> DataFrame:
    """One vocabulary per text feature over train and test rows together."""
    return ordinal_codes(clean, TEXT_FEATURES)


def panel_shared_encode(spark: SparkSession, root: str) -> DataFrame:
    """Integer code of every text feature value, shared by train and test."""
    return shared_codes(clean_rows(spark, root))


def feature_matrix(clean: DataFrame, codes: DataFrame | None = None) -> DataFrame:
    """Replace text features by their shared code and assemble ``features``.

    With ``codes`` of an earlier run, a value that they lack counts as missing.
    """
    codes = codes or stored(shared_codes(clean), "panel_shared_codes")
    # One row per text feature at most; missing values sort before all others, hence -1 where none were met.
    missing = {r["column_name"]: r["code"] for r in codes.where(F.col("value") == str(SENTINEL)).collect()}
    cur = clean
    for f in TEXT_FEATURES:
        c = codes.where(F.col("column_name") == f).select(F.col("value").alias(f), F.col("code").alias(f"_code_{f}"))
        cur = cur.join(c, f, "left").fillna({f"_code_{f}": missing.get(f, -1)})
    vec = F.array(*[(F.col(f"_code_{f}") if f in TEXT_FEATURES else F.col(f)).cast("double") for f in FEATURES])
    return cur.select("source", "fecha_dato", "ncodpers", "row_index", "targets", vec.alias("features"))


def panel_feature_matrix(spark: SparkSession, root: str) -> DataFrame:
    """The 11 cleaned and encoded features of each row as one numeric vector."""
    return feature_matrix(clean_rows(spark, root)).drop("row_index", "targets")


def matrix_tail(matrix: DataFrame, total: int, rows: int = TRAINING_ROWS) -> DataFrame:
    """The last ``rows`` of ``total`` train rows."""
    return (matrix.where((F.col("source") == "train") & (F.col("row_index") >= total - rows))
            .select("row_index", "ncodpers", "features", "targets"))


def training_tail(spark: SparkSession, root: str, rows: int = TRAINING_ROWS) -> DataFrame:
    return matrix_tail(feature_matrix(clean_rows(spark, root)), read_table(spark, root, "bank_panel").count(), rows)


def panel_training_tail(spark: SparkSession, root: str) -> DataFrame:
    """The last 600,000 stored panel rows with feature vectors and product targets."""
    return training_tail(spark, root)


# ---------------------------------------------------------------- holdings

def last_rows(panel: DataFrame) -> DataFrame:
    return last_by_order(panel, ["ncodpers"], ["_file", "_row"], ["fecha_dato", "segmento", *PRODUCT_COLUMNS])


def last_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return last_rows(read_table(spark, root, "bank_panel", with_order=True))


def panel_last_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Each customer's last stored panel row (segment and product flags, nulls kept)."""
    return last_snapshot(spark, root)


def owned_array(flags: Sequence[str] = PRODUCT_COLUMNS) -> Column:
    """Names of the flags equal to 1, in column order (null counts as 0)."""
    return F.filter(F.array(*[F.when(F.col(c) == 1, F.lit(c)) for c in flags]), lambda x: x.isNotNull())


def owned(spark: SparkSession, root: str) -> DataFrame:
    return last_snapshot(spark, root).select("ncodpers", owned_array().alias("owned"))


def owned_products(spark: SparkSession, root: str) -> DataFrame:
    """Products each customer holds in their last snapshot."""
    return owned(spark, root)


def recommend_top_k(scores: DataFrame, owned_df: DataFrame, k: int = TOP_K, products: Sequence[str] = PRODUCT_COLUMNS,
                    scores_col: str = "scores") -> DataFrame:
    """Best ``k`` products not owned, by descending score; ties to the earlier product.

    ``scores`` has ``ncodpers`` and an array of per-product scores in
    ``products`` order.  Exclusion comes before the cut, so every customer
    gets min(k, unowned) names; a customer without holdings owns nothing.
    """
    names = F.array(*[F.lit(p) for p in products])
    joined = scores.join(owned_df, "ncodpers", "left").withColumn(
        "owned", F.coalesce(F.col("owned"), F.array().cast("array<string>")))
    cand = F.transform(F.col(scores_col), lambda s, i: F.struct((-s).alias("neg"), i.alias("idx"),
                                                                 F.element_at(names, i + 1).alias("name")))
    kept = F.filter(cand, lambda c: ~F.array_contains(F.col("owned"), c["name"]))
    ranked = F.slice(F.array_sort(kept), 1, k)
    return joined.select("ncodpers", F.array_join(F.transform(ranked, lambda c: c["name"]), " ").alias("added_products"))


def _test_customers(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "panel_test").dropDuplicates(["ncodpers"])


def _export_recommendations(recs: DataFrame, path: str) -> DataFrame:
    """Write the recommendations as a new folder of CSV files and read them back; an empty list is empty text, not null."""
    recs.write.option("header", "true").csv(path)
    back = recs.sparkSession.read.schema("ncodpers bigint, added_products string").option("header", "true").csv(path)
    return back.fillna("", subset=["added_products"])


def popular_product_recommendations(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Up to seven unowned products per test customer, by popularity in their segment.

    Writes the recommendations as a folder of CSV files (ncodpers, added_products).
    """
    snap = last_snapshot(spark, root).withColumn("_seg", F.trim("segmento"))
    share = snap.groupBy("_seg").agg(
        F.array(*[F.avg(F.coalesce((F.col(c) == 1).cast("double"), F.lit(0.0))) for c in PRODUCT_COLUMNS]).alias("scores"))
    test = _test_customers(spark, root).select("ncodpers", F.trim("segmento").alias("_seg"))
    zero = F.array(*[F.lit(0.0)] * len(PRODUCT_COLUMNS))
    scored = test.join(share, test["_seg"].eqNullSafe(share["_seg"]), "left").select(
        test["ncodpers"], F.coalesce(share["scores"], zero).alias("scores"))
    recs = recommend_top_k(scored, owned(spark, root))
    path = out or scratch_path(spark, "popular_product_recommendations")
    return _export_recommendations(recs, path)


# ---------------------------------------------------------------- models

def holding_forest(trees: int = 500, depth: int = 4, min_rows: int = 10, seed: int = 42) -> Callable[[DataFrame], SharedForest]:
    """How to fit the holding model: one forest for all products."""
    return partial(fit_shared_forest, key="row_index", targets=len(PRODUCT_COLUMNS), trees=trees, depth=depth, min_rows=min_rows, seed=seed)


def _one_per_customer(matrix: DataFrame) -> DataFrame:
    """Features of each test customer; of repeated customers the row with the smallest features counts."""
    return matrix.where(F.col("source") == "test").groupBy("ncodpers").agg(F.min("features").alias("features"))


def train_and_test_rows(panel: DataFrame, test: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Training tail of ``panel``, which carries ``row_index``, one encoded row per test customer, and the codes used."""
    clean = clean_frames(panel, test)
    codes = stored(shared_codes(clean), "panel_shared_codes")
    matrix = feature_matrix(clean, codes)
    return stored(matrix_tail(matrix, panel.count()), "panel_training_tail"), _one_per_customer(matrix), codes


def product_holding_probabilities(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Probability of holding each of the 24 products for every test customer.

    One forest for all products is fitted on the training tail and stored.
    """
    panel = stored_index(read_table(spark, root, "bank_panel", with_order=True))
    train, test_rows, codes = train_and_test_rows(panel, read_table(spark, root, "panel_test"))
    forest = holding_forest()(train)
    save_forest(forest, model_path or scratch_path(spark, "product_holding_model"), codes=codes)
    return target_probabilities(test_rows, forest).select("ncodpers", "probs")


def cross_validate_holdings(train: DataFrame, folds: int = 3, fit: Callable[[DataFrame], SharedForest] | None = None) -> DataFrame:
    """Exact-match accuracy of the 24 predictions on contiguous row-index folds."""
    from featurelab.operators.ordering import contiguous_fold, global_position

    n = train.count()
    ranked = global_position(train, ["row_index"], out="_pos").withColumn("fold", contiguous_fold(F.col("_pos"), n, folds))
    ranked = stored(ranked, "panel_cv_folds")
    results = []
    for k in range(1, folds + 1):
        forest = (fit or holding_forest())(ranked.where(F.col("fold") != k))
        scored = target_probabilities(ranked.where(F.col("fold") == k), forest)
        hit = F.forall(F.arrays_zip(F.col("probs").alias("p"), F.col("targets").alias("t")),
                       lambda z: (z["p"] >= 0.5).cast("int") == z["t"])
        results.append(scored.agg(F.lit(k).alias("fold"), F.count(F.lit(1)).alias("n_rows"),
                                  F.avg(hit.cast("double")).alias("accuracy")))
    per_fold = results[0]
    for r in results[1:]:
        per_fold = per_fold.unionByName(r)
    per_fold = stored(per_fold, "panel_cv_scores")
    overall = per_fold.agg(F.lit(0).alias("fold"), F.sum("n_rows").cast("bigint").alias("n_rows"),
                           F.avg("accuracy").alias("accuracy"))
    return per_fold.select(F.col("fold").cast("int"), F.col("n_rows").cast("bigint"), "accuracy").unionByName(
        overall.select(F.col("fold").cast("int"), "n_rows", "accuracy"))


def panel_cross_validation(spark: SparkSession, root: str) -> DataFrame:
    """3-fold cross-validated exact-match accuracy of the product-holding model."""
    train = stored(training_tail(spark, root), "panel_training_tail")
    return cross_validate_holdings(train)


def recommend(forest: SharedForest, test_rows: DataFrame, held: DataFrame) -> DataFrame:
    """What each test row's customer is likeliest to hold and does not."""
    return recommend_top_k(target_probabilities(test_rows, forest, "scores").select("ncodpers", "scores"), held)


def fit_and_recommend(train: DataFrame, test_rows: DataFrame, codes: DataFrame, held: DataFrame, model_path: str) -> DataFrame:
    """Fit and store the holding model with its text codes, then recommend by it."""
    forest = holding_forest()(train)
    save_forest(forest, model_path, codes=codes)
    return recommend(forest, test_rows, held)


def product_recommendations(spark: SparkSession, root: str, out_dir: str | None = None, folds: int = 3,
                            panel_path: str | None = None, test_path: str | None = None) -> DataFrame:
    """End to end: clean and encode train and test together, cross-validate,
    fit and store the holding model, then recommend up to seven unowned
    products per test customer by predicted probability.  The CSV folder is
    written under ``out_dir``, named by the mean cross-validated score and the
    time of the run.
    ``panel_path`` and ``test_path`` replace the tables under ``root``."""
    out_dir = out_dir or scratch_path(spark, "product_recommendations")
    panel = read_table(spark, root, "bank_panel", with_order=True, path=panel_path)
    train, test_rows, codes = train_and_test_rows(stored_index(panel), read_table(spark, root, "panel_test", path=test_path))
    cv = cross_validate_holdings(train, folds)
    mean_score = cv.where(F.col("fold") == 0).first()["accuracy"] or 0.0
    held = last_rows(panel).select("ncodpers", owned_array().alias("owned"))
    recs = fit_and_recommend(train, test_rows, codes, held, f"{out_dir}/model")
    return _export_recommendations(recs, f"{out_dir}/recommendations_{mean_score:.5f}_{time.strftime('%Y-%m-%d-%H-%M-%S')}")


def product_stored_model_recommendations(spark: SparkSession, root: str, model_dir: str | None = None, out: str | None = None) -> DataFrame:
    """Recommend to the customers of a new snapshot by the model that ``product_recommendations`` stored.

    ``model_dir`` is the ``out_dir`` of that run; by default it belongs to the
    current source files and is shared by later sessions.  Training happens
    only if it holds no model.  Text features keep their stored codes.  The
    recommendations are written as CSV at ``out``.
    """
    if not model_dir:
        files = source_fingerprint(spark, [table_path(root, name) for name in ("bank_panel", "panel_test")])
        model_dir = f"{shared_store(spark, 'product_models')}/{files[:32]}"
    found = load_forest(spark, f"{model_dir}/model", "codes")
    if found is None:
        product_recommendations(spark, root, model_dir)
        found = load_forest(spark, f"{model_dir}/model", "codes")
    forest, codes = found
    panel, test = read_table(spark, root, "bank_panel"), read_table(spark, root, "panel_test")
    # Only the snapshot's customers are encoded; the panel says what they hold.
    clean = clean_frames(panel.limit(0).withColumn("row_index", F.lit(0).cast("bigint")), test)
    recs = recommend(forest, _one_per_customer(feature_matrix(clean, codes)), owned(spark, root))
    return _export_recommendations(recs, out or scratch_path(spark, "product_stored_model_recommendations"))
