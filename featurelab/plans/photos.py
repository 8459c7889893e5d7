"""Labelled photos: decode, label by folder and person, prepare network
inputs, fold by person and score with fold models.

``photos`` is a binary-file listing (path, modification_time, length,
content).  Training files lie under ``.../train/cK/`` (class K); the
manifest ``photo_subjects`` names the person shown in each training file,
later lines correcting earlier ones.  Every per-photo transform is a
row-to-row Arrow UDF; only fold assignment (over distinct people) and model
fitting move data between tasks.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featurelab.operators.images import (centered_values, decode_images, grayscale_pixels, network_tensor, one_hot,
                                         planar_pixels, resize_pixels, salted_pixels, scaled_values,
                                         small_arrow_batches)
from featurelab.operators.ordering import contiguous_fold, hash_position
from featurelab.session import scratch_path, shared_store, stored
from featurelab.sources.io import materialize, read_text_file, single_file_export, source_fingerprint, write_text_file
from featurelab.sources.tables import read_table, table_path

log = logging.getLogger(__name__)

N_CLASSES = 10
SIDE = 224
SEED = 42
TRAIN_CLASS = r"/train/c([0-9])/"
INPUT_SCALE = 128.0
TENSORS_PER_PARTITION = 200  # about 240 MB of 64-bit values
PHOTO_COLUMNS = ["path", "img", "split", "class_index", "subject", "height", "width", "channels", "pixels"]


def labelled_images(files: DataFrame) -> DataFrame:
    """Decode a binary-file listing and label each file by its folder; the result is stored."""
    cls = F.regexp_extract("path", TRAIN_CLASS, 1)
    return stored(decode_images(files).select(
        "*", F.substring_index("path", "/", -1).alias("img"), F.when(cls != "", "train").otherwise("test").alias("split"),
        F.when(cls != "", cls.cast("int")).alias("class_index")), "photo_decoded")


def ingest_photos(spark: SparkSession, root: str, out: str | None = None) -> tuple[str, str]:
    """Decode, label and store the photo table; quarantine unusable files.

    Returns the locations of the photo table and of the quarantine table
    (path, reason).  Undecodable files are quarantined with the decoder's
    message; training files without a manifest line with 'no manifest line'.
    """
    out = out or scratch_path(spark, "photo_ingest")
    decoded = labelled_images(read_table(spark, root, "photos"))
    manifest = (read_table(spark, root, "photo_subjects").groupBy("img")
                .agg(F.max_by("subject", "line_no").alias("subject")))
    labelled = decoded.join(manifest, "img", "left")
    undecodable = labelled.where(F.col("pixels").isNull()).select("path", F.col("error").alias("reason"))
    unlisted = labelled.where(F.col("pixels").isNotNull() & (F.col("split") == "train") & F.col("subject").isNull()) \
        .select("path", F.lit("no manifest line").alias("reason"))
    undecodable.unionByName(unlisted).write.parquet(f"{out}/quarantine")
    usable = labelled.where(F.col("pixels").isNotNull() & ((F.col("split") == "test") | F.col("subject").isNotNull()))
    usable.select(*[F.when(F.col("split") == "train", F.col(c)).alias(c) if c == "subject" else F.col(c)
                    for c in PHOTO_COLUMNS]).write.parquet(f"{out}/photos")
    return f"{out}/photos", f"{out}/quarantine"


def photo_jpeg_load(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Decode and store the photos that come as JPEG files, labelled by their folder.

    Files that do not decode are stored with their reason under ``quarantine``.
    """
    out = out or scratch_path(spark, "photo_jpeg_load")
    decoded = labelled_images(read_table(spark, root, "photo_jpegs"))
    decoded.where("pixels IS NULL").select("path", F.col("error").alias("reason")).write.parquet(f"{out}/quarantine")
    decoded.where("pixels IS NOT NULL").select(*[c for c in PHOTO_COLUMNS if c != "subject"]).write.parquet(f"{out}/photos")
    return spark.read.parquet(f"{out}/photos")


def photo_table(spark: SparkSession, root: str) -> DataFrame:
    """The stored photo table of the current source files, built if no earlier job or session has done so."""
    files = source_fingerprint(spark, [table_path(root, name) for name in ("photos", "photo_subjects")])
    return materialize(spark, lambda: photo_ingest(spark, root), shared_store(spark, "photos"), {"source": root, "files": files})


def photo_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Decoded, labelled photos; unusable files are stored in a quarantine table."""
    return spark.read.parquet(ingest_photos(spark, root)[0])


def photo_resize(spark: SparkSession, root: str, side: int = SIDE) -> DataFrame:
    """Every photo resized to side x side pixels, bilinear, aspect ratio ignored."""
    small_arrow_batches(spark)
    p = photo_table(spark, root)
    return p.select("path", F.lit(side).alias("height"), F.lit(side).alias("width"), "channels",
                    resize_pixels(side, side).alias("pixels"))


def photo_grayscale(spark: SparkSession, root: str) -> DataFrame:
    """Every photo as one luminance channel."""
    p = photo_table(spark, root)
    return p.select("path", "height", "width", F.lit(1).alias("channels"), grayscale_pixels().alias("pixels"))


def photo_channels_first(spark: SparkSession, root: str) -> DataFrame:
    """Pixel bytes reordered to channel, row, column."""
    p = photo_table(spark, root)
    return p.select("path", "height", "width", "channels", planar_pixels().alias("planar"))


def photo_center_channels(spark: SparkSession, root: str) -> DataFrame:
    """Three-channel pixel values minus the network's per-channel means."""
    p = photo_table(spark, root)
    return p.select("path", "height", "width", centered_values().alias("values"))


def photo_scale_pixels(spark: SparkSession, root: str) -> DataFrame:
    """Pixel bytes scaled to floats in [0, 1]."""
    p = photo_table(spark, root)
    return p.select("path", "height", "width", "channels", scaled_values().alias("values"))


def tensors(photos: DataFrame, side: int = SIDE, scale: float = 1.0, also: Sequence[str] = ()) -> DataFrame:
    small_arrow_batches(photos.sparkSession)
    return photos.select("path", "img", "split", "class_index", "subject", *also,
                         network_tensor(side, side, scale).alias("tensor"))


def photo_tensor_prep(spark: SparkSession, root: str) -> DataFrame:
    """Network input tensors: 3 x 224 x 224, channels first, mean-centred."""
    return tensors(photo_table(spark, root)).drop("img")


def photo_salt_noise(spark: SparkSession, root: str, n: int = 500, seed: int = SEED) -> DataFrame:
    """Salt noise: ``n`` randomly drawn pixels per photo set to white."""
    p = photo_table(spark, root)
    return p.select("path", "height", "width", "channels", salted_pixels(F.col("path"), n, seed).alias("pixels"))


def photo_class_one_hot(spark: SparkSession, root: str) -> DataFrame:
    """Ten 0/1 indicators of each training photo's class."""
    p = photo_table(spark, root).where(F.col("split") == "train")
    return p.select("path", "class_index", one_hot(F.col("class_index"), N_CLASSES).alias("one_hot"))


def group_folds(photos: DataFrame, k: int = 2, seed: int = SEED) -> DataFrame:
    """Fold 1..k per training photo, assigned to people, not photos."""
    train = photos.where(F.col("split") == "train")
    people = train.select("subject").distinct()
    n = people.count()
    folds = hash_position(people, ["subject"], seed).select("subject", contiguous_fold(F.col("position"), n, k).alias("fold"))
    return train.join(folds, "subject")


def subject_group_folds(spark: SparkSession, root: str, k: int = 2, seed: int = SEED) -> DataFrame:
    """Person-grouped folds of the training photos."""
    return group_folds(photo_table(spark, root), k, seed).select("path", "subject", "fold")


# ---------------------------------------------------------------- supplied network

def pooled_network(seed: int = SEED, side: int = SIDE, grid: int = 7, hidden: int = 64):
    """A small fixed network over the input tensor, for batch scoring.

    Average-pools each channel on a grid x grid layout, applies a tanh dense
    layer (the inner feature layer) and a softmax layer over the classes.
    Weights come from a seeded generator.  Returns ``make_predict_fn`` for
    ``predict_batch_udf``: ``layer`` is 'probs' or 'embedding'.
    """
    rng = np.random.default_rng(seed)
    n_in = 3 * grid * grid
    w1 = rng.normal(0, 1.0 / np.sqrt(n_in), size=(n_in, hidden)) / 100.0
    w2 = rng.normal(0, 1.0 / np.sqrt(hidden), size=(hidden, N_CLASSES)) * 3.0

    def make(layer: str):
        def make_predict_fn():
            import numpy as np

            def predict(x):
                b = x.reshape(len(x), 3, grid, side // grid, grid, side // grid).mean(axis=(3, 5)).reshape(len(x), -1)
                h = np.tanh(b @ w1)
                if layer == "embedding":
                    return h.astype(np.float32)
                z = h @ w2
                z = np.exp(z - z.max(axis=1, keepdims=True))
                return (z / z.sum(axis=1, keepdims=True)).astype(np.float64)
            return predict
        return make_predict_fn

    return make


def batch_predict(df: DataFrame, col: str, make_predict_fn, out_dim: int, batch_size: int = 128,
                  dtype: T.DataType = T.DoubleType(), in_dim: int = 3 * SIDE * SIDE):
    """Score every row with a supplied model, ``batch_size`` rows per call."""
    from pyspark.ml.functions import predict_batch_udf

    udf = predict_batch_udf(make_predict_fn, return_type=T.ArrayType(dtype), batch_size=batch_size,
                            input_tensor_shapes=[[in_dim]])
    return udf(F.col(col))


def photo_batch_scores(spark: SparkSession, root: str, batch_size: int = 128) -> DataFrame:
    """Ten class probabilities of every photo from a supplied network, scored in batches."""
    t = tensors(photo_table(spark, root))
    net = pooled_network()
    return t.select("path", "img", "split", batch_predict(t, "tensor", net("probs"), N_CLASSES, batch_size).alias("probs"))


def photo_embeddings(spark: SparkSession, root: str, batch_size: int = 128) -> DataFrame:
    """The inner feature layer of a supplied network for every photo."""
    t = tensors(photo_table(spark, root))
    net = pooled_network()
    return t.select("path", "img", "split",
                    batch_predict(t, "tensor", net("embedding"), 64, batch_size, T.FloatType()).alias("embedding"))


# ---------------------------------------------------------------- fold models

def _fit_dense(train: DataFrame, seed: int, max_iter: int):
    from pyspark.ml.classification import MultilayerPerceptronClassifier

    dim = 3 * SIDE * SIDE
    mlp = MultilayerPerceptronClassifier(featuresCol="x", labelCol="y", layers=[dim, N_CLASSES], maxIter=max_iter,
                                         seed=seed, blockSize=64)
    return mlp.fit(train)


def _model_rows(photos: DataFrame, *also: str) -> DataFrame:
    """Classifier input ``x``, the tensor scaled to about [-1, 1] so that the softmax stays finite, and class ``y``.

    A photo's ``x`` takes 1.2 MB, far more than its pixels, so joins and
    shuffles belong before this step.  Columns named in ``also`` are kept.
    """
    from pyspark.ml.functions import array_to_vector

    return (tensors(photos, scale=1.0 / INPUT_SCALE, also=also).withColumn("x", array_to_vector("tensor")).drop("tensor")
            .withColumn("y", F.col("class_index").cast("double")))


def fold_models(spark: SparkSession, root: str, k: int = 2, epochs: int = 1, seed: int = SEED,
                model_dir: str | None = None):
    """One dense classifier per person-grouped fold, trained on the other folds.

    ``epochs`` is the number of full passes (L-BFGS iterations) over the
    training photos.

    Returns (prepared training rows with fold, test rows, {fold: model}).
    Each model is stored under ``model_dir/fold=<k>``; the file ``FOLDS``,
    written last, tells how many there are.
    """
    from featurelab.operators.models import canonical_layout

    model_dir = model_dir or scratch_path(spark, "photo_fold_models")
    photos = photo_table(spark, root)
    train = stored(photos.join(group_folds(photos, k, seed).select("path", "fold"), "path"), "photo_folds")
    models = {}
    for f in range(1, k + 1):
        fit_rows = canonical_layout(train.where(F.col("fold") != f), ["path"], TENSORS_PER_PARTITION)
        models[f] = _fit_dense(_model_rows(fit_rows), seed, epochs)
        models[f].write().overwrite().save(f"{model_dir}/fold={f}")
    write_text_file(spark, f"{model_dir}/FOLDS", str(k))
    return _model_rows(train, "fold"), _model_rows(photos.where(F.col("split") == "test")), models


def _probs(model, rows: DataFrame, out: str = "probs") -> DataFrame:
    from pyspark.ml.functions import vector_to_array

    return (model.transform(rows).withColumn(out, vector_to_array("probability"))
            .drop("probability", "rawPrediction", "prediction"))


def blended_scores(models: dict, rows: DataFrame) -> DataFrame:
    """Mean class probabilities c0 to c9 over all fold models, applied in one pass over the photos."""
    for f, m in models.items():
        rows = _probs(m, rows, f"_fold{f}")
    return rows.select("path", "img", *[
        (sum(F.col(f"_fold{f}")[i] for f in models) / len(models)).alias(f"c{i}") for i in range(N_CLASSES)])


def photo_dense_head(spark: SparkSession, root: str, k: int = 2, epochs: int = 3) -> DataFrame:
    """Out-of-fold class probabilities of every training photo."""
    train, _, models = fold_models(spark, root, k, epochs)
    parts = [_probs(m, train.where(F.col("fold") == f)).select("path", "fold", "class_index", "probs")
             for f, m in models.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def photo_class_scores(spark: SparkSession, root: str, k: int = 2, epochs: int = 1,
                       out_dir: str | None = None) -> DataFrame:
    """Fold models blended by element-wise mean over every test photo.

    Reports the validation log loss of each fold and writes a CSV (c0..c9,
    img) named by the mean validation loss and the time of the run.
    """
    out_dir = out_dir or scratch_path(spark, "photo_class_scores")
    train, test, models = fold_models(spark, root, k, epochs, model_dir=f"{out_dir}/models")
    losses = []
    for f, m in models.items():
        v = _probs(m, train.where(F.col("fold") == f))
        p_true = F.element_at("probs", F.col("class_index") + 1)
        loss = v.agg(F.avg(-F.ln(F.greatest(p_true, F.lit(1e-15))))).first()[0]
        log.info("fold %d validation log loss %s", f, loss)
        losses.append(loss if loss is not None else float("nan"))
    result = blended_scores(models, test).select(*[f"c{i}" for i in range(N_CLASSES)], "img")
    score = float(np.nanmean(losses)) if losses else float("nan")
    name = f"{out_dir}/submission_loss_{score:.6f}_{time.strftime('%Y-%m-%d-%H-%M')}.csv"
    single_file_export(result, name, "csv", header="true")
    return result


def load_fold_models(spark: SparkSession, model_dir: str, first: int = 1, last: int | None = None) -> dict | None:
    """Models of folds ``first`` to ``last`` (default: all) that an earlier run stored, or None if it stored none."""
    from pyspark.ml.classification import MultilayerPerceptronClassificationModel

    folds = int(read_text_file(spark, f"{model_dir}/FOLDS") or 0)
    if not folds:
        return None
    last = folds if last is None else last
    if not 1 <= first <= last <= folds:
        raise ValueError(f"folds {first} to {last} were asked for, but {model_dir} holds folds 1 to {folds}")
    return {f: MultilayerPerceptronClassificationModel.load(f"{model_dir}/fold={f}") for f in range(first, last + 1)}


def photo_stored_model_scores(spark: SparkSession, root: str, scores_dir: str | None = None, first: int = 1,
                              last: int | None = None, out: str | None = None) -> DataFrame:
    """Blended class probabilities of the test photos from fold models stored by ``photo_class_scores``.

    ``scores_dir`` is the ``out_dir`` of that run.  Models are trained only if
    it holds none.  Writes a CSV (c0..c9, img) at ``out``.
    """
    scores_dir = scores_dir or scratch_path(spark, "photo_class_scores")
    models = load_fold_models(spark, f"{scores_dir}/models", first, last)
    if models is None:
        photo_class_scores(spark, root, out_dir=scores_dir)
        models = load_fold_models(spark, f"{scores_dir}/models", first, last)
    test = photo_table(spark, root).where(F.col("split") == "test")
    result = stored(blended_scores(models, _model_rows(test)), "photo_stored_model_scores")
    single_file_export(result.select(*[f"c{i}" for i in range(N_CLASSES)], "img"),
                       out or scratch_path(spark, "photo_stored_model_scores") + ".csv", "csv", header="true")
    return result
