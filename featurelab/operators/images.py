"""Image table transforms as Arrow-batched NumPy UDFs.

A photo row carries ``height``, ``width``, ``channels`` and ``pixels``: the
bytes row by row, channels in blue, green, red order (one channel for
grayscale).  Every transform maps one row to one row, so they run without a
shuffle; each UDF body is a self-contained closure shipped to executors by
value and processes a whole Arrow batch.  Image sizes (224 x 224 x 3 floats
is 602 KB) make small Arrow batches advisable; see ``small_arrow_batches``.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featurelab.session import scratch_path

# Per-channel means (blue, green, red) of the pretrained network's input.
BGR_MEANS = (103.939, 116.779, 123.68)
# Luminance weights of red, green and blue.
LUMA_RGB = (0.299, 0.587, 0.114)


def small_arrow_batches(spark: SparkSession, rows: int = 64) -> None:
    """Cap Arrow batches so a batch of large images fits in a Python worker."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(rows))


def decode_images(files: DataFrame, key: str = "path", content: str = "content") -> DataFrame:
    """Decode a table of image files to ``key, height, width, channels, pixels, error``.

    Tasks write each file to the shared folder, where Spark's image source
    decodes all formats that it knows, PNG and JPEG among them, on the
    executors.  Colour comes in blue, green, red order; alpha is dropped.  A
    file that does not decode has null pixels and an ``error``; so has a gray
    PNG file whose samples are not of 8 bits, which the source would misread.
    Files lie side by side, since a folder for each takes longer to make and
    list than its image to decode; their content leads back to the rows.
    """
    spark = files.sparkSession
    folder = scratch_path(spark, "image_files")
    head = F.hex(F.substring(content, 1, 26))  # a PNG file's sample size and colour type are its bytes 25 and 26
    gray = F.substring(head, 51, 2).isin("00", "04") & head.startswith("89504E470D0A1A0A")
    unread = F.when(F.coalesce(F.octet_length(content), F.lit(0)) == 0, "empty file").when(
        gray & (F.substring(head, 49, 2) != "08"), "gray samples are not of 8 bits")
    listed = files.select(key, content, F.sha2(content, 256).alias("digest"), unread.alias("error"))
    # One file for each distinct content, made by all tasks however few files the table has.  The text
    # source writes the bytes as they are and a line end, which lies after the image.
    (listed.where("error IS NULL").repartition("digest").dropDuplicates(["digest"]).select(F.col(content).cast("string"))
     .write.option("maxRecordsPerFile", 1).text(folder))
    name = F.substring_index("path", "/", -1).alias("name")
    written = spark.read.format("binaryFile").load(folder).select(
        name, F.sha2(F.col("content").substr(F.lit(1), F.octet_length("content") - 1), 256).alias("digest"))

    @F.pandas_udf("binary")
    def without_alpha(pixels: pd.Series) -> pd.Series:
        return pixels.map(lambda p: np.frombuffer(p, np.uint8).reshape(-1, 4)[:, :3].tobytes(), na_action="ignore")

    images = spark.read.format("image").option("dropInvalid", "true").option("ignoreCorruptFiles", "true").load(folder).select("image.*")
    images = images.withColumnRenamed("origin", "path").select(name, "height", "width", "nChannels", "data")
    alpha = F.col("nChannels") == 4
    opaque = images.withColumns({"data": F.coalesce(without_alpha(F.when(alpha, F.col("data"))), "data"), "nChannels": F.when(alpha, 3).otherwise(F.col("nChannels"))})
    found = listed.drop(content).join(written.join(opaque, "name"), "digest", "left")
    return found.select(key, "height", "width", F.col("nChannels").alias("channels"), F.col("data").alias("pixels"),
                        F.coalesce("error", F.when(F.col("data").isNull(), "does not decode as an image")).alias("error"))


def _pixel_udf(kind: str, out_type: T.DataType, params: dict):
    """One UDF factory for the per-photo NumPy transforms.

    Byte outputs go through a pandas UDF; float-array outputs through an
    Arrow UDF that assembles the result list array from offsets, avoiding a
    per-element conversion of large tensors.
    """
    floats = isinstance(out_type, T.ArrayType)

    def transform_one(h, w, c, px, extra):
        import hashlib

        import numpy as np

        def resize(img, rows, cols):
            hh, ww, _ = img.shape
            sy = np.clip((np.arange(rows) + 0.5) * hh / rows - 0.5, 0, hh - 1)
            sx = np.clip((np.arange(cols) + 0.5) * ww / cols - 0.5, 0, ww - 1)
            y0 = np.floor(sy).astype(int)
            x0 = np.floor(sx).astype(int)
            y1 = np.minimum(y0 + 1, hh - 1)
            x1 = np.minimum(x0 + 1, ww - 1)
            fy = (sy - y0)[:, None, None]
            fx = (sx - x0)[None, :, None]
            f = img.astype(np.float64)
            r = f[y0] * (1 - fy) + f[y1] * fy
            return r[:, x0] * (1 - fx) + r[:, x1] * fx

        img = np.frombuffer(px, dtype=np.uint8).reshape(h, w, c)
        if kind == "resize":
            return np.clip(np.rint(resize(img, params["rows"], params["cols"])), 0, 255).astype(np.uint8).tobytes()
        if kind == "gray":
            if c == 1:
                return img.tobytes()
            b, g, r = (img[:, :, k].astype(np.float64) for k in range(3))
            y = params["luma"][0] * r + params["luma"][1] * g + params["luma"][2] * b
            return np.clip(np.rint(y), 0, 255).astype(np.uint8).tobytes()
        if kind == "planar":
            return np.ascontiguousarray(img.transpose(2, 0, 1)).tobytes()
        if kind == "center":
            if c == 1:
                img = np.repeat(img, 3, axis=2)
            return (img.astype(np.float64) - np.asarray(params["means"])).astype(np.float32).reshape(-1)
        if kind == "scale":
            return (img.astype(np.float32) / np.float32(255.0)).reshape(-1)
        if kind == "tensor":
            if c == 1:
                img = np.repeat(img, 3, axis=2)
            r = np.clip(np.rint(resize(img, params["rows"], params["cols"])), 0, 255)
            t = (r - np.asarray(params["means"])).transpose(2, 0, 1) * params.get("scale", 1.0)
            return t.astype(np.float32).reshape(-1)
        if kind == "salt":
            key = f"{params['seed']}:{extra[0]}".encode("utf-8")
            rng = np.random.default_rng(int.from_bytes(hashlib.sha256(key).digest()[:8], "little"))
            pos = rng.integers(0, h * w, size=params["n"])
            flat = img.reshape(h * w, c).copy()
            flat[pos, :] = 255
            return flat.tobytes()
        raise ValueError(kind)

    if floats:
        def apply_arrow(h_a, w_a, c_a, px_a, *extra):
            import numpy as np
            import pyarrow as pa

            parts, offsets, valid = [], [0], []
            for i in range(len(px_a)):
                px = px_a[i].as_py()
                if px is None:
                    valid.append(False)
                    offsets.append(offsets[-1])
                    continue
                v = transform_one(h_a[i].as_py(), w_a[i].as_py(), c_a[i].as_py(), px,
                                  [e[i].as_py() for e in extra])
                parts.append(v)
                valid.append(True)
                offsets.append(offsets[-1] + len(v))
            values = np.concatenate(parts) if parts else np.zeros(0, dtype=np.float32)
            mask = pa.array([not x for x in valid])
            return pa.ListArray.from_arrays(pa.array(offsets, type=pa.int32()), pa.array(values, type=pa.float32()),
                                            mask=mask)

        return F.arrow_udf(apply_arrow, out_type)

    def apply(h_s, w_s, c_s, px_s, *extra):
        import pandas as pd

        out = []
        for i in range(len(px_s)):
            px = px_s.iloc[i]
            if px is None:
                out.append(None)
                continue
            out.append(transform_one(int(h_s.iloc[i]), int(w_s.iloc[i]), int(c_s.iloc[i]), bytes(px),
                                     [e.iloc[i] for e in extra]))
        return pd.Series(out)

    return F.pandas_udf(apply, out_type)


def _cols(prefix: str = ""):
    return [F.col(f"{prefix}{c}") for c in ("height", "width", "channels", "pixels")]


def resize_pixels(rows: int = 224, cols: int = 224) -> Column:
    """Bilinear resize with half-pixel centres, aspect ratio ignored."""
    return _pixel_udf("resize", T.BinaryType(), {"rows": rows, "cols": cols})(*_cols())


def grayscale_pixels() -> Column:
    """One luminance byte per pixel: 0.299 R + 0.587 G + 0.114 B, rounded."""
    return _pixel_udf("gray", T.BinaryType(), {"luma": LUMA_RGB})(*_cols())


def planar_pixels() -> Column:
    """Channel-row-column byte order."""
    return _pixel_udf("planar", T.BinaryType(), {})(*_cols())


def centered_values() -> Column:
    """Three-channel floats minus the per-channel means (gray repeated first)."""
    return _pixel_udf("center", T.ArrayType(T.FloatType()), {"means": BGR_MEANS})(*_cols())


def scaled_values() -> Column:
    """Every byte divided by 255."""
    return _pixel_udf("scale", T.ArrayType(T.FloatType()), {})(*_cols())


def network_tensor(rows: int = 224, cols: int = 224, scale: float = 1.0) -> Column:
    """3 x rows x cols floats: resized, channels first, mean-centred, times ``scale``."""
    params = {"rows": rows, "cols": cols, "means": BGR_MEANS, "scale": scale}
    return _pixel_udf("tensor", T.ArrayType(T.FloatType()), params)(*_cols())


def salted_pixels(key: Column, n: int = 500, seed: int = 42) -> Column:
    """``n`` pixel positions drawn with replacement from a generator seeded by
    (seed, key) become 255 in every channel."""
    return _pixel_udf("salt", T.BinaryType(), {"n": n, "seed": seed})(*_cols(), key)


def one_hot(index: Column, n: int) -> Column:
    """``n`` 0/1 integers with 1 at ``index``."""
    return F.transform(F.sequence(F.lit(0), F.lit(n - 1)), lambda i: F.when(i == index, 1).otherwise(0))
