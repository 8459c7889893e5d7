"""Photo jobs: the image decoder against images that the tests and Java write, the pixel
transforms against direct NumPy formulas, and the fold laws."""

from __future__ import annotations

import os
import struct
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from featurelab.operators import images
from featurelab.plans import photos as ph


def _png(img: np.ndarray, filters: list[int]) -> bytes:
    """Encode an 8-bit gray or RGB image with the given per-row PNG filter types."""
    h, w = img.shape[:2]
    c = 1 if img.ndim == 2 else img.shape[2]
    rows = img.reshape(h, w * c).astype(np.int64)
    raw = bytearray()
    prev = np.zeros(w * c, dtype=np.int64)
    for y in range(h):
        f = filters[y % len(filters)]
        cur = rows[y]
        left = np.concatenate([np.zeros(c, dtype=np.int64), cur[:-c]])
        upleft = np.concatenate([np.zeros(c, dtype=np.int64), prev[:-c]])
        if f == 0:
            enc = cur
        elif f == 1:
            enc = cur - left
        elif f == 2:
            enc = cur - prev
        elif f == 3:
            enc = cur - ((left + prev) >> 1)
        else:
            p = left + prev - upleft
            pa, pb, pc = abs(p - left), abs(p - prev), abs(p - upleft)
            pred = np.where((pa <= pb) & (pa <= pc), left, np.where(pb <= pc, prev, upleft))
            enc = cur - pred
        raw.append(f)
        raw.extend((enc & 255).astype(np.uint8).tobytes())
        prev = cur

    def chunk(kind, data):
        return struct.pack(">I", len(data)) + kind + data + struct.pack(">I", zlib.crc32(kind + data) & 0xFFFFFFFF)

    color = 0 if c == 1 else 2
    ihdr = struct.pack(">IIBBBBB", w, h, 8, color, 0, 0, 0)
    return b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", ihdr) + chunk(b"IDAT", zlib.compress(bytes(raw))) + chunk(b"IEND", b"")


def _decode(spark, blobs):
    df = spark.createDataFrame([(i, b) for i, b in enumerate(blobs)], "i int, content binary")
    return {r.i: r for r in images.decode_images(df, "i").collect()}


def test_decoder_handles_every_filter(spark):
    rng = np.random.default_rng(3)
    rgb = rng.integers(0, 256, size=(7, 5, 3), dtype=np.uint8)
    gray = rng.integers(0, 256, size=(4, 6), dtype=np.uint8)
    blobs = [_png(rgb, [0, 1, 2, 3, 4]), _png(gray, [4, 3, 2, 1, 0]), b"", _png(rgb, [1])[:40]]
    got = _decode(spark, blobs)
    assert (got[0].height, got[0].width, got[0].channels) == (7, 5, 3)
    assert got[0].pixels == rgb[:, :, ::-1].tobytes()
    assert (got[1].channels, got[1].pixels) == (1, gray.tobytes())
    assert got[2].pixels is None and got[3].pixels is None and got[3].error


def test_decoder_writes_one_file_per_content_side_by_side(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(images, "scratch_path", lambda *_: f"{tmp_path}/files")
    first, second = (np.full((2, 3, 3), v, np.uint8) for v in (7, 9))
    got = _decode(spark, [_png(first, [0]), _png(second, [0]), _png(first, [0]), b"no image"])
    assert [bytes(got[i].pixels) if got[i].pixels else None for i in range(4)] == [first.tobytes(), second.tobytes(), first.tobytes(), None]
    written = os.listdir(f"{tmp_path}/files")
    assert not any(os.path.isdir(f"{tmp_path}/files/{f}") for f in written)
    assert len([f for f in written if f.startswith("part-")]) == 3


def test_jpeg_files_decode_near_the_written_picture(spark):
    """Java writes smooth colour and gray pictures at full quality."""
    jvm, (height, width) = spark.sparkContext._jvm, (19, 27)
    blobs, wanted = [], []
    for kind, channels in (("TYPE_INT_RGB", 3), ("TYPE_BYTE_GRAY", 1)):
        picture = jvm.java.awt.image.BufferedImage(width, height, getattr(jvm.java.awt.image.BufferedImage, kind))
        want = np.zeros((height, width, channels), np.uint8)
        for y in range(height):
            for x in range(width):
                want[y, x] = [100 + 2 * x + 3 * y] * channels
                if channels == 1:
                    picture.getRaster().setSample(x, y, 0, int(want[y, x, 0]))
                else:
                    picture.setRGB(x, y, int(want[y, x, 0]) * 0x10101)
        target = jvm.java.io.ByteArrayOutputStream()
        assert jvm.javax.imageio.ImageIO.write(picture, "jpg", target)
        blobs.append(bytes(target.toByteArray()))
        wanted.append(want)
    got = _decode(spark, [*blobs, blobs[0][:30], b"no image", None])
    for i, want in enumerate(wanted):
        assert (got[i].height, got[i].width, got[i].channels, got[i].error) == (*want.shape, None)
        assert np.abs(np.frombuffer(got[i].pixels, np.uint8).astype(int) - want.reshape(-1)).max() <= 6
    assert all(got[i].pixels is None and got[i].error for i in (2, 3, 4))


def test_jpeg_load_keeps_or_quarantines_every_file(spark, sf001, tmp_path):
    given = spark.read.parquet(os.path.join(sf001, "photo_jpegs.parquet")).select("path", F.length("content").alias("n")).collect()
    rows = ph.photo_jpeg_load(spark, sf001, str(tmp_path)).collect()
    lost = spark.read.parquet(str(tmp_path / "quarantine")).collect()
    assert sorted(r.path for r in rows + lost) == sorted(r.path for r in given) and len(rows) > len(lost)
    assert {r.path for r in given if not r.n} <= {r.path for r in lost if r.reason == "empty file"}
    for r in rows:
        assert len(r.pixels) == r.height * r.width * r.channels and r.img == r.path.split("/")[-1]
        assert (r.split, r.class_index) == (("train", int(r.path.split("/")[-2][1:])) if "/train/" in r.path else ("test", None))


@pytest.mark.parametrize("interlaced", [False, True])
def test_decoder_reads_every_png_form(spark, interlaced):
    """Java writes the files: colour, palette, 8-bit and 16-bit gray, and 1-bit images."""
    jvm, (height, width) = spark.sparkContext._jvm, (11, 13)
    image_type, rng = jvm.java.awt.image.BufferedImage, np.random.default_rng(4)
    blobs, wanted = [], []
    for kind in ("TYPE_INT_RGB", "TYPE_INT_ARGB", "TYPE_BYTE_INDEXED", "TYPE_BYTE_GRAY", "TYPE_USHORT_GRAY", "TYPE_BYTE_BINARY"):
        picture = image_type(width, height, getattr(image_type, kind))
        one_channel = kind.endswith("GRAY") or kind.endswith("BINARY")
        top = {"TYPE_USHORT_GRAY": 65535, "TYPE_BYTE_BINARY": 1}.get(kind, 255)
        want = np.zeros((height, width, 1 if one_channel else 3), np.uint8)
        for y in range(height):
            for x in range(width):
                if one_channel:
                    value = int(rng.integers(0, top + 1))
                    picture.getRaster().setSample(x, y, 0, value)
                    want[y, x] = round(value * 255 / top)
                else:
                    picture.setRGB(x, y, int(rng.integers(0, 1 << 24)) - (1 << 24))
                    color = picture.getRGB(x, y)
                    want[y, x] = color & 255, color >> 8 & 255, color >> 16 & 255
        writer = jvm.javax.imageio.ImageIO.getImageWritersByFormatName("png").next()
        params, target = writer.getDefaultWriteParam(), jvm.java.io.ByteArrayOutputStream()
        modes = jvm.javax.imageio.ImageWriteParam
        params.setProgressiveMode(modes.MODE_DEFAULT if interlaced else modes.MODE_DISABLED)
        stream = jvm.javax.imageio.ImageIO.createImageOutputStream(target)
        writer.setOutput(stream)
        writer.write(None, jvm.javax.imageio.IIOImage(picture, None, None), params)
        stream.close()
        blobs.append(bytes(target.toByteArray()))
        assert blobs[-1][28] == interlaced
        wanted.append(want)
    got = _decode(spark, blobs)
    for i in (4, 5):  # gray samples of 16 bits and of one bit are turned away, not misread
        assert got[i].pixels is None and "8 bits" in got[i].error
    for i, want in enumerate(wanted[:4]):
        assert got[i].error is None and (got[i].height, got[i].width) == (height, width)
        pixels = np.frombuffer(got[i].pixels, np.uint8).reshape(height, width, got[i].channels)
        assert (pixels == want).all(), i


def _frame(spark, imgs):
    return spark.createDataFrame(
        [(f"p{i}", im.shape[0], im.shape[1], im.shape[2], im.tobytes()) for i, im in enumerate(imgs)],
        "path string, height int, width int, channels int, pixels binary")


def _bilinear(img, rows, cols):
    h, w, c = img.shape
    out = np.zeros((rows, cols, c))
    for i in range(rows):
        sy = min(max((i + 0.5) * h / rows - 0.5, 0), h - 1)
        y0 = int(np.floor(sy)); y1 = min(y0 + 1, h - 1); fy = sy - y0
        for j in range(cols):
            sx = min(max((j + 0.5) * w / cols - 0.5, 0), w - 1)
            x0 = int(np.floor(sx)); x1 = min(x0 + 1, w - 1); fx = sx - x0
            out[i, j] = ((1 - fy) * ((1 - fx) * img[y0, x0] + fx * img[y0, x1])
                         + fy * ((1 - fx) * img[y1, x0] + fx * img[y1, x1]))
    return out


def test_pixel_transforms(spark):
    rng = np.random.default_rng(5)
    colour = rng.integers(0, 256, size=(6, 9, 3), dtype=np.uint8)
    gray = rng.integers(0, 256, size=(5, 4, 1), dtype=np.uint8)
    df = _frame(spark, [colour, gray])
    out = {r.path: r for r in df.select(
        "path", images.resize_pixels(11, 13).alias("resized"), images.grayscale_pixels().alias("gray"),
        images.planar_pixels().alias("planar"), images.centered_values().alias("centered"),
        images.scaled_values().alias("scaled"), images.salted_pixels(F.col("path"), 7, 1).alias("salt"),
        images.network_tensor(16, 16).alias("tensor")).collect()}
    for path, img in (("p0", colour), ("p1", gray)):
        r = out[path]
        exact = _bilinear(img.astype(np.float64), 11, 13)
        got = np.frombuffer(r.resized, dtype=np.uint8).reshape(11, 13, img.shape[2]).astype(np.float64)
        assert np.max(np.abs(got - np.rint(exact))) <= 1
        assert np.frombuffer(r.planar, dtype=np.uint8).tolist() == img.transpose(2, 0, 1).reshape(-1).tolist()
        np.testing.assert_allclose(r.scaled, img.reshape(-1) / 255.0, rtol=1e-6)
        three = img if img.shape[2] == 3 else np.repeat(img, 3, axis=2)
        np.testing.assert_allclose(r.centered, (three - np.asarray(images.BGR_MEANS)).reshape(-1), rtol=1e-5, atol=1e-4)
        ref = np.rint(_bilinear(three.astype(np.float64), 16, 16)) - np.asarray(images.BGR_MEANS)
        assert np.max(np.abs(np.asarray(r.tensor) - ref.transpose(2, 0, 1).reshape(-1))) <= 1.0
        salted = np.frombuffer(r.salt, dtype=np.uint8).reshape(img.shape[0] * img.shape[1], img.shape[2])
        changed = np.any(salted != img.reshape(-1, img.shape[2]), axis=1)
        assert changed.sum() <= 7 and np.all(salted[changed] == 255)
    b, g, rr = (colour[:, :, k].astype(np.float64) for k in range(3))
    luma = np.rint(0.299 * rr + 0.587 * g + 0.114 * b)
    assert np.max(np.abs(np.frombuffer(out["p0"].gray, dtype=np.uint8) - luma.reshape(-1))) <= 1
    assert out["p1"].gray == gray.tobytes()


def test_channels_first_example(spark):
    img = np.arange(1, 7, dtype=np.uint8).reshape(1, 2, 3)
    r = _frame(spark, [img]).select(images.planar_pixels().alias("p")).first()
    assert list(r.p) == [1, 4, 2, 5, 3, 6]


def test_ingest_and_folds(spark, sf001):
    photos = ph.photo_ingest(spark, sf001).collect()
    assert photos and all(len(r.pixels) == r.height * r.width * r.channels for r in photos)
    assert all((r.split == "train") == (r.class_index is not None) for r in photos)
    folds = ph.subject_group_folds(spark, sf001, k=2).collect()
    by_subject = {}
    for r in folds:
        by_subject.setdefault(r.subject, set()).add(r.fold)
    assert all(len(v) == 1 for v in by_subject.values())
    sizes = [sum(1 for v in by_subject.values() if f in v) for f in (1, 2)]
    s = len(by_subject)
    assert sizes == [s // 2 + s % 2, s // 2]
    oh = ph.photo_class_one_hot(spark, sf001).collect()
    assert all(sum(r.one_hot) == 1 and r.one_hot[r.class_index] == 1 for r in oh)


def test_batch_scores_are_distributions(spark, sf001):
    rows = ph.photo_batch_scores(spark, sf001, batch_size=8).collect()
    assert rows and all(abs(sum(r.probs) - 1) < 1e-6 and len(r.probs) == 10 for r in rows)


@pytest.mark.slow
def test_class_scores(spark, sf001):
    rows = ph.photo_class_scores(spark, sf001).collect()
    n_test = sum(1 for r in ph.photo_ingest(spark, sf001).collect() if r.split == "test")
    assert len(rows) == n_test
    assert all(abs(sum(r[f"c{i}"] for i in range(10)) - 1) < 1e-6 for r in rows)


def test_stored_fold_models_score_without_training(spark, sf001, tmp_path, monkeypatch):
    place = str(tmp_path / "scores")
    trained = {r.img: r for r in ph.photo_class_scores(spark, sf001, out_dir=place).collect()}

    def no_training(*args, **kwargs):
        raise AssertionError("stored models must be used")

    monkeypatch.setattr(ph, "fold_models", no_training)
    out = str(tmp_path / "scores.csv")
    scored = ph.photo_stored_model_scores(spark, sf001, place, out=out).collect()
    names = [f"c{i}" for i in range(10)]
    assert len(scored) == len(trained) > 0
    for r in scored:
        assert abs(sum(r[c] for c in names) - 1) < 1e-6
        assert all(abs(r[c] - trained[r.img][c]) < 1e-6 for c in names)
    assert spark.read.option("header", "true").csv(out).columns == [*names, "img"]
    with pytest.raises(ValueError, match="folds 2 to 3"):
        ph.photo_stored_model_scores(spark, sf001, place, first=2, last=3)
