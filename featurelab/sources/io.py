"""Writers: stored tables, single-file exports and parameter-keyed stores.

All paths go through the Hadoop FileSystem API, so any URI the cluster can
reach (HDFS, object stores, local files) works.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def first_line(spark: SparkSession, path: str) -> str:
    """The first line of a text file, or empty text if it has none."""
    fs, p = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(fs.open(p), "UTF-8"))
    line = reader.readLine()
    reader.close()
    return line or ""


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Existing paths that fit a glob pattern."""
    fs, p = _fs(spark, pattern)
    return [s.getPath().toString() for s in fs.globStatus(p) or []]


def source_fingerprint(spark: SparkSession, paths: Iterable[str]) -> str:
    """Digest of names, sizes and modification times of all files at or under ``paths``; it reads no data."""
    found = []
    for path in paths:
        fs, p = _fs(spark, path)
        files = fs.listFiles(p, True)
        while files.hasNext():
            status = files.next()
            found.append((status.getPath().toString(), status.getLen(), status.getModificationTime()))
    return hashlib.sha256(json.dumps(sorted(found)).encode("utf-8")).hexdigest()


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file atomically: to a fresh name, then renamed over ``path``."""
    fs, target = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex}.tmp")
    out = fs.create(tmp, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    if fs.exists(target):
        fs.delete(target, False)
    if not fs.rename(tmp, target):
        raise IOError(f"could not publish {path}")


def read_text_file(spark: SparkSession, path: str) -> str | None:
    if not path_exists(spark, path):
        return None
    return "\n".join(r.value for r in spark.read.text(path).collect())


def single_file_export(df: DataFrame, path: str, fmt: str = "json", **options) -> str:
    """Write ``df`` as exactly one file at ``path`` and return ``path``.

    The data is written by one final task (``repartition(1)`` keeps upstream
    stages parallel) into a fresh folder beside ``path``; its one part file
    is then renamed to ``path`` and the folder, made by this call, removed.
    Meant for final results such as per-entity exports.
    """
    spark = df.sparkSession
    parts_dir = f"{path}.parts-{uuid.uuid4().hex}"
    df.repartition(1).write.format(fmt).options(**options).save(parts_dir)
    fs, parts = _fs(spark, parts_dir)
    part_files = [s.getPath() for s in fs.listStatus(parts) if s.getPath().getName().startswith("part-")]
    if len(part_files) != 1:
        raise IOError(f"expected one part file in {parts_dir}, found {len(part_files)}")
    _, target = _fs(spark, path)
    if fs.exists(target):
        fs.delete(target, False)
    if not fs.rename(part_files[0], target):
        raise IOError(f"could not move export to {path}")
    fs.delete(parts, True)
    return path


def params_key(params: dict) -> str:
    """Stable key of a parameter set: SHA-256 of its canonical JSON."""
    canonical = json.dumps(params, sort_keys=True, default=str, separators=(",", ":"))
    return hashlib.sha256(canonical.encode("utf-8")).hexdigest()[:32]


def _store_folder(store_root: str, params: dict) -> str:
    return f"{store_root.rstrip('/')}/{params_key(params)}"


def completed(spark: SparkSession, store_root: str, params: dict) -> str | None:
    """Location of the finished result that ``materialize`` stored for ``params``, if there is one."""
    base = _store_folder(store_root, params)
    done = read_text_file(spark, f"{base}/COMPLETE")
    path = f"{base}/{json.loads(done)['attempt']}" if done else None
    return path if path and path_exists(spark, f"{path}/_SUCCESS") else None


def all_completed(spark: SparkSession, store_root: str) -> list[str]:
    """Locations of all finished results under ``store_root``, whatever their parameters."""
    markers = f"{store_root.rstrip('/')}/*/COMPLETE"
    if not matching_paths(spark, markers):
        return []
    found = spark.read.text(markers).select("value", "_metadata.file_path").collect()
    return sorted(f"{r['file_path'].rsplit('/', 1)[0]}/{json.loads(r['value'])['attempt']}" for r in found)


def materialize(spark: SparkSession, build: Callable[[], DataFrame], store_root: str, params: dict,
                refresh: bool = False, partition_by: Sequence[str] = ()) -> DataFrame:
    """Return the stored result for ``params``, building it only when needed.

    Layout: ``<store_root>/<key>/attempt-<id>/`` holds a Parquet dataset and
    ``<store_root>/<key>/COMPLETE`` names the attempt that finished.  The
    marker is written only after the dataset write has succeeded, and
    replaced atomically, so readers never see a partial result; a stopped
    run leaves an attempt without marker and the next run rebuilds.
    """
    if not refresh:
        done = completed(spark, store_root, params)
        if done:
            return spark.read.parquet(done)
    base, attempt = _store_folder(store_root, params), f"attempt-{uuid.uuid4().hex}"
    build().write.partitionBy(*partition_by).parquet(f"{base}/{attempt}")
    write_text_file(spark, f"{base}/COMPLETE", json.dumps({"attempt": attempt, "params": params}, default=str))
    return spark.read.parquet(f"{base}/{attempt}")
