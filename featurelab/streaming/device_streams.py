"""Device features maintained by Structured Streaming as events arrive.

Both jobs read event files from a landing folder as a stream, keep their
state spread over the cluster and write what each micro-batch changed to a
folder named by the batch id.  Rewriting a batch after a restart replaces the
same folder, and the checkpoint records which batches were committed, so a
restart neither loses nor double-counts rows.  No watermark is used: late rows
are never dropped, so deduplication state grows with the number of distinct
keys.

* Hour quartiles keep their state in the streaming state store; the result
  reads the latest value of every key from the batch folders.
* Profiles have far more distinct values than a state store holds in memory.
  Their state is the batch folders themselves: each holds the values that no
  earlier batch had, so the result only counts rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelab.operators.quantiles import quantile_from_counts
from featurelab.plans.eventlog import QUARTILES, event_app_collapse
from featurelab.session import stored
from featurelab.sources.tables import SCHEMAS, read_table


def _event_stream(spark: SparkSession, landing: str, files_per_batch: int) -> DataFrame:
    return (spark.readStream.schema(SCHEMAS["device_events"]).option("maxFilesPerTrigger", files_per_batch)
            .parquet(landing))


def _run_to_batches(updates: DataFrame, out: str, checkpoint: str) -> None:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("_batch", F.lit(batch_id)).write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    query = (updates.writeStream.outputMode("update").foreachBatch(write)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def _latest(spark: SparkSession, out: str, keys: list[str]) -> DataFrame:
    rows = spark.read.parquet(out)
    return (rows.groupBy(*keys).agg(F.max_by(F.col("n"), F.col("batch")).alias("n")))


def hour_histogram_stream(spark: SparkSession, landing: str, out: str, checkpoint: str,
                          files_per_batch: int = 1) -> None:
    """Stream: distinct (device, ts) observations counted per (device, hour)."""
    events = _event_stream(spark, landing, files_per_batch)
    obs = events.select("device_id", "ts").dropDuplicates(["device_id", "ts"])
    counts = obs.groupBy("device_id", F.hour("ts").alias("hour")).agg(F.count(F.lit(1)).alias("n"))
    _run_to_batches(counts, out, checkpoint)


def hour_quartiles_from_batches(spark: SparkSession, out: str) -> DataFrame:
    latest = _latest(spark, out, ["device_id", "hour"])
    hist = latest.groupBy("device_id").agg(F.array(*[
        F.sum(F.when(F.col("hour") == h, F.col("n")).otherwise(0)).cast("bigint") for h in range(24)]).alias("_c"))
    return hist.select("device_id", *[quantile_from_counts(F.col("_c"), q).alias(f"all_active_{int(q * 100)}_time")
                                      for q in QUARTILES])


def device_hour_quartiles_stream(spark: SparkSession, landing: str, out: str, checkpoint: str,
                                 files_per_batch: int = 1) -> DataFrame:
    """Run the hour-quartile stream over all available files and return the result."""
    hour_histogram_stream(spark, landing, out, checkpoint, files_per_batch)
    return hour_quartiles_from_batches(spark, out)


PROFILE_KINDS = (("app_id", "app_num"), ("event_id", "event_num"), ("category", "cate_num"), ("device_model", "model_num"))


def device_values(events: DataFrame, apps: DataFrame, phones: DataFrame) -> DataFrame:
    """Distinct ``device_id, kind, value`` of some events; every device also has a row of kind ``_device``."""
    seen = events.select("device_id", "event_id").distinct()
    devices = seen.select("device_id").distinct()

    def of_kinds(rows: DataFrame, *kinds: str) -> DataFrame:
        pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("kind"), F.col(c).cast("string").alias("value")) for c in kinds]))
        return rows.select("device_id", pairs.alias("_kv")).select("device_id", "_kv.kind", "_kv.value").where("value IS NOT NULL")

    return (of_kinds(seen.join(apps, "event_id"), "app_id", "category").unionByName(of_kinds(devices.join(phones, "device_id"), "device_model"))
            .distinct().unionByName(of_kinds(seen, "event_id"))
            .unionByName(devices.select("device_id", F.lit("_device").alias("kind"), F.lit("").alias("value"))))


def profile_stream(spark: SparkSession, root: str, landing: str, out: str, checkpoint: str,
                   files_per_batch: int = 1) -> None:
    """Stream: events joined to static apps and phones; each batch stores the values that are new for their device."""
    # Stored once, so that a micro-batch reads the collapsed apps instead of collapsing them again.
    apps = stored(event_app_collapse(spark, root).select("event_id", "app_id", "category"), "event_apps")
    phones = read_table(spark, root, "phone_models").select("device_id", "device_model")

    def add(batch: DataFrame, batch_id: int) -> None:
        found = device_values(batch, apps, phones)
        if batch_id:
            earlier = spark.read.parquet(out).where(F.col("batch") < batch_id).drop("batch")
            same = [found[c].eqNullSafe(earlier[c]) for c in ("device_id", "kind", "value")]
            found = found.join(earlier, same, "left_anti")
        found.write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    query = (_event_stream(spark, landing, files_per_batch).writeStream.foreachBatch(add)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def profile_from_batches(spark: SparkSession, out: str) -> DataFrame:
    """Counts of each device's values, which the batches hold once each."""
    return spark.read.parquet(out).groupBy("device_id").agg(
        *[F.count_if(F.col("kind") == c).alias(n) for c, n in PROFILE_KINDS])


def device_profile_stream(spark: SparkSession, root: str, landing: str, out: str, checkpoint: str,
                          files_per_batch: int = 1) -> DataFrame:
    """Run the profile stream over all available files and return the result."""
    profile_stream(spark, root, landing, out, checkpoint, files_per_batch)
    return profile_from_batches(spark, out)
