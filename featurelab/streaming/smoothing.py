"""Per-user recurrences carried across micro-batches.

Exponential smoothing (``state = 0.5 state + 0.5 value``; a null value leaves
the state unchanged) equals one ordered pass over each user's rows, however
the rows are cut into batches.  After every batch a small table keeps each
user's state and last row.  Rows that follow it continue from that state.  A
row that belongs before it makes that user's series start again from the
stored rows, and the earlier results of this user no longer count.  Both are
distributed prefix scans, so a user with most of the rows is split over
tasks.  Every step of a batch is stored once under the batch number, so a
restart repeats or loses nothing.

``run_sequence_stream`` applies any other recurrence in one pass.  It keeps
only the state, so each user's rows have to arrive in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from featurelab.plans.series import smoothed_rows
from featurelab.session import stored
from featurelab.sources.io import completed, materialize
from featurelab.sources.tables import SCHEMAS

OUTPUT_SCHEMA = "event_id bigint, user_id bigint, ts timestamp_ntz, state double"
STATE_SCHEMA = "state double"
USER_SCHEMA = ("user_id bigint, since int, last struct<no_ts: boolean, ts: timestamp_ntz, no_event_id: boolean, "
               "event_id: bigint, no_value: boolean, value: double>, state double")


def make_scorer(step, state0: float = 0.0):
    """applyInPandasWithState body applying ``state = step(state, value)`` to a
    user's new rows in order (null values leave the state unchanged).

    ``step`` is any picklable function of two floats; the body is a closure,
    so it is shipped to executors by value.
    """

    def score_group(key, pdfs, state):
        import pandas as pd

        current = state.get[0] if state.exists else state0
        frames = [p for p in pdfs]
        if not frames:
            return
        rows = pd.concat(frames, ignore_index=True)
        rows = rows.sort_values(["ts", "event_id", "value"], na_position="last", kind="mergesort")
        out = []
        for v in rows["value"].to_numpy():
            if v == v and v is not None:
                current = float(step(current, float(v)))
            out.append(current)
        state.update((current,))
        yield pd.DataFrame({"event_id": rows["event_id"].to_numpy(), "user_id": rows["user_id"].to_numpy(),
                            "ts": rows["ts"].to_numpy(), "state": out})

    return score_group


def _event_stream(spark: SparkSession, landing: str, files_per_batch: int) -> DataFrame:
    return (spark.readStream.schema(SCHEMAS["events"]).option("maxFilesPerTrigger", files_per_batch)
            .parquet(landing).select("event_id", "user_id", "ts", "value"))


def run_sequence_stream(spark: SparkSession, landing: str, out: str, checkpoint: str, scorer,
                        files_per_batch: int = 1) -> None:
    """Stream event files through a per-user scorer into a Parquet sink."""
    scored = _event_stream(spark, landing, files_per_batch).groupBy("user_id").applyInPandasWithState(
        scorer, OUTPUT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)
    query = (scored.writeStream.format("parquet").outputMode("append").option("path", out)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def _place() -> Column:
    """A row's place in its user's series as one comparable value, nulls last."""
    return F.struct(*[c for n in ("ts", "event_id", "value") for c in (F.col(n).isNull().alias(f"no_{n}"), F.col(n))])


def smooth_batch(spark: SparkSession, batch: DataFrame, number: int, out: str, decay: float = 0.5) -> None:
    """Add one micro-batch of rows to the smoothed series stored under ``out``."""
    this = {"batch": number}
    rows = materialize(spark, lambda: batch, f"{out}/rows", this)
    before = (spark.read.parquet(completed(spark, f"{out}/users", {"batch": number - 1})) if number
              else spark.createDataFrame([], USER_SCHEMA))
    known = before.select(F.col("user_id").alias("known_id"), "since", F.col("last").alias("known_last"), "state")
    came = rows.groupBy("user_id").agg(F.min(_place()).alias("first"), F.max(_place()).alias("last"))
    came = came.join(known, F.col("user_id").eqNullSafe(F.col("known_id")), "left").withColumn(
        "late", F.coalesce(F.col("first") < F.col("known_last"), F.lit(False)))
    came = stored(came.select(
        "user_id", "late", F.greatest("last", "known_last").alias("last"),
        F.when(F.col("late") | F.col("since").isNull(), F.lit(number)).otherwise(F.col("since")).alias("since"),
        F.when(~F.col("late"), F.col("state")).alias("state")), "smoothing_users")

    late = came.where("late").select(F.col("user_id").alias("late_id"))
    if not late.isEmpty():
        is_late = F.col("user_id").eqNullSafe(F.col("late_id"))
        history = spark.read.parquet(*[completed(spark, f"{out}/rows", {"batch": n}) for n in range(number + 1)])
        rows = history.join(late, is_late, "left_semi").unionByName(rows.join(late, is_late, "left_anti"))
    opening = came.where(F.col("state").isNotNull()).select("user_id", "state")
    states = materialize(spark, lambda: smoothed_rows(rows, decay, opening=opening).withColumn("batch", F.lit(number)),
                         f"{out}/states", this)

    closing = states.groupBy(F.col("user_id").alias("closing_id")).agg(F.max_by("state", "position").alias("state"))
    changed = came.drop("state").join(closing, F.col("user_id").eqNullSafe(F.col("closing_id")))
    others = before.join(came.select(F.col("user_id").alias("came_id")), F.col("user_id").eqNullSafe(F.col("came_id")), "left_anti")
    materialize(spark, lambda: changed.select(*before.columns).unionByName(others), f"{out}/users", this)


def smoothed_events(spark: SparkSession, out: str) -> DataFrame:
    """Every row that has arrived, with its user's state after it."""
    batches = 0
    while completed(spark, f"{out}/users", {"batch": batches}):
        batches += 1
    if not batches:
        return spark.createDataFrame([], OUTPUT_SCHEMA)
    users = spark.read.parquet(completed(spark, f"{out}/users", {"batch": batches - 1})).select(
        F.col("user_id").alias("known_id"), "since")
    states = spark.read.parquet(*[completed(spark, f"{out}/states", {"batch": n}) for n in range(batches)])
    valid = F.col("user_id").eqNullSafe(F.col("known_id")) & (F.col("batch") >= F.col("since"))
    return states.join(users, valid, "left_semi").select("event_id", "user_id", "ts", "state")


def run_smoothing_stream(spark: SparkSession, landing: str, out: str, checkpoint: str, files_per_batch: int = 1,
                         decay: float = 0.5) -> None:
    """Smooth all files that have arrived since the last run."""
    query = (_event_stream(spark, landing, files_per_batch).writeStream
             .foreachBatch(lambda batch, number: smooth_batch(spark, batch, number, out, decay))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def user_value_smoothing_stream(spark: SparkSession, landing: str, out: str, checkpoint: str,
                                files_per_batch: int = 1) -> DataFrame:
    """Run the smoothing stream over all available files and return every row with its state."""
    run_smoothing_stream(spark, landing, out, checkpoint, files_per_batch)
    return smoothed_events(spark, out)
