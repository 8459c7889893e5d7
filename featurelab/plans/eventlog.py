"""Mobile event log: label taxonomy, wide event table and device features.

Data model: a device reports events; an event lists apps; an app carries
labels; a label has free-text dictionary text mapped to a category bucket.

Plan choices that matter at scale:

* The text rules run once on the label dictionary, never on fact rows.
* Per-app category (max over labels) and per-(event, app) activity are
  aggregated *before* the joins, so the app-label fan-out is never built
  for the wide table.
* Feature blocks are partial aggregates keyed by device, so a device that
  reports a large share of events is combined map-side, never gathered in
  one task.  Hour quartiles use fixed-size 24-bin histograms.
* Joins carry no broadcast hints on data that grows; adaptive execution
  broadcasts a side when its measured size is small and otherwise keeps a
  sort-merge join with skew splitting.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featurelab.functions.taxonomy import (COUNT_BUCKETS, HOUR_BUCKETS, RULES, VISIBLE, blank_to_null,
                                           bucket_column_name, categorize, rule_flags)
from featurelab.operators.encoding import ordinal_codes
from featurelab.operators.ordering import first_by_order, stored_index
from featurelab.operators.quantiles import histogram_quantiles, level_suffix
from featurelab.session import scratch_path, shared_store, stored
from featurelab.sources.files import text_scan
from featurelab.sources.io import materialize, single_file_export, source_fingerprint
from featurelab.sources.tables import SCHEMAS, read_table, table_path

EVENT_LOG_TABLES = ("device_events", "app_events", "app_labels", "label_categories", "phone_models")
QUARTILES = (0.25, 0.5, 0.75)
APP_SHARES = 8
PROFILE_ROWS = 500_000  # rows that one task compares at a time
AGE_GROUPS = ("F23-", "F24-26", "F27-28", "F29-32", "F33-42", "F43+",
              "M22-", "M23-26", "M27-28", "M29-31", "M32-38", "M39+")


# ---------------------------------------------------------------- taxonomy

def categorized_labels(spark: SparkSession, root: str) -> DataFrame:
    """The label dictionary with each text mapped to its category bucket."""
    labels = read_table(spark, root, "label_categories")
    return labels.select("label_id", F.col("category").alias("label"), categorize(F.col("category")).alias("category"))


def categorize_labels(spark: SparkSession, root: str) -> DataFrame:
    """Each dictionary text mapped by the ordered rules (label_id, label, category)."""
    return categorized_labels(spark, root)


def label_rule_flags(spark: SparkSession, root: str) -> DataFrame:
    """Every label with one independent 0/1 column per text rule."""
    labels = read_table(spark, root, "label_categories")
    return labels.select("label_id", "category", *rule_flags(F.col("category")))


def label_value_counts(spark: SparkSession, root: str) -> DataFrame:
    """Number of dictionary labels per category bucket (null buckets left out)."""
    return (categorized_labels(spark, root).where(F.col("category").isNotNull())
            .groupBy("category").agg(F.count(F.lit(1)).alias("n")))


def used_labels(spark: SparkSession, root: str) -> DataFrame:
    """Dictionary rows whose label is carried by at least one app."""
    labels = read_table(spark, root, "label_categories")
    app_labels = read_table(spark, root, "app_labels").select("label_id")
    return labels.join(app_labels, "label_id", "left_semi").select("label_id", "category")


def app_label_categories(spark: SparkSession, root: str) -> DataFrame:
    """Every app_labels row with the category bucket of its label."""
    app_labels = read_table(spark, root, "app_labels")
    cats = categorized_labels(spark, root).select("label_id", "category")
    return app_labels.join(cats, "label_id", "left").select("app_id", "label_id", "category")


def join_apps(app_events: DataFrame, apps: DataFrame) -> DataFrame:
    """Left join of app events to rows about their apps, on ``app_id``.

    One app may be reported in a tenth of all events.  Its app events are dealt
    over ``APP_SHARES`` tasks, each with a copy of the app's rows, and only the
    far fewer rows of ``apps`` are kept in memory.
    """
    shares = F.explode(F.sequence(F.lit(0), F.lit(APP_SHARES - 1)))
    return (app_events.withColumn("_share", F.pmod(F.hash("event_id"), F.lit(APP_SHARES)))
            .join(apps.withColumn("_share", shares).hint("shuffle_hash"), ["app_id", "_share"], "left").drop("_share"))


def event_app_labels(spark: SparkSession, root: str) -> DataFrame:
    """Each app of an event expanded to one row per label of that app."""
    app_events = read_table(spark, root, "app_events")
    return (join_apps(app_events, app_label_categories(spark, root))
            .select("event_id", "app_id", "is_installed", "is_active", "label_id", "category"))


def app_categories(spark: SparkSession, root: str) -> DataFrame:
    """Per app: the largest category text over its labels (binary order)."""
    return app_label_categories(spark, root).groupBy("app_id").agg(F.max("category").alias("category"))


def collapse_apps(app_events: DataFrame, categories: DataFrame) -> DataFrame:
    """One row per (event, app) with its largest activity flag and the category that ``categories`` gives the app.

    Dealt by event, as later joins need the rows: an app seldom comes twice in
    an event, so collapsing before the shuffle would make it hardly smaller.
    """
    pairs = app_events.repartition("event_id").groupBy("event_id", "app_id").agg(F.max("is_active").alias("is_active"))
    return pairs.join(categories, "app_id", "left").select("event_id", "app_id", "is_active", "category")


def event_app_collapse(spark: SparkSession, root: str) -> DataFrame:
    """One row per (event, app): max activity flag and max category, independently.

    Equal to collapsing the app-label fan-out, but aggregates each side first:
    activity per (event, app) and category per app, then one join.
    """
    return collapse_apps(read_table(spark, root, "app_events"), app_categories(spark, root))


def active_label_range_flag(spark: SparkSession, root: str) -> DataFrame:
    """Each event-app-label row flagged when its label id is in the games range and the app is active."""
    rows = event_app_labels(spark, root)
    in_range = (F.col("label_id") > 1) & (F.col("label_id") < 94)
    return rows.select("event_id", "app_id", "label_id",
                       F.coalesce(F.when(in_range, F.col("is_active")).otherwise(0), F.lit(0)).cast("int").alias("game"))


def app_event_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """App-event rows and active rows, before and after the label fan-out.

    The fan-out size is computed from per-app label counts, without building it.
    """
    app_events = read_table(spark, root, "app_events")
    per_app = read_table(spark, root, "app_labels").groupBy("app_id").agg(F.count(F.lit(1)).alias("_labels"))
    rows = app_events.join(per_app, "app_id", "left").withColumn("_fan", F.coalesce("_labels", F.lit(1)))
    active = F.col("is_active") == 1
    return rows.agg(
        F.count(F.lit(1)).alias("app_event_rows"),
        F.count_if(F.coalesce(active, F.lit(False))).alias("active_app_event_rows"),
        F.sum("_fan").cast("bigint").alias("labelled_rows"),
        F.sum(F.when(active, F.col("_fan")).otherwise(0)).cast("bigint").alias("active_labelled_rows"),
    )


def distinct_events_by_activity(spark: SparkSession, root: str) -> DataFrame:
    """Distinct events per activity value; an event can count under both values.

    The label fan-out repeats each app-event row at least once, so the set of
    (activity, event) pairs equals that of the app events themselves.
    """
    return (read_table(spark, root, "app_events").groupBy("is_active")
            .agg(F.count_distinct("event_id").alias("distinct_event_num")))


# ---------------------------------------------------------------- wide table

def join_wide_events(events: DataFrame, apps: DataFrame, phones: DataFrame) -> DataFrame:
    """Events with their collapsed apps and the phone rows of their device.

    Phones are joined first, while there is one row for each event and not yet one for each of its apps.
    """
    return (events.join(phones, "device_id", "left").join(apps, "event_id", "left")
            .select("event_id", "device_id", "ts", "longitude", "latitude", "app_id", "is_active",
                    "category", "phone_brand", "device_model"))


def build_wide_events(spark: SparkSession, root: str) -> DataFrame:
    """The wide event table as a lazy plan (see ``wide_event_table``)."""
    return join_wide_events(read_table(spark, root, "device_events"), event_app_collapse(spark, root), read_table(spark, root, "phone_models"))


def source_key(spark: SparkSession, root: str) -> dict:
    """What a stored result of the event log depends on: the source files as they are now, and the category rules."""
    files = source_fingerprint(spark, [table_path(root, name) for name in EVENT_LOG_TABLES])
    return {"source": root, "files": files, "rules": [repr(r) for r in RULES]}


def store_wide_events(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """The stored wide event table of the current source files, built if no earlier job or session has done so.

    It isn't bucketed by device: a bucket would bring all events of a very
    active device into one task, which partial aggregates avoid.
    """
    return materialize(spark, lambda: build_wide_events(spark, root), store_root or shared_store(spark, "wide_events"), source_key(spark, root))


def wide_event_table(spark: SparkSession, root: str) -> DataFrame:
    """Events joined to their collapsed apps and phone rows, stored and reloaded.

    One row per event row and collapsed app of the event, repeated once per
    phone row of the device; events without apps and devices without phone
    rows are kept with nulls.
    """
    return store_wide_events(spark, root)


# ---------------------------------------------------------------- feature blocks

def profile_block(wide: DataFrame, approx: bool = False, sketch_bits: int = 12) -> DataFrame:
    """Distinct apps, events, categories and phone models per device.

    With ``approx`` every count comes from a sketch of at most
    ``2**sketch_bits`` bytes, which is far smaller, and exact, while it has seen few values.
    """
    cols = [("app_id", "app_num"), ("event_id", "event_num"), ("category", "cate_num"), ("device_model", "model_num")]
    if approx:
        aggs = [F.hll_sketch_estimate(F.hll_sketch_agg(c, F.lit(sketch_bits))).alias(n) for c, n in cols]
    else:
        aggs = [F.count_distinct(c).alias(n) for c, n in cols]
    return wide.groupBy("device_id").agg(*aggs)


def category_counts_block(wide: DataFrame) -> DataFrame:
    """Distinct apps per (device, category); a null category is its own group."""
    return wide.groupBy("device_id", "category").agg(F.count_distinct("app_id").alias("num"))


def category_pivot_counts(wide: DataFrame, buckets: Sequence[str] = COUNT_BUCKETS) -> DataFrame:
    """Per device with a named bucket: its distinct-app count in each bucket.

    Counts distinct (device, category, app) triples once, then one
    conditional aggregate per device fills all bucket columns.
    """
    triples = (wide.where(F.col("category").isin(*buckets) & F.col("app_id").isNotNull())
               .select("device_id", "category", "app_id").distinct())
    return triples.groupBy("device_id").agg(
        *[F.count_if(F.col("category") == b).cast("bigint").alias(bucket_column_name(b)) for b in buckets])


def category_pivot_block(wide: DataFrame, buckets: Sequence[str] = COUNT_BUCKETS) -> DataFrame:
    """One row per device with its distinct-app count in each named bucket (0 when absent)."""
    devices = wide.select("device_id").distinct()
    names = [bucket_column_name(b) for b in buckets]
    return devices.join(category_pivot_counts(wide, buckets), "device_id", "left").select(
        "device_id", *[F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias(n) for n in names])


def hour_quartiles_block(events: DataFrame, levels: Sequence[float] = QUARTILES, prefix: str = "all") -> DataFrame:
    """Exact hour-of-day quartiles per device over distinct (device, ts)."""
    obs = events.select("device_id", "ts").distinct().select("device_id", F.hour("ts").alias("_hour"))
    names = [f"{prefix}_active_{level_suffix(q)}_time" for q in levels]
    return histogram_quantiles(obs, ["device_id"], "_hour", 24, levels, names)


def category_hour_quartiles_long_block(wide: DataFrame, levels: Sequence[float] = QUARTILES,
                                       buckets: Sequence[str] | None = None) -> DataFrame:
    """Hour quartiles per (device, category) over distinct (device, event, ts, category)."""
    rows = wide.where(F.col("category").isNotNull())
    if buckets is not None:
        rows = rows.where(F.col("category").isin(*buckets))
    obs = (rows.select("device_id", "event_id", "ts", "category").distinct()
           .select("device_id", "category", F.hour("ts").alias("_hour")))
    names = [f"active_{level_suffix(q)}_time" for q in levels]
    return histogram_quantiles(obs, ["device_id", "category"], "_hour", 24, levels, names)


def category_hour_quartiles_spread(wide: DataFrame, levels: Sequence[float] = QUARTILES,
                                   buckets: Sequence[str] = HOUR_BUCKETS) -> DataFrame:
    """Per device with events in the buckets: the per-category quartiles as columns."""
    long = category_hour_quartiles_long_block(wide, levels, buckets)
    inner = [f"active_{level_suffix(q)}_time" for q in levels]
    return long.groupBy("device_id").agg(*[
        F.max(F.when(F.col("category") == b, F.col(c))).alias(f"{bucket_column_name(b)}_{c}")
        for b in buckets for c in inner])


def category_hour_quartiles_block(wide: DataFrame, levels: Sequence[float] = QUARTILES,
                                  buckets: Sequence[str] = HOUR_BUCKETS) -> DataFrame:
    """The per-category quartiles spread to one row per device (null when unused)."""
    devices = wide.select("device_id").distinct()
    return devices.join(category_hour_quartiles_spread(wide, levels, buckets), "device_id", "left")


def device_features(wide: DataFrame, events: DataFrame, count_buckets: Sequence[str] = COUNT_BUCKETS,
                    hour_buckets: Sequence[str] = HOUR_BUCKETS,
                    levels: Sequence[float] = QUARTILES) -> DataFrame:
    """The behaviour profile of every device with events: profile, per-category
    quartiles, bucket counts and overall quartiles, joined on device_id.

    The profile block has one row per device of the wide table; the other
    blocks cover only devices that have their inputs and are left-joined to
    it, so the device list is computed once.  Every block is keyed by
    device_id, so the joins can reuse the blocks' partitioning.
    """
    profile = profile_block(wide)
    cat_q = category_hour_quartiles_spread(wide, levels, hour_buckets)
    pivot = category_pivot_counts(wide, count_buckets)
    all_q = hour_quartiles_block(events, levels)
    cat_cols = [f"{bucket_column_name(b)}_active_{level_suffix(q)}_time" for b in hour_buckets for q in levels]
    counts = [bucket_column_name(b) for b in count_buckets]
    return (profile.join(cat_q, "device_id", "left").join(pivot, "device_id", "left")
            .join(all_q, "device_id", "left")
            .select("device_id", "app_num", "event_num", "cate_num", "model_num", *cat_cols,
                    *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts],
                    *[f"all_active_{level_suffix(q)}_time" for q in levels]))


def feature_schema(count_buckets: Sequence[str] = COUNT_BUCKETS, hour_buckets: Sequence[str] = HOUR_BUCKETS,
                   levels: Sequence[float] = QUARTILES) -> str:
    """DDL schema of ``device_features`` (used to read the JSON export back)."""
    cols = ["device_id bigint", "app_num bigint", "event_num bigint", "cate_num bigint", "model_num bigint"]
    cols += [f"{bucket_column_name(b)}_active_{level_suffix(q)}_time int" for b in hour_buckets for q in levels]
    cols += [f"{bucket_column_name(b)} bigint" for b in count_buckets]
    cols += [f"all_active_{level_suffix(q)}_time int" for q in levels]
    return ", ".join(cols)


# ---------------------------------------------------------------- device queries

def device_profile(spark: SparkSession, root: str) -> DataFrame:
    """Distinct apps, events, category buckets and phone models of each device."""
    return profile_block(wide_event_table(spark, root))


def device_profile_approx(spark: SparkSession, root: str) -> DataFrame:
    """``device_profile`` with HyperLogLog distinct counts (about 1.6% relative deviation)."""
    return profile_block(wide_event_table(spark, root), approx=True)


def device_category_app_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct apps of each device in each category bucket."""
    return category_counts_block(wide_event_table(spark, root))


def device_category_spread(spark: SparkSession, root: str) -> DataFrame:
    """Each (device, category) count spread over 13 bucket columns, Games rows first."""
    counts = category_counts_block(wide_event_table(spark, root))
    cols = [F.when(F.col("category") == b, F.col("num")).otherwise(F.lit(0)).cast("bigint").alias(bucket_column_name(b))
            for b in COUNT_BUCKETS]
    return counts.select("device_id", *cols).orderBy(F.desc("games"))


def device_category_pivot(spark: SparkSession, root: str) -> DataFrame:
    """One row per device with its distinct-app count in each of the 13 buckets."""
    return category_pivot_block(wide_event_table(spark, root))


def device_hour_quartiles(spark: SparkSession, root: str) -> DataFrame:
    """Exact hour-of-day quartiles of each device's distinct event instants."""
    return hour_quartiles_block(read_table(spark, root, "device_events"))


def device_hour_quartiles_approx(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Hour quartiles from a quantile sketch with rank error at most n / accuracy."""
    obs = read_table(spark, root, "device_events").select("device_id", "ts").distinct()
    q = F.percentile_approx(F.hour("ts"), list(QUARTILES), accuracy)
    return obs.groupBy("device_id").agg(q.alias("_q")).select(
        "device_id", *[F.col("_q")[i].cast("int").alias(f"all_active_{level_suffix(v)}_time")
                       for i, v in enumerate(QUARTILES)])


def device_category_hour_quartiles(spark: SparkSession, root: str) -> DataFrame:
    """Hour quartiles of each device for seven category buckets, one row per device."""
    return category_hour_quartiles_block(wide_event_table(spark, root))


def device_category_hour_quartiles_long(spark: SparkSession, root: str) -> DataFrame:
    """Hour quartiles of every (device, category) with a non-null category."""
    return category_hour_quartiles_long_block(wide_event_table(spark, root))


def build_device_features(spark: SparkSession, root: str) -> DataFrame:
    """The 42-column profile of every device, from a stored wide event table."""
    return device_features(store_wide_events(spark, root), read_table(spark, root, "device_events"))


def export_device_features(spark: SparkSession, root: str, out: str) -> str:
    """Build the 42-column device profile and export it as one JSON-lines file.

    Null fields are left out of the JSON records.  Returns the file path.
    """
    return single_file_export(build_device_features(spark, root), out, "json", ignoreNullFields="true")


def device_feature_export(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Export device features to a single JSON-lines file and read it back."""
    out = out or scratch_path(spark, "device_feature_export") + ".json"
    export_device_features(spark, root, out)
    return spark.read.schema(feature_schema()).json(out)


def feature_cache_restart(spark: SparkSession, root: str, store_root: str | None = None,
                          count_buckets: Sequence[str] = COUNT_BUCKETS, hour_buckets: Sequence[str] = HOUR_BUCKETS,
                          levels: Sequence[float] = QUARTILES, refresh: bool = False) -> DataFrame:
    """Device features built once per parameter set and reused on rerun.

    The store is keyed by the source files and every feature parameter;
    see ``featurelab.sources.io.materialize`` for the completion protocol.
    """
    store_root = store_root or shared_store(spark, "device_features")
    params = source_key(spark, root) | {"count_buckets": list(count_buckets), "hour_buckets": list(hour_buckets),
              "levels": list(levels)}

    def build() -> DataFrame:
        wide = store_wide_events(spark, root)
        return device_features(wide, read_table(spark, root, "device_events"), count_buckets, hour_buckets, levels)

    return materialize(spark, build, store_root, params, refresh)


def age_group_category_usage(spark: SparkSession, root: str) -> DataFrame:
    """How many devices of each age group use each app category, and how that compares with all devices.

    Only labelled devices with events count.  Both totals come from one
    aggregate of a row per group, so nothing but those few rows is compared.
    """
    names = [bucket_column_name(b) for b in COUNT_BUCKETS]
    devices = read_table(spark, root, "device_demographics").select("device_id", "age_group").join(
        category_pivot_block(wide_event_table(spark, root)), "device_id")
    groups = devices.groupBy("age_group").agg(F.count(F.lit(1)).alias("n_devices"), *[F.count_if(F.col(n) > 0).alias(n) for n in names])
    usage = groups.unpivot(["age_group", "n_devices"], names, "category", "n_users")
    share, everyone = F.col("n_users") / F.col("n_devices"), Window.partitionBy("category")
    overall = F.sum("n_users").over(everyone) / F.sum("n_devices").over(everyone)
    return usage.select("age_group", "category", "n_devices", "n_users", share.alias("share"), F.when(overall > 0, share / overall).alias("lift"))


# ---------------------------------------------------------------- event-level features

def device_event_count_per_row(spark: SparkSession, root: str) -> DataFrame:
    """Every event row with its device's total number of event rows.

    Counted as a partial aggregate and joined back, instead of a window over
    each device, so a device with a large share of events is not one task.
    """
    events = read_table(spark, root, "device_events")
    counts = events.groupBy("device_id").agg(F.count(F.lit(1)).alias("device_event_count"))
    return events.join(counts, "device_id").select("event_id", "device_id", "ts", "device_event_count")


EVENT_TOTALS = (("games", "game_count"), ("video", "video_count"), ("education", "edu_count"),
                ("sports", "sport_count"), ("music", "music_count"))


def event_category_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per event: totals of five rule flags over all its app-label pairs.

    Flags are summed per app first, so the app-label fan-out is not built.
    """
    flags = label_rule_flags(spark, root).select("label_id", *[r for r, _ in EVENT_TOTALS])
    per_app = (read_table(spark, root, "app_labels").join(flags, "label_id", "left")
               .groupBy("app_id").agg(*[F.sum(F.coalesce(F.col(r), F.lit(0))).alias(r) for r, _ in EVENT_TOTALS]))
    app_events = read_table(spark, root, "app_events").select("event_id", "app_id")
    # Dealt by event first: an app's share holds few rows of one event, which a partial sum would keep one by one.
    return (join_apps(app_events, per_app).repartition("event_id").groupBy("event_id")
            .agg(*[F.sum(F.coalesce(F.col(r), F.lit(0))).cast("bigint").alias(n) for r, n in EVENT_TOTALS]))


def first_event_features(spark: SparkSession, root: str) -> DataFrame:
    """Per device: its event-row count and the category totals of its first stored event."""
    # The stored order as one number: a partial minimum of names and positions would sort the events.
    events = stored_index(read_table(spark, root, "device_events", with_order=True))
    per_device = events.groupBy("device_id").agg(F.count(F.lit(1)).alias("counts"), F.min_by("event_id", "row_index").alias("_first_event"))
    totals = event_category_totals(spark, root).withColumnRenamed("event_id", "_first_event")
    return per_device.join(totals, "_first_event", "left").select(
        "device_id", "counts", *[n for _, n in EVENT_TOTALS])


# ---------------------------------------------------------------- phones and model input

def phone_first_row(spark: SparkSession, root: str) -> DataFrame:
    """The first stored phone row of each device."""
    phones = read_table(spark, root, "phone_models", with_order=True)
    return first_by_order(phones, ["device_id"], ["_file", "_row"], ["phone_brand", "device_model"])


def phone_ordinal_codes(spark: SparkSession, root: str) -> DataFrame:
    """Integer codes of phone brands and device models (rank in sorted order)."""
    return ordinal_codes(phone_first_row(spark, root), ["phone_brand", "device_model"])


def label_index(group: F.Column, groups: Sequence[str] = AGE_GROUPS) -> F.Column:
    """0-based rank of an age group among the sorted group names."""
    ordered = sorted(groups)
    return (F.array_position(F.array(*[F.lit(g) for g in ordered]), group) - 1).cast("int")


def training_table(spark: SparkSession, root: str, features: DataFrame) -> DataFrame:
    """One model-input row per labelled or to-be-scored device, missing values as -1."""
    train = read_table(spark, root, "device_demographics").select(
        "device_id", F.lit("train").alias("split"), F.col("age_group").alias("label"))
    test = read_table(spark, root, "scoring_devices").select(
        "device_id", F.lit("test").alias("split"), F.lit(None).cast("string").alias("label"))
    spine = train.unionByName(test).withColumn(
        "label_index", F.when(F.col("label").isNotNull(), label_index(F.col("label"))))
    phones = phone_first_row(spark, root)
    codes = stored(ordinal_codes(phones, ["phone_brand", "device_model"]), "phone_ordinal_codes")
    brand = codes.where(F.col("column_name") == "phone_brand").select(
        F.col("value").alias("phone_brand"), F.col("code").alias("phone_brand_code"))
    model = codes.where(F.col("column_name") == "device_model").select(
        F.col("value").alias("device_model"), F.col("code").alias("device_model_code"))
    coded = (phones.join(brand, "phone_brand", "left").join(model, "device_model", "left")
             .select("device_id", "phone_brand_code", "device_model_code"))
    feature_cols = [c for c in features.columns if c != "device_id"]
    table = spine.join(coded, "device_id", "left").join(features, "device_id", "left")
    return table.select(
        "device_id", "split", "label", "label_index",
        F.coalesce("phone_brand_code", F.lit(-1)).cast("int").alias("phone_brand_code"),
        F.coalesce("device_model_code", F.lit(-1)).cast("int").alias("device_model_code"),
        *[F.coalesce(F.col(c).cast("double"), F.lit(-1.0)).alias(c) for c in feature_cols])


def training_table_build(spark: SparkSession, root: str, export_path: str | None = None) -> DataFrame:
    """Model-input table built from device features exported to a folder of JSON lines and read back."""
    out = export_path or scratch_path(spark, "training_features")
    build_device_features(spark, root).write.option("ignoreNullFields", "true").json(out)
    features = spark.read.schema(feature_schema()).json(out)
    return training_table(spark, root, features)


# ---------------------------------------------------------------- ingest and integrity

def _profile_table(name: str, df: DataFrame) -> DataFrame:
    first = df.columns[0]
    # Dealt by key first: few rows are repeated, so counting them in place would hold a whole split of a file in memory.
    dealt = df.repartition(1 + df.count() // PROFILE_ROWS, first)
    groups = dealt.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    blank = (F.sum(F.when(~F.col("category").rlike(VISIBLE), F.col("_n")).otherwise(0))
             if name == "label_categories" else F.lit(0))
    return groups.agg(
        F.sum("_n").cast("bigint").alias("rows_in"),
        F.coalesce(F.sum(F.when(F.col(first).isNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias("null_keys"),
        (F.coalesce(F.sum("_n"), F.lit(0)) - F.count(F.lit(1))).cast("bigint").alias("repeated_rows"),
        F.coalesce(blank, F.lit(0)).cast("bigint").alias("blank_labels"),
    ).select(F.lit(name).alias("table_name"), "*")


def event_log_ingest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Load the five event-log tables with declared schemas, store them as
    Parquet base tables (blank dictionary text stored as null), register them
    as SQL views and return one profile row per table."""
    out = out or scratch_path(spark, "event_log_ingest")
    profiles = []
    for name in EVENT_LOG_TABLES:
        df = read_table(spark, root, name)
        profiles.append(_profile_table(name, df))
        stored = df.withColumn("category", blank_to_null(F.col("category"))) if name == "label_categories" else df
        path = f"{out}/{name}"
        stored.write.parquet(path)
        spark.read.schema(SCHEMAS[name]).parquet(path).createOrReplaceTempView(name)
    result = profiles[0]
    for p in profiles[1:]:
        result = result.unionByName(p)
    return result


def load_event_log_text(spark: SparkSession, text_root: str, out: str | None = None) -> DataFrame:
    """Load the five event-log tables from delimited text, store them as Parquet and join the wide event table.

    ``text_root/<table>`` holds each table's files; text values are kept as they are.
    """
    out = out or scratch_path(spark, "event_log_tables")
    for name in EVENT_LOG_TABLES:
        text_scan(spark, f"{text_root}/{name}", SCHEMAS[name], keep_blank=True).write.parquet(table_path(out, name))
    return wide_event_table(spark, out)


def event_log_integrity(spark: SparkSession, root: str) -> DataFrame:
    """Broken references of the event log, as one row of counts."""
    events = read_table(spark, root, "device_events")
    app_events = read_table(spark, root, "app_events")
    app_labels = read_table(spark, root, "app_labels")
    labels = read_table(spark, root, "label_categories")
    phones = read_table(spark, root, "phone_models")
    checks = [
        ("orphan_app_event_rows", app_events.join(events.select("event_id"), "event_id", "left_anti")),
        ("unlabelled_app_event_rows", app_events.join(app_labels.select("app_id"), "app_id", "left_anti")),
        ("unknown_label_rows", app_labels.join(labels.select("label_id"), "label_id", "left_anti")),
        ("devices_without_phone",
         events.select("device_id").distinct().join(phones.select("device_id"), "device_id", "left_anti")),
        ("devices_with_several_phones",
         phones.select("device_id", "phone_brand", "device_model").distinct()
         .groupBy("device_id").count().where(F.col("count") > 1)),
        ("repeated_event_ids", events.groupBy("event_id").count().where(F.col("count") > 1)),
    ]
    parts = None
    for name, df in checks:
        one = df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("check"), "n")
        parts = one if parts is None else parts.unionByName(one)
    return parts.agg(*[F.sum(F.when(F.col("check") == name, F.col("n"))).cast("bigint").alias(name)
                       for name, _ in checks])


# ---------------------------------------------------------------- map

EARTH_RADIUS_M = 6370997.0
MAP_AREA = {"lon_min": -180.0, "lon_max": 180.0, "lat_min": -60.0, "lat_max": 65.0}


def mercator_xy(lon: F.Column, lat: F.Column, lon0: float, lat0: float) -> tuple[F.Column, F.Column]:
    """Mercator coordinates in metres from the corner (lon0, lat0)."""
    import math
    x = F.lit(EARTH_RADIUS_M) * (F.radians(lon) - F.lit(math.radians(lon0)))
    y0 = math.log(math.tan(math.pi / 4 + math.radians(lat0) / 2))
    y = F.lit(EARTH_RADIUS_M) * (F.ln(F.tan(F.lit(math.pi / 4) + F.radians(lat) / 2)) - F.lit(y0))
    return x, y


def event_mercator(spark: SparkSession, root: str, area: dict | None = None) -> DataFrame:
    """Event positions inside the plotted area projected to Mercator metres."""
    a = area or MAP_AREA
    events = read_table(spark, root, "device_events")
    inside = (F.col("longitude").between(a["lon_min"], a["lon_max"])
              & F.col("latitude").between(a["lat_min"], a["lat_max"]))
    x, y = mercator_xy(F.col("longitude"), F.col("latitude"), a["lon_min"], a["lat_min"])
    return events.where(inside).select("event_id", "device_id", x.alias("x"), y.alias("y"))


def event_map_density(spark: SparkSession, root: str, cell_m: float = 100000.0) -> DataFrame:
    """Events per map cell of ``cell_m`` metres inside the plotted area."""
    xy = event_mercator(spark, root)
    return (xy.select(F.floor(F.col("x") / cell_m).cast("bigint").alias("cell_x"),
                      F.floor(F.col("y") / cell_m).cast("bigint").alias("cell_y"))
            .groupBy("cell_x", "cell_y").agg(F.count(F.lit(1)).alias("n")))


def event_map_sample(spark: SparkSession, root: str, n: int = 100000, seed: int = 42) -> DataFrame:
    """Exactly min(n, rows) event rows drawn uniformly without replacement.

    Equal rows are numbered, and a row is drawn by a hash of its values and
    number, so copies are separate candidates and neither files nor
    partitions matter.
    """
    from featurelab.operators.ordering import smallest_by_hash

    values = ["event_id", "device_id", "longitude", "latitude"]
    alike = Window.partitionBy(*values).orderBy("event_id")
    events = read_table(spark, root, "device_events").select(*values, F.row_number().over(alike).alias("_copy"))
    drawn = smallest_by_hash(events, [*values, "_copy"], seed, n)
    return drawn.select("event_id", "device_id", "longitude", "latitude")
