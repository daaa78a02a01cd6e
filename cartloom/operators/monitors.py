"""Data quality monitors for volume, freshness and category distribution, with incident grouping.

Each monitor first aggregates to one row per subject and day. Downstream date spines and windows
use only those rows, so they scale with the date range rather than with transaction volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartloom.functions.dates import load_day
from cartloom.functions.file_names import pull_day
from cartloom.operators.joins import join_null_safe, union_by_name
from cartloom.operators.loads import LandedTables, union_entities
from cartloom.session import materialize

ANOMALOUS_VOLUME_STATUSES = ("empty", "doubled", "tenfold")


def daily_volumes(landed: LandedTables) -> DataFrame:
    """Count landed ``records`` per entity and pull day."""
    return (
        union_entities(landed, lambda records: records.select("source_file"))
        .groupBy("entity", "source_file")
        .count()
        .groupBy("entity", pull_day(F.col("source_file")).alias("pull_day"))
        .agg(F.sum("count").alias("records"))
    )


def volume_anomalies(landed: LandedTables, history_days: int = 7) -> DataFrame:
    """Classify each entity's record count per pull day against the preceding days' median."""
    history_window = (
        Window.partitionBy("entity").orderBy("pull_day").rowsBetween(-history_days, -1)
    )
    history = F.sort_array(F.collect_list("records").over(history_window))
    median = F.when(
        F.array_size(history) == history_days, F.get(history, history_days // 2)
    )
    daily_counts = _fill_missing_dates(
        daily_volumes(landed), list(landed), "pull_day"
    ).fillna({"records": 0})
    return daily_counts.withColumn("baseline", median).withColumn(
        "verdict", _classify_volume()
    )


def pull_volumes(pages: DataFrame, entities: Sequence[str]) -> DataFrame:
    """Count records and lost pages in ``page_outcomes`` per pull and entity, requested or not."""
    matches_entity = F.col("endpoint") == F.col("entity")
    return (
        pages.withColumn("entity", F.explode(F.lit(list(entities))))
        .groupBy(
            "entity",
            F.col("run_started_at").cast("date").alias("pull_day"),
            "run_started_at",
        )
        .agg(
            F.zeroifnull(F.sum(F.when(matches_entity, F.col("records")))).alias(
                "records"
            ),
            F.count_if(matches_entity & F.col("records").isNull()).alias("lost_pages"),
        )
    )


def pull_alerts(volumes: DataFrame, history_days: int = 7) -> DataFrame:
    """Compare each entity's daily pull volume with the median of its recent non-empty days.

    ``volumes`` comes from ``pull_volumes``; rows without a ``run_started_at`` are history only.
    ``alert`` is set if the volume is anomalous, a page is lost, or the previous day had no records.
    """
    has_run = F.col("run_started_at").isNotNull()
    daily_totals = volumes.groupBy("entity", "pull_day").agg(
        F.sum(F.when(has_run, F.col("records"))).alias("records"),
        F.sum("lost_pages").alias("lost_pages"),
        F.sum("records").alias("volume"),
    )
    has_records = F.col("volume") > 0
    non_empty_window = Window.partitionBy("entity", has_records).orderBy("pull_day")
    rolling_window = non_empty_window.rowsBetween(1 - history_days, 0)
    baseline = F.struct(
        "pull_day", F.percentile("volume", 0.5).over(rolling_window).alias("median")
    )
    entity_window = Window.partitionBy("entity").orderBy("pull_day")
    history_window = entity_window.rowsBetween(Window.unboundedPreceding, -1)
    previous_baseline = F.last(
        F.when(has_records, F.col("known")), ignorenulls=True
    ).over(history_window)
    with_baseline = daily_totals.withColumn("known", baseline).select(
        "entity",
        "pull_day",
        "records",
        "lost_pages",
        previous_baseline["median"].alias("baseline"),
        F.datediff("pull_day", previous_baseline["pull_day"]).alias("gap_days"),
    )
    is_volume_anomaly = F.col("verdict").isin(*ANOMALOUS_VOLUME_STATUSES)
    should_alert = (
        is_volume_anomaly | (F.col("lost_pages") > 0) | (F.zeroifnull("gap_days") > 1)
    )
    classified = with_baseline.dropna(subset="records").withColumn(
        "verdict", _classify_volume()
    )
    return classified.withColumn("alert", should_alert)


def days_without_pull(alerts: DataFrame) -> DataFrame:
    """Expand the gaps in ``pull_alerts`` into stale days like those of ``freshness_anomalies``."""
    day_offset = F.explode(F.sequence(F.lit(1), F.col("gap_days") - 1)).alias("back")
    gaps = alerts.filter(F.col("gap_days") > 1).select("entity", "pull_day", day_offset)
    stale_days = gaps.select(
        "entity", F.date_sub("pull_day", "back").alias("check_day")
    )
    return stale_days.distinct().withColumn("is_stale", F.lit(True))


def _classify_volume() -> Column:
    records = F.col("records")
    baseline = F.col("baseline")
    return (
        F.when(records == 0, "empty")
        .when(baseline.isNull() | (baseline == 0), "no_baseline")
        .when(records >= 10 * baseline, "tenfold")
        .when(records >= 2 * baseline, "doubled")
        .otherwise("normal")
    )


def freshness_anomalies(landed: LandedTables) -> DataFrame:
    """Compute the end-of-day age of each entity's latest load; days without a load are stale."""
    daily_loads = (
        union_entities(landed, lambda records: records.select("loaded_at"))
        .groupBy("entity", load_day().alias("check_day"))
        .agg(F.max("loaded_at").alias("loaded_at"))
    )
    last_loaded_at = F.max("loaded_at").over(
        Window.partitionBy("entity").orderBy("check_day")
    )
    end_of_day = F.date_add("check_day", 1).cast("timestamp_ntz")
    return _fill_missing_dates(daily_loads, list(landed), "check_day").select(
        "entity",
        "check_day",
        last_loaded_at.alias("last_loaded_at"),
        (end_of_day - last_loaded_at).cast("bigint").alias("age_seconds"),
        F.col("loaded_at").isNull().alias("is_stale"),
    )


def _fill_missing_dates(
    df: DataFrame, entities: list[str], date_column: str
) -> DataFrame:
    """Join daily rows to a date spine so that every entity covers the full date range."""
    df = materialize(df)
    date_spine = (
        df.agg(
            F.sequence(
                F.min(F.unix_date(date_column)), F.max(F.unix_date(date_column))
            ).alias("numbers")
        )
        .select(F.explode("numbers").alias("number"))
        .select(
            F.explode(F.lit(entities)).alias("entity"), F.date_from_unix_date("number")
        )
        .toDF("entity", date_column)
    )
    return date_spine.join(df, ["entity", date_column], "left")


def dimension_anomalies(
    lines: DataFrame, history_days: int = 14, z_threshold: int = 3
) -> DataFrame:
    """Flag outliers in the line count per category and cart date, relative to preceding dates.

    The z-score check compares squared values in integer arithmetic, so rounding errors cannot
    flag a count that is exactly on the threshold.
    """
    counts = materialize(
        lines.dropna(subset="cart_date")
        .groupBy("cart_date", "category")
        .agg(F.count("*").alias("line_count"))
    )
    # Build the date-category grid by joining on year; four digits allow at most 10,000 years.
    dates = counts.select("cart_date", F.year("cart_date").alias("year")).distinct()
    years = dates.agg(F.collect_set("year")).scalar()
    categories = counts.select("category").distinct().withColumn("years", years)
    category_years = categories.select("category", F.explode("years").alias("year"))
    grid = category_years.join(dates, "year").select("cart_date", "category")
    dense_counts = join_null_safe(grid, counts, grid.columns, "left").fillna(
        {"line_count": 0}
    )

    n = history_days
    history_window = (
        Window.partitionBy("category").orderBy("cart_date").rowsBetween(-n, -1)
    )
    count = F.col("line_count").cast("decimal(15,0)")
    total = F.when(
        F.count("*").over(history_window) == n, F.sum(count).over(history_window)
    )
    scaled_variance = n * F.sum(count * count).over(history_window) - total * total
    scaled_deviation = n * count - total
    is_outlier = (
        scaled_deviation * scaled_deviation * (n - 1)
        > scaled_variance * n * z_threshold**2
    )
    return dense_counts.select(
        "*",
        (total.cast("double") / n).alias("baseline_mean"),
        F.sqrt(scaled_variance.cast("double") / (n * (n - 1))).alias("baseline_stddev"),
        F.coalesce(is_outlier, F.lit(False)).alias("is_anomaly"),
    )


def merge_into_incidents(
    volume: DataFrame, freshness: DataFrame, dimension: DataFrame
) -> DataFrame:
    """Merge anomalies on consecutive days into incidents, per monitor and subject."""
    is_volume_anomaly = F.col("verdict").isin(*ANOMALOUS_VOLUME_STATUSES)
    anomalies_by_monitor = {
        "volume": volume.filter(is_volume_anomaly).select("entity", "pull_day"),
        "freshness": freshness.filter("is_stale").select("entity", "check_day"),
        "dimension": dimension.filter("is_anomaly").select("category", "cart_date"),
    }
    anomalies = union_by_name(
        df.toDF("subject", "day").withColumn("monitor", F.lit(monitor))
        for monitor, df in anomalies_by_monitor.items()
    )
    # Gaps and islands: the date minus its row number is constant across consecutive days.
    row_number = F.row_number().over(
        Window.partitionBy("monitor", "subject").orderBy("day")
    )
    return (
        anomalies.withColumn("streak", F.date_sub("day", row_number))
        .groupBy("monitor", "subject", "streak")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.count("*").alias("day_count"),
        )
        .drop("streak")
    )


def file_arrivals(records: DataFrame) -> DataFrame:
    """Count records per load day and source file. Also supports streaming DataFrames."""
    by_file = records.groupBy(load_day().alias("load_day"), "source_file")
    return by_file.agg(F.count("*").alias("records"))


def daily_arrivals(arrivals: DataFrame) -> DataFrame:
    """Roll up ``file_arrivals`` into daily record counts, file counts and late-arrival metrics."""
    delay_days = F.datediff("load_day", pull_day(F.col("source_file")))
    return arrivals.groupBy("load_day").agg(
        F.sum("records").alias("records"),
        F.count("*").alias("files"),
        F.sum(F.when(delay_days > 0, F.col("records")).otherwise(0)).alias(
            "late_records"
        ),
        F.max(delay_days).alias("max_delay_days"),
    )
