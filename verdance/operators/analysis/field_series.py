"""Per-field EVI time series. Values are first aggregated by field and day or month to keep window partitions small."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from verdance.functions.keys import month_key
from verdance.operators.analysis.zonal import (
    explode_covered_values,
    join_tiles_to_fields,
)
from verdance.operators.spatial.spatial_join import BoxIndex

MIN_DROP, MAX_DROP_DAYS = 0.15, 32


def field_values(evi_tiles: DataFrame, fields: BoxIndex) -> DataFrame:
    """Return one row per field and valid EVI value whose pixel centre lies inside the field."""
    return explode_covered_values(join_tiles_to_fields(evi_tiles, fields)).filter(
        F.col("evi").isNotNull()
    )


def daily_mean_evi(values: DataFrame) -> DataFrame:
    """Compute the mean ``evi`` per field and ``capture_date`` across all granules."""
    return values.groupBy("field_id", "capture_date").agg(F.avg("evi").alias("evi"))


def monthly_mean_evi(values: DataFrame) -> DataFrame:
    """Compute the mean ``evi`` per field and ``month``, represented by the first day of the month."""
    return values.groupBy(
        "field_id", F.trunc("capture_date", "month").alias("month")
    ).agg(F.avg("evi").alias("evi"))


def interpolate_weekly(daily: DataFrame, max_gap_days: int = 64) -> DataFrame:
    """Linearly interpolate EVI for each Monday between a field's first and last observation.

    The value is null where the gap between observations exceeds ``max_gap_days``.
    """
    day = F.col("capture_date")
    evi = F.col("evi")
    monday = F.col("monday")
    next_obs = F.col("following")
    intervals = daily.withColumn(
        "following", F.lead(F.struct(day, evi)).over(_field_date_window())
    )
    first_monday = F.next_day(day - 1, "Monday")
    last_day = F.coalesce(next_obs["capture_date"] - 1, day)
    monday_dates = F.when(
        first_monday <= last_day,
        F.sequence(first_monday, last_day, F.expr("INTERVAL 7 DAY")),
    )
    weekly = intervals.withColumn("monday", F.explode(monday_dates))
    gap_days = F.when(monday == day, 0).otherwise(
        F.datediff(next_obs["capture_date"], day)
    )
    interpolated = evi + (next_obs["evi"] - evi) * F.datediff(monday, day) / gap_days
    weekly_evi = F.when(gap_days == 0, evi).when(gap_days <= max_gap_days, interpolated)
    return weekly.select(
        "field_id", "monday", weekly_evi.alias("evi"), gap_days.alias("gap_days")
    )


def season_metrics(daily: DataFrame, min_days: int = 5) -> DataFrame:
    """Compute the peak, the period at or above half amplitude and the area under the curve per field and calendar year."""
    day = F.col("capture_date")
    evi = F.col("evi")
    next_obs = F.col("following")
    season_window = Window.partitionBy("field_id", "season_year")
    observations = daily.withColumn("season_year", F.year(day)).withColumns(
        {
            "halfway": (F.min(evi).over(season_window) + F.max(evi).over(season_window))
            / 2,
            "following": F.lead(F.struct(day, evi)).over(season_window.orderBy(day)),
        }
    )
    green_day = F.when(evi >= F.col("halfway"), day)
    metrics = observations.groupBy("field_id", "season_year").agg(
        F.count("*").cast("int").alias("n_days"),
        F.max(evi).alias("peak_evi"),
        F.min_by(day, F.struct(-evi, day)).alias("peak_day"),
        F.min(green_day).alias("first_green"),
        F.max(green_day).alias("last_green"),
        F.sum(
            (evi + next_obs["evi"]) / 2 * F.datediff(next_obs["capture_date"], day)
        ).alias("evi_days"),
    )
    return metrics.filter(F.col("n_days") >= min_days)


def flag_anomalies(monthly: DataFrame, low_ratio: float = 0.75) -> DataFrame:
    """Compare each month with the field's mean for that calendar month in earlier years, and flag low ones."""
    month_window = Window.partitionBy("field_id", F.month("month")).orderBy("month")
    baseline_window = month_window.rowsBetween(Window.unboundedPreceding, -1)
    ratio = F.col("evi") / F.col("baseline")
    return monthly.select(
        "field_id",
        month_key(F.col("month")).alias("year_month"),
        "evi",
        F.count("*").over(baseline_window).cast("int").alias("n_years"),
        F.avg("evi").over(baseline_window).alias("baseline"),
    ).withColumns(
        {"ratio": ratio, "is_low": F.coalesce(ratio < low_ratio - 1e-9, F.lit(False))}
    )


def detect_sharp_drops(
    daily: DataFrame, min_drop: float = MIN_DROP, max_days: int = MAX_DROP_DAYS
) -> DataFrame:
    """Return rows where a field's EVI fell by more than ``min_drop`` within ``max_days`` of its previous observation."""
    return with_previous_observation(daily).filter(is_sharp_drop(min_drop, max_days))


def with_previous_observation(daily: DataFrame) -> DataFrame:
    """Add ``previous_date`` and ``previous_evi`` from each field's previous observation."""
    return daily.withColumns(
        {
            "previous_date": F.lag("capture_date").over(_field_date_window()),
            "previous_evi": F.lag("evi").over(_field_date_window()),
        }
    )


def is_sharp_drop(min_drop: float = MIN_DROP, max_days: int = MAX_DROP_DAYS) -> Column:
    """Return the predicate that :func:`detect_sharp_drops` applies to the output of :func:`with_previous_observation`."""
    is_recent = F.datediff("capture_date", "previous_date") <= max_days
    return is_recent & (F.col("previous_evi") - F.col("evi") > min_drop)


def latest_status(
    evi_tiles: DataFrame, fields: BoxIndex, as_of: date, fresh_days: int = 16
) -> DataFrame:
    """Return each field's latest value as of the start of ``as_of``, with status ``fresh``, ``stale`` or ``unseen``."""
    has_arrived = F.col("arrived_at") < F.lit(as_of).cast("timestamp_ntz")
    available_tiles = evi_tiles.filter(has_arrived & (F.col("capture_date") < as_of))
    latest = (
        field_values(available_tiles, fields)
        .groupBy("field_id", "capture_date", "product_id")
        .agg(F.count("*").alias("n_valid"), F.avg("evi").alias("mean_evi"))
        .groupBy("field_id")
        .agg(
            F.max(F.struct("capture_date", "n_valid", "product_id", "mean_evi")).alias(
                "latest"
            )
        )
    )
    age_days = F.datediff(F.lit(as_of), "latest.capture_date")
    status = (
        F.when(age_days.isNull(), "unseen")
        .when(age_days <= fresh_days, "fresh")
        .otherwise("stale")
    )
    return fields.rows.join(latest, "field_id", "left").select(
        "field_id",
        "latest.product_id",
        "latest.mean_evi",
        age_days.alias("age_days"),
        status.alias("status"),
    )


def _field_date_window() -> WindowSpec:
    return Window.partitionBy("field_id").orderBy("capture_date")
