"""Monitoring metrics over all valid values: distribution, spatial coverage and cross-sensor agreement."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from verdance.functions.keys import month_key
from verdance.functions.pixels import pixel_x, pixel_y
from verdance.grids import PIXELS_PER_DEGREE
from verdance.operators.analysis.composites import POSITION
from verdance.operators.analysis.granules import explode_valid_values
from verdance.scaling.lookup import aggregate_with_salting
from verdance.scaling.staging import repartition_by_keys
from verdance.sensors import L8, SENSORS, Sensor

_QUANTILES = {"p02": 0.02, "p50": 0.5, "p98": 0.98}


def approximate_quantiles(tiles: DataFrame, sketch_size: int = 4096) -> DataFrame:
    """Estimate the 2nd, 50th and 98th percentiles per sensor and month, and per sensor over ``all`` months.

    Estimates come from KLL sketches, with a rank error of about 0.1%. Each sensor's monthly sketches are merged for
    the ``all`` row, so the values are scanned only once.
    """
    evi, sketch = F.col("evi"), F.col("sketch")

    def summarize_sensor(sensor: Sensor) -> Column:
        sensor_evi = F.when(F.col("sensor") == sensor.name, evi)
        columns = dict(
            sensor=F.lit(sensor.name),
            n_values=F.count(sensor_evi),
            sketch=F.kll_sketch_agg_float(sensor_evi, sketch_size),
        )
        return F.struct(*(column.alias(name) for name, column in columns.items()))

    # Pivot sensors into columns instead of grouping by them, because Spark falls back to sort-based aggregation once
    # a task holds too many sketches.
    sketches = (
        explode_valid_values(_with_month(tiles))
        .groupBy("year_month")
        .agg(F.array(*map(summarize_sensor, SENSORS)).alias("sensors"))
        .select("year_month", F.inline("sensors"))
        .filter(F.col("n_values") > 0)
    )
    sketch_list = F.collect_list(sketch)
    merged = F.aggregate(
        F.slice(sketch_list, 2, F.size(sketch_list)),
        sketch_list[0],
        lambda acc, x: F.kll_sketch_merge_float(acc, x),
    )
    estimates = (
        F.kll_sketch_get_quantile_float(sketch, F.lit(rank)).cast("double")
        for rank in _QUANTILES.values()
    )
    return (
        sketches.groupingSets(
            [["sensor", "year_month"], ["sensor"]], "sensor", "year_month"
        )
        .agg(F.sum("n_values").alias("n_values"), merged.alias("sketch"))
        .withColumns(dict(zip(_QUANTILES, estimates)))
        .drop("sketch")
        .fillna({"year_month": "all"})
    )


def approximate_coverage(tiles: DataFrame, sketch_bits: int = 15) -> DataFrame:
    """Estimate the number of distinct valid pixels per month and year to date, with an error of about 0.5%.

    Each month has one HyperLogLog sketch, so a year-to-date count is the union of at most twelve sketches.
    """
    pixel_index = F.col("spot")
    pixel_id = pixel_y(pixel_index).cast("long") * (360 * PIXELS_PER_DEGREE) + pixel_x(
        pixel_index
    )
    monthly_sketches = (
        explode_valid_values(_with_month(tiles))
        .groupBy("year_month")
        .agg(
            F.count("*").alias("n_values"),
            F.hll_sketch_agg(pixel_id, sketch_bits).alias("sketch"),
        )
    )
    ytd_window = Window.partitionBy(F.substring("year_month", 1, 4)).orderBy(
        "year_month"
    )
    return monthly_sketches.select(
        "year_month",
        "n_values",
        F.hll_sketch_estimate("sketch").alias("month_pixels"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(ytd_window)).alias(
            "year_pixels"
        ),
    )


def harmonize_sensors(
    tiles: DataFrame, reference: Sensor = L8, max_days: int = 1
) -> DataFrame:
    """Fit a linear regression from each other sensor to ``reference``, using same-pixel pairs at most ``max_days`` apart.

    The pairs are never materialized. Both sides are aggregated per pixel and day to a count, sum and sum of squares,
    whose products give the sums over all pairs.
    """
    sensor = F.col("sensor")
    evi = F.col("evi").cast("double")
    is_reference = sensor == reference.name
    match_keys = [*POSITION, "day"]
    day = F.unix_date("capture_date")
    tolerance_days = F.when(is_reference, max_days).otherwise(0)
    candidates = tiles.withColumn(
        "day", F.explode(F.sequence(day - tolerance_days, day + tolerance_days))
    )
    has_both_sides = F.bool_or(is_reference) & ~F.bool_and(is_reference)

    def sensor_moments(sensor_name: str) -> Column:
        value = F.when(sensor == sensor_name, evi)
        stats = dict(n=F.count(value), sum=F.sum(value), squares=F.sum(value * value))
        stats.update(min=F.min(value), max=F.max(value))
        return F.struct(
            F.lit(sensor_name).alias("sensor"),
            *(stat.alias(key) for key, stat in stats.items()),
        )

    def aggregate_pixel_moments(
        matched: DataFrame, partition_keys: list[str]
    ) -> DataFrame:
        other_moments = F.array(
            *(sensor_moments(other.name) for other in SENSORS if other is not reference)
        )
        return (
            explode_valid_values(repartition_by_keys(matched, *partition_keys))
            .groupBy(*match_keys, "spot")
            .agg(
                other_moments.alias("others"), sensor_moments(reference.name).alias("y")
            )
            .select(F.explode("others").alias("x"), "y")
        )

    pixel_moments = aggregate_with_salting(
        candidates, match_keys, has_both_sides, "product_id", aggregate_pixel_moments
    )
    x, y = F.col("x"), F.col("y")
    n_pairs = F.sum(x["n"] * y["n"])
    product_terms = dict(
        x=("sum", "n"),
        y=("n", "sum"),
        xx=("squares", "n"),
        yy=("n", "squares"),
        xy=("sum", "sum"),
    )
    means = (
        pixel_moments.filter((x["n"] > 0) & (y["n"] > 0))
        .groupBy(x["sensor"].alias("sensor"))
        .agg(
            n_pairs.alias("n_pairs"),
            (F.min(x["min"]) < F.max(x["max"])).alias("varies"),
            *(
                (F.sum(x[x_stat] * y[y_stat]) / n_pairs).alias(name)
                for name, (x_stat, y_stat) in product_terms.items()
            ),
        )
    )
    xx, yy, xy = F.col("xx"), F.col("yy"), F.col("xy")
    slope = F.when(F.col("varies"), F.try_divide(xy - x * y, xx - x * x))
    return means.select(
        "sensor",
        "n_pairs",
        slope.alias("slope"),
        (y - slope * x).alias("intercept"),
        F.sqrt(F.abs(xx - 2 * xy + yy)).alias("rmse_before"),
        F.sqrt(F.abs(yy - y * y - slope * (xy - x * y))).alias("rmse_after"),
    )


def _with_month(tiles: DataFrame) -> DataFrame:
    return tiles.withColumn("year_month", month_key(F.col("capture_date")))
