"""Build per-field yearly profiles of twelve monthly EVI values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verdance.operators.spatial.spatial_join import BoxIndex

MONTHS_PER_YEAR = 12


def build_yearly_profiles(monthly: DataFrame, year: int) -> DataFrame:
    """Return each field's ``profile`` for a year and its number of observed months, ``n_months``.

    Interior gaps are linearly interpolated. Leading and trailing gaps take the nearest observed value.
    """
    observations = F.col("known")

    def interpolate(month: Column) -> Column:
        before = F.try_element_at(
            F.filter(observations, lambda point: point["month"] <= month), F.lit(-1)
        )
        after = F.get(F.filter(observations, lambda point: point["month"] > month), 0)
        fraction = (month - before["month"]) / (after["month"] - before["month"])
        return F.coalesce(
            before["evi"] + (after["evi"] - before["evi"]) * fraction,
            before["evi"],
            after["evi"],
        )

    points = F.sort_array(
        F.collect_list(F.struct(F.month("month").alias("month"), "evi"))
    )
    fields = (
        monthly.filter(F.year("month") == year)
        .groupBy("field_id")
        .agg(points.alias("known"))
    )
    profile = F.transform(F.sequence(F.lit(1), F.lit(MONTHS_PER_YEAR)), interpolate)
    return fields.select(
        "field_id", F.size(observations).alias("n_months"), profile.alias("profile")
    )


def with_hemisphere(df: DataFrame, fields: BoxIndex) -> DataFrame:
    """Add ``is_southern`` to flag fields in the southern hemisphere, where seasons are offset by six months."""
    is_southern = (F.col("ymin") + F.col("ymax") < 0).alias("is_southern")
    return df.join(fields.rows.select("field_id", is_southern), "field_id")
