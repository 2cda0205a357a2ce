"""Tests for the ML models, evaluated on held-out data."""

from __future__ import annotations

from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.builders import (
    L8_PRODUCT,
    make_band_rows,
    make_mtl_row,
    make_synthetic_scene,
    collect_sorted_rows,
    table,
)
from tests.comparison import assert_same_rows, run_sql
from verdance.learning import cloud_classes, crop_types, forecast, seasons
from verdance.learning.models import accuracy_by_class
from verdance.queries import learning, learning_sql
from verdance.sources.tables import read_inputs

PROFILES_SCHEMA = "field_id bigint, n_months int, profile array<double>, is_southern boolean, crop string"
MONTHLY_SCHEMA = "field_id bigint, month date, evi double, is_southern boolean"


def test_cloud_classifier_accuracy_on_held_out_scenes(spark, data_dir, tmp_path):
    tiles_df, files_df = read_inputs(spark, data_dir, "band_tiles", "scene_files")
    predictions_df = cloud_classes.train_cloud_classifier(
        tiles_df, files_df, str(tmp_path), pixels_per_class=10_000
    )
    ground_truth = run_sql(data_dir, learning_sql.HELD_OUT_PIXEL_CLASSES).to_pandas()
    pixels = ground_truth.merge(predictions_df.toPandas(), how="outer", indicator=True)
    assert (pixels["_merge"] == "both").all() and pixels.predicted_class.between(
        1, 5
    ).all()
    labelled = pixels[pixels["class"].between(1, 5)]
    report = spark.read.parquet(f"{tmp_path}/accuracy").toPandas().set_index("class")
    assert report.accuracy["all"] == pytest.approx(
        (labelled["class"] == labelled.predicted_class).mean()
    )
    assert (
        report.accuracy["all"] > 0.97 and report.f1["2"] > 0.95 and report.f1["3"] > 0.9
    )

    unlabelled_df = tiles_df.where(
        F.col("product_id").isin(*pixels.product_id.unique())
        & (F.col("band") != "MASK")
    )
    assert_same_rows(
        cloud_classes.predict_cloud_classes(
            unlabelled_df, files_df, f"{tmp_path}/model"
        ),
        predictions_df,
    )


def test_stratified_sample_caps_pixels_per_class(spark):
    label_expr = "CASE WHEN id < 30 THEN 4 WHEN id % 10 = 0 THEN 2 WHEN id % 10 > 1 THEN 1 END AS label"
    pixels_df = spark.range(40_000).selectExpr(
        "'p' AS product_id", "id div 200 AS y", "id % 200 AS x", label_expr
    )
    sample_df = cloud_classes.stratified_sample(pixels_df, 2000)
    assert collect_sorted_rows(sample_df.groupBy("label").count()) == [
        (1, 2000),
        (2, 2000),
        (4, 30),
    ]
    assert collect_sorted_rows(
        cloud_classes.stratified_sample(pixels_df.repartition(3), 2000)
    ) == collect_sorted_rows(sample_df)


def test_crop_classifier_accuracy_on_held_out_fields(spark, data_dir):
    reported_crops = dict(
        collect_sorted_rows(run_sql(data_dir, learning_sql.HELD_OUT_FIELD_CROPS))
    )
    predictions = collect_sorted_rows(learning.learn_crop_types(spark, data_dir))
    assert [field_id for field_id, crop in predictions if crop] == list(reported_crops)
    assert (
        np.mean(
            [
                crop == reported_crops[field_id]
                for field_id, crop in predictions
                if reported_crops[field_id]
            ]
        )
        > 0.8
    )


def test_clusters_are_compact_and_report_distance_to_centroid(spark, data_dir):
    observed = collect_sorted_rows(
        run_sql(data_dir, learning_sql.WELL_OBSERVED_SEASONS)
    )
    actual = collect_sorted_rows(learning.cluster_field_seasons(spark, data_dir))
    assert [row[:2] for row in actual] == [
        (field_id, len(months)) for field_id, months, _ in observed
    ]
    profiles = np.array(
        [np.interp(range(1, 13), months, values) for _, months, values in observed]
    )
    cluster_ids, assignments = np.unique(
        [row[2] for row in actual], return_inverse=True
    )
    centroids = np.array(
        [profiles[assignments == n].mean(axis=0) for n in range(len(cluster_ids))]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(actual)), assignments]
    assert set(cluster_ids) <= set(range(8)) and [
        row[3] for row in actual
    ] == pytest.approx(assigned_distances)
    assert (assigned_distances**2).sum() < 0.25 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()
    assert np.mean(distances.argmin(axis=1) == assignments) > 0.98


def test_forecast_outperforms_persistence_baseline(spark, data_dir):
    actual = learning.forecast_field_evi(spark, data_dir).toArrow()
    assert_same_rows(
        actual.drop_columns("forecast_evi"),
        run_sql(data_dir, learning_sql.CONSECUTIVE_MONTHS),
    )
    forecasts = actual.to_pandas()
    assert forecasts.forecast_evi.between(0, 1).all()
    mae = (
        forecasts[["forecast_evi", "previous_evi"]]
        .sub(forecasts.actual_evi, axis=0)
        .abs()
        .mean()
    )
    assert mae.forecast_evi < 0.75 * mae.previous_evi


def test_crop_classifier_generalizes_from_northern_to_southern_hemisphere(
    spark, tmp_path
):
    rng = np.random.default_rng(7)
    peak_months = {"wheat": 3, "maize": 6, "soy": 8}
    rows = []
    for field_id, crop in enumerate(rng.choice(list(peak_months), 120).tolist()):
        is_southern = field_id % 4 == 0
        profile = (
            0.2
            + 0.6 * np.exp(-((np.arange(12) - peak_months[crop]) ** 2) / 3)
            + rng.normal(0, 0.03, 12)
        )
        rows.append(
            (
                field_id,
                12,
                np.roll(profile, 6 * is_southern).tolist(),
                is_southern,
                crop,
            )
        )
    unlabelled_row = (*rows[1][:4], None)
    predictions_df = crop_types.train_crop_classifier(
        table(spark, PROFILES_SCHEMA, [rows[0], unlabelled_row, *rows[2:]]),
        str(tmp_path),
    )
    assert collect_sorted_rows(predictions_df) == [
        (row[0], row[4]) for row in rows if row[3] or row[0] == 1
    ]


def test_forecast_features_do_not_leak_target_or_future_months(spark):
    def get_march_features(evi_from_march: float) -> list:
        months = [
            date(year, month, 1) for year in (2020, 2021) for month in range(1, 13)
        ]
        rows = [
            (
                1,
                day,
                evi_from_march if day >= date(2021, 3, 1) else day.month / 20,
                False,
            )
            for day in months
        ]
        return collect_sorted_rows(
            forecast.build_forecast_examples(table(spark, MONTHLY_SCHEMA, rows)).where(
                "month = '2021-03-01'"
            ),
            "inputs",
        )

    assert get_march_features(0.1) == get_march_features(0.9) != []


def test_models_handle_minimal_or_empty_training_data(spark, tmp_path):
    tile_rows = [
        row
        for band, values in make_synthetic_scene().items()
        for row in make_band_rows(L8_PRODUCT, band, values[:2, :2])
    ]
    scene_dfs = table(spark, "band_tiles", tile_rows), table(
        spark, "scene_files", [make_mtl_row(L8_PRODUCT)]
    )
    assert (
        collect_sorted_rows(
            cloud_classes.train_cloud_classifier(*scene_dfs, f"{tmp_path}/a"),
            "predicted_class",
        )
        == [(1,)] * 4
    )

    held_out_row = (4, 12, [0.5] * 12, False, "soy")
    training_row = (5, 12, [0.5] * 12, True, " Rye")
    assert collect_sorted_rows(
        crop_types.train_crop_classifier(
            table(spark, PROFILES_SCHEMA, [held_out_row]), f"{tmp_path}/b"
        )
    ) == [(4, None)]
    profiles_df = table(spark, PROFILES_SCHEMA, [held_out_row, training_row])
    assert collect_sorted_rows(
        crop_types.train_crop_classifier(profiles_df, f"{tmp_path}/c")
    ) == [(4, " Rye")]
    assert collect_sorted_rows(
        seasons.cluster_seasons(profiles_df, f"{tmp_path}/d")
    ) == [(4, 12, 0, 0.0), (5, 12, 0, 0.0)]
    assert (
        collect_sorted_rows(
            seasons.cluster_seasons(profiles_df.limit(0), f"{tmp_path}/e")
        )
        == []
    )

    monthly_df = table(
        spark,
        MONTHLY_SCHEMA,
        [(1, date(2020, 12, 1), 0.3, False), (1, date(2021, 1, 1), 0.4, False)],
    )
    assert collect_sorted_rows(
        forecast.backtest_forecast(monthly_df, 2021, f"{tmp_path}/f")
    ) == [(1, "202101", 0.3, 0.4, 0.3)]


def test_accuracy_report_has_per_class_and_overall_metrics(spark):
    predictions_df = table(
        spark,
        "a string, p string",
        [("x", "x"), ("x", "y"), ("y", "y"), ("y", "y"), (None, "x")],
    )
    assert collect_sorted_rows(
        accuracy_by_class(predictions_df, F.col("a"), F.col("p"))
    ) == [
        ("all", 4, 4, 0.75, 0.75, 0.75),
        ("x", 2, 1, 0.5, 1.0, 2 / 3),
        ("y", 2, 3, 1.0, 2 / 3, 0.8),
    ]
