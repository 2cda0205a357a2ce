"""Check that every query with a DuckDB reference SQL statement returns exactly the same rows as that statement."""

from __future__ import annotations

import pytest

from tests.comparison import assert_same_rows, run_sql
from verdance.queries import (
    bands,
    bands_sql,
    clouds,
    clouds_sql,
    field_series,
    field_series_sql,
    fields,
    fields_sql,
    granules,
    granules_sql,
    scenes,
    scenes_sql,
    stores,
    stores_sql,
    streams,
    streams_sql,
)

SQL_BY_QUERY = {
    scenes.select_scenes_l8: scenes_sql.SELECT_SCENES_L8,
    scenes.select_scenes_l7: scenes_sql.SELECT_SCENES_L7,
    scenes.select_scenes_sentinel: scenes_sql.SELECT_SCENES_SENTINEL,
    scenes.select_scenes_with_points: scenes_sql.SELECT_SCENES_WITH_POINTS,
    scenes.daily_acquisition_run: scenes_sql.DAILY_ACQUISITION_RUN,
    scenes.selection_funnel: scenes_sql.SELECTION_FUNNEL,
    scenes.load_scene_indexes: scenes_sql.LOAD_SCENE_INDEXES,
    scenes.merge_index_updates: scenes_sql.MERGE_INDEX_UPDATES,
    scenes.best_scene_per_field: scenes_sql.BEST_SCENE_PER_FIELD,
    scenes.substitute_cloudy_scenes: scenes_sql.SUBSTITUTE_CLOUDY_SCENES,
    scenes.publication_backlog: scenes_sql.PUBLICATION_BACKLOG,
    scenes.reprocessed_scenes: scenes_sql.REPROCESSED_SCENES,
    scenes.cell_revisit_gaps: scenes_sql.CELL_REVISIT_GAPS,
    scenes.audit_catalogue: scenes_sql.AUDIT_CATALOGUE,
    scenes.published_folder_load: scenes_sql.PUBLISHED_FOLDER_LOAD,
    fields.load_geometry_layers: fields_sql.LOAD_GEOMETRY_LAYERS,
    fields.field_countries: fields_sql.FIELD_COUNTRIES,
    fields.covering_cells: fields_sql.COVERING_CELLS,
    fields.field_blocks: fields_sql.FIELD_BLOCKS,
    stores.validate_scenes: stores_sql.VALIDATE_SCENES,
    stores.check_manifest_lines: stores_sql.CHECK_MANIFEST_LINES,
    stores.resolve_scene_urls: stores_sql.RESOLVE_SCENE_URLS,
    stores.plan_transfers: stores_sql.PLAN_TRANSFERS,
    stores.reconcile_downloads: stores_sql.RECONCILE_DOWNLOADS,
    stores.classify_landed_files: stores_sql.CLASSIFY_LANDED_FILES,
    stores.run_report: stores_sql.RUN_REPORT,
    bands.parse_landsat_metadata: bands_sql.PARSE_LANDSAT_METADATA,
    bands.audit_band_tiles: bands_sql.AUDIT_BAND_TILES,
    bands.stack_landsat_bands: bands_sql.STACK_LANDSAT_BANDS,
    bands.stack_sentinel_bands: bands_sql.STACK_SENTINEL_BANDS,
    bands.saturation_mask: bands_sql.SATURATION_MASK,
    bands.toa_reflectance: bands_sql.TOA_REFLECTANCE,
    bands.brightness_temperature: bands_sql.BRIGHTNESS_TEMPERATURE,
    bands.masked_evi: bands_sql.MASKED_EVI,
    clouds.spectral_cloud_tests: clouds_sql.SPECTRAL_CLOUD_TESTS,
    clouds.detect_clouds_landsat: clouds_sql.DETECT_CLOUDS_LANDSAT,
    clouds.detect_clouds_sentinel: clouds_sql.DETECT_CLOUDS_SENTINEL,
    clouds.smooth_and_buffer_clouds: clouds_sql.SMOOTH_AND_BUFFER_CLOUDS,
    granules.geoprocess_granules: granules_sql.GEOPROCESS_GRANULES,
    granules.publish_granules: granules_sql.PUBLISH_GRANULES,
    granules.granule_statistics: granules_sql.GRANULE_STATISTICS,
    granules.retile_granules: granules_sql.RETILE_GRANULES,
    granules.build_overviews: granules_sql.BUILD_OVERVIEWS,
    granules.mosaic_latest: granules_sql.MOSAIC_LATEST,
    granules.mosaic_map_tiles: granules_sql.MOSAIC_MAP_TILES,
    granules.monthly_composites: granules_sql.MONTHLY_COMPOSITES,
    granules.fill_granule_gaps: granules_sql.FILL_GRANULE_GAPS,
    granules.evi_change_map: granules_sql.EVI_CHANGE_MAP,
    granules.pixel_evi_trend: granules_sql.PIXEL_EVI_TREND,
    granules.country_monthly_evi: granules_sql.COUNTRY_MONTHLY_EVI,
    granules.harmonize_sensors: granules_sql.HARMONIZE_SENSORS,
    field_series.field_evi_series: field_series_sql.FIELD_EVI_SERIES,
    field_series.field_weekly_evi: field_series_sql.FIELD_WEEKLY_EVI,
    field_series.field_season_metrics: field_series_sql.FIELD_SEASON_METRICS,
    field_series.field_evi_anomalies: field_series_sql.FIELD_EVI_ANOMALIES,
    field_series.field_latest_status: field_series_sql.FIELD_LATEST_STATUS,
    field_series.field_productivity_zones: field_series_sql.FIELD_PRODUCTIVITY_ZONES,
    streams.stream_new_scenes: streams_sql.STREAM_NEW_SCENES,
    streams.stream_scene_readiness: streams_sql.STREAM_SCENE_READINESS,
    streams.stream_transfer_volume: streams_sql.STREAM_TRANSFER_VOLUME,
    streams.stream_tile_evi: streams_sql.STREAM_TILE_EVI,
    streams.stream_mosaic: streams_sql.STREAM_MOSAIC,
    streams.stream_field_alerts: streams_sql.STREAM_FIELD_ALERTS,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, data_dir, query):
    expected = run_sql(data_dir, SQL_BY_QUERY[query])
    assert expected.num_rows
    assert_same_rows(query(spark, data_dir), expected)
