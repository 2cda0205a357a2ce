"""DuckDB reference queries: each stream's expected output after all input, as one statement over the full tables."""

from verdance.queries.common_sql import (
    CALIBRATED,
    ENTRIES,
    EVI_PIXELS,
    FIELD_PIXELS,
    FOLDER_FILES,
    FOLDER_OF_URL,
    MANIFEST_LINES,
    INTERSECTIONS,
)

STREAM_NEW_SCENES = f"""WITH {ENTRIES}, {INTERSECTIONS}
SELECT DISTINCT sensor, url, {FOLDER_OF_URL} AS folder
FROM entries JOIN served USING (grid_system, cell_id) ANTI JOIN published USING (scene_id)
WHERE continent = 'EU' AND selection_day >= DATE '2018-01-01' AND (sensor <> 'l8' OR cloud_cover <= 60)"""

STREAM_SCENE_READINESS = f"""WITH {MANIFEST_LINES},
folders AS (SELECT DISTINCT sensor, folder FROM lines WHERE stage = 'selected' AND folder IS NOT NULL), {FOLDER_FILES},
needs AS (
    SELECT sensor, folder, band, min(modified_at) AS met_at FROM files WHERE band IS NOT NULL OR is_metadata
    GROUP BY ALL
)
SELECT sensor, folder, min(met_at) AS first_at, max(met_at) AS ready_at,
       (epoch_us(ready_at) - epoch_us(first_at)) // 1000000 AS wait_seconds
FROM needs JOIN required USING (sensor) GROUP BY sensor, folder, bands HAVING count(*) = len(bands) + 1"""

STREAM_TRANSFER_VOLUME = """
SELECT bucket_name, date_trunc('hour', modified_at) AS hour_start, count(*) AS n_objects,
       sum(size_bytes)::BIGINT AS n_bytes,
       count(DISTINCT string_split(object_key, '/')[:2]) FILTER (object_key LIKE '%/%/%') AS n_scenes,
       count(*) FILTER (ends_with(object_key, '.000')) AS n_stopped
FROM (SELECT DISTINCT * FROM store_objects) WHERE bucket_name IN ('landing', 'archive') GROUP BY ALL"""

STREAM_TILE_EVI = f"""WITH {CALIBRATED},
complete AS (
    SELECT product_id, tile_y, tile_x, max(arrived_at) AS ready_at
    FROM band_tiles t LEFT JOIN spellings s ON s.sensor = t.sensor AND s.written = t.band
    LEFT JOIN roles r ON r.sensor = s.sensor AND r.band = s.band
    WHERE t.sensor <> 'sentinel' AND len(cells) = h * w AND (role IN ('blue', 'red', 'nir') OR t.band = 'MASK')
    GROUP BY ALL HAVING count(DISTINCT t.band) = 4
),
usable AS (
    SELECT product_id, y // 16 AS tile_y, x // 16 AS tile_x, evi::DOUBLE AS evi
    FROM indexed WHERE class NOT IN (2, 3) AND evi > 0 AND evi <= 1
)
SELECT product_id, tile_y, tile_x, ready_at, CAST(count(evi) AS INTEGER) AS n_usable, avg(evi) AS mean_evi
FROM complete LEFT JOIN usable USING (product_id, tile_y, tile_x) GROUP BY ALL"""

STREAM_MOSAIC = f"""WITH {EVI_PIXELS}
SELECT y, x, element AS evi, capture_date, product_id FROM valid_pixels
QUALIFY row_number() OVER (PARTITION BY y, x ORDER BY capture_date DESC, product_id DESC) = 1"""

STREAM_FIELD_ALERTS = f"""WITH {FIELD_PIXELS}
SELECT d.field_id, d.capture_date, d.evi, p.capture_date AS previous_date, p.evi AS previous_evi
FROM daily d ASOF JOIN daily p ON p.field_id = d.field_id AND p.capture_date < d.capture_date
WHERE d.capture_date - p.capture_date <= 32 AND p.evi - d.evi > 0.15"""
