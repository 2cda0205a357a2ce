"""DuckDB SQL versions of the granule queries."""

from verdance.queries.common_sql import ENTRIES, EVI_PIXELS, SHAPES, ZONE_PIXELS

_PRODUCTS = """
products AS (
    SELECT DISTINCT product_id, capture_date, string_split(product_id, '_') AS pieces,
           CASE sensor WHEN 'sentinel' THEN 's2' || pieces[6] || pieces[3][:8]
                ELSE sensor || pieces[3] || pieces[4] END AS scene_id,
           scene_id || 'T000000_EVI_wgs84_masked_tiled.tif' AS file_name
    FROM evi_tiles
)"""

GEOPROCESS_GRANULES = f"""WITH {EVI_PIXELS}, {_PRODUCTS}
SELECT product_id, file_name, width, height, west_x / 4096 - 180 AS west, 90 - top / 4096 AS north,
       CAST(ceil(width / 512) * ceil(height / 512) AS INTEGER) AS n_blocks, count(evi) AS n_valid, min(evi) AS min_evi,
       max(evi) AS max_evi, avg(evi) AS mean_evi, stddev_pop(evi) AS stddev_evi
FROM evi_pixels JOIN extents USING (product_id) JOIN products USING (product_id) GROUP BY ALL"""

PUBLISH_GRANULES = f"""WITH {EVI_PIXELS}, {_PRODUCTS}, {ENTRIES}
SELECT product_id, scene_id, capture_date,
       (SELECT count(*) FROM sound_tiles t WHERE t.product_id = p.product_id) AS n_tiles,
       CASE WHEN top IS NULL THEN 'failed' WHEN scene_id IN (FROM published) THEN 'republished'
       ELSE 'added' END AS status,
       CASE WHEN top IS NOT NULL THEN '/srv/maps/evi/202203/' || file_name END AS file_location
FROM products p LEFT JOIN extents USING (product_id)"""

GRANULE_STATISTICS = f"""WITH {EVI_PIXELS}
SELECT product_id, count(*) AS n_valid, min(evi) AS min_evi, max(evi) AS max_evi, avg(evi) AS mean_evi,
       stddev_pop(evi) AS stddev_evi
FROM valid_pixels GROUP BY ALL"""

RETILE_GRANULES = f"""WITH {EVI_PIXELS},
placed AS (
    SELECT product_id, evi, (y - top) // 512 AS block_y, (x - west_x) // 512 AS block_x,
           least(512, height - 512 * block_y) AS h, least(512, width - 512 * block_x) AS w,
           (y - top) % 512 * w + (x - west_x) % 512 AS position
    FROM evi_pixels JOIN extents USING (product_id)
)
SELECT product_id, block_y, block_x, h, w, count(evi) AS n_valid,
       coalesce(sum(evi * (1 + position % 1009)), 0) AS checksum
FROM placed GROUP BY ALL"""

BUILD_OVERVIEWS = f"""WITH {EVI_PIXELS}
SELECT product_id, factor, (y - top) // factor AS cell_y, (x - west_x) // factor AS cell_x, element AS evi
FROM (SELECT *, unnest([2, 4, 8, 16, 32]) AS factor FROM valid_pixels JOIN extents USING (product_id))
WHERE y - top = least(cell_y * factor + factor // 2, height - 1)
  AND x - west_x = least(cell_x * factor + factor // 2, width - 1)"""

MOSAIC_LATEST = f"""WITH {EVI_PIXELS}
SELECT y, x, element AS evi, capture_date, product_id, count(*) OVER (PARTITION BY y, x) AS n_values
FROM valid_pixels WHERE year_month BETWEEN '202106' AND '202108'
QUALIFY row_number() OVER (PARTITION BY y, x ORDER BY capture_date DESC, product_id DESC) = 1"""

MOSAIC_MAP_TILES = f"""WITH {EVI_PIXELS},
mosaic AS (
    SELECT y AS source_y, x AS source_x, evi FROM valid_pixels
    QUALIFY row_number() OVER (PARTITION BY y, x ORDER BY capture_date DESC, product_id DESC) = 1
),
centres AS (SELECT n, (n + 0.5::DOUBLE) / 2097152 AS share FROM range(2097152) AS numbers(n)),
map_lines AS (SELECT n AS y, floor((90 - degrees(atan(sinh(pi() * (1 - 2 * share))))) * 4096) AS source_y FROM centres),
map_columns AS (SELECT n AS x, floor(360 * share * 4096) AS source_x FROM centres),
finest AS (
    SELECT y AS line, x AS place, evi, unnest(range(14)) AS level
    FROM mosaic JOIN map_lines USING (source_y) JOIN map_columns USING (source_x)
)
SELECT zoom, y, x, y // 256 AS tile_y, x // 256 AS tile_x, count(*) AS n_values, avg(evi) AS evi
FROM (SELECT level::INT AS zoom, (line >> (13 - level))::INT AS y, (place >> (13 - level))::INT AS x, evi FROM finest)
GROUP BY zoom, y, x"""

MONTHLY_COMPOSITES = f"""WITH {EVI_PIXELS}
SELECT year_month, y, x, count(*) AS n_values, max(element) AS max_evi, median(evi) AS median_evi,
       first(capture_date ORDER BY evi DESC, capture_date) AS max_day
FROM valid_pixels GROUP BY ALL"""


def _gap_fill_step_sql(step: int) -> str:
    return f"""
known_{step} AS MATERIALIZED (
    FROM known_{step - 1} UNION ALL
    SELECT g.product_id, g.y, g.x, {step}, avg(k.evi)
    FROM (SELECT *, unnest(range(9)) AS n FROM gaps ANTI JOIN known_{step - 1} USING (product_id, y, x)) g
    JOIN known_{step - 1} k ON k.product_id = g.product_id AND k.y = g.y + n // 3 - 1 AND k.x = g.x + n % 3 - 1
    GROUP BY 1, 2, 3
)"""


FILL_GRANULE_GAPS = f"""WITH {EVI_PIXELS},
gaps AS (SELECT product_id, y, x FROM evi_pixels WHERE sensor = 'l7' AND element = -9999),
known_0 AS (SELECT product_id, y, x, 0 AS filled_in, evi FROM valid_pixels WHERE sensor = 'l7'),
{_gap_fill_step_sql(1)}, {_gap_fill_step_sql(2)}, {_gap_fill_step_sql(3)}
SELECT * FROM gaps LEFT JOIN known_3 USING (product_id, y, x)"""

EVI_CHANGE_MAP = f"""WITH {EVI_PIXELS}
SELECT y, x, count(*) FILTER (year(capture_date) = 2020) AS n_before,
       count(*) FILTER (year(capture_date) = 2021) AS n_after,
       avg(evi) FILTER (year(capture_date) = 2020) AS evi_before,
       avg(evi) FILTER (year(capture_date) = 2021) AS evi_after,
       CASE WHEN evi_after - evi_before > 0.1 THEN 'gain' WHEN evi_after - evi_before < -0.1 THEN 'loss'
            ELSE 'stable' END AS change_kind
FROM valid_pixels WHERE month(capture_date) BETWEEN 6 AND 8 GROUP BY y, x HAVING n_before > 0 AND n_after > 0"""

PIXEL_EVI_TREND = f"""WITH {EVI_PIXELS}
SELECT * REPLACE (CASE WHEN abs(slope_per_year) < 1e-9 THEN 0 ELSE slope_per_year END AS slope_per_year)
FROM (SELECT y, x, count(*) AS n_values, avg(evi) AS mean_evi,
             regr_slope(evi, capture_date - DATE '2020-01-01') * 365.25 AS slope_per_year,
             min(capture_date) AS first_day, max(capture_date) AS last_day
      FROM valid_pixels GROUP BY y, x HAVING count(DISTINCT capture_date) >= 10)"""

COUNTRY_MONTHLY_EVI = f"""WITH {SHAPES},
zones AS (SELECT * FROM shapes WHERE kind = 'country' AND name IS NOT NULL), {ZONE_PIXELS}
SELECT name AS iso_code, year_month, count(DISTINCT product_id) AS n_granules, count(*) AS n_pixels,
       count(evi) AS n_valid, avg(evi) AS mean_evi, stddev_pop(evi) AS stddev_evi
FROM zone_pixels GROUP BY ALL"""

HARMONIZE_SENSORS = f"""WITH {EVI_PIXELS},
pairs AS MATERIALIZED (
    SELECT a.sensor, a.evi AS own, b.evi AS standard FROM valid_pixels a JOIN valid_pixels b USING (y, x)
    WHERE a.sensor <> 'l8' AND b.sensor = 'l8' AND abs(a.capture_date - b.capture_date) <= 1
),
fits AS (
    SELECT sensor, regr_slope(standard, own) AS slope, regr_intercept(standard, own) AS intercept
    FROM pairs GROUP BY sensor HAVING min(own) < max(own)
)
SELECT sensor, count(*) AS n_pairs, slope, intercept, sqrt(avg((standard - own) ** 2)) AS rmse_before,
       sqrt(avg((standard - slope * own - intercept) ** 2)) AS rmse_after
FROM pairs LEFT JOIN fits USING (sensor) GROUP BY ALL"""

EXACT_OBSERVED_PIXELS = f"""WITH {EVI_PIXELS}
SELECT m.year_month, count(*) FILTER (p.year_month = m.year_month) AS n_values,
       count(DISTINCT (y, x)) FILTER (p.year_month = m.year_month) AS month_pixels,
       count(DISTINCT (y, x)) AS year_pixels
FROM (SELECT DISTINCT year_month FROM valid_pixels) m
JOIN valid_pixels p ON p.year_month[:4] = m.year_month[:4] AND p.year_month <= m.year_month GROUP BY ALL"""
