"""DuckDB SQL for per-pixel cloud detection and smoothing, plus approximate reference results for scene processing."""

from verdance.queries.common_sql import CALIBRATED, PIXEL_VALUES

_REFLECTANCES = ", ".join(
    f"max(reflectance) FILTER (role = '{role}') AS {role}"
    for role in "blue green red nir swir1 swir2 cirrus".split()
)

TESTED_PIXELS = f"""{CALIBRATED},
spectra AS (
    SELECT product_id, sensor = 'sentinel' AS is_sentinel, y, x, {_REFLECTANCES},
           max(celsius) FILTER (role = 'thermal_1') AS t,
           bool_or(is_saturated AND role = 'red') AS red_full, bool_or(is_saturated AND role = 'green') AS green_full
    FROM calibrated GROUP BY ALL
),
tested AS MATERIALIZED (
    SELECT *, (nir - red) / nullif(nir + red, 0) AS ndvi, (green - swir1) / nullif(green + swir1, 0) AS ndsi,
           (blue + green + red) / 3 AS m, (abs(blue - m) + abs(green - m) + abs(red - m)) / nullif(m, 0) AS w,
           coalesce(swir2 > 0.03 AND (is_sentinel OR t < 27) AND ndsi < 0.8 AND ndvi < 0.8 AND w < 0.7
                    AND blue - 0.5 * red > 0.08 AND nir / nullif(swir1, 0) > 0.75, false) AS is_candidate,
           coalesce(ndvi < 0.01 AND nir < 0.11 OR ndvi < 0.1 AND nir < 0.05, false) AS is_water,
           coalesce(ndsi > 0.15 AND (is_sentinel OR t < 3.8) AND nir > 0.11 AND green > 0.1, false) AS is_snow,
           NOT is_candidate AND NOT is_water AS is_clear
    FROM spectra WHERE blue + green + red + nir + swir1 + swir2 IS NOT NULL AND (is_sentinel OR t IS NOT NULL)
)"""


def _snap_to_zero(value: str) -> str:
    return f"CASE WHEN abs({value}) < 1e-9 THEN 0 ELSE {value} END"


SPECTRAL_CLOUD_TESTS = f"""WITH {TESTED_PIXELS}
SELECT product_id, y, x, {_snap_to_zero("ndvi")} AS ndvi, {_snap_to_zero("ndsi")} AS ndsi, {_snap_to_zero("w")} AS whiteness,
       is_candidate, is_water, is_snow
FROM tested"""

DETECT_CLOUDS_LANDSAT = f"""WITH {TESTED_PIXELS},
temperatures AS (
    SELECT product_id, quantile_cont(t, 0.175::DOUBLE) FILTER (is_clear) AS l,
           quantile_cont(t, 0.825::DOUBLE) FILTER (is_clear) AS h,
           quantile_cont(t, 0.825::DOUBLE) FILTER (is_water AND swir2 < 0.03) AS s
    FROM tested WHERE NOT is_sentinel GROUP BY ALL
),
rated AS (
    SELECT *, CASE WHEN red_full THEN 0 ELSE abs(ndvi) END AS a, CASE WHEN green_full THEN 0 ELSE abs(ndsi) END AS b,
           CASE WHEN is_water THEN (s - t) / 4 * least(swir1, 0.11) / 0.11
                WHEN a + b + w IS NOT NULL THEN (h + 4 - t) / (h - l + 8) * (1 - greatest(a, b, w)) END
               + coalesce(cirrus / 0.04, 0) AS p
    FROM tested JOIN temperatures USING (product_id)
),
limits AS (SELECT product_id, quantile_cont(p, 0.825::DOUBLE) + 0.2 AS land FROM rated WHERE is_clear GROUP BY ALL)
SELECT product_id, y, x, {_snap_to_zero("p")} AS probability,
       CASE WHEN l IS NULL THEN is_candidate
            ELSE coalesce(is_water AND is_candidate AND p > 0.5 OR NOT is_water AND is_candidate AND p > land
                          OR NOT is_water AND p > 0.99 OR t < l - 35, false) END AS is_cloud
FROM rated LEFT JOIN limits USING (product_id)"""

DETECT_CLOUDS_SENTINEL = f"""WITH {TESTED_PIXELS},
rated AS (
    SELECT *, CASE WHEN is_water THEN least(swir1, 0.11) / 0.11 ELSE 1 - greatest(abs(ndvi), abs(ndsi), w) END
                  + coalesce(cirrus / 0.04, 0) AS p
    FROM tested WHERE is_sentinel
),
limits AS (SELECT product_id, quantile_cont(p, 0.825::DOUBLE) + 0.2 AS land FROM rated WHERE is_clear GROUP BY ALL)
SELECT product_id, y, x, {_snap_to_zero("p")} AS probability, {_snap_to_zero("land")} AS land_threshold,
       CASE WHEN land IS NULL THEN is_candidate WHEN is_water THEN is_candidate AND p > 0.5
            ELSE is_candidate AND p > land OR p > 0.99 END AS is_cloud
FROM rated LEFT JOIN limits USING (product_id)"""

SMOOTH_AND_BUFFER_CLOUDS = f"""WITH {PIXEL_VALUES},
classified AS MATERIALIZED (SELECT * FROM classes WHERE class BETWEEN 1 AND 5),
votes AS (
    SELECT product_id, y + n // 3 - 1 AS y, x + n % 3 - 1 AS x
    FROM (SELECT *, unnest(range(9)) AS n FROM classified WHERE class = 2) GROUP BY 1, 2, 3 HAVING count(*) >= 5
),
reached AS (
    SELECT product_id, y + n // 15 - 7 AS y, x + n % 15 - 7 AS x,
           min(sqrt((n // 15 - 7) ** 2 + (n % 15 - 7) ** 2) * pixel_m) AS distance_m
    FROM (SELECT *, unnest(range(225)) AS n FROM classified SEMI JOIN votes USING (product_id, y, x)) GROUP BY 1, 2, 3
)
SELECT product_id, classified.y, classified.x, distance_m = 0 AS is_core, distance_m
FROM classified JOIN reached USING (product_id, y, x) WHERE distance_m <= 150"""

SCENE_SCREENING = """
SELECT product_id, CASE
    WHEN count(DISTINCT band) FILTER (len(cells) = h * w AND band NOT IN ('MASK', 'B8', 'B80'))
         < CASE sensor WHEN 'l7' THEN 8 WHEN 'l8' THEN 10 ELSE 13 END THEN 'missing_band'
    WHEN product_id NOT IN (SELECT product_id FROM scene_files WHERE file_text IS NOT NULL
         AND (file_name LIKE '%MTL.txt' OR file_text LIKE '%</Tile_Metadata>%')) THEN 'no_metadata' END AS reason
FROM band_tiles GROUP BY product_id, sensor"""

SCENES_UNDER_SUPPLIED_MASKS = f"""WITH {TESTED_PIXELS}
SELECT product_id, count(*) AS complete, count(class) AS labelled, count(*) FILTER (class IN (2, 3)) AS obscured,
       count(*) FILTER (class NOT IN (2, 3) AND evi > 0 AND evi <= 1) AS usable,
       avg(evi) FILTER (class NOT IN (2, 3) AND evi > 0 AND evi <= 1) AS mean
FROM tested JOIN indexed USING (product_id, y, x) GROUP BY ALL"""
