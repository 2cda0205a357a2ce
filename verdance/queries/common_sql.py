"""Shared SQL fragments for the DuckDB reference queries, written for clarity.

Each constant is a list of common table expressions (CTEs) over the input tables.
"""

ENTRIES = """
listed AS (
    SELECT 'l7' AS sensor, base_url AS url, wrs_path, wrs_row, NULL AS tile, CAST(sensing_time AS VARCHAR) AS sensed,
           NULL AS generated, cloud_cover, north_lat AS north, south_lat AS south, west_lon AS west, east_lon AS east,
           total_size AS size_bytes, listed_at, spacecraft_id = 'LANDSAT_7' AS is_own
    FROM landsat_index
    UNION ALL
    SELECT 'l8', download_url, wrs_path, wrs_row, NULL, acquisition_date, NULL, cloud_cover, max_lat, min_lat, min_lon,
           max_lon, NULL, listed_at, true
    FROM l8_index
    UNION ALL
    SELECT 'sentinel', base_url, NULL, NULL, mgrs_tile, sensing_time, generation_time, cloud_cover, north_lat,
           south_lat, west_lon, east_lon, total_size, listed_at, true
    FROM s2_index
),
dated AS (
    SELECT * REPLACE (nullif(cloud_cover, 'NaN'::DOUBLE) AS cloud_cover),
           CASE WHEN wrs_path BETWEEN 0 AND 999 AND wrs_row BETWEEN 0 AND 999
                THEN printf('%03d%03d', wrs_path, wrs_row) ELSE tile END AS cell_id,
           CASE WHEN regexp_matches(sensed, '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN TRY_CAST(sensed[:10] AS DATE) END AS sensing_day,
           CASE WHEN regexp_matches(generated, '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN TRY_CAST(generated[:10] AS DATE) END AS generation_day
    FROM listed
),
entries AS (
    SELECT *, replace(sensor, 'sentinel', 's2T') || cell_id || strftime(sensing_day, '%Y%m%d') AS scene_id,
           CASE sensor WHEN 'sentinel' THEN 'mgrs' ELSE 'wrs' END AS grid_system,
           CASE sensor WHEN 'sentinel' THEN generation_day ELSE sensing_day END AS selection_day
    FROM dated
    WHERE is_own AND url <> '' AND cell_id <> '' AND sensing_day IS NOT NULL
),
current_entries AS (
    SELECT * FROM entries
    QUALIFY row_number() OVER (PARTITION BY sensor, url ORDER BY listed_at DESC, cloud_cover NULLS LAST, scene_id) = 1
),
published AS (
    SELECT DISTINCT string_split(file_location, '/')[-1][:16] AS scene_id
    FROM published_granules WHERE capture_date >= DATE '2018-01-01' AND file_location IS NOT NULL
)"""

# Coordinates are integers in units of 1e-13 degrees, so all geometric predicates are exact. An edge that a polygon
# traverses twice (e.g. a spike) encloses no area and is dropped. Partially overlapping edges are not supported.
SHAPES = r"""
features AS (
    SELECT 'field' AS kind, CAST(field_id AS VARCHAR) AS name, layer AS family, geom
    FROM field_shapes WHERE layer IN ('sites', 'production_fields') AND deleted = 'F' AND geom ILIKE '%POLYGON%'
    UNION SELECT 'point', CAST(field_id AS VARCHAR), layer, geom
    FROM field_shapes WHERE layer = 'points' AND geom ILIKE '%POINT%'
    UNION SELECT 'country', iso_code, continent, geom FROM countries
    UNION SELECT 'cell', CASE WHEN grid_system = 'mgrs' THEN nullif(mgrs_tile, '')
                              WHEN wrs_path BETWEEN 0 AND 999 AND wrs_row BETWEEN 0 AND 999
                              THEN printf('%03d%03d', wrs_path, wrs_row) END, grid_system, geom
    FROM grid_cells
),
parts AS MATERIALIZED (
    SELECT row_number() OVER () AS part, kind, name, family, text
    FROM (SELECT *, unnest(regexp_split_to_array(geom, '\)\s*\)\s*,')) AS text FROM features
          WHERE geom LIKE '%(%' AND len(replace(geom, '(', '')) = len(replace(geom, ')', '')))
    WHERE kind <> 'cell' OR name IS NOT NULL
),
rings AS (
    SELECT part, kind, list_transform(
        regexp_extract_all(ring, '[-+.0-9eE]+\s+[-+.0-9eE]+'),
        lambda pair: list_transform(regexp_split_to_array(pair, '\s+'),
                                    lambda n: CAST(CAST(n AS DECIMAL(20, 13)) * 10000000000000 AS HUGEINT))) AS points
    FROM (SELECT part, kind, unnest(regexp_split_to_array(text, '\)\s*,')) AS ring FROM parts)
),
edges AS MATERIALIZED (
    SELECT part, a[1] AS x1, a[2] AS y1, b[1] AS x2, b[2] AS y2
    FROM (SELECT part, kind, least(p, q) AS a, greatest(p, q) AS b
          FROM (SELECT part, kind, unnest(points) AS p, unnest(points[2:] || points[:1]) AS q FROM rings))
    WHERE a <> b OR kind = 'point'
    GROUP BY ALL HAVING count(*) % 2 = 1
),
shapes AS MATERIALIZED (
    SELECT part, kind, name, family, min(x1) AS xmin, max(x2) AS xmax,
           min(least(y1, y2)) AS ymin, max(greatest(y1, y2)) AS ymax
    FROM parts JOIN edges USING (part) GROUP BY ALL
),
live_fields AS (SELECT DISTINCT CAST(name AS BIGINT) AS field_id FROM shapes WHERE kind = 'field')"""

INTERSECTIONS = f"""{SHAPES},
edge_pairs AS (
    SELECT a.part AS a, b.part AS b, e, f,
           sign((e.x2 - e.x1) * (f.y1 - e.y1) - (e.y2 - e.y1) * (f.x1 - e.x1)) AS f1_side,
           sign((e.x2 - e.x1) * (f.y2 - e.y1) - (e.y2 - e.y1) * (f.x2 - e.x1)) AS f2_side,
           sign((f.x2 - f.x1) * (e.y1 - f.y1) - (f.y2 - f.y1) * (e.x1 - f.x1)) AS e1_side,
           sign((f.x2 - f.x1) * (e.y2 - f.y1) - (f.y2 - f.y1) * (e.x2 - f.x1)) AS e2_side
    FROM shapes a JOIN shapes b ON a.xmin <= b.xmax AND b.xmin <= a.xmax AND a.ymin <= b.ymax AND b.ymin <= a.ymax
    JOIN edges e ON e.part = a.part JOIN edges f ON f.part = b.part
    WHERE a.kind IN ('field', 'point') AND b.kind <> 'point' AND a.part <> b.part
),
met_parts AS (
    SELECT a, b FROM edge_pairs
    WHERE f1_side * f2_side <= 0 AND e1_side * e2_side <= 0 AND e.x1 <= f.x2 AND f.x1 <= e.x2
      AND least(e.y1, e.y2) <= greatest(f.y1, f.y2) AND least(f.y1, f.y2) <= greatest(e.y1, e.y2)
    UNION SELECT a, b FROM edge_pairs WHERE (f.y1 > e.y1) <> (f.y2 > e.y1) AND e1_side = sign(f.y2 - f.y1)
    GROUP BY a, b, e HAVING count(*) % 2 = 1
    UNION SELECT a, b FROM edge_pairs WHERE (e.y1 > f.y1) <> (e.y2 > f.y1) AND f1_side = sign(e.y2 - e.y1)
    GROUP BY a, b, f HAVING count(*) % 2 = 1
),
meetings AS MATERIALIZED (
    SELECT DISTINCT CAST(p.name AS BIGINT) AS field_id, p.kind = 'field' AS is_field, q.kind, q.name, q.family
    FROM met_parts JOIN shapes p ON p.part = a JOIN shapes q ON q.part = b
),
in_country AS (SELECT field_id, name AS iso_code, family AS continent FROM meetings
      WHERE kind = 'country' AND is_field),
in_cell AS (SELECT field_id, is_field, family AS grid_system, name AS cell_id FROM meetings WHERE kind = 'cell'),
served AS (SELECT DISTINCT iso_code, continent, grid_system, cell_id FROM in_country JOIN in_cell USING (field_id))"""

FOLDER_OF_URL = r"""nullif(rtrim(regexp_replace(regexp_replace(regexp_replace(url,
    '^[\s\v]+|[\s\v]+$', '', 'g'), '^(gs://|s3://|https://[^/]*/)', ''), '/index\.html$', ''), '/'), '')"""

MANIFEST_LINES = f"""
lines AS (SELECT *, {FOLDER_OF_URL} AS folder FROM (SELECT *, line_text AS url FROM manifest_lines))"""

BANDS = """
required(sensor, bands) AS (VALUES
    ('l7', ['B1', 'B2', 'B3', 'B4', 'B5', 'B6_VCID_1', 'B6_VCID_2', 'B7', 'B8']),
    ('l8', ['B1', 'B2', 'B3', 'B4', 'B5', 'B6', 'B7', 'B9', 'B10', 'B11']),
    ('sentinel', ['B01', 'B02', 'B03', 'B04', 'B05', 'B06', 'B07', 'B08', 'B8A', 'B09', 'B10', 'B11', 'B12'])
),
spellings AS (
    SELECT sensor, unnest(bands) AS written, unnest(bands) AS band FROM required
    UNION ALL
    SELECT sensor, unnest(['B10', 'B20', 'B30', 'B40', 'B50', 'B61', 'B62', 'B70', 'B80']), unnest(bands)
    FROM required WHERE sensor = 'l7'
)"""

# Requires a "folders" table of distinct (sensor, folder) pairs.
FOLDER_FILES = rf"""{BANDS},
objects AS (SELECT DISTINCT *, bucket_name || '/' || object_key AS path FROM store_objects),
under AS (
    SELECT sensor, folder, string_split(folder, '/')[-1] AS scene_folder, path, path[len(folder) + 2:] AS relative,
           size_bytes, modified_at, list_has_any(string_split(path, '/'), ['', '.', '..']) AS is_unsafe,
           sensor = 'l8' AND regexp_matches(path, '\.(jpg|JPG|ovr|OVR|imd|IMD)$') AS is_sidecar
    FROM folders JOIN objects ON path >= folder || '/' AND path < folder || '0'
),
files AS (
    SELECT under.*, band, CASE under.sensor WHEN 'l7' THEN relative = scene_folder || '_MTL.txt'
                          WHEN 'l8' THEN ends_with(relative, '_MTL.txt')
                          ELSE relative = 'INSPIRE.xml' END AS is_metadata,
           CASE WHEN NOT is_unsafe THEN concat_ws('/', under.sensor, scene_folder, relative) END AS destination
    FROM under LEFT JOIN spellings ON spellings.sensor = under.sensor AND CASE under.sensor
        WHEN 'sentinel' THEN regexp_full_match(relative, 'GRANULE/[^/]+/IMG_DATA/[^/]+')
                             AND ends_with(relative, '_' || written || '.jp2')
        ELSE ends_with(relative, '_' || written || '.TIF') END
),
verdicts AS (
    SELECT sensor, folder, n_band_files,
           list_sort(list_filter(bands, lambda b: NOT list_contains(found, b))) AS missing,
           CASE WHEN n_objects = 0 THEN 'no_objects' WHEN len(missing) > 0 THEN 'missing_band'
                WHEN n_band_files > n_bands THEN 'repeated_band' WHEN NOT has_metadata THEN 'no_metadata' END AS reason
    FROM (SELECT sensor, folder, count(path) AS n_objects, count(band) AS n_band_files, count(DISTINCT band) AS n_bands,
                 list(DISTINCT coalesce(band, '')) AS found, bool_or(is_metadata) AS has_metadata
          FROM folders LEFT JOIN files USING (sensor, folder) GROUP BY ALL)
    JOIN required USING (sensor)
)"""

MTL = r"""
mtl_lines AS (
    SELECT product_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS position
    FROM (SELECT DISTINCT product_id, regexp_split_to_array(file_text, '\r\n|\r|\n') AS lines
          FROM scene_files WHERE file_name = product_id || '_MTL.txt')
),
mtl AS MATERIALIZED (
    SELECT product_id, key, value,
           CASE WHEN regexp_full_match(value, '[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?')
                                        THEN CAST(value AS DOUBLE) END AS number
    FROM (SELECT product_id, regexp_extract(line, '^\s*([^=]*?)\s*=', 1) AS key,
                 regexp_replace(regexp_extract(arg_min(line, position), '=\s*(.*?)\s*$', 1), '^"(.*)"$', '\1') AS value
          FROM mtl_lines WHERE line LIKE '%=%' GROUP BY ALL)
),
mtl_scenes AS (
    SELECT product_id, max(number) FILTER (key = 'SUN_ELEVATION') AS sun_elevation,
           max(number) FILTER (key = 'SUN_AZIMUTH') AS sun_azimuth,
           max(number) FILTER (key = 'EARTH_SUN_DISTANCE') AS earth_sun_distance,
           max(TRY_CAST(value AS DATE)) FILTER (key = 'DATE_ACQUIRED' AND len(value) = 10) AS date_acquired
    FROM mtl GROUP BY ALL
),
mtl_bands AS (
    SELECT product_id, 'B' || split_part(key, '_BAND_', 2) AS band,
           max(number) FILTER (key ^@ 'RADIANCE_MULT_BAND_') AS radiance_mult,
           max(number) FILTER (key ^@ 'RADIANCE_ADD_BAND_') AS radiance_add,
           max(number) FILTER (key ^@ 'REFLECTANCE_MULT_BAND_') AS reflectance_mult,
           max(number) FILTER (key ^@ 'REFLECTANCE_ADD_BAND_') AS reflectance_add,
           CAST(max(number) FILTER (key ^@ 'QUANTIZE_CAL_MAX_BAND_') AS INTEGER) AS quantize_cal_max,
           max(number) FILTER (key ^@ 'K1_CONSTANT_BAND_') AS k1_constant,
           max(number) FILTER (key ^@ 'K2_CONSTANT_BAND_') AS k2_constant
    FROM mtl WHERE regexp_matches(key, '_BAND_.') GROUP BY ALL
)"""

PIXEL_VALUES = f"""{BANDS},
roles AS (
    SELECT sensor, unnest(bands) AS band,
           unnest(['blue', 'green', 'red', 'nir', 'swir1', 'swir2', 'cirrus', 'thermal_1', 'thermal_2']) AS role
    FROM (VALUES ('l7', ['B1', 'B2', 'B3', 'B4', 'B5', 'B7', NULL, 'B6_VCID_1', 'B6_VCID_2']),
                 ('l8', ['B2', 'B3', 'B4', 'B5', 'B6', 'B7', 'B9', 'B10', 'B11']),
                 ('sentinel', ['B02', 'B03', 'B04', 'B08', 'B11', 'B12', 'B10', NULL, NULL])) AS t(sensor, bands)
),
elements AS (
    SELECT product_id, sensor, band AS written, pixel_m, element,
           CAST(16 * tile_y + i // w AS INTEGER) AS y, CAST(16 * tile_x + i % w AS INTEGER) AS x
    FROM (SELECT * EXCLUDE (cells), unnest(cells) AS element, generate_subscripts(cells, 1) - 1 AS i
          FROM (SELECT DISTINCT * FROM band_tiles WHERE len(cells) = h * w))
),
classes AS (SELECT product_id, pixel_m, y, x, element AS class FROM elements WHERE written = 'MASK'),
working AS (
    SELECT * FROM elements WHERE pixel_m IN (20, 30)
    UNION ALL SELECT * REPLACE (y // 2 AS y, x // 2 AS x) FROM elements WHERE pixel_m = 10 AND y % 2 = 1 AND x % 2 = 1
    UNION ALL SELECT * EXCLUDE (n) REPLACE (3 * y + n // 3 AS y, 3 * x + n % 3 AS x)
    FROM (SELECT *, unnest([0, 1, 2, 3, 4, 5, 6, 7, 8]) AS n FROM elements WHERE pixel_m = 60)
),
counts AS (
    SELECT product_id, sensor, band, role, y, x, element AS raw
    FROM working JOIN spellings USING (sensor, written) LEFT JOIN roles USING (sensor, band)
    WHERE element <> 0 AND NOT (sensor = 'sentinel' AND element = 32767) AND NOT (sensor = 'l7' AND band = 'B8')
)"""

CALIBRATED = f"""{PIXEL_VALUES}, {MTL},
calibrated AS (
    SELECT counts.*, radiance_mult * raw + radiance_add AS radiance,
           CASE WHEN sensor = 'sentinel' THEN raw / 10000
                WHEN role LIKE 'thermal%' OR sun_elevation <= 0 THEN NULL
                WHEN sensor = 'l7' AND reflectance_mult IS NULL
                THEN pi() * radiance * earth_sun_distance ** 2 / (sin(radians(sun_elevation))
                     * [1997, 1812, 1533, 1039, 230.8, NULL, 84.9][CAST(band[2] AS INTEGER)]::DOUBLE)
                ELSE (reflectance_mult * raw + reflectance_add) / sin(radians(sun_elevation)) END AS reflectance,
           CAST(round(10000 * reflectance) AS INTEGER) AS stored,
           CASE WHEN role LIKE 'thermal%' AND radiance > 0
                THEN coalesce(k2_constant, CASE sensor WHEN 'l7' THEN 1282.71 END)
                     / ln(coalesce(k1_constant, CASE sensor WHEN 'l7' THEN 666.09 END) / radiance + 1) - 273.15
                END AS celsius,
           raw >= coalesce(quantize_cal_max, CASE sensor WHEN 'l7' THEN 255 WHEN 'l8' THEN 65535 END) AS is_saturated
    FROM counts LEFT JOIN mtl_bands USING (product_id, band) LEFT JOIN mtl_scenes USING (product_id)
),
indexed AS (
    SELECT *, CAST(2.5 * (nir - red) / nullif(nir + 6 * red - 7.5 * blue + 10000, 0) AS FLOAT) AS evi
    FROM (SELECT product_id, y, x, max(stored::DOUBLE) FILTER (role = 'blue') AS blue,
                 max(stored::DOUBLE) FILTER (role = 'red') AS red, max(stored::DOUBLE) FILTER (role = 'nir') AS nir
          FROM calibrated GROUP BY ALL)
    LEFT JOIN classes USING (product_id, y, x)
    WHERE blue + red + nir IS NOT NULL
)"""

EVI_PIXELS = """
sound_tiles AS (SELECT DISTINCT * FROM evi_tiles WHERE len(cells) = 256),
evi_pixels AS (
    SELECT product_id, sensor, capture_date, arrived_at, strftime(capture_date, '%Y%m') AS year_month, element,
           CAST(16 * tile_y + i // 16 AS INTEGER) AS y, CAST(16 * tile_x + i % 16 AS INTEGER) AS x,
           CASE WHEN element > 0 AND element <= 1 THEN CAST(element AS DOUBLE) END AS evi
    FROM (SELECT * EXCLUDE (cells), unnest(cells) AS element, generate_subscripts(cells, 1) - 1 AS i FROM sound_tiles)
),
valid_pixels AS (SELECT * FROM evi_pixels WHERE evi IS NOT NULL),
extents AS (
    SELECT product_id, 16 * min(tile_y) AS top, 16 * min(tile_x) AS west_x,
           16 * (max(tile_y) - min(tile_y) + 1) AS height, 16 * (max(tile_x) - min(tile_x) + 1) AS width
    FROM sound_tiles GROUP BY ALL
)"""

# Requires a "zones" table containing the relevant subset of "shapes".
ZONE_PIXELS = f"""{EVI_PIXELS},
centres AS (
    SELECT DISTINCT y, x, (2 * x::HUGEINT + 1 - 180 * 8192) * 1220703125 AS lon,
                          (90 * 8192 - 2 * y::HUGEINT - 1) * 1220703125 AS lat
    FROM evi_pixels
),
zone_pixels AS (
    SELECT name, evi_pixels.*
    FROM (SELECT DISTINCT name, y, x
          FROM (SELECT *, sign((x2 - x1) * (lat - y1) - (y2 - y1) * (lon - x1)) AS side
                FROM centres JOIN zones ON lon BETWEEN xmin AND xmax AND lat BETWEEN ymin AND ymax
                JOIN edges USING (part) WHERE lat BETWEEN least(y1, y2) AND greatest(y1, y2))
          GROUP BY part, name, y, x
          HAVING bool_or(side = 0 AND lon BETWEEN x1 AND x2)
              OR count(*) FILTER ((y1 > lat) <> (y2 > lat) AND side = sign(y2 - y1)) % 2 = 1)
    JOIN evi_pixels USING (y, x)
)"""

FIELD_PIXELS = f"""{SHAPES}, zones AS (SELECT * FROM shapes WHERE kind = 'field'), {ZONE_PIXELS},
field_pixels AS (SELECT CAST(name AS BIGINT) AS field_id, * EXCLUDE (name) FROM zone_pixels),
daily AS (
    SELECT field_id, capture_date, avg(evi) AS evi FROM field_pixels WHERE evi IS NOT NULL GROUP BY ALL
)"""
