"""DuckDB SQL versions of the manifest and object store queries."""

from verdance.queries.common_sql import BANDS, FOLDER_FILES, MANIFEST_LINES

VALID_MANIFEST_FILES = f"""{MANIFEST_LINES},
folders AS (SELECT DISTINCT sensor, folder FROM lines WHERE stage = 'valid' AND folder IS NOT NULL), {FOLDER_FILES},
landed AS (SELECT object_key AS destination, size_bytes AS landed_bytes FROM objects WHERE bucket_name = 'landing')"""

VALIDATE_SCENES = f"""WITH {MANIFEST_LINES},
runs AS (SELECT DISTINCT run_day, sensor, folder FROM lines WHERE stage = 'selected' AND folder IS NOT NULL),
folders AS (SELECT DISTINCT sensor, folder FROM runs), {FOLDER_FILES}
SELECT run_day, sensor, folder, n_band_files, coalesce(array_to_string(missing, ','), '') AS missing_bands, reason,
       reason IS NULL AS is_valid
FROM runs JOIN verdicts USING (sensor, folder)"""

CHECK_MANIFEST_LINES = r"""
SELECT *, reason IS NULL AS line_ok, bool_and(reason IS NULL) OVER (PARTITION BY run_day, sensor) AS list_ok
FROM (
    SELECT *, CASE WHEN len(string_split(line_text, ',')) <> 2 THEN 'field_count'
                   WHEN NOT regexp_full_match(split_part(line_text, ',', 2),
                        '(?i)[\s\v]*[-+]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[-+]?[0-9]+)?|nan|inf|infinity)[\s\v]*')
                   THEN 'not_numeric' END AS reason
    FROM (SELECT run_day, sensor, coalesce(line_text, '') AS line_text, count(*) AS n_lines
          FROM manifest_lines WHERE stage = 'rated' GROUP BY 1, 2, 3)
)"""

RESOLVE_SCENE_URLS = rf"""WITH {MANIFEST_LINES},
urls AS (
    SELECT DISTINCT sensor, regexp_replace(url, '^[\s\v]+|[\s\v]+$', '', 'g') AS trimmed,
           string_split(folder, '/') AS segments, regexp_replace(segments[-1], '\.SAFE$', '') AS product,
           string_split(product, '_') AS pieces,
           CASE WHEN sensor <> 'l8' AND trimmed NOT LIKE 'gs://%' THEN 'bad_scheme'
                WHEN coalesce(len(segments), 0) < 2 THEN 'no_prefix'
                WHEN len(pieces) <> 7 THEN 'bad_product' END AS reason
    FROM lines WHERE stage IN ('selected', 'valid') AND trimmed <> ''
)
SELECT sensor, trimmed AS url, reason, segments[1] AS bucket_name, array_to_string(segments[2:], '/') AS key_prefix,
       product AS product_id,
       CASE sensor WHEN 'sentinel' THEN 's2' || pieces[6] || pieces[3][:8] ELSE sensor || pieces[3] || pieces[4] END
           || 'T000000_EVI.tif' AS granule_name
FROM urls WHERE reason IS NULL
UNION ALL BY NAME SELECT sensor, trimmed AS url, reason FROM urls WHERE reason IS NOT NULL"""

PLAN_TRANSFERS = f"""WITH {VALID_MANIFEST_FILES}
SELECT sensor, folder, path AS source_path, size_bytes, destination,
       CASE WHEN NOT is_unsafe THEN sensor || '/' || string_split(path, '/')[-1] END AS flat_destination,
       CASE WHEN is_unsafe THEN 'reject' WHEN landed_bytes IS NULL THEN 'copy' ELSE 'skip' END AS plan_action,
       count(destination) OVER (PARTITION BY flat_destination) > 1 AS flat_clash
FROM files LEFT JOIN landed USING (destination) WHERE NOT is_sidecar"""

RECONCILE_DOWNLOADS = f"""WITH {VALID_MANIFEST_FILES},
requested AS (SELECT DISTINCT sensor, string_split(folder, '/')[-1] AS scene_folder, true AS is_requested FROM folders),
arrived AS (
    SELECT DISTINCT s[1] AS sensor, s[2] AS scene_folder, true AS is_landed
    FROM (SELECT string_split(destination, '/') AS s FROM landed) WHERE len(s) >= 3 AND s[1] IN ('l7', 'l8', 'sentinel')
),
expected AS (SELECT * FROM files LEFT JOIN landed USING (destination) WHERE NOT is_sidecar AND NOT is_unsafe)
SELECT sensor, scene_folder, count(path) AS n_expected, count(path) FILTER (landed_bytes IS NULL) AS n_missing,
       count(*) FILTER (landed_bytes <> size_bytes) AS n_wrong_size,
       CASE WHEN is_requested IS NULL THEN 'unrequested' WHEN is_landed IS NULL THEN 'absent'
            WHEN n_missing > 0 OR n_wrong_size > 0 THEN 'incomplete' ELSE 'complete' END AS status
FROM (FROM requested FULL JOIN arrived USING (sensor, scene_folder)) LEFT JOIN expected USING (sensor, scene_folder)
GROUP BY sensor, scene_folder, is_requested, is_landed"""

CLASSIFY_LANDED_FILES = rf"""WITH {BANDS},
landed AS (
    SELECT object_key, s[1] AS sensor, s[2] AS scene_folder, s[3:] AS rest, s[-1] AS name,
           bool_or(ends_with(name, 'VCID_1.TIF')) OVER (PARTITION BY s[1], s[2]) AS is_modern
    FROM (SELECT DISTINCT object_key, string_split(object_key, '/') AS s FROM store_objects
          WHERE bucket_name = 'landing')
    WHERE len(s) >= 3 AND s[1] IN ('l7', 'l8', 'sentinel')
)
SELECT object_key, l.sensor, scene_folder,
       CASE WHEN contains(name, 'wgs84_masked_tiled') THEN 'granule'
            WHEN regexp_matches(name, '(img|img\.aux\.xml|EVI\.tif|wgs84\.tif|wgs84_masked\.tif)$') THEN 'intermediate'
            WHEN s.band IS NOT NULL THEN 'band'
            WHEN l.sensor <> 'sentinel' AND ends_with(name, '_MTL.txt') THEN 'metadata'
            WHEN l.sensor = 'sentinel'
                 AND (rest = ['INSPIRE.xml'] OR len(rest) = 3 AND rest[1] = 'GRANULE' AND ends_with(name, '.xml'))
            THEN 'metadata' ELSE 'other' END AS file_role,
       CASE WHEN file_role = 'band' THEN s.band END AS band,
       CASE WHEN file_role <> 'band' OR s.band = 'B8' THEN NULL
            WHEN s.band LIKE '%VCID%' OR l.sensor = 'l8' AND s.band IN ('B10', 'B11') THEN 'thermal'
            ELSE 'reflective' END AS stack
FROM landed l LEFT JOIN spellings s ON s.sensor = l.sensor AND (written = s.band OR NOT is_modern) AND CASE l.sensor
    WHEN 'sentinel' THEN len(rest) = 4 AND rest[1] = 'GRANULE' AND rest[3] = 'IMG_DATA'
                         AND ends_with(name, '_' || written || '.jp2')
    ELSE ends_with(name, '_' || written || '.TIF') END"""

RUN_REPORT = f"""WITH {MANIFEST_LINES},
folders AS (SELECT DISTINCT sensor, folder FROM lines WHERE folder IS NOT NULL), {FOLDER_FILES},
contents AS (SELECT sensor, folder, count(*) AS objects, sum(size_bytes) AS bytes FROM under GROUP BY ALL),
listed AS (
    SELECT *, run_day = min(run_day) OVER (PARTITION BY stage, sensor, folder) AS is_new,
           unnest([sensor, 'all']) AS label
    FROM (SELECT run_day, stage, sensor, folder, count(*) AS n FROM lines WHERE stage IN ('selected', 'valid')
          GROUP BY ALL)
    LEFT JOIN contents USING (sensor, folder)
)
SELECT run_day, stage, label AS sensor, sum(n)::BIGINT AS n_lines,
       coalesce(sum(n) FILTER (folder IS NULL), 0)::BIGINT AS n_blank, count(folder) AS n_folders,
       count(folder) FILTER (is_new) AS n_new, count(folder) FILTER (objects IS NULL) AS n_empty,
       coalesce(sum(objects), 0)::BIGINT AS n_objects, coalesce(sum(bytes), 0)::BIGINT AS n_bytes
FROM listed GROUP BY 1, 2, 3"""
