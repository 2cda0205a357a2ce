"""DuckDB SQL versions of the scene and catalogue queries."""

from verdance.queries.common_sql import (
    ENTRIES,
    FOLDER_FILES,
    FOLDER_OF_URL,
    INTERSECTIONS,
)

UNPUBLISHED_ENTRIES = f"""{ENTRIES}, {INTERSECTIONS},
open_entries AS (
    SELECT * FROM entries ANTI JOIN published USING (scene_id)
    WHERE selection_day >= DATE '2018-01-01' AND selection_day < DATE '2022-01-01'
      AND (sensor <> 'l8' OR cloud_cover <= 60)
)"""

SELECT_SCENES_L8 = f"""WITH {UNPUBLISHED_ENTRIES}
SELECT url, min(scene_id) AS scene_id FROM open_entries JOIN served USING (grid_system, cell_id)
WHERE sensor = 'l8' AND continent = 'EU' GROUP BY url"""

SELECT_SCENES_L7 = f"""WITH {UNPUBLISHED_ENTRIES}
SELECT url, min(scene_id) AS scene_id FROM open_entries JOIN served USING (grid_system, cell_id)
WHERE sensor = 'l7' AND iso_code IN ('XB', 'XF') GROUP BY url"""

SELECT_SCENES_SENTINEL = f"""WITH {UNPUBLISHED_ENTRIES}
SELECT url, min(scene_id) AS scene_id FROM open_entries JOIN served USING (grid_system, cell_id)
WHERE sensor = 'sentinel' AND continent IN ('EU', 'NA') GROUP BY url"""

SELECT_SCENES_WITH_POINTS = f"""WITH {UNPUBLISHED_ENTRIES},
wanted AS (
    SELECT grid_system, cell_id, false AS by_point FROM served WHERE continent = 'SA'
    UNION SELECT grid_system, cell_id, true FROM in_cell WHERE NOT is_field
)
SELECT url, min(scene_id) AS scene_id, bool_and(by_point) AS points_only
FROM open_entries JOIN wanted USING (grid_system, cell_id) WHERE sensor = 'l8' GROUP BY url"""

DAILY_ACQUISITION_RUN = f"""WITH {UNPUBLISHED_ENTRIES},
folders AS (
    SELECT DISTINCT sensor, {FOLDER_OF_URL} AS folder FROM open_entries JOIN served USING (grid_system, cell_id)
    WHERE continent IN ('EU', 'NA', 'SA') AND folder IS NOT NULL
), {FOLDER_FILES}
SELECT v.sensor, v.folder, CASE WHEN reason LIKE '%band' THEN 'bad_bands' ELSE coalesce(reason, 'ready') END AS outcome,
       count(path) AS n_files, CAST(coalesce(sum(size_bytes), 0) AS BIGINT) AS n_bytes
FROM verdicts v LEFT JOIN files f
  ON f.sensor = v.sensor AND f.folder = v.folder AND reason IS NULL AND NOT is_unsafe AND NOT is_sidecar
GROUP BY ALL"""

SELECTION_FUNNEL = f"""WITH {ENTRIES}, {INTERSECTIONS},
passed AS (
    SELECT sensor, url, covering,
           covering AND selection_day >= DATE '2018-01-01' AND selection_day < DATE '2022-01-01' AS in_range,
           in_range AND (sensor <> 'l8' OR cloud_cover <= 60) AS clear,
           clear AND scene_id NOT IN (FROM published) AS waiting
    FROM entries LEFT JOIN (SELECT *, continent = 'EU' AS covering FROM served) USING (grid_system, cell_id)
)
SELECT sensor, (SELECT count(DISTINCT nullif(url, '')) FROM listed WHERE listed.sensor = s.sensor) AS n_listed,
       count(DISTINCT url) AS n_entries, count(DISTINCT url) FILTER (covering) AS n_covering,
       count(DISTINCT url) FILTER (in_range) AS n_in_range, count(DISTINCT url) FILTER (clear) AS n_clear,
       count(DISTINCT url) FILTER (waiting) AS n_unpublished
FROM (VALUES ('l7'), ('l8'), ('sentinel')) AS s(sensor) LEFT JOIN passed USING (sensor) GROUP BY s.sensor"""

LOAD_SCENE_INDEXES = f"""WITH {ENTRIES}
SELECT DISTINCT sensor, url, cell_id, sensing_day, scene_id, generation_day, cloud_cover, north, south, west, east,
       size_bytes, listed_at
FROM entries"""

MERGE_INDEX_UPDATES = f"""WITH {ENTRIES}
SELECT sensor, url, c.scene_id, c.cloud_cover, min(e.listed_at) AS first_listed_at, max(e.listed_at) AS last_listed_at,
       CASE WHEN bool_and(year(e.listed_at) < 2021) THEN 'kept' WHEN bool_and(year(e.listed_at) >= 2021) THEN 'inserted'
            ELSE 'updated' END AS merge_result
FROM current_entries c JOIN entries e USING (sensor, url) GROUP BY ALL"""

BEST_SCENE_PER_FIELD = f"""WITH {ENTRIES}, {INTERSECTIONS}
SELECT field_id, strftime(sensing_day, '%Y%m') AS year_month,
       count(*) OVER (PARTITION BY field_id, year_month) AS n_candidates, sensor, url, sensing_day, cloud_cover
FROM current_entries JOIN in_cell USING (grid_system, cell_id)
WHERE is_field AND cloud_cover BETWEEN 0 AND 100
QUALIFY row_number() OVER (PARTITION BY field_id, year_month ORDER BY cloud_cover, sensing_day DESC, url, sensor) = 1"""

SUBSTITUTE_CLOUDY_SCENES = f"""WITH {ENTRIES},
boxes AS (
    SELECT *, unnest(CASE WHEN west > east THEN [[west, 180], [-180, east]] ELSE [[west, east]] END) AS span
    FROM current_entries WHERE south <= north
),
pairs AS (
    SELECT DISTINCT a.url, b.url AS substitute_url, b.cloud_cover AS substitute_cloud,
           CAST(b.sensing_day - a.sensing_day AS INTEGER) AS days_later
    FROM boxes a JOIN boxes b
      ON a.south <= b.north AND b.south <= a.north AND a.span[1] <= b.span[2] AND b.span[1] <= a.span[2]
    WHERE a.sensor = 'l8' AND b.sensor = 'sentinel' AND b.cloud_cover BETWEEN 0 AND 60 AND abs(days_later) <= 8
)
SELECT url, count(substitute_url) OVER (PARTITION BY url) AS n_substitutes, substitute_url, days_later
FROM current_entries LEFT JOIN pairs USING (url) WHERE sensor = 'l8' AND cloud_cover > 60
QUALIFY row_number() OVER (PARTITION BY url ORDER BY abs(days_later), substitute_cloud, substitute_url) = 1"""

PUBLICATION_BACKLOG = f"""WITH {ENTRIES}, {INTERSECTIONS}
SELECT iso_code, sensor, strftime(sensing_day, '%Y%m') AS year_month, count(DISTINCT e.scene_id) AS n_scenes,
       count(DISTINCT p.scene_id) AS n_published, count(DISTINCT e.scene_id) FILTER (p.scene_id IS NULL) AS n_waiting,
       min(listed_at) FILTER (p.scene_id IS NULL) AS waiting_since
FROM entries e JOIN served USING (grid_system, cell_id) LEFT JOIN published p ON p.scene_id = e.scene_id
WHERE iso_code IS NOT NULL AND sensing_day >= DATE '2018-01-01' GROUP BY ALL"""

REPROCESSED_SCENES = f"""WITH {ENTRIES}
SELECT scene_id, count(*) AS n_products, first(url ORDER BY arrival, url) AS first_url,
       last(url ORDER BY arrival, url) AS latest_url,
       CAST(max(arrival)::DATE - min(arrival)::DATE AS INTEGER) AS days_between,
       scene_id IN (FROM published) AS is_published
FROM (SELECT scene_id, url, min(listed_at) AS arrival FROM entries GROUP BY ALL)
GROUP BY scene_id HAVING count(*) > 1"""

CELL_REVISIT_GAPS = f"""WITH {ENTRIES},
gaps AS (
    SELECT *, CAST(lead(day) OVER (PARTITION BY sensor, cell_id ORDER BY day) - day AS INTEGER) AS gap
    FROM (SELECT DISTINCT sensor, cell_id, sensing_day AS day FROM current_entries WHERE cloud_cover BETWEEN 0 AND 60)
)
SELECT sensor, cell_id, CAST(count(*) AS INTEGER) AS n_days, min(day) AS first_day, max(day) AS last_day,
       max(gap) AS longest_gap, first(day ORDER BY gap DESC, day) FILTER (gap IS NOT NULL) AS gap_start,
       median(gap) AS median_gap
FROM gaps GROUP BY ALL"""

AUDIT_CATALOGUE = f"""WITH {ENTRIES},
named AS (
    SELECT file_location, capture_date, count(*) AS n_rows,
           nullif(regexp_extract(string_split(file_location, '/')[-1],
                                 '^(l[78][0-9]{{14}}|s2T[0-9]{{2}}[A-Z]{{3}}[0-9]{{8}})'), '') AS scene_id
    FROM published_granules GROUP BY ALL
)
SELECT *, CASE WHEN file_location IS NULL THEN 'no_location' WHEN scene_id IS NULL THEN 'bad_name'
               WHEN capture_date IS NULL THEN 'no_date'
               WHEN strftime(capture_date, '%Y%m%d') <> scene_id[9:] THEN 'wrong_date'
               WHEN scene_id NOT IN (SELECT scene_id FROM entries) THEN 'not_indexed'
               WHEN count(DISTINCT file_location) OVER (PARTITION BY scene_id) > 1 THEN 'published_twice'
               ELSE 'ok' END AS finding
FROM named"""

PUBLISHED_FOLDER_LOAD = """
SELECT regexp_replace(file_location, '/[^/]*$', '') AS directory_path, count(DISTINCT file_location) AS n_granules,
       3 * n_granules AS n_files, n_files >= 8000 AS over_limit,
       min(capture_date) AS first_capture, max(capture_date) AS last_capture
FROM published_granules WHERE file_location LIKE '%/%' GROUP BY 1"""
