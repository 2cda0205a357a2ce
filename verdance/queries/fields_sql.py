"""DuckDB SQL versions of the map layer queries that do not require area calculations."""

from verdance.queries.common_sql import INTERSECTIONS

LOAD_GEOMETRY_LAYERS = r"""
WITH layers AS (
    SELECT layer, CAST(field_id AS VARCHAR) AS feature, geom FROM field_shapes
    UNION ALL SELECT 'countries', iso_code, geom FROM countries
    UNION ALL SELECT grid_system, CASE WHEN grid_system = 'mgrs' THEN nullif(mgrs_tile, '')
                                       WHEN wrs_path BETWEEN 0 AND 999 AND wrs_row BETWEEN 0 AND 999
                                       THEN printf('%03d%03d', wrs_path, wrs_row) END, geom
    FROM grid_cells
),
reduced AS (
    SELECT layer, feature,
           regexp_extract_all(geom, '([-+.0-9e]+)\s+([-+.0-9e]+)', 1, 'i') AS xs,
           regexp_extract_all(geom, '([-+.0-9e]+)\s+([-+.0-9e]+)', 2, 'i') AS ys,
           regexp_replace(regexp_replace(upper(geom), '[-+.0-9E]+\s+[-+.0-9E]+', 'v', 'g'), '\s', '', 'g') AS vertices,
           regexp_replace(vertices, '\(v(,v)*\)', 'r', 'g') AS rings,
           regexp_replace(rings, '\(r(,r)*\)', 'p', 'g') AS polygons,
           CASE WHEN coalesce(vertices, '') = '' THEN 'missing' WHEN vertices = 'POINT(v)' THEN 'POINT'
                WHEN polygons = 'POLYGONp' THEN 'POLYGON'
                WHEN regexp_full_match(polygons, 'MULTIPOLYGON\(p(,p)*\)') THEN 'MULTIPOLYGON'
                WHEN regexp_full_match(vertices, '(POINT|POLYGON|MULTIPOLYGON)EMPTY') THEN 'empty'
                ELSE 'unreadable' END AS kind
    FROM layers
)
SELECT layer, feature, kind, CAST(len(regexp_extract_all(polygons, 'p')) AS INTEGER) AS n_polygons,
       CAST(CASE kind WHEN 'POINT' THEN 0 ELSE len(regexp_extract_all(rings, 'r')) END AS INTEGER) AS n_rings,
       CAST(len(xs) AS INTEGER) AS n_vertices, list_min(xs::DOUBLE[]) AS xmin, list_min(ys::DOUBLE[]) AS ymin,
       list_max(xs::DOUBLE[]) AS xmax, list_max(ys::DOUBLE[]) AS ymax
FROM reduced WHERE kind = upper(kind)
UNION ALL BY NAME SELECT layer, feature, kind FROM reduced WHERE kind <> upper(kind)"""

FIELD_COUNTRIES = f"""WITH {INTERSECTIONS}
SELECT field_id, coalesce(code, 'none') AS iso_code, continent,
       CAST(count(code) OVER (PARTITION BY field_id) AS INTEGER) AS n_countries
FROM live_fields LEFT JOIN (
    SELECT field_id, iso_code AS code, min(continent) AS continent FROM in_country WHERE iso_code IS NOT NULL
    GROUP BY ALL
) USING (field_id)"""

COVERING_CELLS = f"""WITH {INTERSECTIONS}
SELECT grid_system, cell_id, count(*) FILTER (is_field) AS n_fields, count(*) FILTER (NOT is_field) AS n_points,
       count(*) FILTER (is_field AND n_cells = 1) AS n_sole_fields
FROM (SELECT *, count(*) OVER (PARTITION BY field_id, grid_system) AS n_cells FROM in_cell) GROUP BY ALL"""

FIELD_BLOCKS = f"""WITH RECURSIVE {INTERSECTIONS},
reached(field_id, other) AS (
    SELECT field_id, field_id FROM live_fields
    UNION
    SELECT r.field_id, TRY_CAST(m.name AS BIGINT) FROM reached r JOIN meetings m ON m.field_id = r.other
    WHERE m.kind = 'field'
)
SELECT field_id, min(other) AS block_id, count(*) AS n_fields FROM reached GROUP BY ALL"""
