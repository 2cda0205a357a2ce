"""DuckDB SQL equivalents of the metadata and radiometry queries."""

from verdance.queries.common_sql import BANDS, CALIBRATED, PIXEL_VALUES, MTL

PARSE_LANDSAT_METADATA = (
    f"WITH {MTL} SELECT * FROM mtl_bands JOIN mtl_scenes USING (product_id)"
)

AUDIT_BAND_TILES = f"""WITH {BANDS},
tiles AS (
    SELECT product_id, t.sensor, s.band, tile_y, tile_x, count(*) AS copies,
           coalesce(len(cells) = h * w, false) AS sound,
           list_filter(cells, lambda c: c <> 0 AND (t.sensor <> 'sentinel' OR c <> 32767)) AS counts, h * w AS size
    FROM band_tiles t JOIN spellings s ON s.sensor = t.sensor AND s.written = t.band
    GROUP BY product_id, t.sensor, s.band, tile_y, tile_x, cells, h, w
),
expected AS (
    SELECT DISTINCT product_id, s.band FROM band_tiles JOIN spellings s USING (sensor) WHERE s.band <> 'B8'
)
SELECT product_id, band, coalesce(sum(copies), 0)::BIGINT AS n_rows, count(*) FILTER (sound) AS n_sound,
       count(*) FILTER (NOT sound) AS n_broken,
       coalesce((max(tile_y) + 1) * (max(tile_x) + 1) - count(*), 0) AS n_missing,
       coalesce(sum(size - len(counts)) FILTER (sound), 0)::BIGINT AS n_fill,
       min(list_min(counts)) FILTER (sound) AS min_count, max(list_max(counts)) FILTER (sound) AS max_count
FROM expected LEFT JOIN tiles USING (product_id, band) GROUP BY ALL"""

_LANDSAT_BAND_NUMBERS = "1 2 3 4 5 6 7 9".split()
_SENTINEL_BAND_NUMBERS = "01 02 03 04 05 06 07 08 8A 09 10 11 12".split()


def _pivot(value: str, band_numbers: list[str]) -> str:
    return ", ".join(
        f"max({value}) FILTER (band = 'B{number}') AS b{number.lower()}"
        for number in band_numbers
    )


STACK_LANDSAT_BANDS = f"""WITH {PIXEL_VALUES}
SELECT product_id, y, x, {_pivot("raw", _LANDSAT_BAND_NUMBERS)},
       max(raw) FILTER (role = 'thermal_1') AS thermal_1, max(raw) FILTER (role = 'thermal_2') AS thermal_2
FROM counts WHERE sensor <> 'sentinel' GROUP BY ALL"""

STACK_SENTINEL_BANDS = f"""WITH {PIXEL_VALUES}
SELECT product_id, y, x, {_pivot("raw", _SENTINEL_BAND_NUMBERS)} FROM counts WHERE sensor = 'sentinel' GROUP BY ALL"""

SATURATION_MASK = f"""WITH {CALIBRATED}
SELECT product_id, y, x, bool_or(role = 'blue') AS blue_saturated, bool_or(role = 'green') AS green_saturated,
       bool_or(role = 'red') AS red_saturated
FROM calibrated WHERE is_saturated AND role IN ('blue', 'green', 'red') GROUP BY ALL"""

TOA_REFLECTANCE = f"""WITH {CALIBRATED}
SELECT product_id, y, x, {_pivot("stored", _LANDSAT_BAND_NUMBERS)}
FROM calibrated WHERE sensor <> 'sentinel' AND stored IS NOT NULL GROUP BY ALL"""

BRIGHTNESS_TEMPERATURE = f"""WITH {CALIBRATED}
SELECT product_id, band, y, x, radiance, celsius FROM calibrated WHERE role LIKE 'thermal%'"""

MASKED_EVI = f"""WITH {CALIBRATED}
SELECT product_id, y, x,
       CASE WHEN class IS NULL THEN 'no_mask' WHEN class = 2 THEN 'cloud' WHEN class = 3 THEN 'shadow'
            WHEN indexed.evi IS NULL THEN 'undefined' WHEN indexed.evi <= 0 OR indexed.evi > 1 THEN 'out_of_range'
            ELSE 'ok' END AS status,
       CASE WHEN status = 'ok' THEN indexed.evi END AS evi
FROM indexed"""
