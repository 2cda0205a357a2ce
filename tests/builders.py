"""Builders for small test input tables. All names, URLs and values are synthetic."""

from __future__ import annotations

from datetime import date, datetime
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from verdance.sensors import sensor_named
from verdance.sources.tables import SCHEMAS

RUN_DAY = date(2022, 3, 15)
DEFAULT_TIMESTAMP = datetime(2022, 3, 1, 12)
L7_PRODUCT = "LE07_L1TP_183029_20180604_20180630_01_T1"
L8_PRODUCT = "LC08_L1TP_183029_20180612_20180615_01_T1"
S2_PRODUCT = "S2A_MSIL1C_20180612T093031_N0206_R136_T34TFR_20180613T010203"
SENSOR_BY_PREFIX = {"LE": "l7", "LC": "l8", "S2": "sentinel"}

# Expected pixel counts in the synthetic scene. Smoothing removes the cloud's four corner pixels.
PLANTED_CLOUD = 14 * 16 - 4
PLANTED_SHADOW = 14 * 16


def make_arrow_table(schema: str, rows) -> pa.Table:
    """Build an Arrow table from tuples or dicts, given a DDL schema or input table name. Missing keys become null."""
    struct = StructType.fromDDL(SCHEMAS.get(schema, schema))
    records = [
        row if isinstance(row, dict) else dict(zip(struct.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(struct))


def table(spark: SparkSession, schema: str, rows) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(schema, rows), SCHEMAS.get(schema, schema)
    )


def collect_sorted_rows(df: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, optionally selecting only the given columns."""
    arrow_table = df.toArrow() if isinstance(df, DataFrame) else df
    rows = zip(
        *(arrow_table[name].to_pylist() for name in columns or arrow_table.column_names)
    )
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def make_fields_df(spark: SparkSession, geoms: dict[int, str | None]) -> DataFrame:
    return table(
        spark,
        "field_shapes",
        [(field_id, "sites", "F", None, geom) for field_id, geom in geoms.items()],
    )


def scene_file_paths(sensor: str, product_id: str) -> list[str]:
    """Return the relative paths of a complete scene: band files first, then the metadata file."""
    bands = sensor_named(sensor).required_bands
    if sensor == "sentinel":
        return [
            *(f"GRANULE/one/IMG_DATA/T34TFR_{band}.jp2" for band in bands),
            "INSPIRE.xml",
        ]
    return [*(f"{product_id}_{band}.TIF" for band in bands), f"{product_id}_MTL.txt"]


def make_listing_rows(
    prefix: str, file_names, size: int = 10, modified: datetime = DEFAULT_TIMESTAMP
) -> list[tuple]:
    """Build object store listing rows for files under ``prefix``, given as ``bucket/.../folder``."""
    return [(*f"{prefix}/{name}".split("/", 1), size, modified) for name in file_names]


def make_files(root: Path, paths) -> None:
    """Create each file under ``root`` with its relative path as its content."""
    for path in paths:
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_text(path)


def read_files(root: Path) -> dict[str, str]:
    return {
        str(path.relative_to(root)): path.read_text()
        for path in root.rglob("*")
        if path.is_file()
    }


def make_band_rows(
    product_id,
    band,
    values,
    pixel_m=None,
    epsg=32633,
    origin=(500_000.0, 5_000_000.0),
    arrived=DEFAULT_TIMESTAMP,
):
    """Split a full band into ``band_tiles`` rows, converting NaN to null."""
    sensor = SENSOR_BY_PREFIX[product_id[:2]]
    values = np.asarray(values, float)
    georef = dict(
        epsg=epsg,
        origin_x=origin[0],
        origin_y=origin[1],
        pixel_m=pixel_m or sensor_named(sensor).pixel_m,
    )
    rows = []
    for y in range(0, values.shape[0], 16):
        for x in range(0, values.shape[1], 16):
            pixels = values[y : y + 16, x : x + 16]
            cells = [
                None if np.isnan(value) else int(value) for value in pixels.ravel()
            ]
            tile = dict(
                tile_y=y // 16,
                tile_x=x // 16,
                h=pixels.shape[0],
                w=pixels.shape[1],
                cells=cells,
            )
            rows.append(
                dict(
                    product_id=product_id,
                    sensor=sensor,
                    band=band,
                    arrived_at=arrived,
                    **tile,
                    **georef,
                )
            )
    return rows


def make_evi_row(
    product_id: str,
    day: date,
    tile_y: int,
    tile_x: int,
    cells,
    arrived: datetime = DEFAULT_TIMESTAMP,
) -> tuple:
    """Build an ``evi_tiles`` row. If ``cells`` is a single float, it fills the whole tile."""
    cells = [cells] * 256 if isinstance(cells, float) else cells
    return (
        product_id,
        SENSOR_BY_PREFIX[product_id[:2]],
        day,
        tile_y,
        tile_x,
        cells,
        arrived,
    )


def make_mtl_row(product_id: str, **values) -> dict:
    """Build an MTL metadata row where reflectance is DN / 10000 and a thermal DN of 25000 is about 19 degrees C."""
    defaults = dict(
        SUN_ELEVATION=30,
        SUN_AZIMUTH=90,
        DATE_ACQUIRED="2018-06-12",
        SCENE_CENTER_TIME='"09:10:11.5Z"',
    )
    for band in (1, 2, 3, 4, 5, 6, 7, 9):
        defaults |= {
            f"REFLECTANCE_MULT_BAND_{band}": 5e-5,
            f"REFLECTANCE_ADD_BAND_{band}": 0,
        }
    thermal = dict(
        RADIANCE_MULT=3.342e-4,
        RADIANCE_ADD=0.1,
        K1_CONSTANT=774.89,
        K2_CONSTANT=1321.08,
    )
    defaults |= {
        f"{name}_BAND_{band}": value
        for name, value in thermal.items()
        for band in (10, 11)
    }
    lines = (
        f"  {key} = {value}"
        for key, value in (defaults | values).items()
        if value is not None
    )
    return dict(
        product_id=product_id,
        file_name=f"{product_id}_MTL.txt",
        file_text="\n".join(lines),
    )


def make_tile_xml(*grids: tuple) -> str:
    """Build granule XML from angle grids given as (tag, attributes, step, zenith lines, azimuth lines)."""

    def render_angle_grid(name: str, step: int, lines: list[str]) -> str:
        values = "".join(f"<VALUES>{line}</VALUES>" for line in lines)
        steps = f"<COL_STEP>{step}</COL_STEP><ROW_STEP>{step}</ROW_STEP>"
        return f"<{name}>{steps}<Values_List>{values}</Values_List></{name}>"

    body = "".join(
        f"<{tag} {attributes}>{render_angle_grid('Zenith', step, zenith)}{render_angle_grid('Azimuth', step, azimuth)}</{tag}>"
        for tag, attributes, step, zenith, azimuth in grids
    )
    return f"<Tile_Metadata><Geometric_Info><Tile_Angles>{body}</Tile_Angles></Geometric_Info></Tile_Metadata>"


def make_synthetic_scene(height: int = 60, width: int = 100) -> dict[str, np.ndarray]:
    """Build Landsat-8 bands for a vegetated plain with a cloud, its shadow 40 pixels to the west, a lake and snow."""
    spectra = {
        "plain": (800, 800, 800, 600, 3500, 2000, 1200, 10, 25_000, 25_000),
        "cloud": (5000, 5000, 5000, 5000, 5500, 4500, 3000, 10, 15_000, 15_000),
        "shadow": (600, 600, 500, 350, 1200, 700, 400, 10, 24_000, 24_000),
        "lake": (800, 800, 600, 400, 200, 100, 50, 10, 23_000, 23_000),
        "snow": (8000, 8000, 7800, 7700, 6600, 500, 200, 10, 17_000, 17_000),
    }
    scene = np.empty((height, width, 10), np.uint16)
    scene[:] = spectra["plain"]
    scene[10:24, 70:86], scene[10:24, 30:46] = spectra["cloud"], spectra["shadow"]
    scene[44:54, 10:20], scene[44:54, 80:90] = spectra["lake"], spectra["snow"]
    scene[-2:] = 0
    return dict(zip(sensor_named("l8").required_bands, np.moveaxis(scene, 2, 0)))
