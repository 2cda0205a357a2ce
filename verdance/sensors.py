"""Per-sensor configuration, defined as data so that a single query plan handles all sensors."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Sensor:
    """The grid, bands and selection defaults of one satellite."""

    name: str
    scene_prefix: str
    product_prefix: str
    index_table: str
    store_scheme: str
    grid_system: str
    pixel_m: int
    required_bands: tuple[str, ...]
    roles: Mapping[str, str]
    selection_day: str = "sensing_day"
    cloud_limit: float | None = None
    urls_need_scheme: bool = True
    thermal_bands: tuple[str, ...] = ()
    unstacked_bands: tuple[str, ...] = ()
    legacy_names: Mapping[str, str] = field(default_factory=dict)
    max_count: int | None = None
    fill_count: int = 0
    skipped_suffixes: tuple[str, ...] = ()

    @property
    def stack_bands(self) -> tuple[str, ...]:
        """The bands required for processing."""
        return tuple(
            band for band in self.required_bands if band not in self.unstacked_bands
        )

    def spellings(self, band: str) -> tuple[str, ...]:
        """Return a band's current name, followed by its legacy alias if it has one."""
        return (band, *(old for old, new in self.legacy_names.items() if new == band))


# Band names, file suffixes and limits follow the providers' Level-1 products.
L7 = Sensor(
    name="l7",
    scene_prefix="l7",
    product_prefix="LE07",
    index_table="landsat_index",
    store_scheme="gs://",
    grid_system="wrs",
    pixel_m=30,
    required_bands=("B1", "B2", "B3", "B4", "B5", "B6_VCID_1", "B6_VCID_2", "B7", "B8"),
    roles=dict(
        blue="B1",
        green="B2",
        red="B3",
        nir="B4",
        swir1="B5",
        swir2="B7",
        thermal="B6_VCID_1",
    ),
    thermal_bands=("B6_VCID_1", "B6_VCID_2"),
    unstacked_bands=("B8",),
    legacy_names=dict(
        B10="B1",
        B20="B2",
        B30="B3",
        B40="B4",
        B50="B5",
        B61="B6_VCID_1",
        B62="B6_VCID_2",
        B70="B7",
        B80="B8",
    ),
    max_count=255,
)
L8 = Sensor(
    name="l8",
    scene_prefix="l8",
    product_prefix="LC08",
    index_table="l8_index",
    store_scheme="s3://",
    grid_system="wrs",
    pixel_m=30,
    required_bands=("B1", "B2", "B3", "B4", "B5", "B6", "B7", "B9", "B10", "B11"),
    roles=dict(
        blue="B2",
        green="B3",
        red="B4",
        nir="B5",
        swir1="B6",
        swir2="B7",
        cirrus="B9",
        thermal="B10",
    ),
    cloud_limit=60.0,
    urls_need_scheme=False,
    thermal_bands=("B10", "B11"),
    max_count=65535,
    skipped_suffixes=(".jpg", ".JPG", ".ovr", ".OVR", ".imd", ".IMD"),
)
SENTINEL = Sensor(
    name="sentinel",
    scene_prefix="s2T",
    product_prefix="S2",
    index_table="s2_index",
    store_scheme="gs://",
    grid_system="mgrs",
    pixel_m=20,
    required_bands=(
        "B01",
        "B02",
        "B03",
        "B04",
        "B05",
        "B06",
        "B07",
        "B08",
        "B8A",
        "B09",
        "B10",
        "B11",
        "B12",
    ),
    roles=dict(
        blue="B02",
        green="B03",
        red="B04",
        nir="B08",
        swir1="B11",
        swir2="B12",
        cirrus="B10",
    ),
    selection_day="generation_day",
    fill_count=32767,
)

LANDSAT = (L7, L8)
SENSORS = (L7, L8, SENTINEL)


def sensor_named(name: str) -> Sensor:
    """Look up a sensor by name, raising ``ValueError`` if it is unknown."""
    for sensor in SENSORS:
        if sensor.name == name:
            return sensor
    raise ValueError(
        f"unknown sensor {name!r}; choose from {', '.join(sensor.name for sensor in SENSORS)}"
    )


def get_sensors(names: str | Iterable[str] | None) -> tuple[Sensor, ...]:
    """Return the sensors with the given name or names, or all sensors if ``names`` is None."""
    if names is None:
        return SENSORS
    return tuple(map(sensor_named, [names] if isinstance(names, str) else names))


def by_sensor(value_fn: Callable[[Sensor], Any]) -> Column:
    """Build a CASE expression that maps each row's ``sensor`` column to the result of ``value_fn`` for that sensor."""
    first, *others = SENSORS
    name = F.col("sensor")
    case_expr = F.when(name == first.name, value_fn(first))
    for sensor in others:
        case_expr = case_expr.when(name == sensor.name, value_fn(sensor))
    return case_expr
