"""Command-line interface for running the daily pipeline stages from a scheduler."""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence
from dataclasses import fields, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from verdance.operators.acquisition.selection import SceneFilter
from verdance.operators.acquisition.transfers import source_files
from verdance.operators.masking.class_mask import MaskSettings
from verdance.operators.masking.cloud_detection import CloudSettings
from verdance.operators.masking.shadows import ShadowSettings
from verdance.operators.spatial.coverage import Region
from verdance.operators.spatial.shapes import fallback_field_points
from verdance.plans import processing, selection, transfers, validation, web_map
from verdance.plans.daily import DailyRun, DailyRunWithArchive, FilesLacking
from verdance.plans.recovery import DOWNLOAD_FAILED, UPLOAD_FAILED, ArchiveRecovery
from verdance.plans.selection import MapLayers
from verdance.sensors import SENSORS, sensor_named
from verdance.session import build_session
from verdance.sources.copies import FAILED, KEEP, REPLACE, Retries
from verdance.sources.manifests import VALID, read_manifests
from verdance.sources.scene_index import read_index_csv
from verdance.sources.tables import SCHEMAS, read_input, read_inputs, read_table

Command = Callable[[SparkSession, argparse.Namespace], DataFrame]

_SENSOR_NAMES = [sensor.name for sensor in SENSORS]
_FAILURE_STATUSES = {FAILED, DOWNLOAD_FAILED, UPLOAD_FAILED}
_THRESHOLD_TYPES = {
    settings_cls: {
        field.name: type(field.default)
        for field in fields(settings_cls)
        if type(field.default) in (int, float)
    }
    for settings_cls in (CloudSettings, ShadowSettings)
}


def _make_key_value_parser(value_types: dict[str, type]) -> Callable[[str], tuple]:
    """Build an argparse type that parses ``NAME=VALUE``, given the allowed names and their value types."""

    def assignment(text: str) -> tuple:
        name, _, value = text.partition("=")
        if name not in value_types or not value:
            raise argparse.ArgumentTypeError(
                f"expected NAME=VALUE with one of {', '.join(value_types)}"
            )
        return name, value_types[name](value)

    return assignment


_DAY = dict(type=date.fromisoformat, required=True, metavar="YYYY-MM-DD")
_OPTIONS = {
    "data": dict(default=".", help="folder of the input tables"),
    "listing": dict(
        help="output of the list command, in place of the table store_objects"
    ),
    "output": dict(required=True, help="folder for lists, reports and results"),
    "sensor": dict(required=True, choices=_SENSOR_NAMES),
    "sensors": dict(nargs="+", default=_SENSOR_NAMES, choices=_SENSOR_NAMES),
    "run-day": dict(_DAY, help="the day that this run belongs to"),
    "start": dict(_DAY, help="first day to select"),
    "end": dict(_DAY, help="first day not to select"),
    "continents": dict(
        nargs="+", default=(), help="continent codes; give these or countries"
    ),
    "countries": dict(nargs="+", default=(), help="country codes"),
    "cloud-limit": dict(
        type=float, help="in percent; by default 60 for l8 and none for the others"
    ),
    "with-points": dict(action="store_true", help="also cover the extra field points"),
    "index-csv": dict(
        help="the provider's gzip CSV index, in place of the index table"
    ),
    "index-csvs": dict(
        nargs="+",
        default=(),
        type=_make_key_value_parser(dict.fromkeys(_SENSOR_NAMES, str)),
        help="gzip CSV indexes, as SENSOR=PATH",
    ),
    "point-sensors": dict(
        nargs="+",
        choices=_SENSOR_NAMES,
        help="the sensors that cover the points; by default all",
    ),
    "from-store": dict(
        action="store_true",
        help="list only the selected folders, in place of a prepared listing",
    ),
    "sentinel-geotiffs": dict(
        action="store_true", help="accept Sentinel-2 bands that come as GeoTIFF files"
    ),
    "deliver-to": dict(
        help="folder of the buckets landing and archive; also download, process and archive"
    ),
    "cloud-buffer": dict(
        type=float, default=0, metavar="METRES", help="margin to mask around clouds"
    ),
    "shadow-buffer": dict(
        type=float, default=0, metavar="METRES", help="margin to mask around shadows"
    ),
    "local-sun": dict(
        action="store_true",
        help="calibrate each Landsat pixel for its own sun elevation",
    ),
    "no-outside-clouds": dict(
        action="store_true", help="mask only the shadows of clouds that the scene shows"
    ),
    "thresholds": dict(
        nargs="+",
        default=(),
        type=_make_key_value_parser(
            _THRESHOLD_TYPES[CloudSettings] | _THRESHOLD_TYPES[ShadowSettings]
        ),
        help="detection thresholds, such as cloud_min_haze=0.1 min_fit=0.4",
    ),
    "landing": dict(required=True, help="root of the landed scene folders"),
    "from-landing": dict(
        help="root of landed scene folders to decode, in place of the tile tables"
    ),
    "mirror": dict(help="folder of source buckets, in place of the providers' stores"),
    "resume": dict(action="store_true", help="keep files that are already there"),
    "attempts": dict(
        type=int, default=Retries.attempts, help="how often to try each copy"
    ),
    "retry-pause": dict(
        type=float,
        default=Retries.pause_seconds,
        metavar="SECONDS",
        help="wait before a retry",
    ),
    "flatten": dict(action="store_true", help="leave out subfolders"),
    "catalogue": dict(
        help="Parquet folder of the catalogue to add to, in place of the table published_granules"
    ),
    "store": dict(
        required=True,
        help="folder whose subfolders are the buckets, or a scheme such as s3://",
    ),
    "folder": dict(required=True, help="bucket or folder to copy"),
    "prefixes": dict(nargs="+", default=("",), help="buckets or folders to list"),
    "include": dict(help="regular expression that keys must contain"),
    "exclude": dict(help="regular expression that keys must not contain"),
}
_SELECTION_OPTIONS = "run-day start end continents countries cloud-limit"
_MASKING_OPTIONS = "cloud-buffer shadow-buffer local-sun no-outside-clouds thresholds"
_RETRY_OPTIONS = "attempts retry-pause"
_SOURCE_OPTIONS = "data listing from-store mirror"


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print how many rows had each outcome. If a file could not be copied, exit with an error."""
    parser = argparse.ArgumentParser(prog="verdance", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (command, options, outcome) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command, outcome=outcome)
        for option in options.split():
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    try:
        counts = dict(
            args.command(spark, args)
            .groupBy(args.outcome)
            .count()
            .orderBy(args.outcome)
            .collect()
        )
    except FilesLacking as error:
        raise SystemExit(str(error)) from error
    for outcome, count in counts.items():
        print(f"{args.outcome} {outcome}: {count}")
    if _FAILURE_STATUSES & counts.keys():
        raise SystemExit("some files could not be copied")


def _cmd_list(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write an object store listing to a table."""
    return transfers.list_store(
        spark, args.store, args.output, args.prefixes, args.include, args.exclude
    )


def _cmd_copy(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Copy a folder from an object store."""
    options = dict(include=args.include, exclude=args.exclude, **_copy_kwargs(args))
    return transfers.copy_folder(spark, args.store, args.folder, args.output, **options)


def _cmd_select(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write a manifest of a sensor's unpublished products that cover the fields in a region."""
    layers = _layers(spark, args)
    return selection.select_scenes(
        args.sensor,
        _read_index(spark, args.data, args.sensor, args.index_csv),
        layers,
        read_input(spark, args.data, "published_granules"),
        f"{args.output}/lists",
        run_day=args.run_day,
        start=args.start,
        end=args.end,
        continents=args.continents,
        countries=args.countries,
        cloud_limit=args.cloud_limit,
        points=fallback_field_points(layers.field_shapes) if args.with_points else None,
    )


def _cmd_validate(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Split a manifest into complete and incomplete scenes."""
    manifest_dir = f"{args.output}/lists"
    run_key = (args.sensor, args.run_day)
    if args.from_store:
        listing_dir = f"{args.output}/listing"
        return validation.validate_from_store(
            spark,
            manifest_dir,
            listing_dir,
            *run_key,
            args.mirror,
            args.sentinel_geotiffs,
        )
    return validation.validate_scenes(
        _read_store_objects(spark, args), manifest_dir, *run_key, args.sentinel_geotiffs
    )


def _cmd_download(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Copy the complete scenes to the landing store."""
    if args.from_store:
        objects_df = validation.read_run_listing(
            spark, f"{args.output}/listing", args.sensor, args.run_day
        )
    else:
        objects_df = _read_store_objects(spark, args)
    return transfers.download_scenes(
        objects_df,
        f"{args.output}/lists",
        args.landing,
        f"{args.output}/downloads",
        args.sensor,
        args.run_day,
        mirror_dir=args.mirror,
        **_copy_kwargs(args),
    )


def _cmd_daily(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run or resume the daily pipeline for several sensors, up to the copy plan or through archiving."""
    layers = _layers(spark, args)
    csv_paths = dict(args.index_csvs)
    run_kwargs = dict(
        indexes={
            sensor: _read_index(spark, args.data, sensor, csv_paths.get(sensor))
            for sensor in args.sensors
        },
        layers=layers,
        catalogue=read_table(
            spark, _catalogue_dir(args), SCHEMAS["published_granules"]
        ),
        region=Region(args.continents, args.countries),
        rules=SceneFilter(args.start, args.end, args.cloud_limit),
        run_day=args.run_day,
        output_dir=args.output,
        points=fallback_field_points(layers.field_shapes) if args.with_points else None,
        point_sensors=args.point_sensors,
        objects=None if args.from_store else _read_store_objects(spark, args),
        mirror_dir=args.mirror,
        sentinel_geotiffs=args.sentinel_geotiffs,
    )
    if not args.deliver_to:
        return DailyRun(**run_kwargs).run()
    delivery_kwargs = dict(
        store_root=args.deliver_to,
        catalogue_dir=_catalogue_dir(args),
        **_masking_kwargs(args),
    )
    return DailyRunWithArchive(
        **run_kwargs, **delivery_kwargs, retries=_retries(args)
    ).run()


def _cmd_process(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Process raw scenes into cloud-free granules and publish them."""
    run_args = (args.sensor, args.run_day, args.output, _catalogue_dir(args))
    if args.from_landing:
        return processing.process_landed_scenes(
            spark, args.from_landing, *run_args, **_masking_kwargs(args)
        )
    input_dfs = read_inputs(spark, args.data, "band_tiles", "scene_files")
    return processing.process_scenes(*input_dfs, *run_args, **_masking_kwargs(args))


def _cmd_archive(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Sync raw files from the landing bucket to the archive bucket."""
    return transfers.archive_scenes(
        _read_store_objects(spark, args), args.store, args.output, _retries(args)
    )


def _cmd_recover(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Backfill the archive for the valid manifests of all previous runs, using the providers' listing."""
    objects_df = _read_store_objects(spark, args)
    manifests_df = read_manifests(spark, f"{args.output}/lists", VALID)
    path_kwargs = dict(
        store_root=args.store,
        report_dir=f"{args.output}/recovery",
        mirror_dir=args.mirror,
    )
    sources_df = source_files(manifests_df, objects_df)
    return ArchiveRecovery(
        sources=sources_df, objects=objects_df, retries=_retries(args), **path_kwargs
    ).run()


def _cmd_map(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write the latest mosaic across all sensors as web map tiles."""
    return web_map.publish_map_tiles(
        read_input(spark, args.data, "evi_tiles"), args.output
    )


def _retries(args: argparse.Namespace) -> Retries:
    return Retries(args.attempts, args.retry_pause)


def _copy_kwargs(args: argparse.Namespace) -> dict:
    return dict(
        existing=KEEP if args.resume else REPLACE,
        flatten=args.flatten,
        retries=_retries(args),
    )


def _layers(spark: SparkSession, args: argparse.Namespace) -> MapLayers:
    return MapLayers.read(
        spark,
        args.data,
        zones_dir=f"{args.output}/zones",
        fields_dir=f"{args.output}/fields",
    )


def _read_index(
    spark: SparkSession, data_dir: str, sensor: str, csv_path: str | None
) -> DataFrame:
    if csv_path:
        return read_index_csv(spark, sensor, csv_path, has_listed_at=False)
    return read_input(spark, data_dir, sensor_named(sensor).index_table)


def _catalogue_dir(args: argparse.Namespace) -> str:
    return args.catalogue or f"{args.data}/published_granules.parquet"


def _masking_kwargs(args: argparse.Namespace) -> dict:
    cloud_settings, shadow_settings = (
        settings_cls(
            **{name: value for name, value in args.thresholds if name in field_types}
        )
        for settings_cls, field_types in _THRESHOLD_TYPES.items()
    )
    shadow_settings = replace(
        shadow_settings, outside_clouds=not args.no_outside_clouds
    )
    return dict(
        settings=MaskSettings(
            args.cloud_buffer, args.shadow_buffer, cloud_settings, shadow_settings
        ),
        local_sun=args.local_sun,
    )


def _read_store_objects(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return (
        spark.read.parquet(args.listing)
        if args.listing
        else read_input(spark, args.data, "store_objects")
    )


_COMMANDS: dict[str, tuple[Command, str, str]] = {
    "list": (_cmd_list, "store output prefixes include exclude", "bucket_name"),
    "copy": (
        _cmd_copy,
        f"store folder output include exclude resume flatten {_RETRY_OPTIONS}",
        "status",
    ),
    "select": (
        _cmd_select,
        f"data output sensor {_SELECTION_OPTIONS} with-points index-csv",
        "points_only",
    ),
    "validate": (
        _cmd_validate,
        f"{_SOURCE_OPTIONS} output sensor run-day sentinel-geotiffs",
        "reason",
    ),
    "download": (
        _cmd_download,
        f"{_SOURCE_OPTIONS} output sensor run-day landing resume flatten {_RETRY_OPTIONS}",
        "status",
    ),
    "daily": (
        _cmd_daily,
        f"{_SOURCE_OPTIONS} output sensors {_SELECTION_OPTIONS} with-points point-sensors index-csvs sentinel-geotiffs "
        f"deliver-to catalogue {_MASKING_OPTIONS} {_RETRY_OPTIONS}",
        "outcome",
    ),
    "process": (
        _cmd_process,
        f"data output sensor run-day catalogue from-landing {_MASKING_OPTIONS}",
        "reason",
    ),
    "archive": (_cmd_archive, f"data listing store output {_RETRY_OPTIONS}", "status"),
    "map": (_cmd_map, "data output", "zoom"),
    "recover": (
        _cmd_recover,
        f"data listing store mirror output {_RETRY_OPTIONS}",
        "status",
    ),
}
