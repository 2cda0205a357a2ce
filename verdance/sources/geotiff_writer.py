"""Write DataFrames of tiles as GeoTIFF files."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import accumulate, groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_schema
from pyspark.sql.types import StructType

from verdance.functions.pixels import int_divide
from verdance.grids import GRANULE_BLOCK_SIZE, TILE_SIZE
from verdance.kernels import tiff
from verdance.scaling.lookup import LookupTable
from verdance.scaling.staging import (
    with_columns_no_pushdown,
    materialize,
    repartition_by_keys,
)
from verdance.sources.file_pieces import write_file_chunks
from verdance.sources.geotiff import GEOREFERENCE_COLUMNS

STATISTICS = ("minimum", "maximum", "mean", "stddev")

_BLOCK_KEY = ("factor", "block_y", "block_x")
_STATS_TYPE = pa.struct(
    [("count", pa.int64()), *((name, pa.float64()) for name in STATISTICS)]
)
_ENCODED_BLOCK_TYPE = pa.struct(
    [
        ("data", pa.binary()),
        ("reductions", pa.list_(pa.binary())),
        ("summary", _STATS_TYPE),
    ]
)
_LAYOUT_TYPE = pa.struct(
    [
        ("header", pa.binary()),
        ("offsets", pa.list_(pa.int64())),
        ("summary", _STATS_TYPE),
    ]
)

# Files with more block data than this may overflow 32-bit offsets, so they are written as BigTIFF.
_CLASSIC_TIFF_MAX_BYTES = 2**32 - 2**28
_FILES_PER_BATCH = 16


def write_geotiffs(
    rasters_df: DataFrame, tiles: DataFrame, no_data: float, factors: Sequence[int] = ()
) -> DataFrame:
    """Write each raster that has tiles as a Float32 GeoTIFF with 512x512 blocks, overviews and statistics.

    ``rasters_df`` has ``product_id``, ``uri``, the :data:`GEOREFERENCE_COLUMNS`, and the raster's tile-aligned pixel
    origin in ``top`` and ``left``. Tiles may be duplicated or split across rows; null and missing cells are written
    as nodata. Returns the rows of the written rasters, with the ``count`` and :data:`STATISTICS` of their values in
    ``summary``.

    A raster that fits in one block is written by a single task. Larger rasters are distributed across tasks.
    """
    encoder = tiff.TileEncoder(no_data)
    is_large = F.greatest("height", "width") > GRANULE_BLOCK_SIZE
    raster_lookup = LookupTable(
        rasters_df, ["product_id"], uri=F.min("uri"), n_large=F.count_if(is_large)
    )
    if raster_lookup.facts["n_large"] == raster_lookup.facts["n_rows"]:
        return _write_by_block(raster_lookup, tiles, encoder, factors)
    if not raster_lookup.facts["n_large"]:
        return _write_whole(raster_lookup, tiles, encoder, factors)
    large_lookup = LookupTable(
        raster_lookup.table.where(is_large), ["product_id"], uri=F.min("uri")
    )
    tiles = materialize(tiles)
    small_files_df = _write_whole(
        raster_lookup, large_lookup.join(tiles, "left_anti"), encoder, factors
    )
    return small_files_df.union(_write_by_block(large_lookup, tiles, encoder, factors))


def _write_whole(
    places: LookupTable,
    tiles: DataFrame,
    encoder: tiff.TileEncoder,
    factors: Sequence[int],
) -> DataFrame:
    """Write single-block rasters with one tile shuffle, building overviews and TIFF directories within each partition."""
    schema = (
        StructType([*places.table.schema])
        .add("summary", from_arrow_type(_STATS_TYPE))
        .add("data", "binary")
    )
    arrow_schema = to_arrow_schema(schema)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded_files = (
            _encode_file(raster, block, encoder, factors)
            for raster, block in _assemble_rasters(batches)
        )
        while file_batch := list(islice(encoded_files, _FILES_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(file_batch, arrow_schema)

    partitioned_df = repartition_by_keys(
        tiles.select("product_id", "tile_y", "tile_x", "cells"), "product_id"
    )
    joined_df = partitioned_df.join(
        repartition_by_keys(places.table, "product_id").hint("merge"), "product_id"
    )
    sorted_df = joined_df.sortWithinPartitions("product_id").select(
        "product_id",
        F.struct(*places.table.columns).alias("raster"),
        (F.col("tile_y") - int_divide(F.col("top"), TILE_SIZE)).alias("line"),
        (F.col("tile_x") - int_divide(F.col("left"), TILE_SIZE)).alias("column"),
        "cells",
    )
    files_df = materialize(
        sorted_df.mapInArrow(encode_partition, schema), as_dealt=True
    )
    chunks_df = files_df.select(
        "uri",
        F.octet_length("data").alias("file_bytes"),
        F.lit(0).alias("offset"),
        "data",
    )
    write_file_chunks(chunks_df, places.facts["uri"], in_order=True)
    return files_df.drop("data")


def _write_by_block(
    places: LookupTable,
    tiles: DataFrame,
    encoder: tiff.TileEncoder,
    factors: Sequence[int],
) -> DataFrame:
    """Write multi-block rasters, compressing the blocks in parallel across tasks.

    Only block sizes and statistics are aggregated per file, to build its TIFF directory. That is about 350 entries
    for a full scene.
    """
    joined_df = places.part(F.lit(True), "top", "left", "height", "width").join(tiles)
    full_res_df = materialize(
        _encode_blocks(joined_df, encoder, factors), as_dealt=True
    )
    encoded_df = full_res_df.withColumn("factor", F.lit(1)).select(
        "product_id", *_BLOCK_KEY, "data", "summary"
    )
    if factors:
        overviews_df = materialize(
            _encode_overviews(full_res_df, encoder, factors), as_dealt=True
        )
        encoded_df = encoded_df.unionByName(overviews_df, allowMissingColumns=True)

    def build_layouts(files: pa.Array) -> pa.Array:
        return pa.array(
            (
                _build_file_layout(file, encoder, (1, *factors))
                for file in files.to_pylist()
            ),
            _LAYOUT_TYPE,
        )

    entry = F.struct(
        *_BLOCK_KEY, F.octet_length("data").alias("size"), "summary"
    ).alias("entry")
    entries_df = repartition_by_keys(
        encoded_df.select("product_id", entry), "product_id"
    )
    block_index_df = entries_df.groupBy("product_id").agg(
        F.sort_array(F.collect_list("entry")).alias("blocks")
    )
    layout = F.arrow_udf(build_layouts, from_arrow_type(_LAYOUT_TYPE))(
        F.struct(*GEOREFERENCE_COLUMNS, "blocks")
    )
    files_df = materialize(
        with_columns_no_pushdown(places.join(block_index_df), layout=layout),
        as_dealt=True,
    )
    files_df = files_df.select(
        "*", "layout.*", F.array_max("layout.offsets").alias("file_bytes")
    )

    headers_df = files_df.select(
        "uri", "file_bytes", F.lit(0).alias("offset"), F.col("header").alias("data")
    )
    offsets_df = files_df.select(
        "product_id", "uri", "file_bytes", F.inline(F.arrays_zip("blocks", "offsets"))
    )
    join_keys = ["product_id", *_BLOCK_KEY]
    blocks_df = repartition_by_keys(
        offsets_df.select("*", "blocks.*"), *join_keys
    ).join(repartition_by_keys(encoded_df, *join_keys).hint("merge"), join_keys)
    if not places.is_empty:
        write_file_chunks(
            headers_df.union(blocks_df.select("uri", "file_bytes", "offsets", "data")),
            places.facts["uri"],
        )
    return files_df.select(*places.table.columns, "summary")


def _assemble_rasters(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[dict, np.ndarray]]:
    """Yield each raster's metadata and pixel array. Input tiles must be sorted by ``product_id``."""

    def iter_tiles(batch: pa.RecordBatch) -> Iterator[tuple]:
        product_ids, lines, columns = (
            batch[name].to_pylist() for name in ("product_id", "line", "column")
        )
        return zip(
            product_ids,
            batch["raster"],
            lines,
            columns,
            _to_tile_arrays(batch["cells"]),
        )

    for _, tiles in groupby(
        (tile for batch in batches for tile in iter_tiles(batch)), key=itemgetter(0)
    ):
        _, rasters, lines, columns, tile_arrays = zip(*tiles)
        raster = rasters[0].as_py()
        yield raster, _stitch_tiles(
            lines, columns, tile_arrays, raster["height"], raster["width"]
        )


def _encode_file(
    raster: dict, block: np.ndarray, encoder: tiff.TileEncoder, factors: Sequence[int]
) -> dict:
    """Return a single-block raster's row with its statistics in ``summary`` and the complete file in ``data``."""
    encoded_blocks = {1: encoder(block, GRANULE_BLOCK_SIZE)}
    for factor in sorted(factors):
        block_size = _overview_block_size(raster["width"], raster["height"], factor)
        encoded_blocks[factor] = encoder(
            _pad_to_square(_downsample(block, factor), block_size), block_size
        )
    entries = [
        dict(
            factor=factor,
            block_y=0,
            block_x=0,
            size=len(data),
            summary=_compute_block_stats(block) if factor == 1 else None,
        )
        for factor, data in encoded_blocks.items()
    ]
    header, _, summary = _build_file_layout(
        {**raster, "blocks": entries}, encoder, (1, *factors)
    )
    return {
        **raster,
        "summary": summary,
        "data": b"".join([header, *encoded_blocks.values()]),
    }


def _encode_blocks(
    tiles_df: DataFrame, encoder: tiff.TileEncoder, factors: Sequence[int]
) -> DataFrame:
    """Return each full-resolution block's compressed ``data``, ``summary`` and raw downsampled ``reductions``."""

    def encode_block(tiles: pa.StructArray, height: int, width: int) -> tuple:
        lines, columns, cells = tiles.flatten()
        block = _stitch_tiles(
            lines.to_pylist(),
            columns.to_pylist(),
            _to_tile_arrays(cells),
            height,
            width,
        )
        downsampled = [_downsample(block, factor).tobytes() for factor in factors]
        return (
            encoder(block, GRANULE_BLOCK_SIZE),
            downsampled,
            _compute_block_stats(block),
        )

    def encode_batch(blocks: pa.Array, heights: pa.Array, widths: pa.Array) -> pa.Array:
        tiles = (block.values for block in blocks)
        return pa.array(
            map(encode_block, tiles, heights.to_pylist(), widths.to_pylist()),
            _ENCODED_BLOCK_TYPE,
        )

    y = F.col("tile_y") * TILE_SIZE - F.col("top")
    x = F.col("tile_x") * TILE_SIZE - F.col("left")
    tile = F.struct(
        *(
            int_divide(coord % GRANULE_BLOCK_SIZE, TILE_SIZE).alias(name)
            for coord, name in zip((y, x), "yx")
        ),
        "cells",
    )
    group_keys = ["product_id", "block_y", "block_x", "height", "width"]
    keyed_df = tiles_df.withColumns(
        {
            "block_y": int_divide(y, GRANULE_BLOCK_SIZE),
            "block_x": int_divide(x, GRANULE_BLOCK_SIZE),
        }
    )
    blocks_df = (
        repartition_by_keys(
            keyed_df.select(*group_keys, tile.alias("tile")), *group_keys
        )
        .groupBy(*group_keys)
        .agg(
            F.collect_list("tile").alias("tiles"),
            F.least(
                F.col("height") - F.col("block_y") * GRANULE_BLOCK_SIZE,
                F.lit(GRANULE_BLOCK_SIZE),
            ).alias("h"),
            F.least(
                F.col("width") - F.col("block_x") * GRANULE_BLOCK_SIZE,
                F.lit(GRANULE_BLOCK_SIZE),
            ).alias("w"),
        )
    )
    encoded = F.arrow_udf(encode_batch, from_arrow_type(_ENCODED_BLOCK_TYPE))(
        "tiles", "h", "w"
    )
    return with_columns_no_pushdown(blocks_df, encoded=encoded).select(
        *group_keys, "w", "encoded.*"
    )


def _encode_overviews(
    full_res_df: DataFrame, encoder: tiff.TileEncoder, factors: Sequence[int]
) -> DataFrame:
    """Mosaic each ``factor`` by ``factor`` group of downsampled blocks into one overview block and compress it."""

    def encode_block(block: dict) -> bytes:
        block_size = _overview_block_size(
            block["width"], block["height"], block["factor"]
        )
        canvas = np.full((block_size, block_size), np.nan, np.float32)
        for patch in block["pieces"]:
            values = np.frombuffer(patch["data"], np.float32).reshape(
                -1, -(-patch["w"] // block["factor"])
            )
            canvas[patch["y"] :, patch["x"] :][
                : values.shape[0], : values.shape[1]
            ] = values
        return encoder(canvas, block_size)

    def encode_batch(blocks: pa.Array) -> pa.Array:
        return pa.array(map(encode_block, blocks.to_pylist()), pa.binary())

    factor = F.col("factor")
    group_keys = ["product_id", *_BLOCK_KEY, "height", "width"]
    levels_df = full_res_df.select(
        "*",
        F.inline(F.arrays_zip(F.lit(list(factors)), "reductions")).alias(
            "factor", "reduced"
        ),
    )
    patch_origin = (
        int_divide(F.col(f"block_{axis}") % factor * GRANULE_BLOCK_SIZE, factor).alias(
            axis
        )
        for axis in "yx"
    )
    patches_df = levels_df.withColumns(
        {
            "piece": F.struct(*patch_origin, "w", F.col("reduced").alias("data")),
            **{
                name: int_divide(F.col(name), factor) for name in ("block_y", "block_x")
            },
        }
    )
    blocks_df = (
        repartition_by_keys(patches_df.select(*group_keys, "piece"), *group_keys)
        .groupBy(*group_keys)
        .agg(F.collect_list("piece").alias("pieces"))
    )
    data = F.arrow_udf(encode_batch, "binary")(
        F.struct("width", "height", "factor", "pieces")
    )
    return blocks_df.select("product_id", *_BLOCK_KEY, data.alias("data"))


def _to_tile_arrays(cells: pa.Array) -> np.ndarray:
    return (
        cells.flatten().to_numpy(zero_copy_only=False).reshape(-1, TILE_SIZE, TILE_SIZE)
    )


def _stitch_tiles(
    lines: Sequence[int],
    columns: Sequence[int],
    squares: Sequence,
    height: int,
    width: int,
) -> np.ndarray:
    """Mosaic tiles into one array by their tile grid positions, with NaN where no tile has a value."""
    canvas = np.full(
        (-(-height // TILE_SIZE), TILE_SIZE, -(-width // TILE_SIZE), TILE_SIZE),
        np.nan,
        np.float32,
    )
    for line, column, tile in zip(lines, columns, squares):
        np.fmax(canvas[line, :, column], tile, out=canvas[line, :, column])
    return canvas.reshape(len(canvas) * TILE_SIZE, -1)[:height, :width]


def _downsample(values: np.ndarray, factor: int) -> np.ndarray:
    height, width = values.shape
    return values[_sample_indices(height, factor)][:, _sample_indices(width, factor)]


def _pad_to_square(values: np.ndarray, side: int) -> np.ndarray:
    canvas = np.full((side, side), np.nan, np.float32)
    canvas[: values.shape[0], : values.shape[1]] = values
    return canvas


def _compute_block_stats(block: np.ndarray) -> dict | None:
    values = block[~np.isnan(block)].astype(float)
    if not len(values):
        return None
    return {
        "count": len(values),
        **dict(
            zip(STATISTICS, (values.min(), values.max(), values.mean(), values.std()))
        ),
    }


def _sample_indices(length: int, factor: int) -> np.ndarray:
    """Return the index of the full-resolution pixel at the centre of each overview cell."""
    return np.minimum(np.arange(factor // 2, length + factor // 2, factor), length - 1)


def _overview_block_size(width: int, height: int, factor: int) -> int:
    """Return the block size for a level. A single-block overview uses the smallest tile multiple that covers it."""
    covering_size = -(-max(width, height) // (factor * TILE_SIZE)) * TILE_SIZE
    return GRANULE_BLOCK_SIZE if factor == 1 else min(covering_size, GRANULE_BLOCK_SIZE)


def _merge_stats(summaries: list[dict]) -> dict:
    if not summaries:
        return {"count": 0}
    counts, minima, maxima, means, stddevs = np.array(
        [list(summary.values()) for summary in summaries]
    ).T
    weights = counts / counts.sum()
    mean = weights @ means
    values = (
        minima.min(),
        maxima.max(),
        mean,
        np.sqrt(weights @ (stddevs**2 + (means - mean) ** 2)),
    )
    return {"count": int(counts.sum()), **dict(zip(STATISTICS, map(float, values)))}


def _build_file_layout(
    file: dict, encoder: tiff.TileEncoder, factors: Sequence[int]
) -> tuple[bytes, list[int], dict]:
    """Return a file's header, its block offsets followed by the total file size, and its summary statistics."""
    georeference = tiff.Georeference(*(file[name] for name in GEOREFERENCE_COLUMNS))
    summary = _merge_stats(
        [block["summary"] for block in file["blocks"] if block["summary"]]
    )
    statistics = {name.upper(): summary.get(name) for name in STATISTICS}
    statistics["VALID_PERCENT"] = (
        100 * summary["count"] / (georeference.width * georeference.height)
    )

    block_sizes = {
        f: _overview_block_size(georeference.width, georeference.height, f)
        for f in factors
    }
    blocks_across, blocks_down = (
        {f: -(-length // (f * block_sizes[f])) for f in factors}
        for length in (georeference.width, georeference.height)
    )
    byte_counts = [block["size"] for block in file["blocks"]]
    is_bigtiff = sum(byte_counts) > _CLASSIC_TIFF_MAX_BYTES
    has_missing_blocks = len(byte_counts) < sum(
        blocks_across[f] * blocks_down[f] for f in factors
    )
    nodata_blocks = [
        encoder(np.empty((0, 0)), block_sizes[f]) if has_missing_blocks else b""
        for f in factors
    ]

    def build_header(length: int) -> tuple[bytes, list[int]]:
        starts = list(
            accumulate([*map(len, nodata_blocks), *byte_counts], initial=length)
        )
        byte_ranges = {
            f: [(start, len(nodata_block))] * (blocks_across[f] * blocks_down[f])
            for f, start, nodata_block in zip(factors, starts, nodata_blocks)
        }
        for block, start in zip(file["blocks"], starts[len(nodata_blocks) :]):
            f = block["factor"]
            byte_ranges[f][block["block_y"] * blocks_across[f] + block["block_x"]] = (
                start,
                block["size"],
            )
        full_res_tags, *overview_tags = (
            tiff.build_image_tags(
                -(-georeference.width // f),
                -(-georeference.height // f),
                block_sizes[f],
                *zip(*byte_ranges[f]),
                is_bigtiff,
            )
            for f in factors
        )
        images = [
            {
                **full_res_tags,
                **tiff.build_geo_tags(georeference, encoder.no_data, statistics),
            },
            *({**tags, tiff.SUBFILE_TYPE: (tiff.LONG, [1])} for tags in overview_tags),
        ]
        return tiff.build_file_header(images, is_bigtiff), starts[len(nodata_blocks) :]

    header, offsets = build_header(len(build_header(0)[0]))
    return header + b"".join(nodata_blocks), offsets, summary
