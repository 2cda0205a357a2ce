"""Minimal TIFF 6.0, BigTIFF and GeoTIFF 1.0 support for reading a band and encoding a tiled Float32 raster."""

from __future__ import annotations

import struct
import zlib
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from verdance.grids import WGS84_EPSG

# Tag IDs, field types and GeoKey IDs from the specifications.
SUBFILE_TYPE = 254
WIDTH = 256
HEIGHT = 257
BITS = 258
COMPRESSION = 259
PHOTOMETRIC = 262
STRIP_OFFSETS = 273
SAMPLES = 277
ROWS_PER_STRIP = 278
STRIP_SIZES = 279
PLANAR = 284
PREDICTOR = 317
TILE_WIDTH = 322
TILE_HEIGHT = 323
TILE_OFFSETS = 324
TILE_SIZES = 325
SAMPLE_FORMAT = 339
PIXEL_SCALE = 33550
TIE_POINT = 33922
GEO_KEYS = 34735
GDAL_METADATA = 42112
GDAL_NO_DATA = 42113
MODEL_KEY = 1024
RASTER_KEY = 1025
GEOGRAPHIC_KEY = 2048
PROJECTED_KEY = 3072
BYTE = 1
ASCII = 2
SHORT = 3
LONG = 4
DOUBLE = 12
LONG8 = 16
PLAIN, DEFLATE, OLD_DEFLATE = 1, 8, 32946

_STRUCT_FORMATS = {
    BYTE: "B",
    ASCII: "B",
    SHORT: "H",
    LONG: "I",
    DOUBLE: "d",
    LONG8: "Q",
}
_SAMPLE_KINDS = {1: "u", 2: "i", 3: "f"}
_SIGNATURES = {
    b"II*\0": ("<", False),
    b"MM\0*": (">", False),
    b"II+\0": ("<", True),
    b"MM\0+": (">", True),
}

Tags = Mapping[int, tuple[int, Sequence]]


class CorruptFileError(ValueError):
    """Raised when a file cannot be read in full. The message is a short reason code."""


class Georeference(NamedTuple):
    """A raster's dimensions, EPSG code, upper-left origin and pixel size."""

    width: int
    height: int
    epsg: int | None
    origin_x: float
    origin_y: float
    scale_x: float
    scale_y: float


class StorageLayout(NamedTuple):
    """A band's NumPy dtype and encoding, and the dimensions, offsets and byte counts of its strips or tiles."""

    kind: str
    is_deflated: bool
    has_predictor: bool
    wide: int
    high: int
    offsets: Sequence[int]
    sizes: Sequence[int]


def read_directory(file: pa.NativeFile) -> tuple[Georeference, StorageLayout]:
    """Parse the first IFD of a single-band file: strips or tiles, uncompressed or DEFLATE, in either byte order."""
    signature = file.read(4)
    if signature not in _SIGNATURES:
        raise CorruptFileError("not_tiff" if signature else "empty")
    try:
        tags = _read_tags(file, *_SIGNATURES[signature])
        georef = _parse_georeference(tags)
        storage = _parse_storage_layout(tags, _SIGNATURES[signature][0])
        n_segments = -(-georef.width // storage.wide) * -(
            -georef.height // storage.high
        )
    except (struct.error, LookupError, ArithmeticError) as error:
        raise CorruptFileError("corrupt") from error
    int32_fields = (
        georef.width,
        georef.height,
        storage.wide,
        storage.high,
        georef.epsg or 1,
    )
    all_integers = all(
        isinstance(n, int) for n in (*int32_fields, *storage.offsets, *storage.sizes)
    )
    if not (
        all_integers
        and max(int32_fields) < 2**31
        and 0 < n_segments == len(storage.offsets) == len(storage.sizes)
    ):
        raise CorruptFileError("corrupt")
    if any(
        offset + size > file.size()
        for offset, size in zip(storage.offsets, storage.sizes)
    ):
        raise CorruptFileError("cut_off")
    return georef, storage


def decode_lines(
    segments: Sequence[bytes], storage: StorageLayout, height: int, width: int
) -> np.ndarray:
    """Decode complete rows of strips or tiles into a pixel array."""
    dtype = np.dtype(storage.kind)
    segments_per_row = -(-width // storage.wide)
    decoded = []
    for index, segment in enumerate(segments):
        try:
            content = zlib.decompress(segment) if storage.is_deflated else segment
        except zlib.error as error:
            raise CorruptFileError("corrupt") from error
        n_pixels = (
            min(storage.high, height - index // segments_per_row * storage.high)
            * storage.wide
        )
        if len(content) < n_pixels * dtype.itemsize:
            raise CorruptFileError("cut_off")
        values = (
            np.frombuffer(content, dtype, n_pixels)
            .reshape(-1, storage.wide)
            .astype(dtype.newbyteorder("="))
        )
        decoded.append(
            values.cumsum(axis=1, dtype=values.dtype)
            if storage.has_predictor
            else values
        )
    return np.block(
        [
            decoded[start : start + segments_per_row]
            for start in range(0, len(decoded), segments_per_row)
        ]
    )[:, :width]


class TileEncoder:
    """Compresses square Float32 tiles. The padding below the raster's last row is compressed once and cached."""

    def __init__(self, no_data: float):
        self.no_data = no_data
        self._paddings: dict[int, tuple[memoryview, bytes]] = {}
        self._blank = np.empty(0, "<f4")

    def __call__(self, values: np.ndarray, side: int) -> bytes:
        """Encode a tile with ``values`` at its upper left, using the no-data value for NaN and padding."""
        rows = np.full((len(values), side), self.no_data, "<f4")
        np.copyto(rows[:, : values.shape[1]], values, where=~np.isnan(values))
        padding, compressed_padding = self._padding(side * side - rows.size)
        compressor = zlib.compressobj(1)
        checksum = struct.pack(">I", zlib.adler32(padding, zlib.adler32(rows)))
        return (
            compressor.compress(rows)
            + compressor.flush(zlib.Z_SYNC_FLUSH)
            + compressed_padding
            + checksum
        )

    def _padding(self, count: int) -> tuple[memoryview, bytes]:
        if count not in self._paddings:
            if count > len(self._blank):
                self._blank = np.full(2 * count, self.no_data, "<f4")
            self._paddings[count] = self._blank[:count].data, zlib.compress(
                self._blank[:count], wbits=-zlib.MAX_WBITS
            )
        return self._paddings[count]


def build_image_tags(
    width: int,
    height: int,
    side: int,
    offsets: Sequence[int],
    sizes: Sequence[int],
    is_big: bool,
) -> Tags:
    """Build the tags for a single-band Float32 image stored as DEFLATE-compressed square tiles."""
    short_tags = {
        BITS: 32,
        COMPRESSION: DEFLATE,
        PHOTOMETRIC: 1,
        SAMPLES: 1,
        PLANAR: 1,
        SAMPLE_FORMAT: 3,
    }
    long_tags = {WIDTH: width, HEIGHT: height, TILE_WIDTH: side, TILE_HEIGHT: side}
    return {
        **{tag: (SHORT, [value]) for tag, value in short_tags.items()},
        **{tag: (LONG, [value]) for tag, value in long_tags.items()},
        TILE_OFFSETS: (LONG8 if is_big else LONG, offsets),
        TILE_SIZES: (LONG, sizes),
    }


def build_geo_tags(
    georef: Georeference, no_data: float, statistics: Mapping[str, float | None]
) -> Tags:
    """Build the georeferencing tags, plus the GDAL tags for the no-data value and statistics."""
    model_type, crs_key = (
        (2, GEOGRAPHIC_KEY) if georef.epsg == WGS84_EPSG else (1, PROJECTED_KEY)
    )
    items = "".join(
        f'<Item name="STATISTICS_{name}" sample="0">{value!r}</Item>'
        for name, value in statistics.items()
        if value is not None
    )
    return {
        PIXEL_SCALE: (DOUBLE, [georef.scale_x, georef.scale_y, 0]),
        TIE_POINT: (DOUBLE, [0, 0, 0, georef.origin_x, georef.origin_y, 0]),
        GEO_KEYS: (
            SHORT,
            [
                1,
                1,
                0,
                3,
                MODEL_KEY,
                0,
                1,
                model_type,
                RASTER_KEY,
                0,
                1,
                1,
                crs_key,
                0,
                1,
                georef.epsg or 0,
            ],
        ),
        GDAL_METADATA: (ASCII, f"<GDALMetadata>{items}</GDALMetadata>\0".encode()),
        GDAL_NO_DATA: (ASCII, f"{no_data:g}\0".encode()),
    }


def build_file_header(images: Sequence[Tags], is_big: bool) -> bytes:
    """Build a little-endian header: the signature, then each image's IFD followed by its out-of-line values."""
    count_format, offset_format = ("Q", "Q") if is_big else ("H", "I")
    offset_size = struct.calcsize(offset_format)
    header = (
        struct.pack("<4sHHQ", b"II+\0", 8, 0, 16)
        if is_big
        else struct.pack("<4sI", b"II*\0", 8)
    )
    for image_number, tags in enumerate(images, 1):
        values_offset = (
            len(header)
            + struct.calcsize(count_format)
            + len(tags) * (4 + 2 * offset_size)
            + offset_size
        )
        entries = struct.pack(f"<{count_format}", len(tags))
        values = b""
        for tag, (field_type, items) in sorted(tags.items()):
            content = struct.pack(f"<{len(items)}{_STRUCT_FORMATS[field_type]}", *items)
            entries += struct.pack(f"<HH{offset_format}", tag, field_type, len(items))
            if len(content) <= offset_size:
                entries += content.ljust(offset_size, b"\0")
            else:
                entries += struct.pack(f"<{offset_format}", values_offset + len(values))
                values += content + b"\0" * (len(content) % 2)
        next_ifd_offset = (
            values_offset + len(values) if image_number < len(images) else 0
        )
        header += entries + struct.pack(f"<{offset_format}", next_ifd_offset) + values
    return header


def _read_tags(file: pa.NativeFile, byte_order: str, is_big: bool) -> dict[int, tuple]:
    def unpack(fmt: str, position: int) -> tuple:
        size = struct.calcsize(byte_order + fmt)
        if position + size > file.size():
            raise CorruptFileError("cut_off")
        return struct.unpack(byte_order + fmt, file.read_at(size, position))

    count_format, offset_format = ("Q", "Q") if is_big else ("H", "I")
    offset_size = struct.calcsize(offset_format)
    (position,) = unpack(offset_format, offset_size)
    (n_entries,) = unpack(count_format, position)
    position += struct.calcsize(count_format)
    tags = {}
    for _ in range(n_entries):
        tag, field_type, count, value_offset = unpack(
            f"HH{offset_format}{offset_format}", position
        )
        if field_type in _STRUCT_FORMATS:
            fmt = f"{count}{_STRUCT_FORMATS[field_type]}"
            tags[tag] = unpack(
                fmt,
                (
                    position + 4 + offset_size
                    if struct.calcsize(fmt) <= offset_size
                    else value_offset
                ),
            )
        position += 4 + 2 * offset_size
    unpack(offset_format, position)
    return tags


def _parse_georeference(tags: dict[int, tuple]) -> Georeference:
    geo_keys = dict(zip(tags[GEO_KEYS][4::4], tags[GEO_KEYS][7::4]))
    scale = tags[PIXEL_SCALE]
    tie_point = tags[TIE_POINT]
    corner_offset = 0.5 if geo_keys.get(RASTER_KEY) == 2 else 0.0
    origin = (
        tie_point[3] - (tie_point[0] + corner_offset) * scale[0],
        tie_point[4] + (tie_point[1] + corner_offset) * scale[1],
    )
    epsg = geo_keys.get(PROJECTED_KEY, geo_keys.get(GEOGRAPHIC_KEY))
    return Georeference(
        tags[WIDTH][0], tags[HEIGHT][0], epsg, *origin, scale[0], scale[1]
    )


def _parse_storage_layout(tags: dict[int, tuple], byte_order: str) -> StorageLayout:
    def get_tag(tag: int, default: int = 1) -> int:
        return tags.get(tag, (default,))[0]

    compression = get_tag(COMPRESSION)
    predictor = get_tag(PREDICTOR)
    height = get_tag(HEIGHT)
    is_supported = (
        compression in (PLAIN, DEFLATE, OLD_DEFLATE)
        and predictor in (1, 2)
        and get_tag(BITS) in (8, 16, 32)
    )
    if not is_supported or get_tag(SAMPLES) != 1:
        raise CorruptFileError("unsupported")
    encoding = (
        f"{byte_order}{_SAMPLE_KINDS[get_tag(SAMPLE_FORMAT)]}{get_tag(BITS) // 8}",
        compression != PLAIN,
        predictor == 2,
    )
    if TILE_OFFSETS in tags:
        return StorageLayout(
            *encoding,
            get_tag(TILE_WIDTH),
            get_tag(TILE_HEIGHT),
            tags[TILE_OFFSETS],
            tags[TILE_SIZES],
        )
    strip_height = min(get_tag(ROWS_PER_STRIP, height), height)
    return StorageLayout(
        *encoding, get_tag(WIDTH), strip_height, tags[STRIP_OFFSETS], tags[STRIP_SIZES]
    )
