"""Write single-band GeoTIFFs in every supported layout, and decode all images in a TIFF file to pixel arrays."""

from __future__ import annotations

import struct
import zlib

import numpy as np

_DTYPE_BY_TIFF_TYPE = {2: "u1", 3: "u2", 4: "u4", 12: "f8", 16: "u8"}


def make_geotiff(
    values,
    byte_order="<",
    tile=None,
    deflate=False,
    predictor=1,
    place=(32633, 500_000.0, 5_000_000.0, 30),
):
    """Build a classic single-band GeoTIFF with its IFD at the end, using five-row strips or square tiles."""
    height, width = values.shape
    if tile:
        padded = np.pad(
            values, [(0, -length % tile) for length in values.shape], constant_values=7
        )
        pixel_blocks = [
            padded[y : y + tile, x : x + tile]
            for y in range(0, height, tile)
            for x in range(0, width, tile)
        ]
    else:
        pixel_blocks = [values[y : y + 5] for y in range(0, height, 5)]
    if predictor == 2:
        pixel_blocks = [
            np.diff(pixels, axis=1, prepend=values.dtype.type(0))
            for pixels in pixel_blocks
        ]
    blocks = [
        pixels.astype(values.dtype.newbyteorder(byte_order)).tobytes()
        for pixels in pixel_blocks
    ]
    blocks = [zlib.compress(block) if deflate else block for block in blocks]
    byte_counts = [len(block) for block in blocks]
    offsets = [8 + sum(byte_counts[:n]) for n in range(len(byte_counts))]
    epsg, west, north, pixel_size = place
    short_tags = {
        256: width,
        257: height,
        258: values.itemsize * 8,
        259: 8 if deflate else 1,
        317: predictor,
    }
    short_tags |= {322: tile, 323: tile} if tile else {278: 5}
    tags = {tag: (3, [value]) for tag, value in short_tags.items()}
    tags |= dict(
        zip((324, 325) if tile else (273, 279), ((4, offsets), (4, byte_counts)))
    )
    tags |= {
        33550: (12, [pixel_size, pixel_size, 0]),
        33922: (12, [0, 0, 0, west, north, 0]),
    }
    tags[34735] = (3, [1, 1, 0, 1, 3072, 0, 1, epsg])
    body, entries = b"".join(blocks), b""
    for tag, (field_type, tag_values) in sorted(tags.items()):
        content = np.array(
            tag_values, byte_order + _DTYPE_BY_TIFF_TYPE[field_type]
        ).tobytes()
        if len(content) > 4:
            content, body = struct.pack(f"{byte_order}I", 8 + len(body)), body + content
        entries += struct.pack(
            f"{byte_order}HHI4s", tag, field_type, len(tag_values), content
        )
    header = struct.pack(
        f"{byte_order}2sHI", b"II" if byte_order == "<" else b"MM", 42, 8 + len(body)
    )
    return header + body + struct.pack(f"{byte_order}H", len(tags)) + entries + bytes(4)


def read_images(data: bytes) -> list[tuple[dict, np.ndarray]]:
    """Return the tags and pixels of each image in a TIFF or BigTIFF file. Raise if any part is unreadable."""
    byte_order = {b"II": "<", b"MM": ">"}[data[:2]]

    def read_values(dtype: str, offset: int, count: int = 1) -> list:
        return np.frombuffer(data, byte_order + dtype, count, offset).tolist()

    word_size = 8 if read_values("u2", 2) == [43] else 4
    images, (offset,) = [], read_values(f"u{word_size}", word_size)
    while offset:
        (entry_count,), tags = read_values("u8" if word_size == 8 else "u2", offset), {}
        offset += 8 if word_size == 8 else 2
        for _ in range(entry_count):
            (tag, field_type), (value_count, value_offset) = read_values(
                "u2", offset, 2
            ), read_values(f"u{word_size}", offset + 4, 2)
            is_inline = (
                value_count * int(_DTYPE_BY_TIFF_TYPE[field_type][1]) <= word_size
            )
            tags[tag] = read_values(
                _DTYPE_BY_TIFF_TYPE[field_type],
                offset + 4 + word_size if is_inline else value_offset,
                value_count,
            )
            offset += 4 + 2 * word_size
        images.append((tags, _decode_pixels(data, byte_order, tags)))
        (offset,) = read_values(f"u{word_size}", offset)
    return images


def _decode_pixels(data: bytes, byte_order: str, tags: dict) -> np.ndarray:
    (width,), (height,), (bits,) = tags[256], tags[257], tags[258]
    (block_width,), (block_height,) = tags.get(322, [width]), tags.get(323) or tags[278]
    dtype = f"{byte_order}{'f' if tags.get(339) == [3] else 'u'}{bits // 8}"
    block_origins = [
        (y, x)
        for y in range(0, height, block_height)
        for x in range(0, width, block_width)
    ]
    pixels = np.zeros((height, width))
    for (y, x), offset, byte_count in zip(
        block_origins,
        tags.get(324) or tags[273],
        tags.get(325) or tags[279],
        strict=True,
    ):
        (block,) = struct.unpack_from(f"{byte_count}s", data, offset)
        block_pixels = np.frombuffer(
            block if tags[259] == [1] else zlib.decompress(block), dtype
        ).reshape(-1, block_width)
        if tags.get(317) == [2]:
            block_pixels = np.cumsum(block_pixels.astype(int), axis=1) % 2**bits
        pixels[y : y + block_height, x : x + block_width] = block_pixels[
            : height - y, : width - x
        ]
    return pixels
