"""Render grid cells as PNG tiles. Each tile is a group of bounded size, so rendering scales to any map extent."""

import struct
import zlib
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TILE_SIZE = 256

# ColorBrewer's diverging "Spectral" scheme in seven steps, from low to high.
SPECTRAL_PALETTE = (
    "#3288bd",
    "#99d594",
    "#e6f598",
    "#ffffbf",
    "#fee08b",
    "#fc8d59",
    "#d53e4f",
)
NO_VALUE_COLOUR = "#7f7f7f"


def _hex_to_rgba(colour: str) -> list[int]:
    return [*bytes.fromhex(colour.removeprefix("#")), 255]


def _encode_png(pixels: np.ndarray) -> bytes:
    def pack_chunk(chunk_type: bytes, data: bytes) -> bytes:
        return (
            struct.pack(">I", len(data))
            + chunk_type
            + data
            + struct.pack(">I", zlib.crc32(chunk_type + data))
        )

    height, width, _ = pixels.shape
    rgba8_header = struct.pack(">IIBBBBB", width, height, 8, 6, 0, 0, 0)
    image_data = zlib.compress(b"".join(b"\0" + row.tobytes() for row in pixels))
    return (
        b"\x89PNG\r\n\x1a\n"
        + pack_chunk(b"IHDR", rgba8_header)
        + pack_chunk(b"IDAT", image_data)
        + pack_chunk(b"IEND", b"")
    )


def render_tiles(
    cells: DataFrame, fill_col: str, palette: Sequence[str] = SPECTRAL_PALETTE
) -> DataFrame:
    """Render distinct cells and return one row per non-empty tile: ``tile_x``, ``tile_y``, ``painted`` and ``png``.

    ``fill_col`` values from 0 to 1 map onto the palette, and nulls are grey. North is up and empty pixels are transparent.
    """
    stops = np.array([_hex_to_rgba(colour) for colour in palette])

    def render_tile(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        scaled_values = rows[fill_col].to_numpy() * (len(stops) - 1)
        colours = np.column_stack(
            [
                np.interp(scaled_values, np.arange(len(stops)), channel)
                for channel in stops.T
            ]
        )
        colours[np.isnan(scaled_values)] = _hex_to_rgba(NO_VALUE_COLOUR)
        pixels = np.zeros((TILE_SIZE, TILE_SIZE, 4), np.uint8)
        pixels[
            rows["cell_y"].to_numpy() % TILE_SIZE, rows["cell_x"].to_numpy() % TILE_SIZE
        ] = colours.round()
        return pa.table(
            {
                "tile_x": [key[0]],
                "tile_y": [key[1]],
                "painted": [len(rows)],
                "png": [_encode_png(pixels[::-1])],
            }
        )

    tile_columns = {
        f"tile_{axis}": F.floor(F.col(f"cell_{axis}") / TILE_SIZE) for axis in "xy"
    }
    tiles = (
        cells.select("cell_x", "cell_y", fill_col)
        .withColumns(tile_columns)
        .groupBy(*tile_columns)
    )
    return tiles.applyInArrow(
        render_tile, "tile_x long, tile_y long, painted long, png binary"
    )
