"""Connected components of grid cells, in at most three passes regardless of component size.

The first pass merges adjacent cells within small tiles. The second merges within large tiles, using
only the edges that cross small-tile boundaries, and the last handles edges that cross large-tile
boundaries. The tile sizes limit each group to about a million edges, even on a fully populated grid.
"""

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, explode, shiftright

from tiffin.operators.joins import lookup_join
from tiffin.storage import materialize

# A cell ID packs the row and column into 16 bits each, so IDs sort in row-major order.
_BITS = 16
_ROW_STRIDE = 1 << _BITS
_ORIGIN = 20_000
_TILE_BITS = (7, 12, _BITS)
_FORWARD_NEIGHBOUR_OFFSETS = (1, _ROW_STRIDE - 1, _ROW_STRIDE, _ROW_STRIDE + 1)


def label_connected_areas(cells: DataFrame) -> DataFrame:
    """Add ``area_y`` and ``area_x``, the first cell of each cell's connected component.

    ``cells`` has one row per ``cell_y`` and ``cell_x``, in hundredths of a degree of latitude and
    longitude. Cells are adjacent if they share a side or a corner (8-connectivity).
    """
    cell_id = (
        (col("cell_y").cast("long") + _ORIGIN) * _ROW_STRIDE + col("cell_x") + _ORIGIN
    )
    labelled = materialize(cells.withColumn("area", cell_id))
    edges = _build_adjacency_edges(labelled.select(col("area").alias("cell")))
    for bits in _TILE_BITS:
        edges = materialize(edges)
        if edges.isEmpty():
            break
        is_same_tile = _tile_id("cell", bits) == _tile_id("neighbour", bits)
        label_map = materialize(
            edges.where(is_same_tile)
            .select(_tile_id("cell", bits).alias("tile"), "area", "other_area")
            .groupBy("tile")
            .applyInPandas(_merge_connected_areas, "old long, new long")
        )
        labelled = _relabel(labelled, "area", label_map)
        edges = _relabel(
            _relabel(edges.where(~is_same_tile), "area", label_map),
            "other_area",
            label_map,
        )
    row, column = _decode_cell_id("area")
    return labelled.select(
        *cells.columns,
        (row - _ORIGIN).cast("int").alias("area_y"),
        (column - _ORIGIN).cast("int").alias("area_x"),
    )


def _decode_cell_id(cell_id_col: str) -> tuple[Column, Column]:
    return shiftright(cell_id_col, _BITS), col(cell_id_col).bitwiseAND(_ROW_STRIDE - 1)


def _tile_id(cell_id_col: str, bits: int) -> Column:
    row, column = _decode_cell_id(cell_id_col)
    return shiftright(row, bits) * _ROW_STRIDE + shiftright(column, bits)


def _build_adjacency_edges(cells: DataFrame) -> DataFrame:
    """Return one edge per pair of adjacent cells, with each cell labelled as its own area."""
    neighbours = array(*(col("cell") + offset for offset in _FORWARD_NEIGHBOUR_OFFSETS))
    return (
        cells.withColumn("neighbour", explode(neighbours))
        .join(cells.toDF("neighbour"), "neighbour", "left_semi")
        .withColumns({"area": col("cell"), "other_area": col("neighbour")})
    )


def _merge_connected_areas(links: pd.DataFrame) -> pd.DataFrame:
    """Map each area in a tile to the smallest area ID connected to it, using union-find."""
    parents: dict[int, int] = {}

    def find_root(area: int) -> int:
        while area in parents:
            parents[area] = parents.get(parents[area], parents[area])
            area = parents[area]
        return area

    for src, dst in zip(links["area"].tolist(), links["other_area"].tolist()):
        min_root, max_root = sorted((find_root(src), find_root(dst)))
        if min_root != max_root:
            parents[max_root] = min_root
    return pd.DataFrame(
        [(area, find_root(area)) for area in parents], columns=["old", "new"]
    )


def _relabel(df: DataFrame, column: str, label_map: DataFrame) -> DataFrame:
    joined = lookup_join(df, label_map.toDF(column, "new"), column)
    return joined.withColumn(column, coalesce("new", column)).drop("new")
