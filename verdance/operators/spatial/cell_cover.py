"""Greedy set cover: select a small subset of the overlapping grid cells that still covers every field."""

from __future__ import annotations

from collections import defaultdict
from functools import reduce
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from verdance.operators.spatial.coverage import CELL_KEY
from verdance.scaling.staging import materialize, materialize_and_measure

_STRIP_PREFIX_LENGTH = 2
_MARKED_LINK_DDL = (
    "patch bigint, weight bigint, grid_system string, cell_id string, is_picked boolean"
)


def minimal_cell_cover(field_cells: DataFrame) -> DataFrame:
    """Return a cover of the fields per grid system that has no redundant cells, with each cell's ``n_fields``.

    Fields that intersect the same cells are aggregated into one weighted patch, which keeps later steps small.
    """
    patches = field_cells.groupBy("cells").agg(
        F.min("field_id").alias("patch"), F.count("*").alias("weight")
    )
    links = materialize(patches.select("patch", "weight", F.inline("cells")))
    selected = _drop_redundant_cells(
        links.join(_greedy_set_cover(links), list(CELL_KEY), "left_semi")
    )
    return selected.groupBy(*CELL_KEY).agg(F.sum("weight").alias("n_fields"))


def _greedy_set_cover(links: DataFrame) -> DataFrame:
    """Return the cells that sequential greedy set cover would select, processing strips of the map in parallel.

    A strip is the set of cells sharing an ID prefix: ten Landsat paths, or one UTM zone. Each strip receives all links
    of the patches it intersects and makes only the selections that do not depend on other strips. Patches that remain
    uncovered are handled in the next iteration.
    """
    selections, has_uncovered = [], True
    strips = _over_patch_window(
        F.collect_set(F.left("cell_id", F.lit(_STRIP_PREFIX_LENGTH)))
    )
    while has_uncovered:
        with_gain = links.withColumn("gain", _over_cell_window(F.sum("weight")))
        strip_links = with_gain.withColumn("strip", strips).withColumn(
            "strip", F.explode("strip")
        )
        marked = strip_links.groupBy("grid_system", "strip").applyInArrow(
            _select_cells_in_strip, _MARKED_LINK_DDL
        )
        marked, metrics = materialize_and_measure(
            marked.withColumn("is_reached", _over_patch_window(F.bool_or("is_picked"))),
            n_open=F.count_if(~F.col("is_reached")),
        )
        selections.append(marked.filter("is_picked").select(*CELL_KEY))
        links = marked.filter(~F.col("is_reached")).select(*links.columns)
        has_uncovered = metrics["n_open"] > 0
    return reduce(DataFrame.union, selections)


def _select_cells_in_strip(links: pa.Table) -> pa.Table:
    """Return the links of the cells in this strip, with ``is_picked`` set for the selected cells.

    A cell that ranks first on each of its uncovered patches would be selected before any competing cell, regardless
    of selections elsewhere. Gains never increase, so cells of other strips can safely use their gain from the start
    of this iteration.
    """
    strip = links["strip"][0].as_py()
    rows = links.to_pylist()
    weights = {row["patch"]: row["weight"] for row in rows}
    gains = {row["cell_id"]: row["gain"] for row in rows}
    cells_by_patch = defaultdict(list)
    uncovered_by_cell = defaultdict(set)
    for row in rows:
        cells_by_patch[row["patch"]].append(row["cell_id"])
        if row["cell_id"][:_STRIP_PREFIX_LENGTH] == strip:
            uncovered_by_cell[row["cell_id"]].add(row["patch"])

    def rank(cell: str) -> tuple[int, str]:
        return -gains[cell], cell

    selected = set()
    heap = sorted(map(rank, uncovered_by_cell))
    while heap:
        _, cell = entry = heappop(heap)
        if entry != rank(cell):
            heappush(heap, rank(cell))
        elif gains[cell] and all(
            min(cells_by_patch[patch], key=rank) == cell
            for patch in uncovered_by_cell[cell]
        ):
            selected.add(cell)
            for patch in list(uncovered_by_cell[cell]):
                for covering_cell in uncovered_by_cell.keys() & cells_by_patch[patch]:
                    uncovered_by_cell[covering_cell].remove(patch)
                    gains[covering_cell] -= weights[patch]
    strip_rows = [
        row | {"is_picked": row["cell_id"] in selected}
        for row in rows
        if row["cell_id"] in uncovered_by_cell
    ]
    return pa.Table.from_pylist(strip_rows).drop_columns(["strip", "gain"])


def _drop_redundant_cells(links: DataFrame) -> DataFrame:
    """Drop cells whose patches all have another cell. Each patch keeps its top-ranked cell, so it stays covered."""
    while True:
        rank = F.struct("is_spare", -F.col("gain"), "cell_id")
        ranked = (
            links.withColumn("n_cells", _over_patch_window(F.count("*")))
            .withColumns(
                {
                    "is_spare": _over_cell_window(F.min("n_cells")) > 1,
                    "gain": _over_cell_window(F.sum("weight")),
                }
            )
            .withColumn("best", _over_patch_window(F.min_by("cell_id", rank)))
            .withColumn(
                "is_held",
                _over_cell_window(F.bool_or(F.col("best") == F.col("cell_id"))),
            )
        )
        retained, metrics = materialize_and_measure(
            ranked.filter("is_held"), n_spare=F.count_if("is_spare")
        )
        links = retained.select(*links.columns)
        if metrics["n_spare"] == 0:
            return links


def _over_cell_window(aggregate: Column) -> Column:
    return aggregate.over(Window.partitionBy(*CELL_KEY))


def _over_patch_window(aggregate: Column) -> Column:
    return aggregate.over(Window.partitionBy("grid_system", "patch"))
