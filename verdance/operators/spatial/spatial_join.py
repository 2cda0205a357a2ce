"""Spatial joins implemented as equi-joins on square grid bins.

:class:`ZoneIndex` is for layers of large, detailed shapes such as countries and satellite grids. :class:`BoxIndex` is
for layers that grow, such as fields and tiles, and adapts the bin size to each shape.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from copy import copy

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verdance.functions import planar
from verdance.functions.planar import BBOX_COLUMNS, BoundingBox, Edge
from verdance.operators.spatial.shapes import SHAPE_COLUMNS, with_shapes
from verdance.scaling.lookup import LookupTable
from verdance.scaling.staging import (
    with_columns_no_pushdown,
    materialize,
    materialize_and_measure,
    repartition_by_keys,
)
from verdance.sources.tables import get_or_create_derived_table

ZONE_BIN_DEGREES = 2.0

_MAX_ABS_DEGREES = 200.0
_BASE_BIN_DEGREES = 1 / 256
_LEVEL_RATIO = 8.0
_FINEST_LEVEL = -3
_BIN_KEY = ("bin_x", "bin_y", "_level")
_ROWS_PER_CHUNK = 64


class ZoneIndex:
    """A grid index that splits WKT shapes into one piece per bin, holding only the boundary edges in that bin.

    A test against a zone therefore reads only nearby edges, and is nearly free far from any boundary.
    Instead of the edges further east, a piece stores the latitudes at which the boundary exits its grid column,
    which is enough to evaluate the even-odd rule for any ray that starts in the bin.

    If ``store_dir`` is set, the pieces are cached there and rebuilt only when the layer changes.
    """

    def __init__(
        self,
        layer: DataFrame,
        bin_degrees: float = ZONE_BIN_DEGREES,
        store_dir: str | None = None,
    ):
        self.labels = [name for name in layer.columns if name != "geom"]
        self.bin_degrees = bin_degrees
        pieces = (
            get_or_create_derived_table(layer, self._cut, f"{store_dir}/{bin_degrees}")
            if store_dir
            else self._cut(layer)
        )
        self._pieces = LookupTable(pieces, ["bin_x", "bin_y"])

    def part(self, condition: Column, *labels: str) -> ZoneIndex:
        """Return an index of the zones that match ``condition``, keeping only the given label columns."""
        subset = copy(self)
        subset.labels, subset._pieces = list(labels), self._pieces.part(
            condition, "piece", *labels
        )
        return subset

    def near(self, boxes: DataFrame) -> DataFrame:
        """Join rows that have bounds to the ``piece`` of each candidate zone in every bin that they overlap."""
        bbox = BoundingBox.of()
        return self._pieces.join(
            _explode_to_bins(boxes, bbox, self.bin_degrees)
        ).filter(bbox.meets(BoundingBox.of(F.col("piece"))))

    def met_by(self, shapes: DataFrame) -> DataFrame:
        """Return the rows of ``shapes`` with the labels of each zone that they intersect.

        A pair appears once per bin and zone row in which it intersects. Callers aggregate, so it is not deduplicated.
        """

        def starts_inside(edge: Column) -> Column:
            x, y = edge["x1"], edge["y1"]
            return (
                (self._bin(x) == F.col("bin_x"))
                & (self._bin(y) == F.col("bin_y"))
                & piece_contains_point(x, y)
            )

        edges = F.col("edges")
        intersects = F.exists(edges, starts_inside) | planar.boundary_intersects(
            F.col("piece.edges"), edges, BoundingBox.of()
        )
        return (
            self.near(shapes).filter(intersects).select(*shapes.columns, *self.labels)
        )

    def _bin(self, degrees: Column) -> Column:
        return _bin(degrees, self.bin_degrees)

    def _cut(self, layer: DataFrame) -> DataFrame:
        bbox = BoundingBox.of()
        bin_x = F.col("bin_x")
        bin_y = F.col("bin_y")

        def overlaps_grid_column(edge: Column) -> Column:
            bounds = Edge.of(edge).box()
            return bin_x.between(self._bin(bounds.xmin), self._bin(bounds.xmax))

        def overlaps_grid_row(edge: Column) -> Column:
            bounds = Edge.of(edge).box()
            return bin_y.between(self._bin(bounds.ymin), self._bin(bounds.ymax))

        def exit_latitude(edge: Column) -> Column:
            return F.when(self._bin(edge["x1"]) > bin_x, edge["y1"]).when(
                self._bin(edge["x2"]) > bin_x, edge["y2"]
            )

        shapes = (
            with_shapes(layer)
            .filter(F.col("edges").isNotNull())
            .select(*self.labels, *SHAPE_COLUMNS)
        )
        grid_columns = shapes.withColumn(
            "bin_x", _bins_between(bbox.xmin, bbox.xmax, self.bin_degrees)
        )
        grid_columns = with_columns_no_pushdown(
            grid_columns, edges=F.filter("edges", overlaps_grid_column)
        )
        grid_columns = with_columns_no_pushdown(
            grid_columns, exits=F.array_compact(F.transform("edges", exit_latitude))
        )
        bins = grid_columns.withColumn(
            "bin_y", _bins_between(bbox.ymin, bbox.ymax, self.bin_degrees)
        )
        piece = F.struct(
            F.filter("edges", overlaps_grid_row).alias("edges"), "exits", *BBOX_COLUMNS
        )
        return bins.select(*self.labels, "bin_x", "bin_y", piece.alias("piece"))


def piece_contains_point(x: Column, y: Column) -> Column:
    """Return whether a point in the row's bin is inside the zone of its ``piece``; undefined on the boundary."""
    n_exits_above = F.size(F.filter("piece.exits", lambda latitude: latitude > y))
    return (
        planar.count_ray_crossings(F.col("piece.edges"), x, y) + n_exits_above
    ) % 2 == 1


class BoxIndex:
    """A multi-level grid index that assigns each bounding box to a level where it spans at most three bins per axis.

    A pair is matched only at the level of its larger box. Densely clustered small shapes are therefore joined in
    small bins, where candidates are true neighbours, and a huge shape never explodes into millions of rows.
    """

    def __init__(self, df: DataFrame):
        bbox = BoundingBox(*(_clamp_degrees(bound) for bound in BoundingBox.of()))
        longest_side = F.greatest(bbox.xmax - bbox.xmin, bbox.ymax - bbox.ymin)
        level = F.greatest(
            F.ceil(F.log(_LEVEL_RATIO, longest_side / (2 * _BASE_BIN_DEGREES))),
            F.lit(_FINEST_LEVEL),
        )
        self._stored, metrics = materialize_and_measure(
            df.withColumn("_own", level.cast("int")), levels=F.collect_set("_own")
        )
        self._levels = sorted(metrics["levels"])
        self.rows = self._stored.drop("_own")
        self._dealt: dict[tuple, DataFrame] | None = None

    def standing(self) -> BoxIndex:
        """Return a copy of the index for use as the static (``other``) side of a join with each micro-batch.

        The first join materializes it partitioned and sorted by bin, so later joins shuffle only the batch.
        """
        static_index = copy(self)
        static_index._dealt = {}
        return static_index

    def join(self, other: BoxIndex, on: Sequence[str] = ()) -> DataFrame:
        """Return each pair of rows with intersecting boxes and equal ``on`` keys once, as structs ``a`` and ``b``."""
        own_level, level = F.col("_own"), F.col("_level")
        left = self._seats("a", on, other._levels, hosts_when=True).filter(
            F.col("_a_hosts") | (level > own_level)
        )
        return _join_on_bins(
            _bin_at_level(left, "a"),
            other._right_side(on, self._levels),
            [*on, "_a_hosts"],
        ).select("a", "b")

    def neighbours(self, key: str) -> DataFrame:
        """Return each unordered pair of distinct rows with intersecting boxes once, as structs ``a`` and ``b``.

        Skewed bins are salted, so their pairs are spread evenly across tasks for expensive geometry operations.
        """
        row = F.struct(*self.rows.columns)
        level = F.col("_level")
        indexed = self._stored.select(row.alias("a"), F.col("_own").alias("_level"))
        probes = self._stored.select(
            row.alias("b"), "_own", F.explode(_int_array(self._levels)).alias("_level")
        )
        indexed, probes = _salt_skewed_bins(
            _bin_at_level(indexed, "a"),
            _bin_at_level(probes.filter(level >= F.col("_own")), "b"),
            key,
        )
        pairs = _join_on_bins(indexed, probes, ["_a_lot", "_b_lot"])
        return pairs.filter(
            (level > F.col("_own")) | (F.col("a")[key] < F.col("b")[key])
        ).select("a", "b")

    def _right_side(self, on: Sequence[str], other_levels: Sequence[int]) -> DataFrame:
        """Return the binned entries that can match boxes at ``other_levels``. Only finer boxes probe this side."""
        own_level, level = F.col("_own"), F.col("_level")
        can_match = (level >= own_level) & (
            F.col("_a_hosts") | (own_level > min(other_levels, default=math.inf))
        )
        binned = _bin_at_level(
            self._seats("b", on, other_levels, hosts_when=False).filter(can_match), "b"
        )
        if self._dealt is None:
            return binned
        join_keys = [*_BIN_KEY, *on, "_a_hosts"]
        cache_key = (*on, *other_levels)
        if cache_key not in self._dealt:
            self._dealt[cache_key] = materialize(
                repartition_by_keys(binned, *join_keys).sortWithinPartitions(
                    *join_keys
                ),
                as_dealt=True,
            )
        return self._dealt[cache_key]

    def _seats(
        self,
        struct_name: str,
        on: Sequence[str],
        other_levels: Sequence[int],
        hosts_when: bool,
    ) -> DataFrame:
        """Explode each row into an index entry at its own level and a probe entry at each level of the other side."""
        levels = F.posexplode(
            F.concat(F.array("_own"), _int_array(other_levels))
        ).alias("_seat", "_level")
        entries = self._stored.select(
            F.struct(*self.rows.columns).alias(struct_name), *on, "_own", levels
        )
        return entries.withColumn("_a_hosts", (F.col("_seat") == 0) == hosts_when).drop(
            "_seat"
        )


def _bin_at_level(entries: DataFrame, struct_name: str) -> DataFrame:
    return _explode_to_bins(entries, BoundingBox.of(F.col(struct_name)), _bin_size())


def _bin_size() -> Column:
    return F.pow(F.lit(_LEVEL_RATIO), F.col("_level")) * _BASE_BIN_DEGREES


def _salt_skewed_bins(
    indexed: DataFrame, probes: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Salt both sides of each skewed bin, replicating every row for each salt value of the other side."""
    counts = {"a": F.count_if(F.col("_level") == F.col("_own")), "b": F.count("*")}
    salt_counts = probes.groupBy(*_BIN_KEY).agg(
        *(
            F.ceil(n / _ROWS_PER_CHUNK).alias(f"_{side}_lots")
            for side, n in counts.items()
        )
    )
    skewed_bins = LookupTable(salt_counts.filter(F.col("_b_lots") > 1), _BIN_KEY)
    n_salts = {side: F.greatest(f"_{side}_lots", F.lit(1)) for side in counts}

    def salt_and_replicate(df: DataFrame, this_side: str, other_side: str) -> DataFrame:
        salted = skewed_bins.join(df, "left").withColumn(
            f"_{this_side}_lot",
            F.pmod(F.xxhash64(F.col(this_side)[key]), n_salts[this_side]),
        )
        replicated = salted.withColumn(
            f"_{other_side}_lot",
            F.explode(F.sequence(F.lit(0), n_salts[other_side] - 1)),
        )
        return repartition_by_keys(
            replicated.drop("_a_lots", "_b_lots"), *_BIN_KEY, "_a_lot", "_b_lot"
        )

    return salt_and_replicate(indexed, "a", "b"), salt_and_replicate(probes, "b", "a")


def _join_on_bins(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Join on bins, deduplicating each pair by keeping it only in the bin with the lower-left corner of its overlap."""
    a = BoundingBox.of(F.col("a"))
    b = BoundingBox.of(F.col("b"))
    bin_size = _bin_size()
    # Force a sort-merge join: Spark's size estimate ignores the explode into bins and could wrongly pick a broadcast.
    pairs = left.join(right.hint("merge"), [*_BIN_KEY, *on])
    is_first_column = _bin(F.greatest(a.xmin, b.xmin), bin_size) == F.col("bin_x")
    is_first_row = _bin(F.greatest(a.ymin, b.ymin), bin_size) == F.col("bin_y")
    return pairs.filter(a.meets(b) & is_first_column & is_first_row)


def _explode_to_bins(
    df: DataFrame, bbox: BoundingBox, bin_size: Column | float
) -> DataFrame:
    with_bin_x = df.withColumn("bin_x", _bins_between(bbox.xmin, bbox.xmax, bin_size))
    return with_bin_x.withColumn("bin_y", _bins_between(bbox.ymin, bbox.ymax, bin_size))


def _bins_between(low: Column, high: Column, bin_size: Column | float) -> Column:
    return F.explode(F.sequence(_bin(low, bin_size), _bin(high, bin_size)))


def _bin(degrees: Column, bin_size: Column | float) -> Column:
    return F.floor(_clamp_degrees(degrees) / bin_size)


def _clamp_degrees(degrees: Column) -> Column:
    """Clamp a coordinate so that far out-of-range values fall into the outermost bins."""
    return F.least(
        F.greatest(degrees, F.lit(-_MAX_ABS_DEGREES)), F.lit(_MAX_ABS_DEGREES)
    )


def _int_array(values: Sequence[int]) -> Column:
    return F.lit(list(values)).cast("array<int>")
