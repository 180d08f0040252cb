"""Queries over a folder of Parquet tables.

Each function takes ``(spark, folder)``: ``folder`` holds ``geo_points``,
``target_shapes``, ``query_windows``, ``cover_rects`` and ``shape_lines`` as
``{name}.parquet``.  Functions return lazy DataFrames, except where an
operator needs a bounded statistic first (grid levels, hull extremes).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planar.functions.geometry import normalize_zero
from planar.operators import clusters, filters, hull, joins, nearest, pairs
from planar.sources import lines as line_io
from planar.sources import tables as t

# The standard range-query window, given by two opposite corners.
RANGE_WINDOW = (432150.0, 563700.0, 429149.5, 561899.75)
# Distance from the hull boundary kept by the hull band.
BAND_DELTA = 8.0
# Number of convex layers peeled.
HULL_LAYERS = 3

POINT_COLS = ["point_id", "dataset", "x", "y"]


def _points(spark: SparkSession, folder: str) -> DataFrame:
    return t.load(spark, folder, t.POINTS)


# ---------------------------------------------------------------- filters


def range_query(spark: SparkSession, folder: str) -> DataFrame:
    """Point records inside the standard window, boundary included."""
    return filters.range_query(_points(spark, folder), RANGE_WINDOW).select(*POINT_COLS)


def normalize_rects(spark: SparkSession, folder: str) -> DataFrame:
    """Cover rectangles as ordered min/max boxes."""
    return filters.normalize_rects(
        t.load(spark, folder, t.COVERS).select("rect_id", "sheet", "x1", "y1", "x2", "y2")
    )


def rect_rings(spark: SparkSession, folder: str) -> DataFrame:
    """Cover rectangles as closed five-corner rings."""
    return filters.rect_rings(t.load(spark, folder, t.COVERS))


# ------------------------------------------------------------------ joins


def _windows(spark, folder):
    return t.window_boxes(t.load(spark, folder, t.WINDOWS))


def _point_matches(spark, folder):
    return joins.join_points(_windows(spark, folder), t.usable_points(_points(spark, folder), "point_id", "x", "y"))


def _shape_matches(spark, folder, kinds=("point", "rect")):
    targets = t.target_boxes(t.load(spark, folder, t.TARGETS), kinds)
    return joins.box_join(_windows(spark, folder), targets, "window_id", "shape_id", target_extra=["kind"])


def join_points(spark: SparkSession, folder: str) -> DataFrame:
    """Every (window, point record) pair with the point in or on the window."""
    return _point_matches(spark, folder)


def join_rects(spark: SparkSession, folder: str) -> DataFrame:
    """Every (window, target rectangle) pair whose closed boxes meet."""
    return _shape_matches(spark, folder, ("rect",)).select("query_id", "target_id")


def join_shapes(spark: SparkSession, folder: str) -> DataFrame:
    """Every (window, target shape) pair, points and rectangles mixed."""
    return _shape_matches(spark, folder).select("query_id", "target_id")


def join_keep_unmatched(spark: SparkSession, folder: str) -> DataFrame:
    """Shape matches plus a null target for each window id that meets nothing."""
    return joins.keep_unmatched(_shape_matches(spark, folder), _windows(spark, folder))


def match_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Sorted target ids per window id with at least one match."""
    return joins.match_lists(_shape_matches(spark, folder))


def match_lists_with_unmatched(spark: SparkSession, folder: str) -> DataFrame:
    """Sorted target ids for every window id (null list when none), ordered by id."""
    return joins.match_lists_with_unmatched(_shape_matches(spark, folder), _windows(spark, folder)).orderBy(
        "query_id"
    )


def sorted_match_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Match lists in numeric window id order, with their position."""
    return joins.sorted_match_lists(joins.match_lists(_shape_matches(spark, folder)))


def window_point_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Point records per window id, zero included."""
    return joins.counts_per_window(_point_matches(spark, folder), _windows(spark, folder))


def window_shape_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Target points and rectangles met per window id, zero included."""
    return joins.kind_counts_per_window(_shape_matches(spark, folder), _windows(spark, folder))


def approx_window_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct point ids per window id (HyperLogLog++, 1% standard error)."""
    matches = _point_matches(spark, folder)
    ids = _windows(spark, folder).select(F.col("window_id").alias("query_id")).distinct()
    est = matches.groupBy("query_id").agg(F.approx_count_distinct("target_id", 0.01).alias("e"))
    return ids.join(est, "query_id", "left").select(
        "query_id", F.coalesce(F.col("e"), F.lit(0)).cast("double").alias("points_est")
    )


def nearest_targets(spark: SparkSession, folder: str) -> DataFrame:
    """The three target shapes nearest to every point record."""
    points = t.usable_points(_points(spark, folder), "point_id", "x", "y")
    targets = t.target_boxes(t.load(spark, folder, t.TARGETS)).withColumnRenamed("shape_id", "id")
    found = nearest.nearest(points, targets, k=3).withColumnsRenamed({"x": "_x", "y": "_y"})
    same = (normalize_zero("x") == F.col("_x")) & (normalize_zero("y") == F.col("_y"))
    return points.join(found, same).select("point_id", "x", "y", "rank", F.col("id").alias("shape_id"), "distance")


def _cover_boxes(spark, folder):
    return t.cover_boxes(t.load(spark, folder, t.COVERS))


def points_in_cover(spark: SparkSession, folder: str) -> DataFrame:
    """Point records held by at least one cover rectangle."""
    from planar.operators import grid

    pts = t.usable_points(_points(spark, folder))
    return grid.points_meeting_boxes(pts, _cover_boxes(spark, folder), "left_semi")


def points_outside_cover(spark: SparkSession, folder: str) -> DataFrame:
    """Point records that no cover rectangle holds."""
    from planar.operators import grid

    pts = t.usable_points(_points(spark, folder))
    return grid.points_meeting_boxes(pts, _cover_boxes(spark, folder), "left_anti")


def rect_overlap_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of same-sheet cover rectangles whose areas overlap, with the overlap area."""
    from planar.operators import grid

    boxes = _cover_boxes(spark, folder)

    def positive_overlap(a, b):
        w = F.least(a[2], b[2]) - F.greatest(a[0], b[0])
        h = F.least(a[3], b[3]) - F.greatest(a[1], b[1])
        return (w > 0) & (h > 0) & (F.col("l_rect_id") < F.col("r_rect_id"))

    pairs_df = grid.meeting_pairs(boxes, boxes, positive_overlap, keys=["sheet"])
    w = F.least("l_xmax", "r_xmax") - F.greatest("l_xmin", "r_xmin")
    h = F.least("l_ymax", "r_ymax") - F.greatest("l_ymin", "r_ymin")
    return pairs_df.select(
        F.col("l_sheet").alias("sheet"),
        F.col("l_rect_id").alias("rect_id_a"),
        F.col("r_rect_id").alias("rect_id_b"),
        (w * h).alias("overlap_area"),
    )


def point_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Point records in dense clusters, five or more within 50 m, and the scattered rest."""
    return clusters.point_clusters(t.usable_points(_points(spark, folder), "point_id", "x", "y"), eps=50.0, min_points=5)


def coincident_points(spark: SparkSession, folder: str) -> DataFrame:
    """Locations held by two or more point rows, with row and distinct id counts."""
    from planar.functions.geometry import all_finite, normalize_zero

    pts = _points(spark, folder).where(all_finite("x", "y")).select(
        "point_id", normalize_zero("x").alias("x"), normalize_zero("y").alias("y")
    )
    return (
        pts.groupBy("x", "y")
        .agg(F.count(F.lit(1)).alias("row_count"), F.countDistinct("point_id").alias("id_count"))
        .where(F.col("row_count") >= 2)
    )


# ------------------------------------------------------------------- hulls


def convex_hull(spark: SparkSession, folder: str) -> DataFrame:
    """Hull corners of all usable points, clockwise from the lowest corner."""
    return hull.convex_hull(_points(spark, folder))


def hull_per_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Hull corners of each dataset's points."""
    return hull.convex_hull(_points(spark, folder), ["dataset"])


def hull_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Corner count, area and perimeter of the hull of all usable points."""
    return hull.hull_measures(hull.convex_hull(_points(spark, folder)))


def hull_wkt(spark: SparkSession, folder: str) -> DataFrame:
    """The hull of all usable points as one well-known-text geometry."""
    from planar.functions.formatting import wkt_point

    h = hull.convex_hull(_points(spark, folder))
    text = h.select("seq", wkt_point(F.col("x"), F.col("y")).alias("p"))
    ring = text.agg(
        F.transform(F.sort_array(F.collect_list(F.struct("seq", "p"))), lambda s: s["p"]).alias("ps")
    )
    n = F.size("ps")
    body = F.array_join("ps", ", ")
    wkt = (
        F.when(n >= 3, F.concat(F.lit("POLYGON (("), body, F.lit(", "), F.col("ps")[0], F.lit("))")))
        .when(n == 2, F.concat(F.lit("LINESTRING ("), body, F.lit(")")))
        .when(n == 1, F.concat(F.lit("POINT ("), body, F.lit(")")))
    )
    return ring.select(wkt.alias("wkt")).where(F.col("wkt").isNotNull())


def hull_corner_points(spark: SparkSession, folder: str) -> DataFrame:
    """Point records sitting exactly on a hull corner, with the corner's seq."""
    pts = _points(spark, folder)
    return hull.corner_points(pts, hull.convex_hull(pts), POINT_COLS)


def hull_band(spark: SparkSession, folder: str) -> DataFrame:
    """Point records within the band distance of the hull boundary."""
    pts = _points(spark, folder)
    return hull.hull_band(pts, hull.convex_hull(pts), BAND_DELTA, ["point_id", "x", "y"])


def hull_layers(spark: SparkSession, folder: str) -> DataFrame:
    """Corners of the first convex layers of the distinct usable locations."""
    return pairs.hull_layers(_points(spark, folder), HULL_LAYERS)


def pair_distances(spark: SparkSession, folder: str) -> DataFrame:
    """Every pair of hull corners with its distance."""
    return pairs.pair_distances(hull.convex_hull(_points(spark, folder)))


# ------------------------------------------------------------------- pairs


def closest_pair(spark: SparkSession, folder: str) -> DataFrame:
    """The two point records at the least distance (0 for a shared location)."""
    return pairs.closest_pair(_points(spark, folder))


def closest_distinct_pair(spark: SparkSession, folder: str) -> DataFrame:
    """The two distinct locations at the least distance."""
    return pairs.closest_distinct_pair(_points(spark, folder))


def closest_pair_per_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Per dataset, the two point records at the least distance."""
    return pairs.closest_pair(_points(spark, folder), ["dataset"])


def farthest_pair(spark: SparkSession, folder: str) -> DataFrame:
    """The two distinct locations at the greatest distance."""
    return pairs.farthest_pair(_points(spark, folder))


def farthest_pair_per_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Per dataset, the two distinct locations at the greatest distance."""
    return pairs.farthest_pair(_points(spark, folder), ["dataset"])


def approx_diameter(spark: SparkSession, folder: str) -> DataFrame:
    """A real pair within 0.1% of the greatest distance, from one aggregation pass."""
    return pairs.approx_diameter(_points(spark, folder), 0.001)


# ------------------------------------------------------------------ readers


def _lines(spark, folder):
    return t.load(spark, folder, t.LINES)


def read_points(spark: SparkSession, folder: str) -> DataFrame:
    """Bare x,y point lines as typed rows."""
    return line_io.read_points(_lines(spark, folder))


def read_id_points(spark: SparkSession, folder: str) -> DataFrame:
    """id,x,y range-query point lines, ids kept as written."""
    return line_io.read_id_points(_lines(spark, folder))


def read_rects(spark: SparkSession, folder: str) -> DataFrame:
    """x1,y1,x2,y2 rectangle lines with corners as written."""
    return line_io.read_rects(_lines(spark, folder))


def read_shapes(spark: SparkSession, folder: str) -> DataFrame:
    """Mixed point and rectangle join lines as id, kind and box."""
    return line_io.read_shapes(_lines(spark, folder))


# ------------------------------------------------------------------- union


def _union_boxes(spark, folder, *extra):
    return t.cover_boxes(t.load(spark, folder, t.COVERS), *extra)


def union_vertices(spark: SparkSession, folder: str) -> DataFrame:
    """Corners of the region covered by all cover rectangles."""
    from planar.operators import union

    return union.union_vertices(_union_boxes(spark, folder))


def union_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Polygon, hole and corner counts, area and perimeter of the covered region."""
    from planar.operators import union

    return union.union_measures(_union_boxes(spark, folder))


def union_measures_per_sheet(spark: SparkSession, folder: str) -> DataFrame:
    """The same measures for each map sheet's rectangles, zeros for sheets without area."""
    from planar.operators import union

    covers = t.load(spark, folder, t.COVERS)
    return union.union_measures(_union_boxes(spark, folder), ["sheet"], all_groups=covers.select("sheet"))


def approx_union_area(spark: SparkSession, folder: str) -> DataFrame:
    """Covered area per sheet (computed exactly from disjoint boxes, so within any tolerance)."""
    from planar.operators import union

    covers = t.load(spark, folder, t.COVERS)
    area = union.union_area(_union_boxes(spark, folder), ["sheet"])
    return covers.select("sheet").distinct().join(area, "sheet", "left").select(
        "sheet", F.coalesce(F.col("area"), F.lit(0.0)).alias("area_est")
    )


def union_overlap_area(spark: SparkSession, folder: str) -> DataFrame:
    """Per map sheet, the area that two or more rectangles cover, such as buildings on parcels."""
    from planar.operators import coverage

    covers = t.load(spark, folder, t.COVERS)
    area = coverage.overlap_area(_union_boxes(spark, folder), ["sheet"], "rect_id")
    return covers.select("sheet").distinct().join(area, "sheet", "left").fillna(0.0, ["overlap_area"])


def window_cover_fraction(spark: SparkSession, folder: str) -> DataFrame:
    """Per sheet window id, the fraction of its area that the map's rectangles cover."""
    from planar.operators import coverage

    windows = t.window_boxes(t.load(spark, folder, t.SHEET_WINDOWS))
    found = coverage.cover_fraction(windows, _union_boxes(spark, folder), "window_id")
    return found.withColumnRenamed("window_id", "query_id")


def points_per_polygon(spark: SparkSession, folder: str) -> DataFrame:
    """Point records in or on each polygon that the cover rectangles form together."""
    from planar.operators import coverage

    points = t.usable_points(t.load(spark, folder, t.SHEET_POINTS), "x", "y")
    return coverage.points_per_polygon(points, _union_boxes(spark, folder))


def union_components(spark: SparkSession, folder: str) -> DataFrame:
    """Each positive-area cover rectangle with the start corner of the polygon it belongs to."""
    from planar.operators import union

    boxes = _union_boxes(spark, folder)
    labelled = union.component_labels(boxes)
    pos = t.positive_area(boxes)
    return pos.join(labelled, ["xmin", "ymin", "xmax", "ymax"]).select("rect_id", "sheet", "shell_x", "shell_y")


RING_COLS = ["shell_x", "shell_y", "ring_x", "ring_y", "is_hole", "seq", "x", "y"]


def union_polygons(spark: SparkSession, folder: str) -> DataFrame:
    """Shell and hole rings of the covered region, one row per ring corner."""
    from planar.operators import union

    return union.union_rings(_union_boxes(spark, folder)).select(*RING_COLS)


def union_per_sheet(spark: SparkSession, folder: str) -> DataFrame:
    """Shell and hole rings of each sheet's covered region."""
    from planar.operators import union

    return union.union_rings(_union_boxes(spark, folder), ["sheet"]).select("sheet", *RING_COLS)


def union_holes(spark: SparkSession, folder: str) -> DataFrame:
    """Enclosed gaps of the covered region with corner count, area and owning polygon."""
    from planar.operators import union

    rings = union.union_rings(_union_boxes(spark, folder))
    return union.ring_summary(rings).where("is_hole").select(
        "ring_x", "ring_y", "shell_x", "shell_y", "corners", "area"
    )


def union_wkt(spark: SparkSession, folder: str) -> DataFrame:
    """Each polygon of the covered region as well-known text with its holes."""
    from planar.functions.formatting import wkt_point, wkt_ring
    from planar.operators import union

    rings = union.union_rings(_union_boxes(spark, folder))
    text = rings.select(
        "shell_x", "shell_y", "ring_x", "ring_y", "is_hole", "seq", wkt_point(F.col("x"), F.col("y")).alias("p")
    )
    per_ring = text.groupBy("shell_x", "shell_y", "ring_x", "ring_y", "is_hole").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("seq", "p"))), lambda s: s["p"]).alias("ps")
    ).select(
        "shell_x", "shell_y", "ring_x", "ring_y", "is_hole",
        wkt_ring(F.concat("ps", F.array(F.col("ps")[0]))).alias("ring"),
    )
    order = F.struct(F.col("is_hole"), F.col("ring_y"), F.col("ring_x"), F.col("ring"))
    per_poly = per_ring.groupBy("shell_x", "shell_y").agg(F.sort_array(F.collect_list(order)).alias("rs"))
    return per_poly.select(
        "shell_x", "shell_y",
        F.concat(F.lit("POLYGON ("), F.array_join(F.transform("rs", lambda r: r["ring"]), ", "), F.lit(")")).alias("wkt"),
    )


def export_wkt(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable cover rectangle as a well-known-text polygon, corners as stored."""
    from planar.functions.formatting import wkt_point
    from planar.functions.geometry import all_finite

    covers = t.load(spark, folder, t.COVERS).where(all_finite("x1", "y1", "x2", "y2"))
    pts = [
        wkt_point(F.col("x1"), F.col("y1")),
        wkt_point(F.col("x2"), F.col("y1")),
        wkt_point(F.col("x2"), F.col("y2")),
        wkt_point(F.col("x1"), F.col("y2")),
        wkt_point(F.col("x1"), F.col("y1")),
    ]
    return covers.select("rect_id", F.concat(F.lit("POLYGON (("), F.concat_ws(", ", *pts), F.lit("))")).alias("wkt"))
