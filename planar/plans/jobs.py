"""End-to-end jobs: text input files in, text or Parquet output folders out.

Each job has two layers:

* ``run_*(spark, lines, out)``: the job itself, on a DataFrame of input lines
  ``path, line_no, line`` (see :func:`planar.sources.lines.read_text_lines`
  to read raw files) and an output folder; returns the number of rows written.
* ``*_job(spark, folder)``: the same job over the ``shape_lines`` table of a
  table folder, writing under the shared output location; returns what it
  wrote, read back from the folder.

Outputs are written with Spark's overwrite mode, so rerunning a job after a
stop replaces the whole folder; single-file outputs are sorted by a
distributed sort and written by one final task.
"""

from __future__ import annotations

import argparse
import hashlib
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planar.functions.geometry import all_finite, box_from_corners
from planar.operators import density, filters, hull, joins, pairs, union
from planar.session import cut_lineage, shared_folder
from planar.sources import lines as line_io
from planar.sources import tables as t
from planar.sources import writers


def output_folder(spark: SparkSession, name: str, source: str) -> str:
    """Default output folder of a job: one for each name and input folder, in the shared folder."""
    return shared_folder(spark, "outputs", name, hashlib.sha1(source.encode()).hexdigest()[:12])


def read_lines_back(spark: SparkSession, path: str) -> DataFrame:
    """A single-part text output as ``line_no, line`` in file order."""
    raw = spark.read.text(path).select(F.monotonically_increasing_id().alias("_pos"), F.col("value").alias("line"))
    return joins.with_position(raw.orderBy("_pos"), "_pos").select((F.col("position") + 1).cast("int").alias("line_no"), "line")


def _xy_back(spark: SparkSession, path: str) -> DataFrame:
    back = read_lines_back(spark, path)
    parts = F.split("line", ",")
    return back.select("line_no", parts[0].cast("double").alias("x"), parts[1].cast("double").alias("y"))


# ------------------------------------------------------------- range query


def window_from_lines(lines: DataFrame) -> tuple[float, float, float, float]:
    """The range window from line 1 of the window file; fails unless it holds four numbers."""
    rows = line_io.window_line(lines).collect()
    if len(rows) != 1 or rows[0]["reason"] is not None:
        raise ValueError("the window file's first line must hold four finite numbers")
    r = rows[0]
    return (r["x1"], r["y1"], r["x2"], r["y2"])


def run_range_query(spark: SparkSession, lines: DataFrame, out: str) -> int:
    """Write the ids (as written) of the points inside the window, one per line, in one file."""
    window = window_from_lines(lines)
    pts = line_io.read_id_points(lines)
    hits = filters.range_query(pts, window)
    writers.write_ids(hits, out)
    return spark.read.text(out).count()


def range_query_job(spark: SparkSession, folder: str) -> DataFrame:
    """Range query from point and window files; the written ids."""
    out = output_folder(spark, "range_query_job", folder)
    run_range_query(spark, t.load(spark, folder, t.LINES), out)
    return spark.read.text(out).select(F.col("value").alias("id"))


def write_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Ids of the point records inside the standard window, written as one text file."""
    from planar.plans.tables import RANGE_WINDOW

    out = output_folder(spark, "write_ids", folder)
    hits = filters.range_query(t.load(spark, folder, t.POINTS), RANGE_WINDOW).select(
        F.col("point_id").cast("string").alias("id")
    )
    writers.write_ids(hits, out)
    return spark.read.text(out).select(F.col("value").alias("id"))


# ------------------------------------------------------------ spatial join


def shape_match_lists(lines: DataFrame) -> DataFrame:
    """Match lists of query lines against target lines: ``query_id, target_ids``."""
    shapes = line_io.read_shapes(lines)
    kind = line_io.path_kind("path")
    queries = shapes.where(kind == "queries").select(F.col("id").alias("window_id"), "xmin", "ymin", "xmax", "ymax")
    targets = shapes.where(kind == "targets").select(F.col("id").alias("shape_id"), "xmin", "ymin", "xmax", "ymax")
    return joins.match_lists(joins.box_join(queries, targets, "window_id", "shape_id"))


def run_spatial_join(spark: SparkSession, lines: DataFrame, out: str) -> int:
    """Write one ``query,target,...`` line per query id with a match, in numeric id order."""
    lists = shape_match_lists(lines)
    writers.write_match_lists(lists, out)
    return spark.read.text(out).count()


def spatial_join_job(spark: SparkSession, folder: str) -> DataFrame:
    """Spatial join of query and target files; the written match lines with their lists."""
    out = output_folder(spark, "spatial_join_job", folder)
    run_spatial_join(spark, t.load(spark, folder, t.LINES), out)
    back = spark.read.text(out).select(F.col("value").alias("line"))
    ids = F.split("line", ",")
    return back.select(
        ids[0].cast("bigint").alias("query_id"),
        F.transform(F.slice(ids, 2, F.size(ids) - 1), lambda s: s.cast("bigint")).alias("target_ids"),
        "line",
    )


def write_match_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Match lists of every usable window id (``NULL`` when none) as one ordered text file."""
    from planar.plans.tables import _shape_matches, _windows

    out = output_folder(spark, "write_match_lists", folder)
    lists = joins.match_lists_with_unmatched(_shape_matches(spark, folder), _windows(spark, folder))
    writers.write_match_lists(lists, out)
    return read_lines_back(spark, out)


# ------------------------------------------------------------- hull / pairs


def _xy_points(lines: DataFrame) -> DataFrame:
    return line_io.read_points(lines).select("x", "y")


def run_convex_hull(spark: SparkSession, lines: DataFrame, out: str) -> int:
    """Write the closed hull ring of the bare points as ``x,y`` lines in ring order."""
    ring = hull.closed_ring(hull.convex_hull(_xy_points(lines)))
    writers.write_points(ring, out, order_by=["seq"])
    return spark.read.text(out).count()


def convex_hull_job(spark: SparkSession, folder: str) -> DataFrame:
    """Hull of the bare point files; the written ring read back as ``seq, x, y``."""
    out = output_folder(spark, "convex_hull_job", folder)
    run_convex_hull(spark, t.load(spark, folder, t.LINES), out)
    return _xy_back(spark, out).select((F.col("line_no") - 1).alias("seq"), "x", "y")


def write_points(spark: SparkSession, folder: str) -> DataFrame:
    """Closed hull ring of all usable point records as one ``x,y`` text file."""
    out = output_folder(spark, "write_points", folder)
    ring = hull.closed_ring(hull.convex_hull(t.load(spark, folder, t.POINTS)))
    writers.write_points(ring, out, order_by=["seq"])
    return _xy_back(spark, out)


def run_closest_pair(spark: SparkSession, lines: DataFrame, out: str) -> DataFrame:
    """Write the closest pair of bare points as two ``x,y`` lines; returns the pair."""
    pair = cut_lineage(pairs.closest_pair(_xy_points(lines)), "pair")
    writers.write_pair(pair, out)
    return pair


def closest_pair_job(spark: SparkSession, folder: str) -> DataFrame:
    """Closest pair of the bare point files, written as two lines."""
    return run_closest_pair(spark, t.load(spark, folder, t.LINES), output_folder(spark, "closest_pair_job", folder))


def run_farthest_pair(spark: SparkSession, lines: DataFrame, out: str) -> DataFrame:
    """Write the farthest pair of bare points as two ``x,y`` lines; returns the pair."""
    pair = cut_lineage(pairs.farthest_pair(_xy_points(lines)), "pair")
    writers.write_pair(pair, out)
    return pair


def farthest_pair_job(spark: SparkSession, folder: str) -> DataFrame:
    """Farthest pair of the bare point files, written as two lines."""
    return run_farthest_pair(spark, t.load(spark, folder, t.LINES), output_folder(spark, "farthest_pair_job", folder))


# ------------------------------------------------------------------- union


def run_union(spark: SparkSession, lines: DataFrame, out: str) -> int:
    """Write the corners of the union of the rectangle files as ``x,y`` lines."""
    rects = line_io.read_rects(lines).select(*box_from_corners())
    corners = union.union_vertices(rects)
    writers.write_points(corners, out, single_file=False)
    return spark.read.text(out).count()


def union_job(spark: SparkSession, folder: str) -> DataFrame:
    """Union of the rectangle files; the written corners read back."""
    out = output_folder(spark, "union_job", folder)
    run_union(spark, t.load(spark, folder, t.LINES), out)
    parts = F.split("value", ",")
    return spark.read.text(out).select(parts[0].cast("double").alias("x"), parts[1].cast("double").alias("y"))


# -------------------------------------------------------------- quarantine


def quarantine_bad_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every rejected input line with its reason, written to a quarantine table."""
    out = output_folder(spark, "quarantine_bad_lines", folder)
    line_io.rejected_lines(t.load(spark, folder, t.LINES)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def quarantine_bad_points(spark: SparkSession, folder: str) -> DataFrame:
    """Point records with a missing or non-finite coordinate, written to their own table."""
    out = output_folder(spark, "quarantine_bad_points", folder)
    filters.quarantine_points(t.load(spark, folder, t.POINTS)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def quarantine_bad_boxes(spark: SparkSession, folder: str) -> DataFrame:
    """Targets, windows and cover rectangles that cannot form a point or box, written to a table."""
    out = output_folder(spark, "quarantine_bad_boxes", folder)
    filters.quarantine_boxes(
        t.load(spark, folder, t.TARGETS), t.load(spark, folder, t.WINDOWS), t.load(spark, folder, t.COVERS)
    ).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


# ------------------------------------------------------------- point index

#: Rows in a cell, and in the files of an area, before it is split.
CELL_ROWS, AREA_ROWS = 10_000, 1_000_000


def index_points(points: DataFrame, out: str, cell_rows: int = CELL_ROWS, area_rows: int = AREA_ROWS) -> None:
    """Write usable point rows to ``out/points``, by place, and the table of their cells to ``out/cells``.

    Neighbouring cells share an area, which is a folder of files sorted by cell.  A rerun
    replaces both tables.  All columns are kept.
    """
    usable = points.where(all_finite("x", "y")).withColumn("cell", density.deepest_cell("x", "y"))
    counts = density.cell_counts(usable, min(cell_rows, area_rows))
    areas = density.final_cells(counts, area_rows)
    cells = cut_lineage(density.within(density.final_cells(counts, cell_rows), areas, "area"), "cells")
    size = cells.groupBy("area").agg(F.sum("n").alias("area_rows"))
    name = F.concat_ws("-", "area.level", "area.cx", "area.cy")
    cells = cells.join(size, "area").select("cell", F.struct(name.alias("area"), "area_rows").alias("into"))

    placed = density.within(usable, cells, "_cell").drop("cell").withColumnRenamed("_cell", "cell").join(cells, "cell")
    # An area that cannot be split has as many tasks as it needs.
    part = F.pmod(F.xxhash64(*points.columns), F.ceil(F.col("into.area_rows") / area_rows))
    stored = placed.select(*points.columns, "cell", F.col("into.area").alias("area"), part.alias("_part"))
    stored = stored.repartition("area", "_part").sortWithinPartitions("area", "cell").drop("_part")
    folders = [] if cells.isEmpty() else ["area"]  # without any folder, nothing would tell the columns
    stored.write.mode("overwrite").partitionBy(*folders).parquet(f"{out}/points")

    box = [f(c).alias(n) for f, c, n in ((F.min, "x", "xmin"), (F.min, "y", "ymin"), (F.max, "x", "xmax"), (F.max, "y", "ymax"))]
    written = points.sparkSession.read.parquet(f"{out}/points")
    table = written.groupBy("area", "cell").agg(F.count("*").alias("point_rows"), *box)
    table.write.mode("overwrite").parquet(f"{out}/cells")


def indexed_range_query(spark: SparkSession, out: str, window: tuple[float, float, float, float]) -> DataFrame:
    """Rows of an index that lie in a window, boundary included; areas without such a cell are not read."""
    x1, y1, x2, y2 = window
    xmin, xmax, ymin, ymax = min(x1, x2), max(x1, x2), min(y1, y2), max(y1, y2)
    cells = spark.read.parquet(f"{out}/cells").where(
        (F.col("xmin") <= xmax) & (F.col("xmax") >= xmin) & (F.col("ymin") <= ymax) & (F.col("ymax") >= ymin)
    )
    hits = filters.range_query(spark.read.parquet(f"{out}/points"), window)
    return hits.join(cells.select("area").distinct(), "area", "left_semi").drop("area", "cell")


def index_points_job(spark: SparkSession, folder: str) -> DataFrame:
    """Store the point records by place, for later range queries; the table of their cells."""
    out = output_folder(spark, "index_points_job", folder)
    index_points(t.load(spark, folder, t.POINTS), out)
    return spark.read.parquet(f"{out}/cells").select(
        "cell.level",
        density.corner("cx").alias("cell_x"),
        density.corner("cy").alias("cell_y"),
        "point_rows", "xmin", "ymin", "xmax", "ymax",
    )


# --------------------------------------------------------------- batch run


def run_batch(spark: SparkSession, lines: DataFrame, out_root: str, with_closest: bool) -> DataFrame:
    """Closest pair (when asked), then union, range query and farthest pair, in one session.

    Each job writes its own folder under ``out_root``; rerunning after a stop
    rewrites every folder completely.  Returns ``job, rows_written``.
    """
    lines = lines.persist()
    done = []
    if with_closest:
        run_closest_pair(spark, lines, f"{out_root}/closest")
        done.append(("closest_pair_job", spark.read.text(f"{out_root}/closest").count()))
    done.append(("union_job", run_union(spark, lines, f"{out_root}/union")))
    done.append(("range_query_job", run_range_query(spark, lines, f"{out_root}/range")))
    run_farthest_pair(spark, lines, f"{out_root}/farthest")
    done.append(("farthest_pair_job", spark.read.text(f"{out_root}/farthest").count()))
    lines.unpersist()
    return spark.createDataFrame(done, "job string, rows_written bigint")


def batch_run(spark: SparkSession, folder: str, with_closest: bool = True) -> DataFrame:
    """The batch run over the ``shape_lines`` table of a folder."""
    return run_batch(spark, t.load(spark, folder, t.LINES), output_folder(spark, "batch_run", folder), with_closest)


# -------------------------------------------------------- jobs on text files

#: Each job by name: it reads input lines and writes one output folder.
JOBS = {
    "closest_pair_job": run_closest_pair,
    "farthest_pair_job": run_farthest_pair,
    "convex_hull_job": run_convex_hull,
    "union_job": run_union,
    "range_query_job": run_range_query,
    "spatial_join_job": run_spatial_join,
}

#: Jobs that write ids or lists, where the others write ``x,y`` lines; and those whose line order is free.
TEXT_JOBS, UNORDERED_JOBS = {"range_query_job", "spatial_join_job"}, {"union_job", "range_query_job"}


def run_text_files(spark: SparkSession, source: str, out_root: str, names: list[str] | None = None) -> None:
    """Run jobs by name on a folder of text files; each replaces its own folder under ``out_root``."""
    lines = line_io.read_text_lines(spark, source, root=source).persist()
    for name in names or JOBS:
        JOBS[name](spark, lines, f"{out_root}/{name}")
    lines.unpersist()


def written_lines(spark: SparkSession, out_root: str) -> DataFrame:
    """What the jobs wrote: ``job, line_no, text, x, y``, with numbers where a job writes coordinates."""
    parts = []
    for name in JOBS:
        if name in UNORDERED_JOBS:
            lines = spark.read.text(f"{out_root}/{name}").select(F.lit(None).cast("int").alias("line_no"), F.col("value").alias("line"))
        else:
            lines = read_lines_back(spark, f"{out_root}/{name}")
        fields = F.split("line", ",")
        is_text = F.lit(name in TEXT_JOBS)
        parts.append(lines.select(
            F.lit(name).alias("job"), "line_no", F.when(is_text, F.col("line")).alias("text"),
            *(F.when(~is_text, F.try_element_at(fields, F.lit(i)).try_cast("double")).alias(axis) for i, axis in ((1, "x"), (2, "y"))),
        ))
    return reduce(DataFrame.unionByName, parts)


def main(argv: list[str] | None = None) -> None:
    """``python -m planar.plans.jobs INPUT OUTPUT [--with-closest] [--job NAME ...]`` over raw text files."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("input", help="folder holding targets/, queries/, points/, xy/, rects/, window/")
    parser.add_argument("output", help="folder receiving an output folder per job")
    parser.add_argument("--with-closest", action="store_true", help="start the batch run with the closest pair")
    parser.add_argument("--job", action="append", choices=JOBS, help="run these jobs instead of the batch run")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("planar-batch").getOrCreate()
    if args.job:
        run_text_files(spark, args.input, args.output, args.job)
    else:
        lines = line_io.read_text_lines(spark, args.input, root=args.input)
        run_batch(spark, lines, args.output, args.with_closest).show()


if __name__ == "__main__":
    main()
