"""Structured Streaming queries over arriving point, rectangle and line files.

Sources are file streams (a folder that receives Parquet files, or a glob).
Every query keeps its checkpoint and its output in the shared folder, so a
restart resumes from the last committed batch:

* **Stateless** queries (range filter, geofencing join, ingestion,
  quarantine split) append to Parquet file sinks, which commit exactly once.
* **Aggregations** (counts per window) keep their state in the state store
  and rewrite a small result table each batch.
* **Geometric state** (hull, closest pair, union corners) is kept in
  ``foreachBatch`` tables versioned by batch id: batch ``n`` reads version
  ``n - 1`` and writes version ``n``, so replaying a batch after a stop
  rewrites the same version and never counts anything twice.

The ``(spark, folder)`` functions stream a table folder's file (as a
one-file glob), run until everything present has been processed
(``availableNow``) and return the final result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planar.functions.geometry import all_finite, normalize_zero
from planar.operators import grid, hull, union
from planar.session import cut_lineage, path_exists, shared_folder
from planar.sources import tables as t


def table_stream(spark: SparkSession, folder: str, name: str, max_files: int | None = None) -> DataFrame:
    """A file stream over table ``name`` of ``folder`` (a file or a folder of arriving files)."""
    schema = t.load(spark, folder, name).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parque[t]")


def state_paths(spark: SparkSession, query: str, source: str) -> tuple[str, str]:
    """``(data, checkpoint)`` folders of a stream, distinct per source."""
    key = hashlib.sha1(source.encode()).hexdigest()[:12]
    base = shared_folder(spark, "streams", query, key)
    return f"{base}/data", f"{base}/checkpoint"


def _append(df: DataFrame, data: str, checkpoint: str):
    return (
        df.writeStream.format("parquet")
        .option("path", data)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )


def _drain(*queries) -> None:
    for q in queries:
        q.awaitTermination()


def _usable(points: DataFrame) -> DataFrame:
    return points.where(all_finite("x", "y"))


# ------------------------------------------------------------- stateless


def geofence(points: DataFrame, windows: DataFrame, cell: float | None = None, fanout: int = grid.DEFAULT_FANOUT) -> DataFrame:
    """Stream-static join of arriving points to fixed windows: ``query_id, target_id, loaded_at``.

    Only the static side is inspected (grid levels, size check).  A window
    lives at exactly one level and a point in exactly one cell per level, so
    each (window, point) pair meets in exactly one cell.
    """
    cell = cell or grid.fitted_cell(windows)
    w = windows.select("window_id", *grid.BOX).withColumn("lvl", grid.box_level(cell, fanout))
    levels = grid.levels_in_use(w)
    wc = grid.explode_cells(w, [0], cell, fanout).select("window_id", "L", "cx", "cy", *[F.col(c).alias("w_" + c) for c in grid.BOX])
    if wc.count() <= 2_000_000:
        wc = F.broadcast(wc)
    pts = grid.point_boxes(points.select("point_id", "x", "y", "loaded_at")).withColumn("lvl", F.lit(0))
    pc = grid.explode_cells(pts, levels, cell, fanout).select("point_id", "x", "y", "loaded_at", "L", "cx", "cy")
    inside = (
        (F.col("x") >= F.col("w_xmin")) & (F.col("x") <= F.col("w_xmax"))
        & (F.col("y") >= F.col("w_ymin")) & (F.col("y") <= F.col("w_ymax"))
    )
    return pc.join(wc, ["L", "cx", "cy"]).where(inside).select(
        F.col("window_id").alias("query_id"), F.col("point_id").alias("target_id"), "loaded_at"
    )


def stream_join_points(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    """Arriving point records matched to the fixed query windows, appended per match."""
    windows = t.window_boxes(t.load(spark, folder, t.WINDOWS))
    matches = geofence(_usable(table_stream(spark, folder, t.POINTS, max_files)), windows)
    data, ckpt = state_paths(spark, "stream_join_points", folder)
    _drain(_append(matches, data, ckpt))
    return spark.read.parquet(data)


# ---------------------------------------------------------------- counts


def stream_window_counts(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    """Running count of arriving point records per window id (state-store aggregation)."""
    windows = t.window_boxes(t.load(spark, folder, t.WINDOWS))
    matches = geofence(_usable(table_stream(spark, folder, t.POINTS, max_files)), windows)
    counts = matches.groupBy("query_id").agg(F.count(F.lit(1)).alias("points"))
    data, ckpt = state_paths(spark, "stream_window_counts", folder)

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(data)

    q = (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", ckpt)
        .foreachBatch(publish)
        .trigger(availableNow=True)
        .start()
    )
    _drain(q)
    ids = windows.select(F.col("window_id").alias("query_id")).distinct()
    schema = "query_id bigint, points bigint"
    seen = spark.read.schema(schema).parquet(data) if path_exists(spark, data) else spark.createDataFrame([], schema)
    return ids.join(seen, "query_id", "left").select(
        "query_id", F.coalesce(F.col("points"), F.lit(0)).cast("bigint").alias("points")
    )


# --------------------------------------------------------- geometric state


def _versions(spark: SparkSession, data: str, schema: str) -> DataFrame:
    """All rows of a state table; none before its first batch.  Any failure to read it is an error."""
    schema = f"{schema}, v bigint"
    return spark.read.schema(schema).parquet(data) if path_exists(spark, data) else spark.createDataFrame([], schema)


def _write_version(rows: DataFrame, batch_id: int, data: str) -> None:
    """Add a batch's rows to a state table, in place of those of an earlier try of the same batch."""
    rows.withColumn("v", F.lit(batch_id).cast("bigint")).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy("v").parquet(data)


def _latest(spark: SparkSession, data: str, schema: str) -> DataFrame:
    all_v = _versions(spark, data, schema)
    last = all_v.agg(F.max("v").alias("m")).first()["m"]
    return all_v.where(F.col("v") == F.lit(last)).drop("v") if last is not None else all_v.drop("v")


def _last_version(spark: SparkSession, data: str, before: int, schema: str) -> DataFrame:
    """The newest state version older than ``before`` (batches may be numbered with gaps)."""
    all_v = _versions(spark, data, schema).where(F.col("v") < before)
    last = all_v.agg(F.max("v").alias("m")).first()["m"]
    return all_v.where(F.col("v") == F.lit(last)).drop("v") if last is not None else all_v.drop("v")


HULL_SCHEMA = "seq int, x double, y double"


def _run_hull_stream(
    spark: SparkSession, folder: str, query: str, max_files: int | None, after: Callable[[DataFrame, int], None] | None = None
) -> str:
    """Keep the hull of all points so far, one version per batch; ``after`` gets each new hull."""
    pts = _usable(table_stream(spark, folder, t.POINTS, max_files)).select("x", "y")
    data, ckpt = state_paths(spark, query, folder)

    def update(batch: DataFrame, batch_id: int) -> None:
        previous = _last_version(spark, data, batch_id, HULL_SCHEMA).select("x", "y")
        merged = cut_lineage(hull.convex_hull(batch.select("x", "y").unionByName(previous)), "hull")
        if after:
            after(merged, batch_id)
        _write_version(merged, batch_id, data)

    q = pts.writeStream.option("checkpointLocation", ckpt).foreachBatch(update).trigger(availableNow=True).start()
    _drain(q)
    return data


def stream_convex_hull(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    """Hull of all point records seen so far, updated per batch from the previous hull."""
    data = _run_hull_stream(spark, folder, "stream_convex_hull", max_files)
    return _latest(spark, data, HULL_SCHEMA)


PAIR_SCHEMA = "x1 double, y1 double, x2 double, y2 double, distance double"


CORNER_SCHEMA = "x double, y double"


def stream_union_vertices(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    """Corners of the union of all cover rectangles seen so far.

    State per batch: the tile pieces seen so far and the corner weights per
    tile.  A batch only recomputes the tiles its rectangles touch; weights of
    other tiles are carried over, and the corners are the points whose
    weights sum to non-zero.
    """
    boxes = t.cover_boxes(table_stream(spark, folder, t.COVERS, max_files)).select("xmin", "ymin", "xmax", "ymax")
    data, ckpt = state_paths(spark, "stream_union_vertices", folder)
    pieces_path, weights_path = data + "_pieces", data + "_weights"
    piece_schema = "tx bigint, ty bigint, px0 double, py0 double, px1 double, py1 double"
    weight_schema = "tx bigint, ty bigint, x double, y double, c int"

    def update(batch: DataFrame, batch_id: int) -> None:
        new_pieces = union.tile_pieces(batch)
        old_pieces = _versions(spark, pieces_path, piece_schema).where(F.col("v") < batch_id).drop("v")
        touched = new_pieces.select("tx", "ty").distinct()
        work = old_pieces.join(touched, ["tx", "ty"], "left_semi").unionByName(new_pieces)
        fresh = union.tile_weights(work)
        kept = _last_version(spark, weights_path, batch_id, weight_schema).join(touched, ["tx", "ty"], "left_anti")
        weights = kept.unionByName(fresh)
        weights = cut_lineage(weights, "weights")
        corners = weights.groupBy("x", "y").agg(F.sum("c").alias("c")).where(F.col("c") != 0).select("x", "y")
        for frame, path in ((corners, data), (new_pieces, pieces_path), (weights, weights_path)):
            _write_version(frame, batch_id, path)

    q = boxes.writeStream.option("checkpointLocation", ckpt).foreachBatch(update).trigger(availableNow=True).start()
    _drain(q)
    return _latest(spark, data, CORNER_SCHEMA)
