"""Planar spatial analytics on Spark DataFrames.

Points are ``x, y`` DOUBLE columns and axis-aligned rectangles are boxes
``xmin, ymin, xmax, ymax``.  Every operator is a function from DataFrames to a
DataFrame, built from Spark's own relational operators so that Catalyst plans,
partitions and spills the work.

Sub-packages:

* ``planar.functions``  column expressions: validity, boxes, text parsing, formatting
* ``planar.sources``    table loaders, text-line readers and file writers
* ``planar.operators``  range filters, spatial joins, hulls, pairs, rectangle unions
* ``planar.plans``      table-level queries and end-to-end file jobs
* ``planar.streaming``  Structured Streaming versions of the queries
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "session"]
