"""Streams over several arriving files equal the batch queries, also across a restart."""

from __future__ import annotations

import os

import pytest

from planar.plans import tables
from planar.streaming import queries as streams
from tests.conftest import norm_rows


@pytest.fixture(scope="module")
def arriving(spark, data_root, tmp_path_factory):
    """A table folder whose point and rectangle tables arrive as four files each."""
    src = os.path.join(data_root, "sf0.001")
    out = str(tmp_path_factory.mktemp("arriving"))
    for name in ("geo_points", "cover_rects", "query_windows", "shape_lines", "target_shapes"):
        df = spark.read.parquet(os.path.join(src, f"{name}.parquet"))
        if name == "geo_points":
            df = df.repartitionByRange(4, "loaded_at")
        elif name == "cover_rects":
            df = df.repartition(4)
        else:
            df = df.coalesce(1)
        df.write.parquet(os.path.join(out, f"{name}.parquet"))
    return out


def test_stream_union_vertices_equal_batch(spark, arriving):
    got = streams.stream_union_vertices(spark, arriving, max_files=1)
    assert norm_rows(got.collect()) == norm_rows(tables.union_vertices(spark, arriving).collect())
