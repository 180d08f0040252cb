"""Column expressions for points and boxes.

All predicates are closed (boundaries count) and exact: no epsilon is added to
any comparison.  They compile to plain Catalyst expressions, so filters on
literal windows reach the Parquet scan as pushed filters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INF = float("inf")


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_finite(c) -> Column:
    """True when the value is non-null, not NaN and not infinite."""
    c = col(c)
    return c.isNotNull() & ~F.isnan(c) & (c != F.lit(INF)) & (c != F.lit(-INF))


def all_finite(*cols) -> Column:
    cond = is_finite(cols[0])
    for c in cols[1:]:
        cond = cond & is_finite(c)
    return cond


def bad_reason(*cols) -> Column:
    """'null' when any column is null, 'not_finite' when any is NaN or infinite."""
    any_null = F.lit(False)
    for c in cols:
        any_null = any_null | col(c).isNull()
    return F.when(any_null, F.lit("null")).when(~all_finite(*cols), F.lit("not_finite"))


def box_from_corners(x1="x1", y1="y1", x2="x2", y2="y2") -> list[Column]:
    """``xmin, ymin, xmax, ymax`` from any two opposite corners."""
    return [
        F.least(col(x1), col(x2)).alias("xmin"),
        F.least(col(y1), col(y2)).alias("ymin"),
        F.greatest(col(x1), col(x2)).alias("xmax"),
        F.greatest(col(y1), col(y2)).alias("ymax"),
    ]


def point_in_box(x, y, xmin, ymin, xmax, ymax) -> Column:
    """Closed containment of a point in a box."""
    x, y = col(x), col(y)
    return (x >= col(xmin)) & (x <= col(xmax)) & (y >= col(ymin)) & (y <= col(ymax))


def boxes_meet(a: tuple, b: tuple) -> Column:
    """Closed boxes share at least one point; touching counts."""
    axmin, aymin, axmax, aymax = map(col, a)
    bxmin, bymin, bxmax, bymax = map(col, b)
    return (axmin <= bxmax) & (bxmin <= axmax) & (aymin <= bymax) & (bymin <= aymax)


def squared_distance(x1, y1, x2, y2) -> Column:
    dx = col(x2) - col(x1)
    dy = col(y2) - col(y1)
    return dx * dx + dy * dy


def distance(x1="x1", y1="y1", x2="x2", y2="y2") -> Column:
    """Euclidean distance written as ``sqrt(dx*dx + dy*dy)``."""
    return F.sqrt(squared_distance(x1, y1, x2, y2))


def with_exact_square(pairs: DataFrame, name: str = "square") -> DataFrame:
    """``pairs`` of ``x1, y1, x2, y2`` with the squared distance as two doubles, ``high`` and ``low``.

    ``low`` is what ``high`` lacks, so their order is that of the distances to about 31
    digits, where a rounded root would call many distances equal.  Built step by step, from
    sums and products whose rounding errors are doubles too.
    """
    c = F.col

    def total(df: DataFrame, a: str, b: str, out: str) -> DataFrame:
        df = df.withColumn(f"_{out}", c(a) + c(b))
        df = df.withColumn("_part", c(f"_{out}") - c(a))
        return df.withColumn(f"_{out}_low", (c(a) - (c(f"_{out}") - c("_part"))) + (c(b) - c("_part")))

    def squared(df: DataFrame, a: str) -> DataFrame:
        df = df.withColumn("_scaled", c(a) * 134217729.0)
        df = df.withColumn("_top", c("_scaled") - (c("_scaled") - c(a))).withColumn("_rest", c(a) - c("_top"))
        df = df.withColumn(f"{a}_2", c(a) * c(a))
        error = ((c("_top") * c("_top") - c(f"{a}_2")) + 2 * c("_top") * c("_rest")) + c("_rest") * c("_rest")
        return df.withColumn(f"{a}_2_low", error + 2 * c(a) * c(f"{a}_low") + c(f"{a}_low") * c(f"{a}_low"))

    df = pairs.withColumns({"_x1": -c("x1"), "_y1": -c("y1")})
    df = squared(squared(total(total(df, "x2", "_x1", "dx"), "y2", "_y1", "dy"), "_dx"), "_dy")
    df = total(df, "_dx_2", "_dy_2", "sum")
    df = df.withColumn("_low", c("_sum_low") + (c("_dx_2_low") + c("_dy_2_low")))
    df = total(df, "_sum", "_low", "all")
    return df.select(*pairs.columns, F.struct(c("_all").alias("high"), c("_all_low").alias("low")).alias(name))


def normalize_zero(c) -> Column:
    """Map -0.0 to 0.0 so that equal locations compare and group as one."""
    c = col(c)
    return F.when(c == F.lit(0.0), F.lit(0.0)).otherwise(c)
