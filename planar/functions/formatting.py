"""Number and geometry text formatting.

Well-known text needs each coordinate in plain decimal notation with the
fewest digits that read back as the same double.  ``Double.toString`` on the
JVM is not always shortest, so a number is rounded to ever more places until
it reads back.  Only numbers that need over 15 digits or six places go to
NumPy's shortest formatter, in Arrow batches.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def format_plain(value: float) -> str:
    """Shortest round-trip decimal digits, never an exponent, no trailing zeros."""
    if value is None or (isinstance(value, float) and np.isnan(value)):
        return None
    return np.format_float_positional(float(value), unique=True, trim="-")


@F.pandas_udf(StringType())
def _long_decimal(values: pd.Series) -> pd.Series:
    texts, given = pd.Series([None] * len(values), dtype=object), values.notna().to_numpy()
    texts[given] = [format_plain(v) for v in values[given]]
    return texts


def plain_decimal(value: Column) -> Column:
    """The shortest plain decimal of a double; null for null.

    No two decimals of up to 15 digits are the same double, so the first that reads back is the shortest.
    """
    short = [F.when(value == 0, F.regexp_replace(value.cast("string"), r"\.0$", ""))]
    for places in range(7):
        rounded = value.try_cast(f"decimal(22,{places})")
        short.append(F.when((F.abs(value) < 10.0 ** (15 - places)) & (rounded.cast("double") == value), rounded.cast("string")))
    found = F.coalesce(*short)
    return F.coalesce(found, _long_decimal(F.when(found.isNull(), value)))


def wkt_point(x: Column, y: Column) -> Column:
    """``'x y'`` for one coordinate pair."""
    from pyspark.sql import SparkSession

    from planar.session import ship_package

    ship_package(SparkSession.getActiveSession())
    return F.concat(plain_decimal(x), F.lit(" "), plain_decimal(y))


def wkt_ring(points: Column) -> Column:
    """``'(x y, x y, ...)'`` from an array of ``'x y'`` strings."""
    return F.concat(F.lit("("), F.array_join(points, ", "), F.lit(")"))
