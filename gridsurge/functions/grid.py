"""Grid cells.

A cell is named by its centre: each coordinate written with a fixed number of
decimals (two by default), rounding the shortest decimal form of the double half
away from zero, so cells are centred on multiples of 0.01 degrees and a point
belongs to the nearest centre, not the one below it. Spark's ``format_string``
uses the JVM formatter, which rounds exactly this way; NaN is written ``NaN``
and a negative value that rounds to zero keeps its sign (``-0.00``), which is a
different cell from ``0.00``. The decimal mark is always '.'.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def grid_id(lat: Column | str = "lat", lon: Column | str = "lon", decimals: int = 2) -> Column:
    """Cell name such as ``37.77,-122.42``."""
    if decimals < 0:
        raise ValueError("decimals must be >= 0")
    fmt = f"%.{decimals}f,%.{decimals}f"
    return F.format_string(fmt, lat, lon)


def cell_coordinate(grid: Column | str, index: int, scale: int) -> Column:
    """One coordinate of a cell name as an exact integer count of grid steps.

    ``37.77`` at scale 2 gives 3777 and ``-0.00`` gives 0. Text that is not a
    finite decimal (NaN, Infinity) or does not fit gives null.
    """
    col = F.col(grid) if isinstance(grid, str) else grid
    part = F.split(col, ",").getItem(index)
    value = part.try_cast(f"decimal(38,{scale})")
    return F.try_multiply(value, F.lit(10 ** scale)).try_cast("long")


def _rounded(v: Column, decimals: int):
    r = F.round(v, decimals)
    # A value that rounds to zero from below prints as -0.00: remember the sign.
    negative = (r == 0) & v.cast("string").startswith("-")
    return r, negative


def cell_key(lat: Column | str = "lat", lon: Column | str = "lon", decimals: int = 2) -> Column:
    """The cell as a numeric key: struct<y, x, neg_y, neg_x>.

    ``round`` rounds the shortest decimal form half up, exactly as the cell
    name does, so two points share a key exactly when they share a name; the
    flags keep ``-0.00`` apart from ``0.00``. Grouping on this key instead of
    the name moves the text formatting from every event to every group.
    """
    la = F.col(lat) if isinstance(lat, str) else lat
    lo = F.col(lon) if isinstance(lon, str) else lon
    y, ny = _rounded(la, decimals)
    x, nx = _rounded(lo, decimals)
    return F.struct(y.alias("y"), x.alias("x"), ny.alias("neg_y"), nx.alias("neg_x"))


def cell_name(key: Column | str, decimals: int = 2) -> Column:
    """The cell name of a key made by ``cell_key``; null for a null key."""
    k = F.col(key) if isinstance(key, str) else key
    fmt = f"%.{decimals}f"

    def part(value: str, negative: str) -> Column:
        text = F.format_string(fmt, k[value])
        return F.when(k[negative], F.concat(F.lit("-"), text)).otherwise(text)

    return F.when(k.isNotNull(), F.concat(part("y", "neg_y"), F.lit(","), part("x", "neg_x")))
