"""Position tracks of drivers without GPS glitches.

A ping is judged by its neighbours and measured from the driver's sound ping before it.
Pings are looked at in blocks of time, so even a handset that floods the topic is spread
over many tasks. Only a few pings near the ends of a block depend on other blocks. They
are then put side by side per driver and looked at once more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.geo import distance_m, on_globe
from ..functions.windows import floor_to
from ..session import checkpoint_root
from .dispatch import SLICE_SECONDS

#: Seconds of one driver's pings that are looked at together.
BLOCK = SLICE_SECONDS
_COLUMNS = ["driver_id", "topic_partition", "record_offset", "arrival_ts", "lat", "lon"]


def _in_order(*by: str):
    return Window.partitionBy("driver_id", "placed", *by).orderBy("arrival_ts", "topic_partition", "record_offset")


def _fewer_around(count: int, order) -> F.Column:
    """Whether fewer than ``count`` pings come before a ping, or after it."""
    return F.lag("placed", count).over(order).isNull() | F.lead("placed", count).over(order).isNull()


def _far_off(order, most_m: float) -> F.Column:
    """Whether a ping is more than ``most_m`` metres from the median position of itself and two pings either side."""
    def median(name: str):
        values = F.sort_array(F.collect_list(name).over(order.rowsBetween(-2, 2)))
        return F.element_at(values, F.floor((F.size(values) + 1) / 2).cast("int"))

    return distance_m("lat", "lon", median("lat"), median("lon")) > most_m


def _last_sound(name: str, order) -> F.Column:
    """``name`` of the last sound ping before, as far as the pings before have been judged."""
    known = F.when(~F.col("glitch"), F.col(name)).otherwise(F.col(f"from_{name}"))
    return F.last(known, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, -1))


def split_glitches(pings: DataFrame, most_m: float = 5000.0) -> DataFrame:
    """Every ping with ``glitch``: whether its position can't be right.

    That is so off the globe, or more than ``most_m`` metres from the median position of
    the ping, the two before and the two after it (as many as there are, those off the globe left out).
    Sound pings also have ``from_lat`` and ``from_lon``, the driver's sound position before, if any.
    """
    checkpoint_root(pings.sparkSession)
    nowhere = F.lit(None).cast("double")
    block, track = _in_order("block"), _in_order()

    # Pings with fewer than two others on either side in their block stay open: glitch is null.
    rows = pings.select(*_COLUMNS, on_globe("lat", "lon").alias("placed"), floor_to("arrival_ts", BLOCK).alias("block"),
                        nowhere.alias("from_lat"), nowhere.alias("from_lon"))
    rows = rows.withColumns({
        "glitch": ~F.col("placed") | F.when(~_fewer_around(2, block), _far_off(block, most_m)),
        "near_end": _fewer_around(4, block)})
    rows = rows.withColumns({f"from_{name}": F.when(F.col("glitch").isNotNull(), _last_sound(name, block))
                             for name in ("lat", "lon")})
    # Open pings are judged with the neighbours they need, and a block's first sound ping looks further back.
    rows = rows.withColumn("again", F.col("near_end") | (~F.col("glitch") & F.col("from_lat").isNull())).select(
        *_COLUMNS, "placed", "glitch", "from_lat", "from_lon", "again").checkpoint()

    ends = rows.where("again").withColumn("glitch", F.coalesce("glitch", _far_off(track, most_m)))
    ends = ends.withColumns({f"from_{name}": F.coalesce(f"from_{name}", _last_sound(name, track)) for name in ("lat", "lon")})
    return rows.where("not again").unionByName(ends.checkpoint()).drop("placed", "again")


def driver_tracks(pings: DataFrame, most_m: float = 5000.0) -> tuple[DataFrame, DataFrame]:
    """Sound pings with the distance ``step_m`` from the driver's sound ping before, and the glitches."""
    judged = split_glitches(pings, most_m)
    step = F.when(F.col("from_lat").isNotNull(), distance_m("from_lat", "from_lon", "lat", "lon"))
    return (judged.where("not glitch").select(*_COLUMNS, step.alias("step_m")),
            judged.where("glitch").select(*_COLUMNS))
