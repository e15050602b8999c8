"""The surge rule, its multiplier and the alert text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..config import DEFAULT_PARAMS, SurgeParams

# The alert line: fire emoji (U+1F525), then cell, demand, supply and the
# multiplier with one decimal.
ALERT_TEMPLATE = "\U0001F525 SURGE DETECTED in Grid [%s]! Demand: %d, Supply: %d, Multiplier: %.1fx"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_surge(demand: Column | str = "demand", supply: Column | str = "supply",
             params: SurgeParams = DEFAULT_PARAMS) -> Column:
    """Demand is positive and strictly above threshold times supply."""
    d, s = _c(demand), _c(supply)
    return (d > 0) & (d.cast("double") > s.cast("double") * F.lit(float(params.threshold)))


def multiplier(demand: Column | str = "demand", supply: Column | str = "supply",
               params: SurgeParams = DEFAULT_PARAMS) -> Column:
    """min(cap, base + demand / max(floor, supply)) in double precision, unrounded."""
    d, s = _c(demand), _c(supply)
    ratio = d.cast("double") / F.greatest(F.lit(int(params.supply_floor)).cast("long"), s).cast("double")
    return F.least(F.lit(float(params.cap)), F.lit(float(params.base)) + ratio)


def alert_message(grid: Column | str = "grid_id", demand: Column | str = "demand",
                  supply: Column | str = "supply", mult: Column | str = "multiplier") -> Column:
    """The one-line alert. The multiplier keeps one decimal, rounded half away from zero."""
    return F.format_string(ALERT_TEMPLATE, _c(grid), _c(demand), _c(supply), _c(mult))


def printed_multiplier(mult: Column | str = "multiplier") -> Column:
    """The multiplier as the alert prints it, without the trailing x."""
    return F.format_string("%.1f", _c(mult))
