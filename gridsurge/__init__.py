"""Ride-hailing surge detection on Spark: decode topic records, grid them,
count supply and demand per cell and 10-second window, and price surges."""

from .config import BrokerParams, SurgeParams

__all__ = ["BrokerParams", "SurgeParams"]
