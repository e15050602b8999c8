"""Parameters of the surge job.

Every constant of the surge rule is a parameter here, with the standard value
as the default, so the same transforms serve the fine 0.01-degree grid and
coarser variants.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

DRIVER_TOPIC = "driver-locations"
REQUEST_TOPIC = "ride-requests"


@dataclass(frozen=True)
class SurgeParams:
    """How cells, windows and the surge rule are defined.

    grid_decimals: digits kept after the decimal point of each coordinate;
        2 gives cells of about 1.1 km.
    window_seconds: width of the epoch-aligned tumbling arrival window.
    threshold: a cell-window surges when demand > threshold * supply.
    base, cap, supply_floor: multiplier = min(cap, base + demand / max(supply_floor, supply)).
    """

    grid_decimals: int = 2
    window_seconds: int = 10
    threshold: float = 1.5
    base: float = 1.0
    cap: float = 3.0
    supply_floor: int = 1

    def with_(self, **changes) -> "SurgeParams":
        return replace(self, **changes)


@dataclass(frozen=True)
class BrokerParams:
    """Where the live job reads its two topics.

    Each topic is read by its own consumer group, and a fresh job starts at the
    latest offsets, so records produced while the job was down are skipped
    unless a checkpoint or explicit start says otherwise.
    """

    bootstrap_servers: str = "localhost:9092"
    driver_topic: str = DRIVER_TOPIC
    request_topic: str = REQUEST_TOPIC
    driver_group: str = "surge-engine-drivers"
    request_group: str = "surge-engine-requests"
    starting_offsets: str = "latest"


DEFAULT_PARAMS = SurgeParams()
COARSE_PARAMS = SurgeParams(grid_decimals=1, window_seconds=60)
