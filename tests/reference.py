"""Plain-Python statement of the decoding and counting rules, row by row.

Slow and single-process on purpose: it is the brute-force version the Spark
plans are checked against on the test tables.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq

NUMERIC = re.compile(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$|^\s*[+-]?NaN\s*$")
FIRE = "\U0001F525"


def _reject_constant(name):
    raise ValueError(name)


DECODER = json.JSONDecoder(parse_constant=_reject_constant)


def payload_text(value: bytes | None) -> str | None:
    return None if value is None else value.decode("utf-8", errors="replace")


def parse(text: str | None):
    """(ok, root) with trailing text ignored; ok is False when not standard JSON."""
    if text is None:
        return False, None
    stripped = text.lstrip(" \t\n\r")
    try:
        root, _ = DECODER.raw_decode(stripped)
    except (ValueError, RecursionError):
        return False, None
    return True, root


def coerce(x) -> float:
    if isinstance(x, bool):
        return 1.0 if x else 0.0
    if isinstance(x, (int, float)):
        return float(x)
    if isinstance(x, str):
        return float(x.strip()) if NUMERIC.match(x) else 0.0
    return 0.0


def decode(value: bytes | None):
    """(valid, lat, lon, reason, root)."""
    if value is None:
        return False, None, None, "null_value", None
    ok, root = parse(payload_text(value))
    if not ok:
        return False, None, None, "not_json", None
    if not isinstance(root, dict):
        return False, None, None, "not_object", root
    if "lat" not in root:
        return False, None, None, "missing_lat", root
    if "lon" not in root:
        return False, None, None, "missing_lon", root
    return True, coerce(root["lat"]), coerce(root["lon"]), None, root


def fmt(x: float, decimals: int = 2) -> str:
    if math.isnan(x):
        return "NaN"
    if math.isinf(x):
        return "Infinity" if x > 0 else "-Infinity"
    q = Decimal(repr(x)).quantize(Decimal(1).scaleb(-decimals), rounding=ROUND_HALF_UP)
    return f"{q:f}"


def grid(lat: float, lon: float, decimals: int = 2) -> str:
    return f"{fmt(lat, decimals)},{fmt(lon, decimals)}"


def json_int(root, key):
    if isinstance(root, dict):
        v = root.get(key)
        if isinstance(v, int) and not isinstance(v, bool) and -(2 ** 63) <= v < 2 ** 63:
            return v
    return None


def load(tables_dir: str, name: str):
    """Rows of a topic table, with arrival_ts as a naive UTC datetime like Spark returns."""
    cols = ["topic", "topic_partition", "record_offset", "value", "arrival_ts"]
    rows = pq.read_table(f"{tables_dir}/{name}.parquet", columns=cols).to_pylist()
    for row in rows:
        row["arrival_ts"] = row["arrival_ts"].astimezone(dt.timezone.utc).replace(tzinfo=None)
    return rows


def window_start(ts: dt.datetime, seconds: int = 10) -> dt.datetime:
    epoch = dt.datetime(1970, 1, 1)
    micros = (ts - epoch) // dt.timedelta(microseconds=1)
    return epoch + dt.timedelta(microseconds=micros - micros % (seconds * 1_000_000))


def supply_demand(tables_dir: str, decimals: int = 2, seconds: int = 10):
    """{(window_start, grid_id): [supply, demand]}."""
    counts: dict = {}
    for name, side in (("driver_pings", 0), ("ride_requests", 1)):
        for row in load(tables_dir, name):
            valid, lat, lon, _, _ = decode(row["value"])
            if not valid:
                continue
            key = (window_start(row["arrival_ts"], seconds), grid(lat, lon, decimals))
            counts.setdefault(key, [0, 0])[side] += 1
    return counts


def java_one_decimal(x: float) -> str:
    return fmt(x, 1)


def surge_alerts(tables_dir: str, decimals: int = 2, seconds: int = 10):
    """{(window_start, grid_id): (demand, supply, multiplier, message)}."""
    out = {}
    for key, (supply, demand) in supply_demand(tables_dir, decimals, seconds).items():
        if demand > 0 and demand > supply * 1.5:
            m = min(3.0, 1.0 + demand / max(1, supply))
            msg = (f"{FIRE} SURGE DETECTED in Grid [{key[1]}]! Demand: {demand}, Supply: {supply}, "
                   f"Multiplier: {java_one_decimal(m)}x")
            out[key] = (demand, supply, m, msg)
    return out


def reasons(tables_dir: str) -> Counter:
    c = Counter()
    for name in ("driver_pings", "ride_requests"):
        for row in load(tables_dir, name):
            c[(row["topic"], decode(row["value"])[3])] += 1
    return c


def decoded_rows(tables_dir: str):
    """Every record of both tables with its decode: dicts with side, valid, lat, lon, grid, root."""
    out = []
    for name, side in (("driver_pings", "DRIVER"), ("ride_requests", "REQUEST")):
        for row in load(tables_dir, name):
            valid, lat, lon, reason, root = decode(row["value"])
            out.append({**row, "side": side, "valid": valid, "lat": lat, "lon": lon, "reason": reason,
                        "root": root, "grid": grid(lat, lon) if valid else None,
                        "window": window_start(row["arrival_ts"])})
    return out


def alerts_from_counts(counts: dict):
    out = {}
    for key, (supply, demand) in counts.items():
        if demand > 0 and demand > supply * 1.5:
            m = min(3.0, 1.0 + demand / max(1, supply))
            msg = (f"{FIRE} SURGE DETECTED in Grid [{key[1]}]! Demand: {demand}, Supply: {supply}, "
                   f"Multiplier: {java_one_decimal(m)}x")
            out[key] = (demand, supply, m, msg)
    return out


def counts_of(rows, key=lambda r: (r["window"], r["grid"])):
    counts: dict = {}
    for r in rows:
        if r["valid"]:
            c = counts.setdefault(key(r), [0, 0])
            c[0 if r["side"] == "DRIVER" else 1] += 1
    return counts


def first_deliveries(rows):
    """Earliest row per (side, partition, offset)."""
    best = {}
    for r in rows:
        k = (r["side"], r["topic_partition"], r["record_offset"])
        if k not in best or r["arrival_ts"] < best[k]["arrival_ts"]:
            best[k] = r
    return list(best.values())


def components(cells):
    """Connected groups of grid ids that touch (one 0.01 step, diagonals included)."""
    parent = {c: c for c in cells}

    def find(c):
        while parent[c] != c:
            parent[c] = parent[parent[c]]
            c = parent[c]
        return c

    coords = {}
    for c in cells:
        try:
            a, b = (Decimal(x) for x in c.split(","))
            if a.is_finite() and b.is_finite():
                coords[c] = (a, b)
        except Exception:
            pass
    items = list(coords.items())
    step = Decimal("0.01")
    for i, (c1, (a1, b1)) in enumerate(items):
        for c2, (a2, b2) in items[i + 1:]:
            if abs(a1 - a2) <= step and abs(b1 - b2) <= step:
                parent[find(c1)] = find(c2)
    groups: dict = {}
    for c in cells:
        groups.setdefault(find(c), []).append(c)
    return {c: (min(g), len(g)) for g in groups.values() for c in g}
