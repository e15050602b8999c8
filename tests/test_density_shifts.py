import datetime as dt
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from gridsurge.operators.shifts import best_cuts, demand_change_points
from gridsurge.plans import core, reports

from . import reference as ref


@pytest.mark.parametrize("name", ["sf001", "odd"])
def test_adaptive_cells_equal_recursive_splitting(spark, request, name):
    tables = request.getfixturevalue(name)
    points = [(r["lat"], r["lon"], r["side"]) for r in ref.decoded_rows(tables)
              if r["valid"] and math.isfinite(r["lat"]) and math.isfinite(r["lon"])]
    expected, todo = {}, [(0, points)]
    while todo:
        level, own = todo.pop()
        cells = defaultdict(list)
        for p in own:
            cells[math.floor(p[0] * 2 ** level) / 2 ** level, math.floor(p[1] * 2 ** level) / 2 ** level].append(p)
        for corner, held in cells.items():
            if len(held) > 500 and level < 10:
                todo.append((level + 1, held))
            else:
                sides = Counter(p[2] for p in held)
                expected[level, *corner] = sides["DRIVER"], sides["REQUEST"]
    got = reports.adaptive_cells(spark, tables).collect()
    assert {tuple(r[:3]): tuple(r[3:]) for r in got} == expected and len(got) == len(expected)
    assert len({level for level, *_ in expected}) > 2


def cost(series, cuts, factor=3.0):
    bounds = [0, *cuts, len(series)]
    total = factor * math.log(len(series)) * len(cuts)
    for a, b in zip(bounds, bounds[1:]):
        s = sum(series[a:b])
        total += 2 * s * math.log((b - a) / s) if s else 0
    return total


def least_cost(series):
    """By trying every last cut before every window."""
    best = [-3 * math.log(len(series))]
    sums = np.append(0, np.cumsum(series))
    for b in range(1, len(series) + 1):
        best.append(min(best[a] + 3 * math.log(len(series)) + (
            2 * (s := int(sums[b] - sums[a])) * math.log((b - a) / s) if sums[b] > sums[a] else 0) for a in range(b)))
    return best[-1]


def test_cuts_cost_least():
    rng = random.Random(9)
    found = 0
    for _ in range(150):
        series = []
        for _ in range(rng.randrange(1, 5)):
            series += [sum(rng.random() < rate for _ in range(20)) for rate in [rng.choice([0, 0.01, 0.05, 0.3, 0.9])]
                       for _ in range(rng.randrange(1, 60))]
        at = np.flatnonzero(series)
        if len(at):
            cuts = best_cuts(at, np.array(series)[at], len(series), 3 * math.log(len(series)))
            found += len(cuts)
            assert math.isclose(cost(series, cuts), least_cost(series), abs_tol=1e-6)
    assert found > 50


def test_stored_demand_is_cut_at_the_least_cost(spark, sf001):
    counts = ref.supply_demand(sf001)
    first, last = min(w for w, _ in counts), max(w for w, _ in counts)
    series = defaultdict(lambda: [0] * ((last - first) // dt.timedelta(seconds=10) + 1))
    for (window, cell), (_, demand) in counts.items():
        series[cell][(window - first) // dt.timedelta(seconds=10)] = demand
    cuts = defaultdict(list)
    for r in reports.demand_change_points(spark, sf001).collect():
        cuts[r.grid_id].append(((r.change_start - first) // dt.timedelta(seconds=10), r.mean_before, r.mean_after))
    assert cuts
    busiest = sorted(series, key=lambda c: -sum(series[c]))[:12]
    for cell in {*cuts, *busiest}:
        own = sorted(cuts.get(cell, []))
        places = [c[0] for c in own]
        assert math.isclose(cost(series[cell], places), least_cost(series[cell]), abs_tol=1e-6)
        for before, (at, left, right), after in zip([0, *places], own, [*places[1:], len(series[cell])]):
            assert math.isclose(left, np.mean(series[cell][before:at])) and math.isclose(right, np.mean(series[cell][at:after]))


def test_planted_shift_and_steady_cells(spark):
    start = dt.datetime(2025, 3, 11, 17)
    rows = [(start + dt.timedelta(seconds=10 * i), cell, d) for i in range(200)
            for cell, d in (("steady", 3), ("shift", 1 if i < 120 else 6), ("quiet", 0))]
    frame = spark.createDataFrame(rows, "window_start timestamp, grid_id string, demand long")
    assert [tuple(r) for r in demand_change_points(frame).collect()] == [("shift", start + dt.timedelta(seconds=1200), 1.0, 6.0)]
    assert demand_change_points(frame.limit(0)).count() == 0
