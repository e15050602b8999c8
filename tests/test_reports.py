import datetime as dt
from collections import Counter, defaultdict

import pytest

from gridsurge.plans import core, reports

from . import reference as ref


@pytest.fixture(scope="module", params=["sf001", "odd"])
def tables(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def rows(tables):
    return ref.decoded_rows(tables)


@pytest.fixture(scope="module")
def counts(rows):
    return ref.counts_of(rows)


@pytest.fixture(scope="module")
def alerts(counts):
    return ref.alerts_from_counts(counts)


def test_top_surge_cells(spark, tables, alerts):
    per_cell = Counter(g for (_, g) in alerts)
    expected = {}
    for g, n in per_cell.items():
        rank = 1 + sum(1 for m in per_cell.values() if m > n)
        if rank <= 10:
            expected[g] = (n, rank)
    got = {r.grid_id: (r.alerts, r.rank) for r in reports.top_surge_cells(spark, tables).collect()}
    assert got == expected


def test_top_demand_cells_per_window(spark, tables, counts):
    by_window = defaultdict(dict)
    for (w, g), (s, d) in counts.items():
        if d > 0:
            by_window[w][g] = (d, s)
    expected = {}
    for w, cells in by_window.items():
        for g, (d, s) in cells.items():
            rank = 1 + sum(1 for (d2, _) in cells.values() if d2 > d)
            if rank <= 3:
                expected[(w, g)] = (d, s, rank)
    got = {(r.window_start, r.grid_id): (r.demand, r.supply, r.rank)
           for r in reports.top_demand_cells_per_window(spark, tables).collect()}
    assert got == expected


def test_multiplier_distribution(spark, tables, alerts):
    expected = Counter(ref.java_one_decimal(m) for (_, _, m, _) in alerts.values())
    got = {r.printed: r.alerts for r in reports.multiplier_distribution(spark, tables).collect()}
    assert got == expected
    assert all(p == "2.0" or "2.5" <= p <= "3.0" for p in got)


def test_surge_episodes(spark, tables, alerts):
    ten = dt.timedelta(seconds=10)
    expected = {}
    for g in {g for (_, g) in alerts}:
        starts = sorted(w for (w, g2) in alerts if g2 == g)
        episode = []
        for w in starts + [None]:
            if episode and (w is None or w != episode[-1] + ten):
                vals = [alerts[(x, g)] for x in episode]
                expected[(g, episode[0])] = (episode[-1] + ten, len(episode), max(v[2] for v in vals),
                                             sum(v[0] for v in vals), sum(v[1] for v in vals))
                episode = []
            if w is not None:
                episode.append(w)
    got = {(r.grid_id, r.episode_start): (r.episode_end, r.windows, r.peak_multiplier, r.total_demand, r.total_supply)
           for r in reports.surge_episodes(spark, tables).collect()}
    assert got == expected


def test_latest_surge_per_cell(spark, tables, alerts):
    latest = {}
    for (w, g), v in alerts.items():
        if g not in latest or w > latest[g][0]:
            latest[g] = (w, v[0], v[1], v[2])
    got = {r.grid_id: (r.window_start, r.demand, r.supply, r.multiplier)
           for r in reports.latest_surge_per_cell(spark, tables).collect()}
    assert got == latest


def test_alert_counts_per_window(spark, tables, counts, alerts):
    expected = {}
    for (w, g), (s, d) in counts.items():
        e = expected.setdefault(w, [0, 0, 0, 0, None])
        e[0] += 1
        e[1] += s
        e[2] += d
        if (w, g) in alerts:
            e[3] += 1
            m = alerts[(w, g)][2]
            e[4] = m if e[4] is None else max(e[4], m)
    got = {r.window_start: [r.active_cells, r.total_supply, r.total_demand, r.alerts, r.max_multiplier]
           for r in reports.alert_counts_per_window(spark, tables).collect()}
    assert got == expected


def test_hourly_surge_summary(spark, tables, counts, alerts):
    expected = {}
    for (w, g), (s, d) in counts.items():
        h = w.replace(minute=0, second=0, microsecond=0)
        e = expected.setdefault((h, g), [0, 0, 0, 0, None])
        e[0] += s
        e[1] += d
        e[2] += 1
        if (w, g) in alerts:
            e[3] += 1
            m = alerts[(w, g)][2]
            e[4] = m if e[4] is None else max(e[4], m)
    got = {(r.hour, r.grid_id): [r.supply, r.demand, r.windows, r.alert_windows, r.max_multiplier]
           for r in reports.hourly_surge_summary(spark, tables).collect()}
    assert got == expected


def test_cell_demand_totals(spark, tables, rows):
    per_cell = ref.counts_of(rows, key=lambda r: r["grid"])
    td = sum(d for _, d in per_cell.values())
    ts = sum(s for s, _ in per_cell.values())
    got = {r.grid_id: r for r in reports.cell_demand_totals(spark, tables).collect()}
    assert set(got) == set(per_cell)
    for g, (s, d) in per_cell.items():
        assert (got[g].demand, got[g].supply) == (d, s)
        assert got[g].demand_share == pytest.approx(d / td)
        assert got[g].supply_share == pytest.approx(s / ts)
    assert sum(r.demand_share for r in got.values()) == pytest.approx(1.0)


def test_hot_cell_clusters(spark, tables, alerts):
    by_window = defaultdict(list)
    for (w, g) in alerts:
        by_window[w].append(g)
    expected = {}
    for w, cells in by_window.items():
        for g, (cid, size) in ref.components(cells).items():
            expected[(w, g)] = (cid, size)
    got = {(r.window_start, r.grid_id): (r.cluster_id, r.cluster_size)
           for r in reports.hot_cell_clusters(spark, tables).collect()}
    assert got == expected


def test_dedup_redelivered_alerts(spark, tables, rows):
    firsts = ref.first_deliveries(rows)
    for r in firsts:
        r["window"] = ref.window_start(r["arrival_ts"])
    expected = ref.alerts_from_counts(ref.counts_of(firsts))
    got = {(r.window_start, r.grid_id): (r.demand, r.supply, r.multiplier, r.message)
           for r in reports.dedup_redelivered_alerts(spark, tables).collect()}
    assert got == expected


def test_distinct_driver_supply(spark, tables, rows):
    drivers, demand = defaultdict(set), Counter()
    for r in rows:
        if not r["valid"]:
            continue
        k = (r["window"], r["grid"])
        if r["side"] == "DRIVER":
            d = ref.json_int(r["root"], "driver_id")
            if d is not None:
                drivers[k].add(d)
        else:
            demand[k] += 1
    counts = {k: [len(drivers.get(k, ())), demand.get(k, 0)] for k in set(drivers) | set(demand)}
    expected = ref.alerts_from_counts(counts)
    got = {(r.window_start, r.grid_id): (r.demand, r.supply, r.multiplier, r.message)
           for r in reports.distinct_driver_supply(spark, tables).collect()}
    assert got == expected


def test_event_time_supply_demand(spark, tables, rows):
    epoch = dt.datetime(1970, 1, 1)
    timed = []
    for r in rows:
        ts = ref.json_int(r["root"], "timestamp") if r["valid"] else None
        if ts is not None:
            w = epoch + dt.timedelta(milliseconds=ts - ts % 10000)
            timed.append({**r, "window": w})
    expected = ref.counts_of(timed)
    got = {(r.window_start, r.grid_id): [r.supply, r.demand]
           for r in reports.event_time_supply_demand(spark, tables).collect()}
    assert got == expected


def test_group_by_cell_sums(spark, tables, rows):
    per_cell = ref.counts_of(rows, key=lambda r: r["grid"])
    got = {r.grid_id: [r.supply, r.demand] for r in core.group_by_cell(spark, tables).collect()}
    assert got == per_cell


def test_neighbourhood_pressure(spark, tables, counts, alerts):
    from decimal import Decimal

    def coords(g):
        a, b = g.split(",")
        try:
            a, b = Decimal(a), Decimal(b)
        except Exception:
            return None
        return (int(a * 100), int(b * 100)) if a.is_finite() and b.is_finite() else None

    by_place = defaultdict(lambda: [0, 0, 0])
    for (w, g), (s, d) in counts.items():
        c = coords(g)
        if c:
            e = by_place[(w, c)]
            e[0] += s
            e[1] += d
            e[2] += 1
    expected = {}
    for (w, g) in alerts:
        c = coords(g)
        if not c:
            continue
        tot = [0, 0, 0]
        for dy in (-1, 0, 1):
            for dx in (-1, 0, 1):
                e = by_place.get((w, (c[0] + dy, c[1] + dx)))
                if e:
                    tot = [tot[i] + e[i] for i in range(3)]
        expected[(w, g)] = tuple(tot)
    got = {(r.window_start, r.grid_id): (r.zone_supply, r.zone_demand, r.zone_cells)
           for r in reports.neighbourhood_pressure(spark, tables).collect()}
    assert got == expected


def test_surge_supply_response(spark, tables, counts, alerts):
    ten = dt.timedelta(seconds=10)
    windows = [w for w, _ in counts]
    first, last = min(windows), max(windows)
    usual = {}
    for (_, g), (supply, _) in counts.items():
        usual[g] = usual.get(g, 0) + supply / ((last - first) / ten + 1)
    starts = [(w, g) for w, g in alerts if (w - ten, g) not in alerts]
    expected = {}
    for offset in range(-6, 31):
        seen = [(*counts.get((w + offset * ten, g), (0, 0)), usual[g]) for w, g in starts if first <= w + offset * ten <= last]
        if seen:
            expected[offset] = (len(seen), *(pytest.approx(sum(column) / len(seen)) for column in zip(*seen)))
    got = {r.window_offset: tuple(r[1:]) for r in reports.surge_supply_response(spark, tables).collect()}
    assert got == expected
