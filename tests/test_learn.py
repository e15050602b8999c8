import datetime as dt
import math
from collections import defaultdict

import pytest

from gridsurge.plans import reports

from . import reference as ref

CUTOFF = dt.datetime(2025, 3, 11, 17, 45)


@pytest.fixture(scope="module")
def counts(sf001):
    return ref.counts_of(ref.decoded_rows(sf001))


def test_demand_forecast_beats_cell_mean(spark, sf001, counts):
    train = defaultdict(list)
    for (w, g), (_, d) in counts.items():
        if w < CUTOFF:
            train[g].append(d)
    mean = {g: sum(v) / len(v) for g, v in train.items()}
    test = {k: d for k, (_, d) in counts.items() if k[0] >= CUTOFF}
    got = {(r.window_start, r.grid_id): r.predicted_demand for r in reports.demand_forecast(spark, sf001).collect()}
    assert set(got) == set(test)
    assert all(p >= 0 for p in got.values())
    mae = sum(abs(got[k] - d) for k, d in test.items()) / len(test)
    baseline = sum(abs(mean.get(k[1], 0.0) - d) for k, d in test.items()) / len(test)
    assert mae <= baseline


def test_surge_classifier_beats_base_rate(spark, sf001, counts):
    alerts = ref.alerts_from_counts({k: v for k, v in counts.items()})
    ten = dt.timedelta(seconds=10)
    labels = {k: 1 if (k[0] + ten, k[1]) in alerts else 0 for k in counts}
    train = [y for k, y in labels.items() if k[0] < CUTOFF]
    rate = sum(train) / len(train)
    test = {k: y for k, y in labels.items() if k[0] >= CUTOFF}
    got = {(r.window_start, r.grid_id): r.probability for r in reports.surge_classifier(spark, sf001).collect()}
    assert set(got) == set(test)

    def loss(p, y):
        p = min(max(p, 1e-6), 1 - 1e-6)
        return -(y * math.log(p) + (1 - y) * math.log(1 - p))

    model = sum(loss(got[k], y) for k, y in test.items()) / len(test)
    base = sum(loss(rate, y) for y in test.values()) / len(test)
    assert all(0.0 <= p <= 1.0 for p in got.values())
    assert model <= base


def test_request_hotspot_clusters(spark, sf001):
    rows = [r for r in ref.decoded_rows(sf001) if r["side"] == "REQUEST" and r["valid"]]
    located = [r for r in rows if not (math.isnan(r["lat"]) or math.isnan(r["lon"]))
               and -90 <= r["lat"] <= 90 and -180 <= r["lon"] <= 180 and not (r["lat"] == 0 and r["lon"] == 0)]
    got = reports.request_hotspot_clusters(spark, sf001).collect()
    assert len(got) == 8
    assert sum(r.requests for r in got) == len(located)
    lats = [r["lat"] for r in located]
    assert all(min(lats) <= r.center_lat <= max(lats) for r in got)
