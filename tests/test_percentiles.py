"""Lead-time percentiles: each returned value is an observed wait with the requested rank."""

import math
from collections import defaultdict

import pytest

from conftest import duck_for
from ovenbird.plans import pizza

WAITS_SQL = """
WITH lines AS (SELECT DISTINCT order_id, order_time FROM customer_orders),
runs AS (SELECT DISTINCT order_id, runner_id, pickup_time FROM runner_orders
         WHERE cancellation IS NULL OR cancellation IN ('', 'null'))
SELECT CAST(hour(l.order_time) AS BIGINT) AS hr,
       epoch_us(CAST(r.pickup_time AS TIMESTAMP)) - epoch_us(l.order_time) AS w
FROM lines l JOIN runs r ON l.order_id = r.order_id
WHERE r.pickup_time IS NOT NULL AND r.pickup_time <> 'null'
"""


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_percentiles_have_the_requested_rank(spark, sf_dir, odd_dir, which):
    path = sf_dir if which == "sf" else odd_dir
    waits = defaultdict(list)
    for hr, w in duck_for(path).sql(WAITS_SQL).fetchall():
        waits[hr].append(w)
    got = {r.hr: r for r in pizza.order_lead_time_percentiles(spark, path).collect()}
    assert set(got) == set(waits)
    for hr, values in waits.items():
        values.sort()
        assert got[hr].deliveries == len(values)
        for p, col in ((0.5, "p50_minutes"), (0.9, "p90_minutes")):
            # Exact at this size: the smallest observed wait covering the fraction p.
            expected = values[max(0, math.ceil(p * len(values)) - 1)]
            want = math.copysign(math.floor(abs(expected) * 100 / 60_000_000 + 0.5), expected) / 100
            assert getattr(got[hr], col) == pytest.approx(want, abs=1e-9)
