"""Rolling years from monthly summaries against exact figures of the facts."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

from civicstar.plans import rolling as R
from civicstar.plans import star
from civicstar.sources.tables import Warehouse, new_run_dir


def month_number(day):
    return day.year * 12 + day.month - 1


def test_rolling_year_within_the_error_of_its_sketches(spark, sf_mid):
    requests = R.department_requests(spark, sf_mid)
    hours = star.hours_between(star.open_time(), requests["close_date"]).alias("hours")
    windows = defaultdict(list)
    rows = requests.select("department", "open_date", "location_key", hours).collect()
    last = max(month_number(r.open_date) for r in rows)
    for r in rows:
        for month in range(month_number(r.open_date), min(month_number(r.open_date) + 11, last) + 1):
            windows[r.department, month].append(r)
    got = R.rolling_year_by_department(spark, sf_mid).collect()
    assert len(got) == len(windows)
    for r in got:
        held = windows[r.department, month_number(r.month)]
        places = len({h.location_key for h in held} - {-1})
        assert r.month.day == 1 and r.requests == len(held)
        assert abs(r.locations - places) <= math.ceil(0.05 * places)
        closed = sorted(h.hours for h in held if h.hours is not None)
        for q, value in ((0.5, r.p50_hours), (0.9, r.p90_hours)):
            if not closed:
                assert value is None
                continue
            low, high = max(1, math.floor((q - 0.01) * len(closed))), min(len(closed), math.ceil((q + 0.01) * len(closed)))
            assert closed[low - 1] <= value <= closed[high - 1]


def test_a_new_month_leaves_earlier_summaries(spark, sf_small):
    requests = R.department_requests(spark, sf_small)
    wh = Warehouse(new_run_dir(spark, "t-rolling"))
    since = dt.date(2020, 3, 1)
    R.update_summaries(spark, wh, requests.where("open_date < '2020-03-01'"))
    # Without facts before that month, the update can only have them from the stored summaries.
    stepwise = R.rolling_year(R.update_summaries(spark, wh, requests.where("open_date >= '2020-03-01'"), since))
    whole = R.rolling_year_by_department(spark, sf_small)
    columns = ["department", "month", "requests", "locations"]
    assert sorted(stepwise.select(columns).collect()) == sorted(whole.select(columns).collect())
    empty = R.update_summaries(spark, Warehouse(new_run_dir(spark, "t-rolling")), requests.limit(0))
    assert R.rolling_year(empty).count() == 0
