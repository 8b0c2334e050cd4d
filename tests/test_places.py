"""Incidents and partial locations against plain restatements, on rows made up for the tests."""

from __future__ import annotations

import os
import random
from collections import Counter
from decimal import Decimal

from civicstar.operators.components import component_roots
from civicstar.operators.incidents import HOURS_APART, group_incidents
from civicstar.plans import places as P
from civicstar.plans import warehouse as W

HOUR = 3_600_000_000


def groups(ids, linked):
    """The smallest id that each id is connected to."""
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in linked:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {i: find(i) for i in ids}


def test_components_of_chains_and_stars(spark):
    order = list(range(300))
    random.Random(5).shuffle(order)
    links = list(zip(order, order[1:])) + [(1000, i) for i in range(1001, 1100)] + [(7, 7), (2000, 2000), (1001, 1000)]
    expected = groups({i for pair in links for i in pair}, links)
    got = {r.id: r.root for r in component_roots(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: root for i, root in expected.items() if i != root}
    assert component_roots(spark.createDataFrame([], "a long, b long")).count() == 0


def test_incidents_equal_all_pairs(spark):
    draw = random.Random(11)
    rows = []
    for i in range(700):
        y, x = (Decimal(draw.choice([0, 3, 5, 10, 14, 20, 31, 47])) / 10_000 for _ in range(2))
        # Moments around a multiple of 72 hours, some before 1970, many exactly 72 hours apart.
        rows.append((i + 1, draw.choice(["A", "B", "C"]), Decimal("42.3") + y, Decimal("-71.1") + x, draw.randrange(-40, 260) * 24 * HOUR))
    rows += [(1000 + i, "HOT", Decimal("42.3"), Decimal("-71.1"), i * HOUR) for i in range(500)]
    linked = [
        (a[0], b[0]) for k, a in enumerate(rows) for b in rows[:k]
        if a[1] == b[1] and abs(a[2] - b[2]) <= Decimal("0.001") and abs(a[3] - b[3]) <= Decimal("0.001") and abs(a[4] - b[4]) <= HOURS_APART * HOUR
    ]
    expected = groups([r[0] for r in rows], linked)
    sizes = Counter(expected.values())
    assert len(sizes) > 50
    reports = spark.createDataFrame(rows, "request_id long, type string, latitude decimal(10,7), longitude decimal(10,7), moment long")
    got = sorted(map(tuple, group_incidents(reports).collect()))
    assert got == sorted((i, root, sizes[root]) for i, root in expected.items())
    assert group_incidents(reports.limit(0)).count() == 0


def fits(partial, complete):
    return all(partial[c] == complete[c] for c in P.STREETS) and all(partial[c] in (None, complete[c]) for c in P.DETAILS)


def test_repointed_facts(spark, sf_small):
    wh = W.stored_warehouse(spark, sf_small, "t-repoint")
    W.run_load(spark, wh, os.path.join(sf_small, "intake_rows.parquet"))
    before = {r.request_id: r.asDict() for r in W.read_table(spark, wh, W.FACT).collect()}
    members = [r.asDict() for r in W.read_table(spark, wh, "dim_location").collect() if r.street_name1 != "UNKNOWN"]
    for m in members:
        m["neighborhood"] = None if m["neighborhood"] == "Not Available" else m["neighborhood"]
    whole = [m for m in members if None not in [m[c] for c in P.DETAILS]]
    fitting = {m["location_key"]: [w["location_key"] for w in whole if w["street_name1"] == m["street_name1"] and fits(m, w)] for m in members if m not in whole}
    expected = []
    for i, fact in before.items():
        old = fact["location_key"]
        if old in fitting:
            fact["location_key"] = fitting[old][0] if len(fitting[old]) == 1 else old
            expected.append((i, old, len(fitting[old]), fact["location_key"]))
    assert expected and sorted(map(tuple, P.repoint_facts(spark, wh).collect())) == sorted(expected)
    assert {r.request_id: r.asDict() for r in W.read_table(spark, wh, W.FACT).collect()} == before
    parts = wh.parts(spark, W.FACT)
    assert P.repoint_facts(spark, wh).where("location_key <> old_location_key").count() == 0
    assert wh.parts(spark, W.FACT) == parts


def test_fitting_locations_of_made_up_members(spark):
    draw = random.Random(3)
    rows = [
        (i, draw.choice("ST"), draw.choice([None, "X"]), draw.choice(["N", "M", "Not Available"]), draw.choice(["02100", "02101", None]), draw.choice([Decimal("42.1"), None]), draw.choice([Decimal("-71.1"), Decimal("-71.2"), None]))
        for i in range(80)
    ] + [(-1, "UNKNOWN", None, "Not Available", None, None, None)]
    names = ["location_key", *P.STREETS, *P.DETAILS]
    plain = [dict(zip(names, [None if v == "Not Available" else v for v in r])) for r in rows[:-1]]
    whole = [m for m in plain if None not in [m[c] for c in P.DETAILS]]
    expected = []
    for m in plain:
        if m not in whole:
            found = [w["location_key"] for w in whole if fits(m, w)]
            expected.append((m["location_key"], len(found), found[0] if len(found) == 1 else None))
    ddl = "location_key long, street_name1 string, street_name2 string, neighborhood string, zipcode string, latitude decimal(10,7), longitude decimal(10,7)"
    assert {min(n, 2) for _, n, _ in expected} == {0, 1, 2}
    assert sorted(map(tuple, P.fitting_locations(spark.createDataFrame(rows, ddl)).collect())) == sorted(expected)


def test_counted_locations_are_not_gathered_on_the_driver(spark, sf_mid):
    fitting = P.fitting_locations(spark.read.parquet(os.path.join(sf_mid, "wh_location.parquet")))
    plan = fitting._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
