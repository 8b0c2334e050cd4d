"""Missing areas are filled from the usual values of their place."""

from __future__ import annotations

from collections import Counter

from civicstar.operators.areas import AREA_COLUMNS, fill_areas

SCHEMA = "id int, location_street_name string, latitude double, longitude double, " + ", ".join(f"{c} string" for c in AREA_COLUMNS)


def test_fill_areas(spark):
    places = [("A ST", 42.1, -71.2), ("A ST", 42.10000001, -71.2), ("A ST", 42.2, -71.2), (None, 42.1, -71.2), ("B ST", None, None)]
    values = [None, "X", "B", None, "UNKNOWN", "B", "X"]
    rows = [(i, *places[i % 5], *[values[(i * (k + 1) + i // 5) % 7] for k in range(9)]) for i in range(60)]
    rows += rows[:6]
    expected = []
    for row in rows:
        key = (row[1], row[2] and round(row[2], 7), row[3])
        same = [r for r in rows if None not in key and (r[1], r[2] and round(r[2], 7), r[3]) == key]
        filled = list(row)
        for at in range(4, 13):
            held = Counter(r[at] for r in same if r[at] is not None)
            if row[at] is None and held:
                filled[at] = min(held, key=lambda v: (-held[v], v))
        expected.append(tuple(filled))
    silver = spark.createDataFrame(rows, SCHEMA)
    assert sorted(map(repr, map(tuple, fill_areas(silver).collect()))) == sorted(map(repr, expected))
    assert fill_areas(silver.limit(0)).count() == 0
