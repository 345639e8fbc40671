"""Shifts, conflicts, next fares, routes and monthly fits against plain loops over the trips."""

from __future__ import annotations

import math
import random
import re
import statistics
from collections import defaultdict
from datetime import datetime, timedelta
from decimal import ROUND_FLOOR, Decimal

import numpy as np
import pytest

from conftest import data_dir
from tessera.plans import catalog

HOURS = timedelta(hours=1)


def made_up_lines(spark, folder):
    """Invented trips of few drivers and taxis, so that many overlap, wait or start together."""
    rng, rows = random.Random(7), []
    for k in range(900):
        start = datetime(2024, 1, 30) + timedelta(minutes=rng.randint(0, 9000) if k % 3 else 60 * rng.randint(0, 150))
        end = start + timedelta(minutes=rng.choice([0, 5, 30, 60, 60, 1500, -5]))
        place = lambda: rng.choice(["-73.98", "-73.981", "0", "200", "x"]), lambda: rng.choice(["40.75", "40.7", "40.759", ""])
        written = [f"m{rng.randint(0, 3)}", f"d{rng.randint(0, 5)}", str(start), rng.choice([str(end)] * 9 + ["2024-02-30 00:00:00"]),
                   str(rng.choice([0, 300, 450, 900])), str(rng.choice([1, 2.5, 7])), place[0](), place[1](), place[0](), place[1](), "CSH",
                   str(rng.choice([6, 12.5, 30, 400])), "1", "0", "0", "0", rng.choice(["10", "7.5", "", "-3"])]
        rows.append((f"f{k % 4}", k, datetime(2024, 3, 1 + k % 4), ",".join(written)))
    rows += rows[:50]
    spark.createDataFrame(rows, "file_name string, line_no long, ingest_ts timestamp_ntz, value string").write.parquet(f"{folder}/trip_lines.parquet")


@pytest.fixture(scope="module", params=["made up", "odd", "sf0.001"])
def tables(request, spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("trips")) if request.param == "made up" else data_dir(request.param)
    if request.param == "made up":
        made_up_lines(spark, folder)
    return folder, [r.asDict() for r in catalog.upsert_trips(spark, folder).collect()]


def moment(text):
    try:
        return datetime.strptime(text, "%Y-%m-%d %H:%M:%S") if re.fullmatch(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", text, re.A) else None
    except ValueError:
        return None


def timed(trips):
    rows = [t | {"start": moment(t["pickup_datetime"]), "end": moment(t["dropoff_datetime"])} for t in trips]
    return [t for t in rows if t["start"] and t["end"] and t["end"] >= t["start"]]


def same(found, want):
    """Equal rows by their first columns, numbers as good as equal."""
    found, want = ({tuple(r)[:k]: tuple(r)[k:] for r in rows} for rows, k in ((found, want[0]), (want[1], want[0])))
    assert found.keys() == want.keys()
    for key, values in want.items():
        for a, b in zip(found[key], values, strict=True):
            assert a == b or (a is not None and b is not None and math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-7)), (key, found[key], values)


def test_driver_shifts(spark, tables):
    by_driver, want = defaultdict(list), []
    for t in timed(tables[1]):
        by_driver[t["driver_id"]].append(t)
    for driver, trips in by_driver.items():
        shifts = []
        for t in sorted(trips, key=lambda t: t["start"]):
            ends = [o["end"] for o in trips if o["start"] < t["start"]]
            opens = not ends or t["start"] - max(ends) > 6 * HOURS
            if opens and not (shifts and shifts[-1][0]["start"] == t["start"]):
                shifts.append([])
            shifts[-1].append(t)
        for s in shifts:
            totals, start, end = [t["total_amount"] for t in s if t["total_amount"] is not None], s[0]["start"], max(t["end"] for t in s)
            total = sum(totals) if totals else None
            want.append((driver, start, end, len(s), total, total / ((end - start) / HOURS) if totals and end > start else None))
    same(catalog.driver_shifts(spark, tables[0]).collect(), (2, want))


def test_trip_conflicts(spark, tables):
    trips, groups, want = [t for t in timed(tables[1]) if t["end"] > t["start"]], defaultdict(list), []
    for t in trips:
        groups["m", t["medallion"]].append(t)
        groups["d", t["driver_id"]].append(t)
    for t in trips:
        n = [sum(o["start"] < t["end"] and t["start"] < o["end"] for o in groups[key]) - 1 for key in (("m", t["medallion"]), ("d", t["driver_id"]))]
        if any(n):
            want.append((t["medallion"], t["driver_id"], t["pickup_datetime"], t["dropoff_datetime"], t["file_name"], t["line_no"], *n))
    same(catalog.trip_conflicts(spark, tables[0]).collect(), (3, want))


def area(lon, lat):
    if not lon or not lat or abs(lon) > 180 or abs(lat) > 90:
        return None
    return tuple(int((Decimal(repr(v)) * 100).to_integral_value(ROUND_FLOOR)) for v in (lon, lat))


def test_next_fare_by_area(spark, tables):
    trips, by_driver, areas = timed(tables[1]), defaultdict(list), defaultdict(list)
    for t in trips:
        by_driver[t["driver_id"]].append(t)
    for t in trips:
        if place := area(t["dropoff_longitude"], t["dropoff_latitude"]):
            later = [o for o in by_driver[t["driver_id"]] if o["start"] > t["end"]]
            following = min(later, key=lambda o: (o["start"], o["medallion"]), default=None)
            areas[place].append((t, following if following and following["start"] - t["end"] <= 6 * HOURS else None))
    want = []
    for place, pairs in areas.items():
        known = [(t, o) for t, o in pairs if o]
        totals = [o["total_amount"] for _, o in known if o["total_amount"] is not None]
        want.append((*place, len(pairs), len(known), statistics.median((o["start"] - t["end"]).total_seconds() / 60 for t, o in known) if known else None,
                     sum(totals) / sum((o["end"] - t["end"]) / HOURS for t, o in known) if totals else None))
    same(catalog.next_fare_by_area(spark, tables[0]).collect(), (2, want))


def test_busiest_routes(spark, tables):
    routes, want = defaultdict(list), []
    for t in tables[1]:
        ends = [area(t[f"{end}_longitude"], t[f"{end}_latitude"]) for end in ("pickup", "dropoff")]
        if moment(t["pickup_datetime"]) and all(ends):
            routes[t["pickup_datetime"][11:13], *ends[0], *ends[1]].append(t["trip_time_in_secs"])
    for hour in {key[0] for key in routes}:
        best = sorted((-len(times), key) for key, times in routes.items() if key[0] == hour)[:10]
        for rank, (n, key) in enumerate(best, 1):
            times = [s / 60 for s in routes[key] if s is not None]
            want.append((hour, rank, *key[1:], -n, statistics.median(times) if times else None))
    same(catalog.busiest_routes(spark, tables[0]).collect(), (2, want))


def points_by_month(trips, columns):
    months = defaultdict(list)
    for t in trips:
        values = [t[c] for c in columns]
        if moment(t["pickup_datetime"]) and None not in values and 0 < values[0] < 100 and 5 < values[1] < 100 and (len(values) < 3 or values[2] > 0):
            months[t["pickup_datetime"][:7]].append(values)
    return {month: np.array(rows) for month, rows in sorted(months.items())}


def test_fare_line_backtest(spark, tables):
    want, past = [], np.zeros((0, 2))
    for month, rows in points_by_month(tables[1], ["trip_distance", "fare_amount"]).items():
        if len(set(past[:, 0])) > 1:
            slope, intercept = np.polyfit(past[:, 0], past[:, 1], 1)
            want.append((month, len(past), slope, intercept, len(rows), np.sqrt(np.mean((rows[:, 1] - slope * rows[:, 0] - intercept) ** 2))))
        else:
            want.append((month, len(past), None, None, len(rows), None))
        past = np.vstack([past, rows])
    same(catalog.fare_line_backtest(spark, tables[0]).collect(), (1, want))


def test_meter_tariff(spark, tables):
    want = []
    for month, rows in points_by_month(tables[1], ["trip_distance", "fare_amount", "trip_time_in_secs"]).items():
        inputs = np.column_stack([np.ones(len(rows)), rows[:, 0], rows[:, 2] / 60])
        prices, _, rank, _ = np.linalg.lstsq(inputs, rows[:, 1], rcond=1e-9)
        error = np.sqrt(np.mean((rows[:, 1] - inputs @ prices) ** 2))
        want.append((month, len(rows), *(prices if rank == 3 else [None] * 3), (error if error >= 1e-6 else 0.0) if rank == 3 else None))
    same(catalog.meter_tariff(spark, tables[0]).collect(), (1, want))
