"""Approximate and model-based jobs against exact or held-out answers."""

from __future__ import annotations

from datetime import datetime

import math
import os

from pyspark.sql import functions as F

from closurepay.operators import area, forecast
from closurepay.plans import jobs
from conftest import data_root


def _base(name="sf0.01"):
    return os.path.join(data_root(), name)


def test_approx_distinct_within_bounds(spark):
    base = _base()
    exact = {r["StreetName"]: r["AffectedBusinesses"] for r in jobs.street_compensation(spark, base).collect()}
    approx = {r["StreetName"]: r["ApproxBusinesses"] for r in jobs.approx_affected_businesses(spark, base).collect()}
    assert approx.keys() == exact.keys()
    for street, n in exact.items():
        if n < 100:
            assert approx[street] == n
        else:
            assert abs(approx[street] - n) <= 0.05 * n


def test_quantile_ranks_within_one_percent(spark):
    base = _base()
    days = sorted(r[0] for r in jobs.business_compensation(spark, base).select("CompensatedDays").collect())
    n = len(days)
    for row in jobs.approx_compensated_days_quantiles(spark, base).collect():
        target = math.ceil(row["Quantile"] * n)
        ranks = [i + 1 for i, v in enumerate(days) if v == row["Days"]]
        assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n


def test_top_streets_match_exact_counts(spark):
    base = _base()
    clean = jobs.clean_closures(spark, base)
    mentions = clean.select(F.explode(F.array_distinct(F.array("FromStreetName", "ToStreetName"))).alias("s"))
    exact = {r["s"]: r["count"] for r in mentions.groupBy("s").count().collect()}
    total = sum(exact.values())
    top = {r["StreetName"]: r["ApproxCount"] for r in jobs.approx_top_closed_streets(spark, base).collect()}
    assert len(top) == min(20, len(exact))
    for s, c in top.items():
        assert abs(c - exact[s]) <= 0.001 * total
    twentieth = sorted(exact.values(), reverse=True)[19]
    for s, c in exact.items():
        if c > twentieth + 0.001 * total:
            assert s in top


def test_components_match_union_find(spark):
    base = _base()
    result = {r["StreetName"]: (r["Component"], r["ComponentSize"])
              for r in jobs.connected_closed_streets(spark, base).collect()}
    # Brute force from the clean closures, small enough here to hold in memory.
    first_day, last_day = datetime(2023, 1, 1), datetime(2023, 12, 31)
    dated, kept = [], {}
    for r in jobs._clean_closures(spark, base).collect():
        start, end = r["ClosureStartTimestamp"], r["ClosureEndTimestamp"]
        if start is None or end < first_day or start > last_day:
            continue
        dates = (max(start, first_day).date(), min(end, datetime(2023, 12, 31)).date())
        dated.append((r["StreetClosureId"], r["FromStreetName"], r["ToStreetName"], dates))
        for street in dated[-1][1:3]:
            key = (r["StreetClosureId"], street)
            kept[key] = min(kept.get(key, dates), dates)
    rows = [(s, s) for _, a, b, _ in dated for s in (a, b)] + [
        (a, b) for i, a, b, dates in dated if dates in (kept[i, a], kept[i, b])]
    parent: dict[str, str] = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in rows:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups: dict[str, list[str]] = {}
    for v in list(parent):
        groups.setdefault(find(v), []).append(v)
    expected = {v: (min(g), len(g)) for g in groups.values() for v in g}
    assert result == expected


def test_area_estimate_beats_register_median_on_held_out_rows(spark):
    firms = jobs.clean_businesses(spark, _base("sf0.1")).filter(area.known_area(None))
    held = F.abs(F.xxhash64("BusinessId")) % 5 == 0
    train, test = firms.filter(~held), firms.filter(held)
    est = area.estimate_areas(train, test).join(test.select("BusinessId", "Area"), "BusinessId")
    median = train.agg(F.percentile_approx("Area", 0.5, 10000)).first()[0]
    err = est.agg(F.avg(F.abs(F.col("EstimatedArea") - F.col("Area")))).first()[0]
    base_err = test.agg(F.avg(F.abs(F.col("Area") - F.lit(median)))).first()[0]
    assert err <= base_err * 1.02


def test_forecast_no_worse_than_mean_of_history(spark):
    clean = jobs._clean_closures(spark, _base("sf0.1"))
    first, last = forecast.year_span(clean)
    history = forecast.closed_days_by_year(clean, first, last).cache()
    predicted = forecast.forecast_from_history(history, first, last - 1)
    actual = history.filter(F.col("Year") == last).select("StreetName", F.col("ClosedDays").alias("actual"))
    joined = predicted.join(actual, "StreetName", "full").fillna(0, ["ForecastClosedDays", "actual"])
    mean = history.filter(F.col("Year") < last).groupBy("StreetName").agg(
        (F.sum("ClosedDays") / F.lit(last - first)).alias("mean"))
    compare = joined.join(mean, "StreetName", "left").fillna(0, ["mean"])
    err, mean_err = compare.agg(F.avg(F.abs(F.col("ForecastClosedDays") - F.col("actual"))),
                                F.avg(F.abs(F.col("mean") - F.col("actual")))).first()
    assert err <= mean_err * 1.05


def test_forecast_budget_is_days_times_daily_amounts(spark):
    base = _base("sf0.01")
    rows = jobs.forecast_closure_days(spark, base)
    rates = jobs.business_daily_rates(spark, base).groupBy("StreetName").agg(
        F.sum("DailyCompensation").alias("rate"), F.count("*").alias("n"))
    check = rows.join(rates, "StreetName", "left").fillna(0, ["rate", "n"])
    bad = check.filter((F.abs(F.col("ForecastCompensation") - F.col("ForecastClosedDays") * F.col("rate")) > 1e-6)
                       | (F.col("Businesses") != F.col("n"))
                       | (F.col("ForecastClosedDays") < 0) | (F.col("ForecastClosedDays") > 366))
    assert rows.count() > 0 and bad.count() == 0
