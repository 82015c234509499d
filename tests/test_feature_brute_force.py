"""The feature tables against a direct, row-by-row pandas computation of their definitions,
and laws that must hold for any input."""

from __future__ import annotations

import calendar as cal
import datetime as dt
import math
import os

import numpy as np
import pandas as pd
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from table_checks import data_root
from nowcast.plans import features
from nowcast.sources.tables import TRAFFIC_SCHEMA, read_traffic

METRICS = ("users", "sessions", "sessions_median", "pageviews")


def _missing(v) -> bool:
    return v is None or (isinstance(v, float) and math.isnan(v))


def _trunc(series: pd.Series) -> pd.Series:
    return series.map(lambda v: None if _missing(v) else int(v)).astype(object)


def _present(values) -> list[int]:
    return [int(v) for v in values if not _missing(v)]


def rollup(frame: pd.DataFrame, allowed) -> pd.DataFrame:
    kept = frame[frame.origin.isin(allowed)].copy()
    for m in ("users", "sessions", "pageviews"):
        kept[m] = _trunc(kept[m])
    rows = []
    for date, g in kept.groupby("date"):
        sessions = _present(g.sessions)
        rows.append({
            "date": date,
            "year_month": date.year * 100 + date.month,
            "users": sum(_present(g.users)),
            "sessions": sum(sessions),
            "sessions_median": float(np.median(sessions)) if sessions else None,
            "pageviews": sum(_present(g.pageviews)),
            "origins": g.origin.nunique(),
        })
    return pd.DataFrame(rows).sort_values("date").reset_index(drop=True)


def rolling_block(frame: pd.DataFrame, suffix: str = "") -> dict:
    """Per row (by date): lag differences, rolling medians and variation within the month."""
    out = {}
    for _, g in frame.groupby("year_month"):
        g = g.sort_values("date")
        for m in METRICS:
            values = [None if _missing(v) else v for v in g[m]]
            for i, date in enumerate(g.date):
                row = out.setdefault(date, {})
                for n in (7, 3, 1):
                    prev = values[i - n] if i >= n else None
                    cur = values[i]
                    row[f"{m}_diff_{n}d{suffix}"] = None if prev is None or cur is None else cur - prev
                for n in (7, 3):
                    frame_values = [v for v in values[max(0, i - n + 1): i + 1] if v is not None]
                    full = [v for v in values[max(0, i - n + 1): i + 1]] if i >= n - 1 else []
                    complete = len(full) == n and all(v is not None for v in full)
                    row[f"{m}_median_window_{n}d{suffix}"] = float(np.median(full)) if complete else None
                    if len(frame_values) >= 2 and np.mean(frame_values) != 0:
                        row[f"{m}_cv_window_{n}d{suffix}"] = float(np.std(frame_values, ddof=1) / np.mean(frame_values))
                    else:
                        row[f"{m}_cv_window_{n}d{suffix}"] = None
    return out


def month_back(date: dt.date, k: int) -> tuple[int, int]:
    index = date.year * 12 + date.month - 1 - k
    return index // 12, index % 12 + 1


def same_day_previous_month(date: dt.date) -> dt.date:
    year, month = month_back(date, 1)
    return dt.date(year, month, min(date.day, cal.monthrange(year, month)[1]))


def brute_force_features(daily, mtd, monthly, allowed) -> pd.DataFrame:
    d = rollup(daily, allowed)
    p = rollup(mtd, allowed)
    kept = monthly[monthly.origin.isin(allowed)].copy()
    kept["users"] = _trunc(kept["users"])
    totals = {}
    for _, r in kept.iterrows():
        key = (r.date.year, r.date.month)
        totals[key] = totals.get(key, 0) + (0 if _missing(r.users) else int(r.users))
    daily_roll = rolling_block(d)
    partial_roll = rolling_block(p, "_partial")
    partial_rows = {r.date: r for r in p.itertuples()}
    rows = []
    for r in d.itertuples():
        row = {"year_month": r.year_month, "date": r.date}
        for c in ("users", "sessions", "sessions_median", "pageviews", "origins"):
            row[c] = getattr(r, c)
        for k in (1, 2, 3):
            row[f"users_d{k}"] = totals.get(month_back(r.date, k))
        nxt = r.date + dt.timedelta(days=1)
        row["frac_of_month"] = round(r.date.day / cal.monthrange(nxt.year, nxt.month)[1], 2)
        month_rows = d[(d.year_month == r.year_month) & (d.date <= r.date)]
        row["cum_sum_users"] = int(month_rows.users.sum())
        row["cum_sum_sessions"] = int(month_rows.sessions.sum())
        row["weekday"] = r.date.weekday()
        row["month"] = r.date.month
        row["days_end_month"] = cal.monthrange(r.date.year, r.date.month)[1] - r.date.day
        row.update(daily_roll[r.date])
        d1, d2, d3 = row["users_d1"], row["users_d2"], row["users_d3"]
        row["delta_d1_d2"] = None if d1 is None or d2 is None else d1 - d2
        row["delta_d2_d3"] = None if d2 is None or d3 is None else d2 - d3
        row["r_delta_d1_d2"] = None if d1 is None or not d2 else d1 / d2
        row["r_delta_d2_d3"] = None if d2 is None or not d3 else d2 / d3
        pr = partial_rows.get(r.date)
        for c in ("users", "sessions", "sessions_median", "pageviews", "origins"):
            row[f"{c}_partial"] = getattr(pr, c) if pr is not None else None
        roll = partial_roll.get(r.date, {})
        for name in features.rolling_names():
            row[f"{name}_partial"] = roll.get(f"{name}_partial")
        for c in ("users", "sessions", "sessions_median", "pageviews", "origins"):
            a, b = row[c], row[f"{c}_partial"]
            diff = None if a is None or b is None else a - b
            row[f"{c}_daily_vs_partial"] = diff
            row[f"{c}_daily_vs_partial_div"] = None if diff is None or b + 1 == 0 else diff / (b + 1)
        rows.append(row)
    by_date = {row["date"]: row for row in rows}
    for row in rows:
        prev = by_date.get(same_day_previous_month(row["date"]))
        prev_value = prev["users_partial"] if prev is not None else None
        cur = row["users_partial"]
        change = None if prev_value is None or cur is None else prev_value - cur
        row["partial_today_vs_lastmonth"] = change
        row["partial_today_vs_lastmonth_ratio"] = None if change in (None, 0) or cur is None else cur / change
        row["total_m0_vs_partial"] = None if cur is None or not row["users_d1"] else cur / row["users_d1"]
    return pd.DataFrame(rows)[features.feature_names()]


def _pandas_table(path: str) -> pd.DataFrame:
    frame = pd.read_parquet(path)
    frame["date"] = pd.to_datetime(frame["date"]).dt.date
    return frame.astype(object).where(pd.notna(frame), None)


def _same(a, b) -> bool:
    if a is None or b is None or (isinstance(a, float) and math.isnan(a)) or (isinstance(b, float) and math.isnan(b)):
        return (a is None or (isinstance(a, float) and math.isnan(a))) and (b is None or (isinstance(b, float) and math.isnan(b)))
    return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_feature_table_matches_direct_computation(spark, folder):
    base = os.path.join(data_root(), folder)
    paths = [os.path.join(base, f"{t}.parquet") for t in ("traffic_daily", "traffic_mtd", "traffic_monthly")]
    allowed = ["RED Ondas"]
    expected = brute_force_features(*[_pandas_table(p) for p in paths], allowed)
    actual = features.feature_table(*[read_traffic(spark, p) for p in paths], keys=[], allowed=allowed).toPandas()
    actual = actual.astype(object).where(pd.notna(actual), None)
    assert list(actual.columns) == list(expected.columns)
    a = actual.sort_values("date").reset_index(drop=True)
    e = expected.sort_values("date").reset_index(drop=True)
    assert len(a) == len(e)
    for col in expected.columns:
        for i in range(len(e)):
            assert _same(a.at[i, col], e.at[i, col]) if col != "date" else a.at[i, col] == e.at[i, col], (
                col, e.at[i, "date"], a.at[i, col], e.at[i, col])


DAYS = [dt.date(2023, 1, 1) + dt.timedelta(days=i) for i in range(75)]
TS = dt.datetime(2023, 4, 1)


@st.composite
def series_rows(draw):
    # Made-up traffic for the property test: random days, labels and metrics, some missing.
    days = draw(st.lists(st.sampled_from(DAYS), min_size=1, max_size=40))
    rows = []
    for day in days:
        users = draw(st.one_of(st.none(), st.floats(min_value=0, max_value=500, allow_nan=False)))
        origin = draw(st.sampled_from(["A", "B", "a"]))
        rows.append((day, origin, 1, "desktop", users, users, users, TS))
    return rows


def _records(frame: pd.DataFrame) -> list[tuple]:
    frame = frame.sort_values(["origin", "date"]).astype(object)
    frame = frame.where(pd.notna(frame), None)
    return [tuple(row) for row in frame.itertuples(index=False, name=None)]


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=series_rows())
def test_rolling_block_laws(spark, rows):
    """Input order and partitioning do not matter, series do not affect each other, and later
    days never change earlier rows."""
    df = spark.createDataFrame(rows, TRAFFIC_SCHEMA)

    def table(daily):
        return features.feature_table_basic(daily, df, keys=["origin"], allowed=None).toPandas()

    full = table(df)
    assert _records(full) == _records(table(df.repartition(3).orderBy("users")))
    assert _records(full[full.origin == "A"]) == _records(table(df.where("origin = 'A'")))
    cut = max(r[0] for r in rows)
    assert _records(full[full.date < cut]) == _records(table(df.where(df.date < cut)))


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(days=st.lists(st.dates(min_value=dt.date(1999, 1, 1), max_value=dt.date(2031, 12, 31)), min_size=1, max_size=60),
       shift=st.integers(min_value=-30, max_value=30))
def test_calendar_functions_match_python_calendar(spark, days, shift):
    from nowcast.functions import calendar as c

    df = spark.createDataFrame([(d,) for d in days], "d date")
    rows = df.select(
        "d",
        c.month_key("d").alias("key"),
        c.shift_month_key(c.month_key("d"), shift).alias("shifted"),
        c.frac_of_month("d").alias("frac"),
        c.weekday("d").alias("weekday"),
        c.days_to_month_end("d").alias("left"),
        c.same_day_previous_month("d").alias("prev"),
        c.day_key("d").alias("day_key"),
    ).collect()
    for r in rows:
        d = r.d
        nxt = d + dt.timedelta(days=1)
        year, month = month_back(d, -shift)
        assert r.key == d.year * 100 + d.month
        assert r.shifted == year * 100 + month
        assert r.frac == round(d.day / cal.monthrange(nxt.year, nxt.month)[1], 2)
        assert r.weekday == d.weekday()
        assert r.left == cal.monthrange(d.year, d.month)[1] - d.day
        assert r.prev == same_day_previous_month(d)
        assert r.day_key == d.strftime("%Y%m%d")


LOOKUP_DAYS = [dt.date(2023, 12, 1) + dt.timedelta(days=i) for i in range(152)]


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    picked=st.dictionaries(
        st.tuples(st.sampled_from(["A", "B"]), st.sampled_from(LOOKUP_DAYS)),
        st.one_of(st.none(), st.integers(0, 1000)),
        min_size=1,
        max_size=60,
    )
)
def test_same_day_last_month_matches_lookup(spark, picked):
    from nowcast.operators.joins import same_day_last_month

    rows = [(o, d, d.year * 100 + d.month, v) for (o, d), v in picked.items()]
    df = spark.createDataFrame(rows, "origin string, date date, year_month int, users_partial long")
    got = {(r.origin, r.date): (r.prev_date, r.users_partial_prev)
           for r in same_day_last_month(df, ["origin"]).collect()}
    assert len(got) == len(rows)
    for (o, d), _ in picked.items():
        prev = same_day_previous_month(d)
        assert got[(o, d)] == (prev, picked.get((o, prev)))


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    totals=st.dictionaries(st.sampled_from([y * 100 + m for y in (2023, 2024) for m in range(1, 13)]),
                           st.integers(0, 10_000), max_size=24),
    days=st.lists(st.sampled_from([dt.date(2023, 1, 1) + dt.timedelta(days=i) for i in range(730)]), min_size=1,
                  max_size=30, unique=True),
)
def test_month_lags_match_calendar_lookup(spark, totals, days):
    from nowcast.operators.joins import month_lags

    daily = spark.createDataFrame([(d, d.year * 100 + d.month) for d in days], "date date, year_month int")
    monthly = spark.createDataFrame(list(totals.items()) or [(190001, 0)], "year_month int, users_total long")
    got = {r.date: (r.users_d1, r.users_d2, r.users_d3) for r in month_lags(daily, monthly, []).collect()}
    for d in days:
        want = []
        for k in (1, 2, 3):
            year, month = month_back(d, k)
            want.append(totals.get(year * 100 + month))
        assert got[d] == tuple(want)
