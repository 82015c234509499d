"""Hand-worked rows and edge cases on small tables built by the tests themselves."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from nowcast.functions import calendar, text
from nowcast.operators import aggregates, joins, windows
from nowcast.operators.filters import run_window, with_truncated_metrics
from nowcast.plans import features, publish, scoring
from nowcast.sources import sinks
from nowcast.sources.tables import TRAFFIC_SCHEMA
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

D = dt.date
TS = dt.datetime(2023, 3, 9, 6, 0)


def traffic(spark, rows):
    """Traffic rows from (date, origin, users) triples; sessions and pageviews equal users."""
    data = [(d, o, 1, "desktop", float(u) if u is not None else None, float(u) if u is not None else None,
             float(u) if u is not None else None, TS) for d, o, u in rows]
    return spark.createDataFrame(data, TRAFFIC_SCHEMA)


DAILY = [(D(2023, 2, 1), 8), (D(2023, 2, 2), 30)] + [
    (D(2023, 3, d), u) for d, u in zip(range(1, 9), (10, 30, 20, 60, 40, 50, 70, 90))
]
MTD = [(D(2023, 2, 1), 8), (D(2023, 2, 2), 35), (D(2023, 3, 1), 10), (D(2023, 3, 2), 35), (D(2023, 3, 3), 50),
       (D(2023, 3, 4), 95), (D(2023, 3, 6), 150), (D(2023, 3, 7), 190), (D(2023, 3, 8), 240)]
MONTHLY = [(D(2022, 11, 1), 100), (D(2022, 12, 1), 120), (D(2023, 1, 1), 150), (D(2023, 2, 1), 200)]

# date, W1, diff 1, diff 3, diff 7, median 3, median 7, cv 3, cv 7, F11, F12, F13, F14
EXPECTED = {
    D(2023, 2, 1): (8, None, None, None, None, None, None, None, 0, 0.0, None, None),
    D(2023, 2, 2): (38, 22, None, None, None, None, 0.8188, 0.8188, -5, -0.1389, None, None),
    D(2023, 3, 1): (10, None, None, None, None, None, None, None, 0, 0.0, -2, -5.0),
    D(2023, 3, 2): (40, 20, None, None, None, None, 0.7071, 0.7071, -5, -0.1389, 0, None),
    D(2023, 3, 3): (60, -10, None, None, 20.0, None, 0.5, 0.5, -30, -0.5882, None, None),
    D(2023, 3, 4): (120, 40, 50, None, 30.0, None, 0.5677, 0.7201, -35, -0.3646, None, None),
    D(2023, 3, 5): (160, -20, 10, None, 40.0, None, 0.5, 0.6011, None, None, None, None),
    D(2023, 3, 6): (210, 10, 30, None, 50.0, None, 0.2, 0.5345, -100, -0.6623, None, None),
    D(2023, 3, 7): (280, 20, 10, None, 50.0, 40.0, 0.2864, 0.5401, -120, -0.6283, None, None),
    D(2023, 3, 8): (370, 20, 50, 80, 70.0, 50.0, 0.2857, 0.4687, -150, -0.6224, None, None),
}


@pytest.fixture(scope="module")
def golden(spark):
    daily = traffic(spark, [(d, "A", u) for d, u in DAILY])
    mtd = traffic(spark, [(d, "A", u) for d, u in MTD])
    monthly = traffic(spark, [(d, "A", u) for d, u in MONTHLY])
    return daily, mtd, monthly


def _close(a, b, places=4):
    if a is None or b is None:
        return a is None and b is None
    return round(float(a), places) == round(float(b), places)


def test_feature_table_golden_rows(golden):
    daily, mtd, monthly = golden
    table = features.feature_table(daily, mtd, monthly, keys=[], allowed=["A"])
    assert table.columns == features.feature_names()
    assert len(table.columns) == 94
    cols = ["cum_sum_users", "users_diff_1d", "users_diff_3d", "users_diff_7d", "users_median_window_3d",
            "users_median_window_7d", "users_cv_window_3d", "users_cv_window_7d", "users_daily_vs_partial",
            "users_daily_vs_partial_div", "partial_today_vs_lastmonth", "partial_today_vs_lastmonth_ratio"]
    rows = {r["date"]: r for r in table.collect()}
    assert set(rows) == set(EXPECTED)
    for date, expected in EXPECTED.items():
        for col, value in zip(cols, expected):
            assert _close(rows[date][col], value), (date, col, rows[date][col], value)


def test_last_month_lookup_in_month_to_date_series(golden):
    daily, mtd, monthly = golden
    table = features.feature_table(daily, mtd, monthly, keys=[], allowed=["A"], last_month_from="month_to_date",
                                   columns=["users_partial", "partial_today_vs_lastmonth"])
    rows = {r.date: r.partial_today_vs_lastmonth for r in table.collect()}
    # 1 and 2 February have month-to-date rows; 5 February has none.
    assert rows[D(2023, 3, 1)] == -2 and rows[D(2023, 3, 2)] == 0 and rows[D(2023, 3, 5)] is None


def test_month_lags_trend_and_targets(golden):
    daily, mtd, monthly = golden
    table = features.training_table(features.feature_table(daily, mtd, monthly, keys=[], allowed=["A"]),
                                    monthly, keys=[], allowed=["A"])
    months = {r["year_month"]: r for r in table.select(
        "year_month", "users_d1", "users_d2", "users_d3", "delta_d1_d2", "delta_d2_d3", "r_delta_d1_d2",
        "r_delta_d2_d3", "y", "y_diff").distinct().collect()}
    feb, mar = months[202302], months[202303]
    assert (feb.users_d1, feb.users_d2, feb.users_d3, feb.delta_d1_d2, feb.delta_d2_d3) == (150, 120, 100, 30, 20)
    assert _close(feb.r_delta_d1_d2, 1.25) and _close(feb.r_delta_d2_d3, 1.2)
    assert (feb.y, feb.y_diff) == (200, 50)
    assert (mar.users_d1, mar.users_d2, mar.users_d3, mar.delta_d1_d2, mar.delta_d2_d3) == (200, 150, 120, 50, 30)
    assert _close(mar.r_delta_d1_d2, 1.3333) and _close(mar.r_delta_d2_d3, 1.25)
    assert mar.y is None and mar.y_diff is None


def test_live_run_golden_results(golden):
    daily, mtd, monthly = golden
    model = scoring.LinearModel("golden", 0.0, (("users", 9 / 64),))
    month, day = publish.run(daily, mtd, monthly, model, as_of=D(2023, 3, 9), run_ts="2023-03-09 06:00:00",
                             source_name="a", allowed=["A"], value_column="value")
    days = sorted((r.ukey, r.value) for r in day.collect())
    assert len(days) == 8
    assert days[0] == ("20230301", 201.40625) and days[-1] == ("20230308", 212.65625)
    assert [(r.ukey, r.value, r.created_at) for r in month.collect()] == [(202303, 205, "2023-03-09 06:00:00")]


def test_live_run_adds_to_the_running_months_figure_if_that_is_the_newest(spark, golden):
    daily, mtd, monthly = golden
    running = monthly.union(traffic(spark, [(D(2023, 3, 1), "A", 90)]))
    model = scoring.LinearModel("golden", 5.0, ())
    month, _ = publish.run(daily, mtd, running, model, as_of=D(2023, 3, 9), run_ts="2023-03-09 06:00:00",
                           source_name="a", allowed=["A"], value_column="value")
    assert [(r.ukey, r.value) for r in month.collect()] == [(202303, 95)]


def test_run_on_the_first_of_a_month_is_empty(golden):
    daily, mtd, monthly = golden
    model = scoring.LinearModel("golden", 0.0, (("users", 1.0),))
    month, day = publish.run(daily, mtd, monthly, model, as_of=D(2023, 3, 1), run_ts="2023-03-01 06:00:00",
                             source_name="A", allowed=["A"], value_column="value")
    assert month.count() == 0 and day.count() == 0


def test_run_window_bounds():
    w = run_window(D(2024, 9, 21))
    assert w.daily == (D(2024, 9, 1), D(2024, 9, 20))
    assert w.month_to_date == (D(2024, 6, 21), D(2024, 9, 20))
    assert run_window(D(2024, 5, 31)).month_to_date[0] == D(2024, 2, 29)


@pytest.mark.parametrize(
    "day, frac, true_frac, wd, left, prev",
    [
        (D(2023, 1, 15), 0.48, 0.48, 6, 16, D(2022, 12, 15)),
        (D(2023, 1, 31), 1.11, 1.0, 1, 0, D(2022, 12, 31)),
        (D(2023, 2, 28), 0.9, 1.0, 1, 0, D(2023, 1, 28)),
        (D(2023, 3, 30), 0.97, 0.97, 3, 1, D(2023, 2, 28)),
        (D(2023, 3, 31), 1.03, 1.0, 4, 0, D(2023, 2, 28)),
        (D(2023, 12, 31), 1.0, 1.0, 6, 0, D(2023, 11, 30)),
        (D(2024, 2, 29), 0.94, 1.0, 3, 0, D(2024, 1, 29)),
    ],
)
def test_calendar_edges(spark, day, frac, true_frac, wd, left, prev):
    row = spark.createDataFrame([(day,)], "d date").select(
        calendar.frac_of_month("d").alias("f"), calendar.frac_of_month("d", True).alias("t"),
        calendar.weekday("d").alias("w"), calendar.days_to_month_end("d").alias("l"),
        calendar.same_day_previous_month("d").alias("p"), calendar.shift_month_key(calendar.month_key("d"), -1).alias("k"),
    ).first()
    assert (row.f, row.t, row.w, row.l, row.p) == (frac, true_frac, wd, left, prev)
    assert row.k == prev.year * 100 + prev.month


def test_text_helpers(spark):
    # Made-up labels for the test, including the sample from the label sanitiser's notes.
    df = spark.createDataFrame([("O'Brien",), (">Hola ! que / t%al",), ("año 2020_[x]",), (None,)], "s string")
    rows = df.select(text.strip_quotes("s").alias("q"), text.sanitize_label("s").alias("z")).collect()
    assert [r.q for r in rows] == ["OBrien", ">Hola ! que / t%al", "año 2020_[x]", None]
    assert [r.z for r in rows] == ["OBrien", ">Holaquetal", "ao22_[x]", None]
    bucket = spark.createDataFrame([("A",), ("a",), (None,)], "o string").select(text.bucket_label("o", ["A"]).alias("b"))
    assert [r.b for r in bucket.collect()] == ["A", "Otros", "Otros"]


def test_map_lookup_default(spark):
    df = spark.createDataFrame([("a",), ("b",), ("c",), (None,)], "k string").withColumn(
        "m", F.create_map(F.lit("a"), F.lit(1), F.lit("b"), F.lit(None).cast("int"))
    )
    out = [r.v for r in df.select(
        F.when(F.map_contains_key("m", F.col("k")), F.try_element_at("m", F.col("k"))).otherwise(F.lit(9)).alias("v")
    ).collect()]
    assert out == [1, None, 9, 9]
    parsed = spark.createDataFrame([('{"k": 5}',), ('{"k": null}',), ('{"j": 1}',), ("[1]",), ("oops",), (None,)], "p string")
    values = [r.v for r in parsed.select(text.map_lookup_default(text.parse_json_map("p"), "k", -1).alias("v")).collect()]
    assert values == [5, None, -1, -1, -1, -1]


def test_sums_medians_and_zero_cv(spark):
    rows = traffic(spark, [(D(2023, 1, 1), "A", None), (D(2023, 1, 2), "A", 10), (D(2023, 1, 2), "A", 15)])
    rolled = {r.date: r for r in aggregates.daily_rollup(with_truncated_metrics(rows), []).collect()}
    assert rolled[D(2023, 1, 1)].sessions == 0 and rolled[D(2023, 1, 1)].sessions_median is None
    assert rolled[D(2023, 1, 2)].sessions_median == 12.5
    zeros = spark.createDataFrame([(202301, D(2023, 1, d), 0) for d in (1, 2, 3)], "year_month int, date date, users long")
    w = windows.month_window([])
    assert [r.cv for r in zeros.select(windows.rolling_cv("users", 3, w).alias("cv")).collect()] == [None, None, None]


def test_gap_stretches_frame_and_missing_month_lags(spark):
    gap = spark.createDataFrame([(202303, D(2023, 3, 1), 10), (202303, D(2023, 3, 5), 30)],
                                "year_month int, date date, users long")
    w = windows.month_window([])
    assert [r.d for r in gap.orderBy("date").select(windows.lag_diff("users", 1, w).alias("d")).collect()] == [None, 20]
    totals = spark.createDataFrame([(202301, 100), (202303, 130)], "year_month int, users_total long")
    lagged = joins.month_lags(gap.select("year_month", "date"), totals, []).first()
    assert (lagged.users_d1, lagged.users_d2) == (None, 100)
    diffs = {r.year_month: r.y_diff for r in windows.target_diff(totals, []).collect()}
    assert diffs == {202301: None, 202303: 30}


def test_one_to_one_check_raises(spark):
    left = spark.createDataFrame([(1,), (1,)], "k int")
    right = spark.createDataFrame([(1,)], "k int")
    with pytest.raises(ValueError, match="left"):
        joins.assert_one_to_one(left, right, ["k"])
    with pytest.raises(ValueError, match="right"):
        joins.join_one_to_one(right, left, ["k"])
    assert joins.join_one_to_one(right, right, ["k"]).count() == 1


def test_repeated_keys_are_counted_by_as_many_tasks_as_they_need(spark):
    rows = spark.range(400).selectExpr("IF(id < 200, NULL, id DIV 2) AS k", "'x' AS device")
    repeated = joins.repeated_keys(rows, ["k", "device"], rows_per_task=50).withColumn("task", F.spark_partition_id()).collect()
    assert {(r.k, r.device, r.rows) for r in repeated} == {(None, "x", 200)} | {(k, "x", 2) for k in range(100, 200)}
    assert len(repeated) == 101 and len({r.task for r in repeated}) > 5


def test_csv_date_that_does_not_parse_fails(spark, tmp_path):
    from nowcast.sources.tables import read_traffic_csv

    # A made-up CSV file with a broken date field.
    path = tmp_path / "bad"
    path.mkdir()
    (path / "part.csv").write_text(
        "date,origin,property_id,device,users,sessions,pageviews,loaded_at\n"
        "2023-13-45,A,1,desktop,1.0,1.0,1.0,2023-01-02T00:00:00.000000\n"
    )
    with pytest.raises(Exception):
        read_traffic_csv(spark, str(path)).collect()


def test_column_contract_refuses_mismatch(spark):
    catalog = spark.createDataFrame(
        [("Target", "ukey", 1, "int", "NO"), ("Target", "value", 2, "int", "YES"),
         ("Other", "value", 1, "int", "YES"), ("Other", "ukey", 2, "int", "NO")],
        "table_name string, column_name string, ordinal_position int, data_type string, is_nullable string",
    )
    good = spark.createDataFrame([(1, 2)], "ukey int, value int")
    sinks.check_columns(good, catalog, "target")
    with pytest.raises(sinks.ColumnMismatch):
        sinks.check_columns(good, catalog, "other")
    with pytest.raises(sinks.ColumnMismatch):
        sinks.check_columns(spark.createDataFrame([(1, 2)], "UKEY int, value int"), catalog, "target")
    report = {(r.table_name, r.position): r for r in sinks.column_report(catalog, ["ukey", "value", "x"]).collect()}
    assert report[("Target", 3)].expected is None and report[("Target", 3)].matches is False
    assert report[("Target", 1)].table_ok is False


KEYED_SCHEMA = StructType(
    [StructField("ukey", StringType()), StructField("value", DoubleType()), StructField("created_at", StringType())]
)


def test_upsert_semantics(spark, tmp_path):
    path = str(tmp_path / "keyed")
    schema = "ukey string, value double, created_at string"
    period = F.substring("ukey", 1, 1)

    def current():
        return sorted((tuple(r) for r in sinks.read_keyed(spark, path, KEYED_SCHEMA).collect()), key=str)

    # Key 5 is stored twice, as a manual re-insert would leave it.
    initial = [("1", 1.0, "t0"), ("2", 2.0, "t0"), ("5", 5.0, "t0"), ("5", 5.0, "t0")]
    sinks.write_keyed(spark.createDataFrame(initial, schema), path, period)
    source = spark.createDataFrame([("2", 9.0, "t1"), ("3", None, "t1")], schema)
    assert sinks.upsert(spark, source, path, "ukey", period) == 1
    got = current()
    assert got == sorted([("1", 1.0, "t0"), ("2", 9.0, "t1"), ("3", None, "t1"), ("5", 5.0, "t0"),
                          ("5", 5.0, "t0")], key=str)
    # Repeating the same upsert reads back the same table.
    sinks.upsert(spark, source, path, "ukey", period)
    assert current() == got
    dupes = spark.createDataFrame([("4", 1.0, "a", 1), ("4", 2.0, "b", 2), (None, 5.0, "n", 1)], schema + ", seq int")
    with pytest.raises(ValueError):
        sinks.upsert(spark, dupes.drop("seq"), path, "ukey", period)
    sinks.upsert(spark, dupes, path, "ukey", period, order_by="seq")
    rows = current()
    assert ("4", 2.0, "b") in rows and ("4", 1.0, "a") not in rows
    assert any(r[0] is None for r in rows)


def test_csv_round_trip_keeps_text(spark, tmp_path):
    from nowcast.sources.tables import read_traffic_csv, write_traffic_csv

    # Made-up labels with blanks, quotes, separators, an empty string and decomposed Unicode.
    labels = [" lead", "trail ", "Mundo D'Or", 'say "hi", ok', "", "Señal", None]
    rows = traffic(spark, [(D(2023, 1, 1), o, 1.25) for o in labels])
    path = str(tmp_path / "csv")
    write_traffic_csv(rows, path)
    back = read_traffic_csv(spark, path)
    assert sorted(back.collect(), key=str) == sorted(rows.collect(), key=str)


def test_approx_aggregates_within_bounds(spark, sf_dir):
    from nowcast.jobs import rollups

    exact = {(r.origin, r.date): r.sessions_median for r in rollups.daily_median(spark, sf_dir).collect()}
    values = (
        rollups.labelled(spark, sf_dir).groupBy("origin", "date").agg(F.array_sort(F.collect_list("sessions")).alias("v"))
    )
    sorted_values = {(r.origin, r.date): r.v for r in values.collect()}
    import math

    for r in rollups.approx_daily_median(spark, sf_dir).collect():
        xs = sorted_values[(r.origin, r.date)]
        if not xs:
            assert r.sessions_median is None
            continue
        n = len(xs)
        a, b = max(1, math.ceil(0.49 * n)), min(n, math.ceil(0.51 * n) + 1)
        assert xs[a - 1] <= r.sessions_median <= xs[b - 1], (r, exact[(r.origin, r.date)])
    exact_props = {
        (r.origin, r.year_month): r.n
        for r in rollups.labelled(spark, sf_dir).groupBy("origin", calendar.month_key("date").alias("year_month"))
        .agg(F.count_distinct("property_id").alias("n")).collect()
    }
    for r in rollups.approx_distinct_properties(spark, sf_dir).collect():
        assert abs(r.properties - exact_props[(r.origin, r.year_month)]) <= 0.05 * exact_props[(r.origin, r.year_month)]


def test_label_variants_found(spark, sf_dir):
    from nowcast.jobs import audits

    found = {(r.allowed, r.label) for r in audits.origin_label_variants(spark, sf_dir).collect()}
    assert ("RED Ondas", "red ondas") in found
    assert all(a != label for a, label in found)


def test_models_beat_no_change_on_held_out_months(spark, sf_dir):
    from nowcast.jobs import modeling

    report = modeling.train_delta_model(spark, sf_dir).toPandas()
    assert len(report) == 8
    mae = (report.predicted_y_diff - report.y_diff).abs().mean()
    assert mae < report.y_diff.abs().mean()


def test_one_model_across_labels_beats_no_change(spark, sf_dir):
    from nowcast.jobs import modeling

    report = modeling.train_delta_model_by_origin(spark, sf_dir).toPandas().dropna(subset=["y_diff"])
    assert report.origin.nunique() > 1
    mae = (report.predicted_y_diff - report.y_diff).abs().mean()
    assert mae < report.y_diff.abs().mean()


def test_environment_has_test_data():
    from table_checks import data_root

    assert os.path.isdir(os.path.join(data_root(), "sf0.01"))


KEYS = st.sampled_from(["a", "b", "c", "d", None])


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    initial=st.lists(st.tuples(KEYS, st.one_of(st.none(), st.integers(0, 9))), max_size=6),
    batches=st.lists(st.lists(st.tuples(KEYS, st.one_of(st.none(), st.integers(0, 9))), max_size=5), max_size=3),
)
def test_upserts_match_merge_semantics(spark, initial, batches):
    """A sequence of upserts reads back as row-by-row merges would leave the table: matched keys
    take the newest values (NULL included), other keys keep all their rows, NULL keys pile up."""
    import tempfile

    path = os.path.join(tempfile.mkdtemp(prefix="upsert-"), "t")
    schema = StructType([StructField("ukey", StringType()), StructField("value", DoubleType()),
                         StructField("created_at", StringType())])
    period = F.coalesce(F.col("ukey"), F.lit("none"))
    rows = [(k, None if v is None else float(v), "t0") for k, v in initial]
    sinks.write_keyed(spark.createDataFrame(rows, schema), path, period)
    expected = list(rows)
    for n, batch in enumerate(batches, start=1):
        source = [(k, None if v is None else float(v), f"t{n}", i) for i, (k, v) in enumerate(batch)]
        df = spark.createDataFrame(source, "ukey string, value double, created_at string, seq int")
        sinks.upsert(spark, df, path, "ukey", period, order_by="seq")
        latest = {}
        for k, v, c, i in source:
            if k is not None:
                latest[k] = (k, v, c)
        expected = [r for r in expected if r[0] is None or r[0] not in latest]
        expected += list(latest.values()) + [(k, v, c) for k, v, c, _ in source if k is None]
    got = [tuple(r) for r in sinks.read_keyed(spark, path, schema).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_saved_model_loads_and_scores_the_same(spark, sf_dir, tmp_path):
    from nowcast.jobs import features as feature_jobs
    from nowcast.plans import modeling

    training = feature_jobs.training_table(spark, sf_dir)
    names = modeling.feature_columns(training)
    chosen = modeling.DEFAULT_GRID[1]
    model = modeling.fit(training.where("year_month < 202401"), names, chosen)
    path = str(tmp_path / "model")
    modeling.save(model, names, path, chosen)
    loaded, loaded_names = modeling.load(spark, path)
    assert loaded_names == ["frac_of_month", *[name for name, _ in chosen.derived]]
    rows = training.where("year_month >= 202401").drop("y", "y_diff")
    direct = {r.date: r.prediction for r in modeling.predict(model, rows).collect()}
    scored = {r.date: r.prediction for r in scoring.score(rows, loaded).collect()}
    assert direct.keys() == scored.keys() and all(_close(direct[d], scored[d], 6) for d in direct)
