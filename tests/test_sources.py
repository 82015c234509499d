"""Source and sink pieces that need no database: query text, merge statements, appends."""

from __future__ import annotations

import datetime as dt

import pytest

from nowcast.functions import text
from nowcast.operators import joins
from nowcast.plans import publish
from nowcast.operators.filters import run_window
from nowcast.sources import jdbc, sinks
from nowcast.sources.tables import TRAFFIC_SCHEMA


def test_label_query_quotes_and_bounds():
    # A made-up label with an apostrophe, as stored labels can have.
    query = jdbc.label_range_query("traffic_monthly", "Mundo D'Or", dt.date(2021, 1, 1), dt.date(2024, 9, 20))
    assert "UPPER(RTRIM('Mundo D''Or'))" in query
    assert "date BETWEEN '2021-01-01' AND '2024-09-20'" in query
    assert query.count("'") % 2 == 0


def test_merge_statement_updates_non_key_columns_and_inserts_all():
    statement = jdbc.merge_statement("results", "results_staging", "ukey", ["ukey", "value", "created_at"])
    assert 'ON t."ukey" = s."ukey"' in statement
    assert 'UPDATE SET "value" = s."value", "created_at" = s."created_at" WHEN' in statement
    assert statement.endswith('INSERT ("ukey", "value", "created_at") VALUES (s."ukey", s."value", s."created_at");')


def test_append_adds_rows(spark, tmp_path):
    path = str(tmp_path / "appended")
    first = spark.createDataFrame([(1, "a")], "k int, v string")
    catalog = spark.createDataFrame([("Rows", "k", 1), ("Rows", "v", 2)], "table_name string, column_name string, ordinal_position int")
    sinks.append(first, path, catalog, "rows")
    sinks.append(spark.createDataFrame([(2, "b"), (2, "b")], "k int, v string"), path, catalog, "rows")
    with pytest.raises(sinks.ColumnMismatch):
        sinks.append(spark.createDataFrame([("c", 3)], "v string, k int"), path, catalog, "rows")
    assert sorted(tuple(r) for r in spark.read.parquet(path).collect()) == [(1, "a"), (2, "b"), (2, "b")]


def test_one_to_one_join_matches_missing_key_values(spark):
    left = spark.createDataFrame([(1, None, 5), (2, "m", 6)], "k int, device string, a int")
    right = spark.createDataFrame([(1, None, 7), (3, "m", 8)], "k int, device string, b int")
    joined = joins.join_one_to_one(left, right, ["k", "device"])
    assert sorted(map(tuple, joined.collect())) == [(1, None, 5, 7), (2, "m", 6, None)]


def test_map_lookup_ignores_values_of_other_kinds(spark):
    rows = spark.createDataFrame([('{"k": 5, "s": "abc"}',), ('{"s": 1}',), ('{"k": null}',)], "p string")
    assert [r.v for r in rows.select(text.map_lookup_default(text.parse_json_map("p"), "k", -1).alias("v")).collect()] == [5, -1, None]


def test_label_filter_keeps_every_case_form_and_trailing_blanks(spark):
    rows = spark.createDataFrame([("red ondas",), ("RED Ondas  ",), ("Red ONDAS",), (" red ondas",), ("other",), (None,)], "origin string")
    both = text.starts_in_any_case("origin", "red ondas") & text.equals_ignoring_case("origin", "red ondas")
    assert rows.where(both).count() == rows.where(text.equals_ignoring_case("origin", "red ondas")).count() == 3


@pytest.mark.parametrize("missing", ["users", "sessions", "pageviews"])
def test_a_run_stops_on_any_missing_metric_it_reads(spark, missing):
    """Made-up rows: one metric is missing inside the run's dates, others only outside them."""
    day = dt.date(2024, 9, 3)

    def row(date, origin, **metrics):
        values = {"users": 1.0, "sessions": 2.0, "pageviews": 3.0} | metrics
        return (date, origin, 1, None, *values.values(), dt.datetime(2024, 9, 4))

    outside = [row(dt.date(2020, 1, 1), "a", **{missing: None}), row(day, "b", **{missing: None})]
    window = run_window(dt.date(2024, 9, 21), 0, dt.date(2021, 1, 1))

    def users(rows):
        table = spark.createDataFrame(rows, TRAFFIC_SCHEMA)
        return publish.extract(table, table, table, "A", window).daily.select("users").collect()

    assert len(users([row(day, "a"), *outside])) == 1
    with pytest.raises(Exception, match="missing value"):
        users([row(day, "a", **{missing: None}), *outside])
