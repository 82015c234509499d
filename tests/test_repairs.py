"""Repairs of the traffic tables on a few made-up rows, and the laws that they keep."""

from __future__ import annotations

import datetime as dt

from nowcast.operators import repairs
from nowcast.sources.tables import TRAFFIC_SCHEMA


def traffic(spark, rows):
    """Rows of (date, origin, property, device, users, load day); the other metrics equal users."""
    full = [(dt.date.fromisoformat(d), o, p, dev, u, u, u, dt.datetime(2024, 3, load)) for d, o, p, dev, u, load in rows]
    return spark.createDataFrame(full, TRAFFIC_SCHEMA)


def test_a_property_gets_its_most_frequent_name_in_its_usual_spelling(spark):
    day = "2024-02-01"
    labels = [("Net", 1), (" NET ", 1), ("Other", 1), (None, 1), ("Net", 2), ("net", 3), (None, 4), ("  ", 4), ("Café", 5), ("Café", 5), ("Café", 6)]
    rows = repairs.together({"daily": traffic(spark, [(day, o, p, None, 1.0, 1) for o, p in labels])})
    repaired = repairs.repair_labels(rows)
    assert {(r.property_id, r.origin) for r in repaired.collect()} == {(1, "Net"), (2, "Net"), (3, "Net"), (4, None), (5, "Café"), (6, "Café")}
    again = repairs.repair_labels(repaired.drop("stored_origin"))
    assert sorted((r.property_id, str(r.origin)) for r in again.collect()) == sorted((r.property_id, str(r.origin)) for r in repaired.collect())
    assert repaired.count() == len(labels)


def test_an_incomplete_newer_version_never_replaces_a_complete_one(spark):
    day, other = "2024-02-01", "2024-02-02"
    rows = [(day, "a", 1, None, 5.0, 2), (day, "a", 1, None, 5.0, 2), (day, "a", 1, None, 4.0, 1), (day, "a", 1, None, None, 3),
            (day, "a", 1, "tv", float("nan"), 1), (other, "a", 1, None, 7.0, 1)]
    tagged = repairs.together({"daily": traffic(spark, rows).repartition(3)})
    vetted = repairs.vet(tagged)
    found = sorted((str(r.date), r.loaded_at.day, str(r.device), r.status) for r in vetted.collect())
    assert found == [
        (day, 1, "None", "superseded"), (day, 1, "tv", "missing"), (day, 2, "None", "copy"), (day, 2, "None", "usable"),
        (day, 3, "None", "missing"), (other, 1, "None", "usable"),
    ]
    usable = repairs.vet(vetted.where("status = 'usable'").drop("status"))
    assert [r.status for r in usable.collect()] == ["usable"] * 2


def test_rows_are_vetted_in_one_shuffle_whatever_their_copies(spark):
    day = "2024-02-01"
    rows = [(day, "a", 1, None, 5.0, 2)] * 500 + [(day, "b", 1, None, 5.0, 2), (day, "a", 2, "tv", 1.0, 1)]
    vetted = repairs.vet(repairs.together({"daily": traffic(spark, rows).coalesce(3)}))
    plan = vetted._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    found = sorted((r.property_id, r.origin, r.status, r["count"]) for r in vetted.groupBy("property_id", "origin", "status").count().collect())
    assert found == [(1, "a", "copy", 500), (1, "b", "usable", 1), (2, "a", "usable", 1)]


def test_missing_loads_go_on_from_the_last_known_figure(spark):
    daily = traffic(spark, [("2024-02-03", "a", 1, None, 90.0, 4), ("2024-02-04", "a", 1, None, 40.0, 5), ("2024-02-06", "a", 1, None, 120.0, 7),
                            ("2024-03-01", "a", 1, None, 3.0, 2), ("2024-03-02", "a", 1, "", None, 3)])
    known = traffic(spark, [("2024-02-03", "b", 1, None, 100.0, 4), ("2024-02-03", "b", 1, None, 1.0, 3)])
    rows = sorted(repairs.fill_month_to_date(daily, known).collect(), key=lambda r: r.date)
    assert [(r.date.day, r.device, r.origin, r.users, r.sessions, r.filled) for r in rows] == [
        (3, None, "b", 100.0, 100.0, False), (4, None, "a", 100.0, 140.0, True), (6, None, "a", 120.0, 260.0, True),
        (1, None, "a", 3.0, 3.0, True), (2, "", "a", None, None, True),
    ]
