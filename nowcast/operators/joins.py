"""Joins between daily series, month-to-date series and monthly totals.

All are left equi-joins on aggregated tables (one row per series and date or month), so both
sides are already reduced before any join shuffle. Join strategy is left to Catalyst and AQE:
a small monthly side is broadcast at run time when its measured size allows it, and a large
one is sort-merge joined.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nowcast.functions.calendar import same_day_previous_month, shift_month_key
from nowcast.operators.aggregates import merge_copies


def month_lags(
    daily: DataFrame,
    monthly_totals: DataFrame,
    keys: Sequence[str],
    lags: Sequence[int] = (1, 2, 3),
    value: str = "users_total",
    prefix: str = "users_d",
) -> DataFrame:
    """Attach the totals of 1, 2 and 3 calendar months earlier to each daily row.

    The monthly table is expanded once per lag with its month key shifted forward, folded to
    one row per series and target month by one conditional aggregation, and joined once. A month absent from the monthly
    table gives NULL even when neighbouring months exist (a row-based ``lag`` would be wrong).
    """
    shifted = monthly_totals.select(*keys, "year_month", value).select(
        *keys,
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(k).alias("lag"), shift_month_key("year_month", k).alias("target"))
                    for k in lags
                ]
            )
        ).alias("s"),
        value,
    )
    lagged = shifted.select(*keys, F.col("s.target").alias("year_month"), F.col("s.lag").alias("lag"), value)
    pivoted = lagged.groupBy(*keys, "year_month").agg(
        *[F.max(F.when(F.col("lag") == k, F.col(value))).alias(f"{prefix}{k}") for k in lags]
    )
    return daily.join(pivoted, [*keys, "year_month"], "left")


def attach_partial(daily: DataFrame, partial: DataFrame, keys: Sequence[str], suffix: str = "_partial") -> DataFrame:
    """Left-join the month-to-date rows of the same series and date, their columns suffixed.

    Month-to-date dates without a daily row do not appear.
    """
    join_keys = [*keys, "date", "year_month"]
    renamed = partial.select(
        *join_keys, *[F.col(c).alias(c + suffix) for c in partial.columns if c not in join_keys]
    )
    return daily.join(renamed, join_keys, "left")


def repeated_keys(df: DataFrame, keys: Sequence[str], rows_per_task: int = 500_000) -> DataFrame:
    """Keys occurring more than once, with how many times; NULL is a key value of its own.

    A task holds all its keys in memory, most of which occur once. Rows are therefore counted first
    and dealt out to as many tasks as they need, which keeps a task's memory the same for any table.
    """
    tasks = 1 + df.count() // rows_per_task
    dealt = merge_copies(df.select(*keys)).repartition(tasks, *keys)
    return dealt.groupBy(*keys).agg(F.sum("rows").alias("rows")).where(F.col("rows") > 1)


def assert_one_to_one(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> None:
    """Raise if either side repeats a join key; run before a join that must be one-to-one.

    Only the existence of one repeated key is checked (``limit(1)``), so the check stops early.
    """
    for side, df in (("left", left), ("right", right)):
        found = repeated_keys(df, keys).limit(1).collect()
        if found:
            raise ValueError(f"join key repeated on the {side} side: {found[0].asDict()}")


def join_one_to_one(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left") -> DataFrame:
    """Join two tables that must match one to one on ``keys``; raises instead of joining when
    either side repeats a key. A NULL key value matches a NULL."""
    assert_one_to_one(left, right, keys)
    other = right.withColumnsRenamed({key: f"_right_{key}" for key in keys})
    same = F.lit(True)
    for key in keys:
        same &= F.col(key).eqNullSafe(F.col(f"_right_{key}"))
    return left.join(other, same, how).drop(*[f"_right_{key}" for key in keys])


def same_day_last_month(df: DataFrame, keys: Sequence[str], value: str = "users_partial") -> DataFrame:
    """Attach ``prev_date`` (one calendar month earlier, day clamped) and ``value`` on that date.

    Only dates present in ``df`` are searched, and ``df`` needs ``year_month``. The lookup is
    one window, not a self-join: every row is emitted twice, once as itself and once as a
    *provider* for the following month, carrying only its day and value. Within a series and
    month, ordered by day, the provider that a row looks up is the latest one at or before the
    row's clamped day, and it matches when the days are equal. A window partition holds at
    most two months of one series (62 rows), and since ``df`` is used once its plan is not
    recomputed for the lookup side.
    """
    row_type = df.select(F.struct(*[F.col(c) for c in df.columns]).alias("r")).schema["r"].dataType
    value_type = df.schema[value].dataType
    previous_length = F.dayofmonth(F.last_day(F.add_months(F.trunc("date", "month"), -1)))
    as_row = F.struct(
        F.lit(1).alias("role"),
        F.col("year_month").alias("ym"),
        F.least(F.dayofmonth("date"), previous_length).alias("pos"),
        F.lit(None).cast(value_type).alias("pv"),
        F.struct(*[F.col(c) for c in df.columns]).alias("row"),
    )
    as_provider = F.struct(
        F.lit(0).alias("role"),
        shift_month_key("year_month", 1).alias("ym"),
        F.dayofmonth("date").alias("pos"),
        F.col(value).alias("pv"),
        F.lit(None).cast(row_type).alias("row"),
    )
    both = df.select(*keys, F.explode(F.array(as_row, as_provider)).alias("e")).select(*keys, "e.*")
    w = Window.partitionBy(*keys, "ym").orderBy("pos", "role").rowsBetween(Window.unboundedPreceding, 0)
    found = F.last(F.when(F.col("role") == 0, F.struct("pos", "pv")), ignorenulls=True).over(w)
    looked_up = both.select(*keys, "ym", "role", "pos", "row", found.alias("found")).where(F.col("role") == 1)
    # On the rows kept, ym equals year_month; emitting the partitioning column itself lets
    # later joins and windows on (series, month) reuse this shuffle.
    columns = [F.col("ym").alias(c) if c == "year_month" else F.col(c if c in keys else f"row.{c}").alias(c)
               for c in df.columns]
    return looked_up.select(
        *columns,
        same_day_previous_month(F.col("row.date")).alias("prev_date"),
        F.when(F.col("found.pos") == F.col("pos"), F.col("found.pv")).alias(f"{value}_prev"),
    )


def attach_target(daily: DataFrame, targets: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left-join each month's ``y`` and ``y_diff`` to every daily row of that month."""
    return daily.join(targets.select(*keys, "year_month", "y", "y_diff"), [*keys, "year_month"], "left")


def attach_baseline(daily: DataFrame, baselines: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left-join each series' baseline to all its daily rows.

    With keys it is an ordinary equi-join. With ``keys=[]`` there is one series and one
    baseline row, joined on a constant key and broadcast.
    """
    if keys:
        return daily.join(baselines.select(*keys, "baseline"), list(keys), "left")
    # One series: the baseline table is a global aggregate, exactly one row, so broadcasting
    # it is bounded. A constant key keeps this an equi-join.
    single = baselines.select(F.lit(1).alias("_series"), "baseline")
    return daily.withColumn("_series", F.lit(1)).join(F.broadcast(single), "_series", "left").drop("_series")
