"""Run parameters of the audience jobs.

These are the values a scheduled run uses against the audience tables: which network is
published, which labels count as networks, the run date and the audit stamp. Every job
function takes its data folder as an argument; these values are its defaults.
"""

from __future__ import annotations

import datetime as dt

# The network whose month total is published, as stored in the tables (exact text).
LIVE_ORIGIN = "RED Ondas"
# The allow-list of the live run: only the published network counts.
LIVE_ALLOW_LIST = (LIVE_ORIGIN,)
# The allow-list of the older runs and the network-wide rollups: four network labels.
NETWORK_ALLOW_LIST = ("RED Ondas", "Radio Faro", "Canal Brisa", "Ondas")
# The source-side filter name of the live run; the database compares it ignoring case.
SOURCE_ORIGIN_NAME = "red ondas"
# The network selected by the older variants after bucketing.
OLDER_VARIANT_ORIGIN = "Radio Faro"

# The live run: the day it runs, how many extra days it steps back, and its audit time.
AS_OF = dt.date(2024, 9, 21)
RUN_OFFSET_DAYS = 0
RUN_TS = "2024-09-21 06:00:00"
# Earliest monthly row a run reads.
HISTORY_START = dt.date(2021, 1, 1)
# A past load time whose table state an audit run reproduces.
SNAPSHOT_AT = "2024-06-01 06:00:00"

# Scoring: the saved linear model of the live feature table and of the older one.
LIVE_MODEL = "delta_live"
BASIC_MODEL = "basic_v1"
# The older variants publish this share of the prediction as the month total.
OLDER_VARIANT_SCALE = 0.5
# Days averaged into the monthly figure.
FIRST_DAYS = 7

# Model evaluation: months held out (inclusive) for the delta model.
HOLDOUT_START = 202401
HOLDOUT_END = 202408

# Earlier months that a day's estimate needs before a range is drawn from their errors.
LEAST_PAST_MONTHS = 5

# The first past run date that a backfill repeats; it ends the day before ``AS_OF``.
BACKFILL_START = dt.date(2023, 1, 1)
# The hour of the day at which a run reads its inputs.
RUN_HOUR = 6
