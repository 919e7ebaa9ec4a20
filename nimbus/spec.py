"""Names and default parameters shared by every job.

The defaults are those of the single-station application this library
generalises: 3-hour steps, lags of 1, 2, 3 and 8 rows, an 8-row rolling
window and a 24-step (72-hour) horizon.
"""

from __future__ import annotations

import datetime as dt

KEY = "station_id"
TS = "ts"
VALUE = "value"

STEP_HOURS = 3
LAGS = (1, 2, 3, 8)
ROLL_ROWS = 8
HORIZON = 24
RECENT_ROWS = 15
# Furthest any window feature looks back, in rows.
LOOKBACK_ROWS = max(max(LAGS), ROLL_ROWS)
# Station series are windowed in blocks of this calendar unit, so one long
# or dense station spreads over many tasks instead of one.
BLOCK_UNIT = "month"

# Feature columns in the order the model consumes them.
FEATURES = (
    "hour_sin",
    "hour_cos",
    "year_sin",
    "year_cos",
    "lag_1",
    "lag_2",
    "lag_3",
    "lag_8",
    "roll_mean_8",
    "roll_std_8",
    "trend_1",
)

# Train on rows at or before TRAIN_CUTOFF; test on rows at or after TEST_CUTOFF.
TRAIN_CUTOFF = dt.datetime(2023, 12, 31, 23, 0)
TEST_CUTOFF = dt.datetime(2024, 12, 31, 23, 0)

# Hyperparameters of the boosted-tree model, as recorded for every run.
GBT_TREES = 150
GBT_LEARNING_RATE = 0.05
GBT_MAX_DEPTH = 10
# The least variance reduction of a split, in squared degrees.
GBT_MIN_GAIN = 0.01
GBT_SEED = 42

# Smallest positive double step, the guard of the percentage error.
MAPE_EPS = 2.220446049250313e-16

# Text form of timestamps in the store and in API answers.
TS_TEXT_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Upper bounds (seconds) of the default latency histogram buckets of the
# metrics client; the last bucket is +Inf.
LATENCY_BOUNDS = (0.005, 0.01, 0.025, 0.05, 0.075, 0.1, 0.25, 0.5, 0.75, 1.0, 2.5, 5.0, 7.5, 10.0, float("inf"))
# The value histogram_quantile answers when a quantile falls in the +Inf bucket.
LATENCY_INF_ANSWER = 10.0

# Dashboard thresholds: yellow from the first value, red from the second.
MAE_BANDS = (1.0, 2.0)
RMSE_BANDS = (1.5, 2.5)

# Sliding telemetry windows.
RATE_WINDOW_SECONDS = 60
RATE_SLIDE_SECONDS = 5
