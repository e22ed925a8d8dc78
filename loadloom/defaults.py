"""Default parameters of the load forecasting jobs."""

from datetime import datetime, timedelta

# Load at or below this many megawatts is a metering fault or an outage, not demand.
OUTLIER_FLOOR_MW = 19_000.0

# Holdout models are trained on data before this timestamp and tested on the rest.
HOLDOUT_CUTOFF = datetime(2015, 1, 1)

# Start of the validation year, held out for early stopping and prediction interval calibration.
VALIDATION_START = datetime(2014, 1, 1)

# End of the last time-based fold.
HISTORY_END = datetime(2018, 8, 3)

# A "year" of 52 whole weeks, so that a lag falls on the same weekday.
YEAR = timedelta(days=364)
YEARLY_LAGS = ("lag1", "lag2", "lag3")

# The longest forecast horizon, in whole days, for which every lag falls within the historical data.
HORIZON = timedelta(days=363)

# Row lag offsets and rolling window sizes.
FRAME_SIZES = (6, 12, 24)
