"""Default window lengths (in days), model orders and thresholds for the demand study."""

HORIZON = 48
SEASON = 24
MEAN_WINDOW = 48
ROLLING_WINDOW = 12
CORRELATION_LAGS = 10

# ARIMA trains on this fraction of a series, excluding the first SKIPPED_DAYS, provided MIN_TRAINING_DAYS remain.
TRAIN_FRACTION = 0.9
SKIPPED_DAYS = 3
MIN_TRAINING_DAYS = 48
ARIMA_ORDER = (0, 0, 12)
MAX_SEARCH_ORDER = 3

# Dickey-Fuller critical value at the 5% level. A series with a lower statistic is considered stationary.
ADF_CRITICAL_VALUE = -2.86

# Thresholds in standard deviations: a larger error flags a day as anomalous, and larger drift requires a refit.
ANOMALY_THRESHOLD = 3.0
DRIFT_THRESHOLD = 3.0
