"""Business rules and defaults shared across jobs."""

from datetime import date

# Charts use the price history before this date and the live feed on or after it.
LIVE_START_DATE = date(2024, 1, 1)

# Inclusive year ranges for the feed replay and the sector analyses.
LIVE_YEARS = (2024, 2026)
ANALYSIS_YEARS = (2020, 2023)

# Feed publish rate and dashboard refresh interval.
MESSAGES_PER_SECOND = 100
REFRESH_SECONDS = 3

# Top-gainers panel: row limit, and the default and maximum number of days between the start and end dates.
TOP_COUNT = 10
DEFAULT_GAINER_SPAN_DAYS = 7
MAX_GAINER_SPAN_DAYS = 31

# Default chart ticker, used if it is listed.
PREFERRED_TICKER = "AAPL"

# Minimum percent change from the previous price that counts as a spike or a crash.
SPIKE_PERCENT = 10.0

# A day-over-day ratio of adj_close/close outside these bounds is treated as a stock split.
SPLIT_RATIOS = (0.8, 1.2)

# Minimum sample size for return statistics.
MIN_RETURNS = 60
TRADING_DAYS_PER_YEAR = 252
