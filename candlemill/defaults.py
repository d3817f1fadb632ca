"""Default analysis settings."""

from datetime import date

from candlemill.period import Period

# Date range of the layers, its open-ended variant for refreshes, and the reporting year.
STUDY_PERIOD = Period(date(2000, 1, 1), date(2024, 12, 15))
OPEN_PERIOD = Period(STUDY_PERIOD.start)
REPORT_YEAR = 2024

# Date range of the fact sheets. It spans both the historical downloads and the feed.
RECENT_PERIOD = Period(date(2024, 7, 1), date(2025, 2, 1))

# Used to derive company names and file names from tickers.
EXCHANGE_MARKER = ".BO"
FILE_SUFFIX = "_data.csv"

# Placeholders for missing company metadata.
UNKNOWN_INDUSTRY = "N/A"
UNKNOWN_SHARES = 1

# Rolling window sizes in rows, and the band width in standard deviations.
ROWS_PER_YEAR = 252
SHORT_AVERAGE_ROWS = 50
LONG_AVERAGE_ROWS = 200
BAND_ROWS = 10
BAND_WIDTH = 1.5

# Fixed-rate benchmark for comparing stock returns.
BENCHMARK_RATE = 0.10
BENCHMARK_YEARS = 24

# Train/test split: forecasts are trained on bars before this date and tested on the rest.
TEST_START = date(2024, 7, 1)
