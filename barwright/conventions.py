"""Naming conventions and constants shared by data producers and consumers."""

# Landing zone: one file per trading session, such as b3_daily/raw/b3_20250228.parquet.
RAW_PREFIX = "b3_daily/raw/"
DAY_FILE_PREFIX = "b3_"
DAY_FILE_SUFFIX = ".parquet"

# Ticker list pages: the HTML table id (misspelled on the site) and the CSS class of each ticker span.
LIST_TABLE_ID = "rankigns"
LIST_ITEM_CLASS = "font-semibold"

# Quote vendor: the exchange suffix appended to a ticker to form the vendor symbol.
VENDOR_SUFFIX = ".SA"

# Download limits, in calendar days: the initial load lookback and the longest gap loaded incrementally.
FALLBACK_DAYS = 5
MAX_CATCH_UP_DAYS = 30

# Refined table: location, name, number of trading sessions, indicator window sizes and decimal places.
REFINED_PREFIX = "b3_daily/refined/"
REFINED_TABLE = "b3_stocks.b3_refined"
REFINED_SESSIONS = 60
RANGE_SPAN = 10
AVERAGE_SPAN = 20
DECIMALS = 4
