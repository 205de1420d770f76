"""Column names, table schemas and time constants shared by all jobs.

A *bar* is one asset's trading summary for one minute, keyed by ``asset_id`` and ``ts`` (the start
of the minute in epoch seconds, UTC). Operators expect *clean* bars: one row per key, with all
missing values represented as null.
"""

ASSET = "asset_id"
TS = "ts"
KEY = (ASSET, TS)
FORECAST_KEY = ("run_name", "fold", *KEY)

PRICES = ("open", "high", "low", "close")
MEASURES = ("trades", *PRICES, "volume", "vwap")
TARGET = "target"
VALUES = (*MEASURES, TARGET)
WEIGHT = "weight"
PREDICTION = "prediction"

MINUTE = 60
DAY = 86_400

# Upper bound (over 270 years) on the day lists that are collected to the driver and broadcast.
MAX_DAYS = 100_000

# 2021-06-13 00:00 UTC. Bars at or after this timestamp are held out from all training.
TEST_START = 1_623_542_400

# Short, medium and long window sizes for rolling features, in bars.
HORIZONS = (5, 15, 60)

ASSET_SCHEMA = "asset_id bigint, weight double, asset_name string"
BAR_SCHEMA = (
    "asset_id bigint, ts bigint, trades double, open double, high double, low double, "
    "close double, volume double, vwap double, target double"
)
FEED_SCHEMA = (
    "row_id bigint, batch_no bigint, asset_id bigint, ts bigint, trades int, open double, "
    "high double, low double, close double, volume double, vwap double"
)
TEMPLATE_SCHEMA = "row_id bigint, target double"
FORECAST_SCHEMA = (
    "run_name string, fold int, asset_id bigint, ts bigint, prediction double"
)
LINE_SCHEMA = "line_id bigint, file_name string, line_no int, line_text string"
TRADE_SCHEMA = (
    "trade_id bigint, asset_id bigint, traded_at timestamp, received_at timestamp, "
    "price double, quantity double"
)
