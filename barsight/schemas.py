"""Declared schemas of the input tables and of the tables the jobs write."""

from __future__ import annotations

from pyspark.sql import types as T

S, D, L, I, B = T.StringType(), T.DoubleType(), T.LongType(), T.IntegerType(), T.BooleanType()
TS = T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


PRICE_COLUMNS = ["open", "high", "low", "close"]
ACTION_COLUMNS = ["dividends", "stock_splits", "capital_gains"]
HISTORY_COLUMNS = ["ticker", "ts", *PRICE_COLUMNS, "volume", *ACTION_COLUMNS]
BAR_COLUMNS = ["ticker", "ts", *PRICE_COLUMNS, "volume"]

# Stored bar history: one row per ticker and trading day (intended key).
PRICE_HISTORY = _struct(
    ("ticker", S), ("ts", TS), ("open", D), ("high", D), ("low", D), ("close", D),
    ("volume", L), ("dividends", D), ("stock_splits", D), ("capital_gains", D),
)

# Bars appended by the continuous load, each with its fetch.
HISTORY_LOG = T.StructType([*PRICE_HISTORY.fields, *_struct(("run_id", L), ("fetched_at", TS)).fields])

# Raw vendor fetch: one row per bar per fetch, date still vendor text.
VENDOR_BARS = _struct(
    ("symbol", S), ("run_id", L), ("fetched_at", TS), ("bar_date", S),
    ("open", D), ("high", D), ("low", D), ("close", D), ("volume", L),
    ("dividends", D), ("stock_splits", D), ("capital_gains", D),
)

# The pipe-delimited symbol listing file, one row per line, all text.
SYMBOL_DIRECTORY = _struct(
    ("symbol", S), ("security_name", S), ("market_category", S), ("test_issue", S),
    ("financial_status", S), ("round_lot_size", S), ("etf", S), ("next_shares", S),
)
LISTING_PASS_THROUGH = [f.name for f in SYMBOL_DIRECTORY.fields if f.name != "symbol"]

COMPANY_PROFILES = _struct(("symbol", S), ("run_id", L), ("fetched_at", TS), ("payload", S))

FETCH_ATTEMPTS = _struct(("symbol", S), ("run_id", L), ("attempted_at", TS), ("error", S))

TRAIN_WINDOWS = _struct(
    ("version", S), ("train_start", TS), ("train_end", TS), ("test_start", TS), ("test_end", TS),
)

INPUT_SCHEMAS: dict[str, T.StructType] = {
    "price_history": PRICE_HISTORY,
    "vendor_bars": VENDOR_BARS,
    "symbol_directory": SYMBOL_DIRECTORY,
    "company_profiles": COMPANY_PROFILES,
    "fetch_attempts": FETCH_ATTEMPTS,
    "train_windows": TRAIN_WINDOWS,
}

# Output tables.
LISTING = _struct(("record_id", L), ("symbol", S), *[(c, S) for c in LISTING_PASS_THROUGH])
INDUSTRIES = _struct(("symbol", S), ("industry", S))
COEFFICIENTS = _struct(("ticker", S), ("benchmark", S), ("n", L), ("correlation", D))
FORECASTS = _struct(("ts", TS), ("ticker", S), ("predicted_close", D), ("version", S), ("model", S))
SIGNALS = _struct(("ts", TS), ("ticker", S), ("target", I), ("prediction", I), ("version", S))
