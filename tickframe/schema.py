"""Column names shared by the operators."""

SERIES = ("venue_id", "asset_id")
DAY = "trade_date"
QUOTE_KEY = SERIES + (DAY,)

PRICES = ("open", "high", "low", "close")
PRICE_VOLUME = PRICES + ("volume",)

# The ten indicator columns appended to every daily row, in table order.
INDICATORS = (
    "sma_50",
    "sma_200",
    "ema_50",
    "ema_200",
    "macd",
    "signal_line",
    "rsi",
    "daily_return",
    "volatility",
    "price_direction",
)

# The fifteen value columns of a feature row: prices, volume and indicators.
FEATURE_VALUES = PRICE_VOLUME + INDICATORS

# Tree models predict close from every other feature value.
TREE_FEATURES = tuple(c for c in FEATURE_VALUES if c != "close")

TARGET = "close"

# Target asset and its peers for the multi-asset studies.
TARGET_ASSET = 101
PEER_ASSETS = (102, 103)
