"""Market symbols and time periods used by the dashboards."""

# Maps each dashboard market's column prefix to its trading symbol.
COINS = {"btc": "BTCUSDT", "eth": "ETHUSDT", "xrp": "XRPUSDT"}
BTC = COINS["btc"]

# Maps each spread label to the coin whose price is subtracted from the BTC price.
SPREAD_PAIRS = {"BTC-ETH": "eth", "BTC-XRP": "xrp"}

# A log return beyond this threshold within minutes is more likely a bad tick than a real market move.
EXTREME_MOVE_THRESHOLD = 0.05

# Hours for each period label on the main dashboard, and the fallback for unknown labels.
MAIN_PERIODS = {"1 час": 1, "1 день": 24, "1 неделя": 168}
MAIN_FALLBACK_HOURS = 24

# Period labels and fallback for the stand's dashboard.
STAND_PERIODS = {"1 HOUR": 1, "6 HOUR": 6, "12 HOUR": 12, "24 HOUR": 24}
STAND_FALLBACK_HOURS = 6

# Symbol, price and quantity of the probe row that the stand's extractor inserts to verify write access.
PROBE_SYMBOL = "TEST"
PROBE_PRICE = "1234.56780000"
PROBE_QUANTITY = "0.12340000"
