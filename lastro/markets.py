"""Constants for the currencies, indices and asset classes that have a fixed role in the reports."""

BRL = "BRL"
USD = "USD"
USDT = "USDT"
BTC = "BTC"

# Interest rates are stored as prices in this pseudo-currency, in percent per month.
PERCENT = "prc"
INTERBANK_RATE = "CDI"

SP500 = "S&P500"
IBOV = "IBOV"

# The price provider's ticker suffix for shares listed in São Paulo.
SHARE_SYMBOL_SUFFIX = ".SA"

# Asset classes valued from trades and swaps; all others are maintained manually.
STOCKS = "Stocks"
CRYPTO = "Crypto"
