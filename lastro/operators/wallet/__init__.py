"""Crypto wallet balances, cost basis and valuation."""
