"""Crypto exchange records: ledger entries, fills, withdrawals and manual corrections."""
