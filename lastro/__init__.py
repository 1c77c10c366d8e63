"""Investment bookkeeping on Apache Spark: ledgers, cost basis, prices and reports."""

__version__ = "0.1.0"
