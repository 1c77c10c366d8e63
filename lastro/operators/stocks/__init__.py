"""Stock trades: cleansing, cost basis, checks and tax reports."""
