"""Portfolio-level valuation, performance, allocation and projections."""
