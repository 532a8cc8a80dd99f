"""Analytics beyond the dashboard: data quality, logistics, sales, buyers, market baskets and approximate aggregates."""
