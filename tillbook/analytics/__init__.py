"""Analytics beyond the dashboard KPIs: customer trends, leaderboards, basket analysis and approximate aggregates."""
