"""Analytics that extend the marts: dividend history, daily yields, signal history and sectors."""
