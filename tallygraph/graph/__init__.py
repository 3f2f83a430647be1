"""Analytics for directed, unweighted graphs stored as vertex and edge tables."""
