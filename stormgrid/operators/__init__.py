"""DataFrame operators of the county-by-day build and its analyses."""
