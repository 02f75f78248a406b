"""Analytics over the current tables, and the jobs that run them over a warehouse folder."""
