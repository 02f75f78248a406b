"""Multi-athlete fitness warehouse on Spark.

Landed JSON responses from several tracking platforms become common activity, sleep, HRV and
body-metric tables; the tables are kept current by last-version-wins upserts, cross-platform
duplicate workouts are removed, and training, recovery and trend analytics run on top.  Every
operation is a function from DataFrames to a DataFrame, keyed by ``athlete_id``.
"""

__version__ = "0.1.0"
