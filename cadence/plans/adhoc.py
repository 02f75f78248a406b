"""Ad hoc read-only SQL over the current tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

QUERY_TABLES = ("activities", "sleep", "hrv", "body_metrics", "sync_log")


def adhoc_sql(spark: SparkSession, tables: dict[str, DataFrame], sql: str) -> DataFrame:
    """Run one caller-written SELECT or WITH query over the five tables and return its rows.

    The tables are registered as temporary views under their names.  Empty text, several
    statements and anything but a query are refused: the text is wrapped as a subquery, which
    Spark's own parser accepts only for queries.  This is for trusted callers, not a sandbox.
    """
    text = (sql or "").strip()
    while text.endswith(";"):
        text = text[:-1].rstrip()
    if not text:
        raise ValueError("empty query")
    if ";" in text:
        raise ValueError("only one statement is allowed")
    first = text.split(None, 1)[0].lower()
    if first not in ("select", "with"):
        raise ValueError("only SELECT or WITH queries are allowed")
    for name in QUERY_TABLES:
        if name in tables:
            tables[name].createOrReplaceTempView(name)
    return spark.sql(f"SELECT * FROM (\n{text}\n)")
