"""Erasing athletes who withdraw their consent from everything that a warehouse stores.

The tables that a sync leaves behind are many: the facts and their index, the deduplicated view, rejects, parsed records, responses
kept for later partners, totals and alerts.  So the erasure does not follow a list of them.  It goes through all stored tables below the
warehouse's folder that name an athlete, also those of later versions, and in the end it looks through them all again.

Only partitions that hold rows of these athletes are rewritten.  Spark replaces the files of a partition as a whole, so that no older
file stays.  An erasure that was interrupted is completed by running it again.
"""

from __future__ import annotations

from collections.abc import Iterable
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from cadence.plans.sync import Warehouse, run_concurrently
from cadence.session import checkpoint_dir, join_path
from cadence.sources.landing import landing_rejects

A = "athlete_id"
# Tables as they were delivered, which the warehouse stores beside those that it maintains.
DELIVERED = ("athletes", "landing", "late_landing")
MAINTAINED = ("activities", "sleep", "hrv", "body_metrics", "sync_log")
# Parts by athlete of the delivered tables, so that erasing an athlete rewrites one of them.
PARTS = 64


def take_over(warehouse: Warehouse, tables: dict[str, DataFrame]) -> Warehouse:
    """Store all delivered tables in the warehouse, repeated rows included, with the deduplicated activities and the rejects."""
    def store(name: str) -> None:
        rows = tables[name].withColumn("part", F.pmod(F.xxhash64(A), F.lit(PARTS)).cast("int"))
        # Few files for each part, and several tasks for a part with much data.
        rows.hint("rebalance", "part").write.mode("overwrite").partitionBy("part").parquet(warehouse.path(name))

    def reject() -> None:
        responses = tables["landing"].unionByName(tables["late_landing"])
        warehouse.write_batch(landing_rejects(responses), "rejects", "taken over")

    warehouse.initialise({name: tables[name] for name in MAINTAINED})
    run_concurrently([*(lambda name=name: store(name) for name in DELIVERED), reject])
    return warehouse


def delivered(warehouse: Warehouse, name: str) -> DataFrame:
    """One of the tables stored as they were delivered."""
    return _read(warehouse.spark, warehouse.path(name), ["part"]).drop("part")


def stored_tables(spark: SparkSession, folder: str) -> dict[str, list[str]]:
    """All Parquet tables below a folder with the columns that partition each."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    fs = hadoop.Path(folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    children = lambda path: [(s.getPath().getName(), s.isDirectory()) for s in fs.listStatus(hadoop.Path(path))]
    found, open_folders = {}, [folder]
    while open_folders:
        path = open_folders.pop()
        inside, columns = children(path), []
        left_over = [name for name, is_folder in inside if is_folder and name.startswith(("_temporary", ".spark-staging"))]
        if left_over:
            raise RuntimeError(f"an interrupted or running write left {left_over[0]} in {path}; it may hold rows to erase")
        partition = next((name for name, is_folder in inside if is_folder and "=" in name), None)
        if partition is None and not any(name.endswith(".parquet") for name, _ in inside):
            open_folders += [join_path(path, name) for name, is_folder in inside if is_folder]
            continue
        below = path
        while partition is not None:
            columns.append(partition.split("=")[0])
            below = join_path(below, partition)
            partition = next((name for name, is_folder in children(below) if is_folder and "=" in name), None)
        found[path] = columns
    return found


def _read(spark: SparkSession, path: str, partitioned_by: list[str]) -> DataFrame:
    """A stored table; the values of its partitions are kept as the text that names their folders."""
    fields = [f for f in spark.read.parquet(path).schema if f.name not in partitioned_by]
    return spark.read.schema(StructType(fields + [StructField(c, StringType()) for c in partitioned_by])).parquet(path)


def _erase_from(spark: SparkSession, path: str, partitioned_by: list[str], gone: Column) -> None:
    """Rewrite the partitions of a table that hold rows to erase."""
    table = _read(spark, path, partitioned_by)
    if A not in table.columns or table.where(gone).isEmpty():
        return
    stays = ~F.coalesce(gone, F.lit(False))
    if not partitioned_by:
        checkpoint_dir(spark)
        table.where(stays).checkpoint(eager=True).write.mode("overwrite").parquet(path)
        return
    touched = table.where(gone).select(*partitioned_by).distinct()
    same = [F.col(f"t.{c}").eqNullSafe(F.col(f"p.{c}")) for c in partitioned_by]
    rows = table.alias("t").join(F.broadcast(touched.alias("p")), same, "left_semi").where(stays)
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partitioned_by).parquet(path)
    # Partitions without any other rows were not written; they are replaced by a file without rows.  Spark gives paths as URIs.
    folder = F.regexp_extract("_metadata.file_path", "^(.*)/", 1)
    none = spark.createDataFrame([], table.drop(*partitioned_by).schema)
    for row in _read(spark, path, partitioned_by).where(gone).select(folder).distinct().collect():
        none.write.mode("overwrite").parquet(unquote(row[0]))


def erase_athletes(warehouse: Warehouse, athlete_ids: Iterable[int | None]) -> DataFrame:
    """Erase athletes from all tables of the warehouse; returns the rows before, erased and left of the eight main ones.

    Ids without rows, NULLs and repeated ids change nothing.  No stream or sync may write to the warehouse meanwhile.  Raises an
    error if any row of these athletes is still stored in the end.
    """
    spark = warehouse.spark
    ids = sorted({int(i) for i in athlete_ids if i is not None})
    gone = F.col(A).isin(ids)
    tables = stored_tables(spark, warehouse.root)

    def counted(name: str) -> DataFrame:
        rows = _read(spark, warehouse.path(name), tables[warehouse.path(name)])
        return rows.agg(F.lit(name).alias("table_name"), F.count("*").alias("rows"), F.count_if(gone).alias("erased"))

    def counts() -> dict[str, tuple[int, int]]:
        found = None
        for name in (*DELIVERED, *MAINTAINED):
            if warehouse.path(name) in tables:
                found = counted(name) if found is None else found.unionByName(counted(name))
        return {} if found is None else {r.table_name: (r.rows, r.erased) for r in found.collect()}

    before = counts()
    if ids:
        run_concurrently([lambda p=path, by=by: _erase_from(spark, p, by, gone) for path, by in tables.items()])
        for path, by in stored_tables(spark, warehouse.root).items():
            table = _read(spark, path, by)
            if A in table.columns and not table.where(gone).isEmpty():
                raise RuntimeError(f"{path} still holds rows of erased athletes")
    after = counts()
    # A table without rows may have no files.
    none = (0, 0)
    report = [(name, *before.get(name, none), after.get(name, none)[0]) for name in (*DELIVERED, *MAINTAINED)]
    return spark.createDataFrame(report, "table_name STRING, rows_before BIGINT, rows_erased BIGINT, rows_left BIGINT")
