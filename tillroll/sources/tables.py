"""Reading, writing and publishing tables.

A data folder holds one Parquet file (or folder of files) per table, named
``<table>.parquet``. Readers always apply the declared schema.
"""

from __future__ import annotations

import os
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillroll.sources.schemas import SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def table_glob(data_dir: str, name: str) -> str:
    """A path pattern matching exactly one table, file or folder.

    File stream sources watch folders or patterns; a brace pattern with one
    alternative names the table whether it is stored as one file or many.
    """
    return os.path.join(data_dir, "{" + f"{name}.parquet" + "}")


def read_table(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Scan one raw table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).format(fmt).load(table_path(data_dir, name))


def load_tables(spark: SparkSession, data_dir: str, names=None, fmt: str = "parquet") -> dict[str, DataFrame]:
    """Scan several raw tables; all of them by default."""
    return {name: read_table(spark, data_dir, name, fmt) for name in (names or SCHEMAS)}


def register_tables(spark: SparkSession, tables: dict[str, DataFrame], database: str | None = None) -> None:
    """Expose tables to SQL under their names.

    Without a database the tables become views of this session. With one, they
    are stored in it (see ``save_tables``), and it is selected.
    """
    if database is None:
        for name, df in tables.items():
            df.createOrReplaceTempView(name)
    else:
        save_tables(spark, tables, database)
        spark.catalog.setCurrentDatabase(database)


def new_database_folder(spark: SparkSession, database: str, name: str) -> str:
    """An unused folder for one object of a database, which is created if needed."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    return f"{spark.catalog.getDatabase(database).locationUri}/{name}-{uuid.uuid4().hex}"


def save_tables(spark: SparkSession, tables: dict[str, DataFrame], database: str) -> None:
    """Store tables in a database of the catalog, where other sessions find them by name.

    A table is written to a new folder, and its name points there once it is
    complete. So a rerun adds nothing twice, and a run that fails leaves the
    tables as they were. The folders of earlier runs stay, as queries may still
    read them; delete them when no query does.
    """
    for name, df in tables.items():
        folder, full = new_database_folder(spark, database, name), f"`{database}`.`{name}`"
        df.write.parquet(folder)
        if spark.catalog.tableExists(f"{database}.{name}"):
            if spark.table(full).dtypes == df.dtypes:
                spark.sql(f"ALTER TABLE {full} SET LOCATION '{folder}'")
                spark.catalog.refreshTable(full)
                continue
            spark.sql(f"DROP TABLE {full}")  # only the name: its files are not the catalog's
        spark.catalog.createTable(full, path=folder, source="parquet")


def publish_view(df: DataFrame, name: str, database: str | None = None) -> DataFrame:
    """Publish a query as a named view and return what reading the view gives.

    Without a database the view belongs to the session, and every read runs
    the query. With one it outlives the session: the result is stored and the
    view reads that, so a dashboard never repeats the work. Publish it again
    to bring it up to date.
    """
    spark = df.sparkSession
    if database is None:
        df.createOrReplaceTempView(name)
        return spark.table(name)
    folder, full = new_database_folder(spark, database, name), f"`{database}`.`{name}`"
    df.write.parquet(folder)
    spark.sql(f"CREATE OR REPLACE VIEW {full} AS SELECT * FROM parquet.`{folder}`")
    return spark.table(full)


def write_table(df: DataFrame, path: str, mode: str = "errorifexists", partition_by=None) -> str:
    """Write a table as Parquet. The default refuses to overwrite anything."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def publish_reports(reports: dict[str, DataFrame], path: str, parallelism: int = 8) -> dict[str, int]:
    """Write each report as its own Parquet table ``path``/<name>; return row counts.

    Row counts are gathered by the writing job itself (``observe``), so no
    report is computed twice. Reports are submitted from a few threads at
    once: each is a small job, and concurrent jobs keep the cluster busy
    while the driver waits on the others.
    """
    def write(item):
        name, df = item
        rows = Observation(f"rows_{name}")
        df.observe(rows, F.count(F.lit(1)).alias("n")).write.mode("errorifexists").parquet(
            os.path.join(path, name)
        )
        return name, int(rows.get["n"])

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        return dict(pool.map(write, reports.items()))


def shared_work_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for intermediate and output tables.

    This is the folder named by ``spark.checkpoint.dir`` (or set on the
    SparkContext); it must be reachable from every executor. Jobs never fall
    back to a machine-local folder.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: set it to a folder shared by all executors"
        )
    return base


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unused folder under the shared work folder for one job run."""
    return os.path.join(shared_work_dir(spark), "tillroll", f"{job}-{uuid.uuid4().hex}")
