"""Tables with one row per key, kept current batch by batch.

The table lives in the catalog, partitioned by ranges of its numeric key. Keys
are issued in time order, so a batch touches few ranges. The batch is read
once, to write it with one row per key. Ranges that the table already has are
combined with it and written to another new folder; if none of their keys lies
between those of the batch, their rows are only copied. Then the
catalog points each range to its new rows. Of several rows for one key the
smallest by its other columns stays, so batches can come in any order and any
number of times: after a run that stopped half way, merge its batch again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillroll.sources.tables import new_database_folder

RANGE = "key_range"


def _one_per_key(rows: DataFrame, key: str) -> DataFrame:
    others = [c for c in rows.columns if c not in (key, RANGE)]
    one = rows.groupBy(RANGE, key).agg(F.min(F.struct(*others)).alias("row"))
    return one.select(key, *[f"row.{c}" for c in others], RANGE)


def merge_batch(spark: SparkSession, database: str, name: str, batch: DataFrame, key: str, width: int = 1_000_000) -> None:
    """Merge ``batch`` into ``database``.``name``, which is created if needed; rows without a key are left out.

    ``width`` keys share a range. It belongs to the table, so later batches need the same.
    """
    table = f"`{database}`.`{name}`"
    folder = new_database_folder(spark, database, name)
    rows = batch.withColumn(RANGE, F.floor(F.col(key) / width)).filter(F.col(key).isNotNull())
    if spark.catalog.tableExists(f"{database}.{name}"):
        if int(spark.sql(f"SHOW TBLPROPERTIES {table}('width')").first()["value"]) != width:
            raise ValueError(f"{database}.{name} has ranges of another width than {width}")
    else:
        schema = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in rows.schema)
        spark.sql(f"CREATE TABLE {table} ({schema}) USING parquet PARTITIONED BY ({RANGE}) LOCATION '{folder}' TBLPROPERTIES ('width' = '{width}')")

    keys, new = Observation("keys"), _one_per_key(rows, key)
    seen = new.observe(keys, F.min(key).alias("low"), F.max(key).alias("high"), F.collect_set(RANGE).alias("ranges"))
    seen.write.partitionBy(RANGE).parquet(f"{folder}/batch")
    places = {value: f"{folder}/batch" for value in keys.get["ranges"] or ()}

    held = {r[0].partition("=")[2] for r in spark.sql(f"SHOW PARTITIONS {table}").collect()}
    again = [value for value in places if str(value) in held]
    if again:
        shared = F.col(RANGE).isin(again)
        old = spark.table(table).filter(shared)
        merged = spark.read.schema(new.schema).parquet(f"{folder}/batch").filter(shared).unionByName(old)
        if not old.filter(F.col(key).between(keys.get["low"], keys.get["high"])).isEmpty():
            merged = _one_per_key(merged, key)
        merged.write.partitionBy(RANGE).parquet(f"{folder}/merged")
        places |= dict.fromkeys(again, f"{folder}/merged")
    for value, place in places.items():
        part, place = f"PARTITION ({RANGE} = {value})", f"LOCATION '{place}/{RANGE}={value}'"
        spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {part} {place}")
        spark.sql(f"ALTER TABLE {table} {part} SET {place}")
    spark.catalog.refreshTable(table)


def read_current(spark: SparkSession, database: str, name: str) -> DataFrame:
    """The table as it stands, without the column of its ranges."""
    return spark.table(f"`{database}`.`{name}`").drop(RANGE)
