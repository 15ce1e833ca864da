"""Shards by jump consistent hashing.

A row starts in shard 0 and jumps ahead to ever larger shards. Where it lands
next depends only on its key and the shard it is in, so the path is the same
for every number of shards; the row stays in the last shard on its path that
exists. Appending a shard therefore moves only the rows whose next jump ends
there, about one in n, and no table of ring positions is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Jumps that are followed. About ln(shards) are needed; a path cut here stays valid.
JUMPS = 64


def jump_shard(keys: list[Column], shards: int) -> Column:
    """Shard 0 to ``shards`` - 1 of a row, decided by its keys and ``shards`` alone."""
    if shards < 1:
        raise ValueError("shards must be 1 or more")

    def jump(at: Column, _: Column) -> Column:
        draw = (F.shiftrightunsigned(F.xxhash64(*keys, at), 11) + 1) / F.lit(float(1 << 53))
        ahead = F.floor((at + 1) / draw)
        return F.when(ahead < shards, ahead.cast("int")).otherwise(at)

    return F.aggregate(F.sequence(F.lit(1), F.lit(min(shards, JUMPS))), F.lit(0), jump)


def shard_manifest(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: where it goes, and what to check after it was moved.

    Columns: the id, ``size`` (UTF-8 bytes of the text plus 1), ``text_crc32``,
    ``law`` (always ``key``: the id and the number of shards decide), ``shard``,
    ``slot`` (position in the shard, from 0 without gaps) and ``grown_shard``
    (the shard if one more were appended). A null text has size 1 and the
    checksum of an empty one. Rows with equal or null ids share a shard, each
    with its own slot. Other columns are ignored.
    """
    key, text = F.col(id_col), F.col(text_col)
    rows = docs.select(
        key.alias("id"),
        (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"),
        jump_shard([key], shards).alias("shard"),
        jump_shard([key], shards + 1).alias("grown_shard"),
        F.monotonically_increasing_id().alias("row"),
    ).checkpoint()  # fixes the row numbers and drops the texts
    # The upper bits of a row number are its partition, so no group outgrows one.
    rows = rows.withColumn("part", F.shiftright("row", 33))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("shard", "part").count()
    starts = starts.select("shard", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    inside = F.row_number().over(Window.partitionBy("shard", "part").orderBy("row"))
    return (
        rows.withColumn("inside", inside)
        .join(starts, ["shard", "part"])
        .select(
            F.col("id").alias(id_col),
            "size",
            "text_crc32",
            F.lit("key").alias("law"),
            "shard",
            (F.col("start") + F.col("inside") - 1).alias("slot"),
            "grown_shard",
        )
    )


def write_shards(rows: DataFrame, keys: list[str], shards: int, path: str) -> None:
    """Write all rows as Parquet to a new folder, one subfolder ``shard=n`` per shard.

    A column named ``shard`` is replaced. Large shards are written by several tasks.
    """
    placed = rows.withColumn("shard", jump_shard([F.col(k) for k in keys], shards))
    placed.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
