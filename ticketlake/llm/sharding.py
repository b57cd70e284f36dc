"""Shards of a corpus by jump consistent hashing: where a document lies depends on its key alone.

A key jumps upwards through the shard numbers by draws from its own random sequence, and stays in the last
shard below the number of shards. One more shard adds one possible jump: a key moves there or stays. No
table of shards is kept, so any reader can tell where a key lies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketlake.store import workspace

# A key jumps about ln(shards) times; fewer than one of all 2 ** 64 possible keys jumps more often than
# this among a million shards. Such a key would stay where it is, which keeps the law.
MOST_JUMPS = 100


def jump_shard(key: Column, shards: int) -> Column:
    """The shard of each key, from 0 to ``shards - 1``. Null is a key like any other."""
    if shards < 1:
        raise ValueError("there must be at least one shard")

    def jump(at: Column, step: Column) -> Column:
        # A draw from (0, 1] of the key's own sequence.
        draw = (F.shiftrightunsigned(F.xxhash64(key, step), 33) + 1) / float(1 << 31)
        further = F.floor((at["next"] + 1) / draw)
        return F.when(at["next"] < shards, F.struct(at["next"].alias("shard"), further.alias("next"))).otherwise(at)

    start = F.struct(F.lit(0).cast("long").alias("shard"), F.lit(0).cast("long").alias("next"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(min(shards, MOST_JUMPS))), start, jump)["shard"].cast("int")


def write_shards(documents: DataFrame, folder: str, shards: int, key: str = "doc_id") -> None:
    """Write ``documents`` to a new ``folder`` with one subfolder for each shard.

    Each file holds rows of one shard, and as many tasks as the session has shuffle partitions share the
    writing, so a shard may be of any size. All columns go into the struct ``row``, whatever their names. Every row is
    kept, repeated ones and those without a key or text too. An empty table gives a folder without rows.
    """
    spark = documents.sparkSession
    files = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")) // shards)
    # Rows of one key may be many; those read by different tasks go to different files.
    placed = documents.select(F.struct("*").alias("row"), jump_shard(F.col(key), shards).alias("shard"), F.spark_partition_id().alias("_part"))
    dealt = placed.repartitionById(shards * files, (F.col("shard") * files + F.pmod(F.col("_part"), F.lit(files))).cast("int"))
    dealt.drop("_part").write.partitionBy("shard").parquet(folder)


def read_shards(documents: DataFrame) -> DataFrame:
    """Add ``slot``, each row's place in its shard from 0 without gaps, to ``documents`` read from a shard folder.

    Rows keep the order of their files, so only the number of rows in each file is counted.
    """
    placed = documents.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    files = placed.groupBy("shard", "_file").agg(F.count("*").alias("_rows"))
    before = Window.partitionBy("shard").orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select(F.col("_file"), F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    return placed.join(starts, "_file").withColumn("slot", F.col("_start") + F.col("_row")).drop("_file", "_row", "_start")


def shard_documents(documents: DataFrame, shards: int, key: str = "doc_id") -> DataFrame:
    """``documents`` written to shards and read back: the struct ``row``, ``shard`` and ``slot``."""
    spark = documents.sparkSession
    folder = workspace(spark, "shards")
    write_shards(documents, folder, shards, key)
    schema = documents.select(F.struct("*").alias("row"), F.lit(0).alias("shard")).schema
    return read_shards(spark.read.schema(schema).parquet(folder))
