"""Reading the text tables, intermediate tables in the shared folder, fixed-size key filters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from segue.session import scratch_path
from segue.sources.tables import table_path

#: A key filter has FILTER_SLOTS words of 64 bits, however many keys it was built from.
FILTER_SLOTS = 1 << 16


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    This cuts the lineage like a checkpoint does, survives lost executors, and lets the
    planner see the real size of the table.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _slot(key: Column) -> Column:
    return F.shiftrightunsigned(key, 6).bitwiseAND(F.lit(FILTER_SLOTS - 1)).cast("int")


def key_filter(keys: DataFrame, key: str) -> DataFrame:
    """A bitmap of hashed 64-bit keys: at most FILTER_SLOTS rows (slot, bits).

    ``maybe_in`` keeps every row whose key is in the bitmap and few others, so that a
    following join shuffles little.  More keys only let more other rows through.
    """
    one = F.expr(f"shiftleft(1L, cast({key} & 63 as int))")
    return keys.groupBy(_slot(F.col(key)).alias("slot")).agg(F.bit_or(one).alias("bits"))


def maybe_in(df: DataFrame, key: str, bitmap: DataFrame) -> DataFrame:
    """Rows of ``df`` whose 64-bit hash ``key`` may be one of the keys of ``bitmap``.

    The bitmap is broadcast: its size is bounded by FILTER_SLOTS rows of 12 bytes.
    """
    hit = F.expr(f"(shiftrightunsigned(bits, cast({key} & 63 as int)) & 1L) = 1L")
    return (df.withColumn("slot", _slot(F.col(key)))
            .join(F.broadcast(bitmap), "slot").where(hit).drop("slot", "bits"))
