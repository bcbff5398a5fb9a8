"""Sinks: neighbour tables, recommendation lists and the plain-text submission file.

Array columns go to Parquet as they are.  CSV has no array type, so arrays are
written as JSON text and parsed back with the declared schema; an empty list stays
an empty list and never turns into null or a blank placeholder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from segue.operators.ranking import global_row_number


def write_array_table(df: DataFrame, path: str, array_col: str, fmt: str = "parquet") -> None:
    if fmt == "parquet":
        df.write.mode("overwrite").parquet(path)
    elif fmt == "csv":
        (df.withColumn(array_col, F.to_json(array_col))
         .write.mode("overwrite").option("header", "true").option("escape", '"').csv(path))
    else:
        raise ValueError(f"unsupported format: {fmt}")


def read_array_table(spark: SparkSession, path: str, schema: T.StructType, array_col: str,
                     fmt: str = "parquet") -> DataFrame:
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path)
    if fmt == "csv":
        text_schema = T.StructType([
            T.StructField(f.name, T.StringType() if f.name == array_col else f.dataType)
            for f in schema.fields])
        raw = spark.read.schema(text_schema).option("header", "true").option("escape", '"').csv(path)
        array_type = schema[array_col].dataType
        return raw.withColumn(array_col, F.from_json(array_col, array_type))
    raise ValueError(f"unsupported format: {fmt}")


def submission_text(lists: DataFrame, team: str, contact: str, track: str = "main") -> DataFrame:
    """(section, pid, text) of the submission: a team_info header, two empty lines,
    then one line per query: the pid followed by ", uri" for each track in rank order."""
    body = lists.select(F.lit(1).alias("section"), "pid",
                        F.concat_ws(", ", F.col("pid").cast("string"), F.col("tracks")).alias("text"))
    header = lists.sparkSession.createDataFrame(
        [(0, 1, f"team_info,{track},{team},{contact}"), (0, 2, ""), (0, 3, "")], "section int, pid bigint, text string")
    return header.unionByName(body)


def submission_lines(lists: DataFrame, team: str, contact: str, track: str = "main") -> DataFrame:
    """(line_no, text) of the submission file, numbered from 1."""
    text = submission_text(lists, team, contact, track)
    return global_row_number(text, [("section", True), ("pid", True)], "line_no").select("line_no", "text")


def write_submission(text: DataFrame, path: str) -> None:
    """One UTF-8 text file holding the lines in order.

    The file is one output, so its lines meet in one task after a shuffle; everything
    before that shuffle keeps its parallelism.
    """
    order = ["section", "pid"] if "section" in text.columns else ["line_no"]
    (text.repartition(1).sortWithinPartitions(*order).select("text")
     .write.mode("overwrite").text(path))
