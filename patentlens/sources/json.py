"""JSON records: one object per row, written by the executors.

NULL fields are left out of each object, as ``to_json`` and the JSON writer
both do.  Nothing is gathered into one string on the Spark driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def json_records(df: DataFrame) -> DataFrame:
    """One ``value`` column holding each row as a JSON object, keys in column order."""
    return df.select(F.to_json(F.struct(*[F.col(c) for c in df.columns])).alias("value"))


def write_json_lines(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Write JSON Lines files (nested arrays and structs kept) from the executors."""
    df.write.mode(mode).json(path)
    return path


def read_json_lines(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read JSON Lines back with a known schema (absent keys become NULL)."""
    return spark.read.schema(schema).json(path)
