"""Binary files written and read by Spark's own sources.

Spark's text writer puts the bytes of each row into the task's file, followed by
a separator, and commits whole files only, on any file system.  A format whose
parts may be followed by that separator can thus be written by Spark
without a writer of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_parts(parts: DataFrame, folder: str, separator: str, suffix: str, column: str = "part") -> None:
    """Write binary rows, in order, as one file per partition named ``part-*{suffix}``."""
    spark = parts.sparkSession
    parts.select(F.col(column).cast("string").alias("value")).write.option("lineSep", separator).text(folder)
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith("part-"):
            fs.rename(status.getPath(), status.getPath().suffix(suffix))


def read_whole_files(spark: SparkSession, folder: str, names: str = "part-*") -> DataFrame:
    """``path, content`` of each file whose name matches a pattern."""
    return spark.read.format("binaryFile").option("pathGlobFilter", names).load(folder).select("path", "content")
