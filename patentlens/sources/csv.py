"""CSV exports: reading, SQL views, writing that reads back unchanged.

Patent exports are CSV with a header row, quoted cells that may span lines
and quotes escaped by doubling.  Every column is read as a string unless a
schema is given, so ids and codes keep their leading zeros.

Writing uses the same quoting as reading and keeps leading and trailing
spaces, so a written folder reads back identical: a quoted empty cell is an
empty string, an empty cell without quotes is NULL.  Writers never delete existing data unless the caller asks
for ``mode="overwrite"``.
"""

from __future__ import annotations

import csv as _csv
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from patentlens.sources.tables import require_columns

# Options that read a CSV export: header, multi-line quoted cells, "" escapes.
# Rows are parsed permissively: a missing field reads as NULL, an extra one is dropped.
# ``nullValue`` is a character that no export holds: with Spark's own choice, the
# empty string, quoted empty cells would read as NULL too.
READ_OPTIONS = {"header": "true", "multiLine": "true", "escape": '"', "quote": '"', "nullValue": "\u0001"}

# Options that write CSV which the reader above gives back unchanged.
WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_csv_export(
    spark: SparkSession,
    path: str,
    required: Iterable[str] = (),
    schema: StructType | str | None = None,
    enforce_header: bool = True,
) -> DataFrame:
    """Read a CSV export (a file or a folder of files with one layout).

    With ``enforce_header`` every file's header must agree with the first
    one, so files with differently ordered columns fail instead of being
    silently misaligned by position.
    """
    reader = spark.read.options(**READ_OPTIONS)
    if schema is not None:
        reader = reader.schema(schema)
    if enforce_header:
        reader = reader.option("enforceSchema", "false")
    df = reader.csv(path)
    return require_columns(df, required, path)


def file_name() -> Column:
    """The name of the file a row was read from, as it stands in its folder.

    Spark reports names percent-encoded, with plus signs as they are.
    """
    return F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))


def _sql_string(value: str) -> str:
    """A Spark SQL string literal holding ``value`` exactly."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def declare_csv_view(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Declare a session view over a CSV export in SQL and return it."""
    opts = ", ".join(f"{k} {_sql_string(v)}" for k, v in {**READ_OPTIONS, "path": path}.items())
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW `{name}` USING csv OPTIONS ({opts})")
    return spark.table(name)


def _first_lines(spark: SparkSession, files: list[str]) -> dict[str, str]:
    """The header line of each file, read through the cluster's file system."""
    jvm = spark._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    out = {}
    for f in files:
        path = jvm.org.apache.hadoop.fs.Path(f)
        stream = path.getFileSystem(conf).open(path)
        try:
            reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
            out[f] = (reader.readLine() or "").lstrip("\ufeff").rstrip("\r")
        finally:
            stream.close()
    return out


def read_folder_by_header(spark: SparkSession, folder: str, column: str = "patent_id") -> DataFrame:
    """Union one column from every CSV file of a folder, each read by its own header.

    Files in such a folder often come from different exports whose columns
    are ordered differently.  Files are grouped by header line and each group
    is read in one scan, so every row is parsed by its own file's header;
    only ``column`` is kept, next to ``list_name``, the file's whole name.  A file whose header lacks ``column`` makes the read
    fail rather than take another column by position.

    Only the header line of each file passes through the Spark driver; the
    rows are read by the executors.
    """
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    fs = jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files = sorted(
        st.getPath().toString()
        for st in fs.listStatus(jvm_path)
        if st.isFile() and not st.getPath().getName().startswith((".", "_"))
    )
    if not files:
        raise ValueError(f"no files in {folder}")
    groups: dict[tuple[str, ...], list[str]] = {}
    for f, line in _first_lines(spark, files).items():
        header = tuple(next(_csv.reader([line])) if line else [])
        if column not in header:
            raise ValueError(f"{f} has no column {column!r}; its header is {list(header)}")
        groups.setdefault(header, []).append(f)
    parts = []
    for group_files in groups.values():
        df = spark.read.options(**READ_OPTIONS).option("enforceSchema", "false").csv(group_files)
        parts.append(df.select(F.col(column), file_name().alias("list_name")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Write CSV with a header that :func:`read_csv_export` reads back unchanged."""
    df.write.mode(mode).options(**WRITE_OPTIONS).csv(path)
    return path


def csv_roundtrip(spark: SparkSession, df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` as a CSV folder and read it back as strings, same columns."""
    cols = df.columns
    write_csv(df.select([F.col(c).cast("string") for c in cols]), folder)
    back = read_csv_export(spark, folder, required=cols)
    return back.select(*cols)
