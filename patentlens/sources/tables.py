"""Loading the patent tables from a folder of Parquet files."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

# Columns each analysis relies on, by table.  Extra columns are always allowed.
REQUIRED_COLUMNS = {
    "patent": ("patent_id", "patent_date"),
    "assignee": ("patent_id", "disambig_assignee_organization"),
    "cpc": ("patent_id", "cpc_group"),
    "ipc": ("patent_id", "section", "ipc_class", "subclass", "main_group"),
    "gov_interest": ("patent_id", "rpc_num", "abstract", "description"),
    "gov_interest_org": ("patent_id",),
    "detail_text": ("patent_id", "description_text"),
    "patent_ids": ("patent_id",),
    "keyword_lines": ("list_name", "line_no", "value"),
}


def require_columns(df: DataFrame, columns: Iterable[str], what: str = "input") -> DataFrame:
    """Fail early, with the missing names, when a needed column is absent."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{what} lacks required column(s) {missing}; it has {df.columns}")
    return df


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``{data_dir}/{name}.parquet`` and check its required columns."""
    df = spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
    return require_columns(df, REQUIRED_COLUMNS.get(name, ()), name)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, n) for n in names]
