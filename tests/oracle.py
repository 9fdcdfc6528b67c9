"""Compare a Spark result with DuckDB running a query's reference SQL."""

from __future__ import annotations

import datetime
import decimal
import math
import os
from collections import Counter
from pathlib import Path

import duckdb

SQL_DIR = Path(__file__).resolve().parents[1] / "patentlens" / "plans" / "sql"
TABLES = ("patent", "assignee", "cpc", "ipc", "gov_interest", "gov_interest_org",
          "detail_text", "patent_ids", "keyword_lines")


def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


def reference_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def norm(v):
    """Hashable, engine-neutral form of a value (nested rows and lists included)."""
    if v is None:
        return None
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        return round(f, 6) if math.isfinite(f) else f
    if isinstance(v, datetime.datetime):
        return v.date()
    return v


def duckdb_rows(sql: str, data_dir: Path) -> list[tuple]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir / (t + '.parquet')}')")
    return [tuple(norm(x) for x in r) for r in con.execute(sql).fetchall()]


def spark_rows(df) -> list[tuple]:
    return [tuple(norm(x) for x in r) for r in df.collect()]


def diff(spark_result: list[tuple], duck_result: list[tuple]) -> str:
    a, b = Counter(spark_result), Counter(duck_result)
    only_a, only_b = a - b, b - a
    if not only_a and not only_b:
        return ""
    return (f"{len(spark_result)} vs {len(duck_result)} rows; "
            f"only in Spark: {list(only_a.items())[:3]}; only in DuckDB: {list(only_b.items())[:3]}")
