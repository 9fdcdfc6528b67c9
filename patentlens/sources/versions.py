"""Results that are replaced as a whole, so that readers never meet half of one.

Every run writes a new version below one folder and publishes it when all is
written.  Readers take the newest published version; one that failed half-way is
never published and stands in nobody's way.  Nothing is deleted: old versions can
be removed once no reader uses them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from patentlens.session import folder_exists

MARK = "_PUBLISHED"


def _versions(spark: SparkSession, folder: str) -> list[str]:
    """Names of all versions in order, published or not."""
    if not folder_exists(spark, folder):
        return []
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(path)
    return sorted(name for name in (s.getPath().getName() for s in found) if name.startswith("version-"))


def new_version(spark: SparkSession, folder: str) -> str:
    """A path for the next version, which no other run will use."""
    names = _versions(spark, folder)
    number = 1 + (int(names[-1].split("-")[1]) if names else 0)
    return f"{folder}/version-{number:08d}-{uuid.uuid4().hex}"


def publish(spark: SparkSession, version: str) -> None:
    """Make a completely written version the one that readers take."""
    mark = spark._jvm.org.apache.hadoop.fs.Path(f"{version}/{MARK}")
    mark.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(mark, False).close()


def current_version(spark: SparkSession, folder: str) -> str | None:
    """The newest published version, or None before the first."""
    for name in reversed(_versions(spark, folder)):
        if folder_exists(spark, f"{folder}/{name}/{MARK}"):
            return f"{folder}/{name}"
    return None


def published_versions(spark: SparkSession, folder: str) -> list[str]:
    """All published versions, oldest first, for results whose versions add to each other."""
    return [f"{folder}/{name}" for name in _versions(spark, folder) if folder_exists(spark, f"{folder}/{name}/{MARK}")]
