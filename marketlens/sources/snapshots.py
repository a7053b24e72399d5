"""Parquet tables replaced atomically by writing numbered snapshots.

A commit writes ``<root>/v=<n>/data`` (and optional side tables) and then an empty
``_COMMITTED`` marker; readers take the highest committed snapshot.  A commit that
dies half-way leaves no marker and is simply written again.  Files go through the
Hadoop file system API, so the root can be any shared store the cluster uses.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

_MARKER = "_COMMITTED"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


@dataclass(frozen=True)
class SnapshotTable:
    root: str

    def _version_path(self, version: int) -> str:
        return f"{self.root.rstrip('/')}/v={version:09d}"

    def versions(self, spark: SparkSession) -> list[int]:
        fs, root = _fs(spark, self.root)
        if not fs.exists(root):
            return []
        found = []
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if name.startswith("v=") and fs.exists(status.getPath().suffix(f"/{_MARKER}")):
                found.append(int(name[2:]))
        return sorted(found)

    def latest(self, spark: SparkSession) -> int | None:
        versions = self.versions(spark)
        return versions[-1] if versions else None

    def read(self, spark: SparkSession, part: str = "data", version: int | None = None) -> DataFrame | None:
        version = self.latest(spark) if version is None else version
        if version is None:
            return None
        return spark.read.parquet(f"{self._version_path(version)}/{part}")

    def read_versions(self, spark: SparkSession, versions: list[int], part: str = "data") -> DataFrame:
        """The rows of several snapshots together."""
        return spark.read.parquet(*[f"{self._version_path(v)}/{part}" for v in versions])

    def commit(self, parts: dict[str, DataFrame], version: int | None = None) -> int:
        """Write ``parts`` (name -> rows) as snapshot ``version`` (default: next)."""
        spark = next(iter(parts.values())).sparkSession
        if version is None:
            latest = self.latest(spark)
            version = 1 if latest is None else latest + 1
        base = self._version_path(version)
        for name, df in parts.items():
            df.write.mode("overwrite").parquet(f"{base}/{name}")
        fs, marker = _fs(spark, f"{base}/{_MARKER}")
        fs.create(marker, True).close()
        return version
