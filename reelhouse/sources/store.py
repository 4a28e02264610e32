"""A folder of named Parquet tables: the warehouse's stored tables and views.

The folder must be on storage every executor reaches (HDFS, object store,
or a shared mount).  Every write goes to a new version folder
(``<name>/v=<n>``) and becomes current only when a commit row naming it is
appended to the store's log (``_commits``).  Nothing is ever deleted or
overwritten in place, readers never see a half-written table, and
``publish`` makes a whole set of tables current in one commit.
"""

from __future__ import annotations

import time

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class TableStore:
    """Named, versioned Parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _log(self) -> DataFrame | None:
        try:
            return self.spark.read.parquet(f"{self.root}/_commits")
        except AnalysisException:
            return None

    def version(self, name: str) -> int | None:
        """The current version of a table, or None if it was never committed."""
        log = self._log()
        if log is None:
            return None
        return log.where(F.col("name") == name).agg(F.max("version")).first()[0]

    def path(self, name: str, version: int | None = None) -> str:
        version = self.version(name) if version is None else version
        return f"{self.root}/{name}/v={version}"

    def exists(self, name: str) -> bool:
        """True when a table of that name has been committed (possibly empty)."""
        return self.version(name) is not None

    def has_rows(self, name: str) -> bool:
        return self.exists(name) and not self.read(name).isEmpty()

    def read(self, name: str) -> DataFrame:
        version = self.version(name)
        if version is None:
            raise KeyError(f"no table {name!r} in {self.root}")
        return self.spark.read.parquet(self.path(name, version))

    def stage(self, tables: dict[str, DataFrame], version: int | None = None
              ) -> tuple[int, dict[str, DataFrame]]:
        """Write tables as a new (or the given) version without making them current.

        Returns the version and the staged tables; ``commit`` publishes them,
        and a version never committed is simply never read.
        """
        version = time.time_ns() if version is None else version
        for name, df in tables.items():
            df.write.parquet(self.path(name, version))
        return version, {name: self.spark.read.parquet(self.path(name, version)) for name in tables}

    def commit(self, names, version: int) -> None:
        """Make ``version`` current for every named table, in one appended log file."""
        rows = self.spark.createDataFrame([(name, version) for name in names],
                                          "name string, version long")
        rows.coalesce(1).write.mode("append").parquet(f"{self.root}/_commits")

    def _write(self, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
        version, staged = self.stage(tables)
        self.commit(list(tables), version)
        return staged

    def overwrite(self, name: str, df: DataFrame) -> DataFrame:
        """Replace the table's whole content (as a new version) and return it as stored."""
        return self._write({name: df})[name]

    def publish(self, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
        """Replace every named table in one commit; returns them as stored."""
        return self._write(tables)

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Add ``df`` to what earlier appends stored, which stays as it is; returns the new part as stored."""
        return self._write({name: df})[name]

    def read_all(self, name: str) -> DataFrame:
        """The rows of every committed version together: a table filled by ``append``."""
        versions = self._log().where(F.col("name") == name).select("version").distinct().collect()
        return self.spark.read.parquet(*[self.path(name, v.version) for v in versions])

    def stage_if_empty(self, name: str, df: DataFrame) -> bool:
        """Store ``df`` only when the target holds no row; True if it wrote.

        An existing but empty target is still filled, and an empty input
        writes nothing.
        """
        if self.has_rows(name) or df.isEmpty():
            return False
        self.overwrite(name, df)
        return True

    def materialize_if_absent(self, name: str, df: DataFrame) -> bool:
        """Store a result once; an existing table is kept even when stale."""
        if self.exists(name):
            return False
        self.overwrite(name, df)
        return True

    def declare(self, name: str, df: DataFrame) -> None:
        """Create the table with ``df``'s schema and no rows, unless it exists."""
        if not self.exists(name):
            self.overwrite(name, df.limit(0))

    def refresh(self, name: str, df: DataFrame) -> DataFrame:
        """Declare if absent, then recompute the whole content."""
        self.declare(name, df)
        return self.overwrite(name, df)
