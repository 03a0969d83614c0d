"""Table sinks: views, full replacements and versioned tables.

Tables are plain Parquet folders under a warehouse root. Plain Parquet has no
transactions, and Spark refuses to overwrite a folder that the same plan
reads, so every table write goes to a fresh version folder
``<root>/<name>/v<number>``; Spark's ``_SUCCESS`` marker commits it, and
readers take the newest committed version. A job that stops half-way leaves
the previous version readable. This assumes one writer per table.

A table that grows by loads keeps one folder of accepted rows for each load
since its last full one; its present rows are derived from them on reading, so
a load writes only what it brings.

Column descriptions travel in the Parquet schema as field metadata
(``comment``), so they survive without a metastore; ``publish_table`` also
registers a written table with its descriptions in the session catalog.
"""

from __future__ import annotations

import json
import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tesoro.operators.incremental import rows_after_loads

_VERSION_DIR = re.compile(r"^v(\d+)$")


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a result by name without storing rows (a session view)."""
    df.createOrReplaceTempView(name)
    return df


def with_column_comments(df: DataFrame, column_comments: Mapping[str, str] | None) -> DataFrame:
    """Attach descriptions to columns as ``comment`` metadata."""
    if not column_comments:
        return df
    for column, text in column_comments.items():
        if column in df.columns:
            field = df.schema[column]
            meta = dict(field.metadata)
            meta["comment"] = text
            df = df.withMetadata(column, meta)
    return df


class Warehouse:
    """Versioned Parquet tables under one root folder (local, HDFS or object store)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    # -- locations -------------------------------------------------------
    def table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def version_dir(self, name: str, version: int) -> str:
        return f"{self.table_dir(name)}/v{version:06d}"

    def _is_committed(self, path: str) -> bool:
        return bool(self._fs.exists(self._Path(f"{path}/_SUCCESS")))

    def versions(self, name: str) -> list[int]:
        """Committed versions of a table, ascending."""
        base = self._Path(self.table_dir(name))
        if not self._fs.exists(base):
            return []
        found = []
        for status in self._fs.listStatus(base):
            match = _VERSION_DIR.match(status.getPath().getName())
            if match and status.isDirectory() and self._is_committed(status.getPath().toString()):
                found.append(int(match.group(1)))
        return sorted(found)

    def exists(self, name: str) -> bool:
        return bool(self.versions(name))

    # -- reads -----------------------------------------------------------
    def read_version(self, name: str, version: int) -> DataFrame:
        return self.spark.read.parquet(self.version_dir(name, version))

    def current(self, name: str) -> DataFrame | None:
        """The present rows of a table, or None if it was never written.

        A table kept as loads shows what its finished loads make of it.
        """
        if loads := self.loads(name):
            rows = self.read_loads(name)
            return rows_after_loads(rows, changed=len(loads) > 1)
        path = self.current_dir(name)
        return None if path is None else self.spark.read.parquet(path)

    def current_dir(self, name: str) -> str | None:
        """The folder of the newest version."""
        versions = self.versions(name)
        return self.version_dir(name, versions[-1]) if versions else None

    # -- loads -------------------------------------------------------------
    def finish_load(self, name: str, version: int, run: int, full: bool, run_sizes: Mapping[int, int]) -> None:
        """Make a written load part of the table.

        ``full`` loads replace everything before them. ``run_sizes`` says how many raw
        rows each load run had that the table now includes.
        """
        facts = {"run": run, "full": full, "run_sizes": {str(r): n for r, n in run_sizes.items()}}
        self.write_text(f"{self.version_dir(name, version)}/_load.json", json.dumps(facts))

    def loads(self, name: str) -> list[dict]:
        """The finished loads that make up a table, oldest first, with what ``finish_load`` stored."""
        found = []
        for version in reversed(self.versions(name)):
            text = self.read_text(f"{self.version_dir(name, version)}/_load.json")
            if text is None:
                continue
            facts = json.loads(text)
            facts["run_sizes"] = {int(r): n for r, n in facts["run_sizes"].items()}
            found.append({"version": version, **facts})
            if facts["full"]:
                break
        return found[::-1]

    def read_loads(self, name: str) -> DataFrame:
        """The accepted rows of all loads; columns that came later are null in earlier loads."""
        return self.spark.read.option("mergeSchema", True).parquet(*self._load_dirs(name))

    def _load_dirs(self, name: str) -> list[str]:
        return [self.version_dir(name, load["version"]) for load in self.loads(name)]

    def latest(self, name: str, column: str):
        """The largest value of a column over all loads, taken from the files' statistics."""
        settings = {"spark.sql.sources.useV1SourceList": "", "spark.sql.parquet.aggregatePushdown": "true"}
        before = {key: self.spark.conf.get(key) for key in settings}
        try:
            for key, value in settings.items():
                self.spark.conf.set(key, value)
            return self.spark.read.parquet(*self._load_dirs(name)).agg(F.max(column)).first()[0]
        finally:
            for key, value in before.items():
                self.spark.conf.set(key, value)

    # -- writes ----------------------------------------------------------
    def write_version(
        self,
        df: DataFrame,
        name: str,
        version: int,
        column_comments: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Write ``df`` as the given version (replacing an unfinished attempt)."""
        path = self.version_dir(name, version)
        with_column_comments(df, column_comments).write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    def replace(
        self,
        df: DataFrame,
        name: str,
        comment: str | None = None,
        column_comments: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Replace a table in full by writing the next version; returns the written rows."""
        versions = self.versions(name)
        version = (versions[-1] + 1) if versions else 1
        written = self.write_version(df, name, version, column_comments)
        if comment is not None:
            self.write_description(name, comment, column_comments)
        return written

    def write_description(self, name: str, comment: str, column_comments: Mapping[str, str] | None) -> None:
        """Store the table description beside the table as a small JSON file."""
        text = json.dumps({"table": name, "comment": comment, "columns": dict(column_comments or {})})
        self.write_text(f"{self.table_dir(name)}/_description.json", text)

    def read_description(self, name: str) -> dict | None:
        text = self.read_text(f"{self.table_dir(name)}/_description.json")
        return None if text is None else json.loads(text)

    # -- small files -----------------------------------------------------
    def write_text(self, path: str, text: str) -> int:
        """Write a small file; returns its modification time in milliseconds."""
        stream = self._fs.create(self._Path(path), True)
        try:
            stream.write(bytearray(text.encode("utf-8")))
        finally:
            stream.close()
        return self._fs.getFileStatus(self._Path(path)).getModificationTime()

    def read_text(self, path: str) -> str | None:
        """The content of a small file, or None if there is none."""
        if not self._fs.exists(self._Path(path)):
            return None
        stream = self._fs.open(self._Path(path))
        try:
            return self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    # -- appends (streaming sinks) --------------------------------------
    def append_dir(self, name: str) -> str:
        return f"{self.table_dir(name)}/append"

    def write_epoch(self, df: DataFrame, name: str, epoch: int) -> None:
        """Write one micro-batch as its own folder; rewriting an epoch replaces it."""
        df.write.mode("overwrite").parquet(f"{self.append_dir(name)}/epoch_{epoch:09d}")

    def read_appended(self, name: str) -> DataFrame | None:
        base = self._Path(self.append_dir(name))
        if not self._fs.exists(base):
            return None
        committed = [
            s.getPath().toString()
            for s in self._fs.listStatus(base)
            if s.isDirectory() and self._is_committed(s.getPath().toString())
        ]
        if not committed:
            return None
        return self.spark.read.parquet(*sorted(committed))


def publish_table(warehouse: Warehouse, name: str, database: str) -> DataFrame:
    """Register the current version of a written table, with its descriptions, as ``database.name``.

    The catalog entry points at the written files. Publishing again points it at
    the newest version; a table of that name that owns its files is left alone
    and raises an error.
    """
    spark, full_name = warehouse.spark, f"{database}.{name}"
    written = warehouse.current(name)
    if written is None:
        raise ValueError(f"table {name} was never written")
    if warehouse.loads(name):
        raise ValueError(f"table {name} is kept as loads; publish a table written from it")
    if not spark.catalog.databaseExists(database):
        spark.sql(f"CREATE DATABASE {database} LOCATION :folder", args={"folder": f"{warehouse.root}/{database}"})
    if spark.catalog.tableExists(full_name):
        if spark.catalog.getTable(full_name).tableType != "EXTERNAL":
            raise ValueError(f"{full_name} exists and holds its own files")
        spark.sql(f"DROP TABLE {full_name}")
    comment = (warehouse.read_description(name) or {}).get("comment")
    path = warehouse.current_dir(name)
    spark.catalog.createTable(full_name, path=path, source="parquet", schema=written.schema, description=comment)
    return spark.table(full_name)
