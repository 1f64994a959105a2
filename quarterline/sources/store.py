"""A versioned store for stage tables that replaces a table only when complete.

Each write lands in a fresh folder ``<root>/<name>/v=<version>``.  Only after
Spark has committed that folder is a one-row record appended to
``<root>/<name>/_versions``.  Readers take the newest recorded version, so an
interrupted write is never seen and a rerun simply records a newer version.
Nothing is deleted: older versions stay readable until an operator prunes them.

A table by quarter has one folder for each quarter, and its record names them all.
An update writes only the quarters it touches and then a record that takes the other
folders over.
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RECORD = "version string, path string, format string, schema string, quarters map<string, array<string>>"
NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _versions_path(self, name: str) -> str:
        return f"{self.root}/{name}/_versions"

    def _new_version(self, name: str) -> tuple[str, str]:
        version = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        return version, f"{self.root}/{name}/v={version}"

    def _record(self, name: str, *values) -> None:
        record = self.spark.createDataFrame([values], RECORD)
        record.coalesce(1).write.mode("append").json(self._versions_path(name))

    def write(self, name: str, df: DataFrame, fmt: str = "parquet",
              **options) -> str:
        """Write ``df`` as the new version of ``name`` and return its path."""
        version, path = self._new_version(name)
        writer = df.write.mode("errorifexists").format(fmt)
        for key, value in options.items():
            writer = writer.option(key, value)
        writer.save(path)
        self._record(name, version, path, fmt, None, None)
        return path

    def write_quarters(self, name: str, df: DataFrame, column: str, touched: list | None = None,
                       append: bool = False) -> str:
        """Write ``df`` in one folder for each value of ``column``.

        With ``touched``, only the rows of these quarters are replaced, by nothing
        where ``df`` has none; with ``append``, rows are added to all other quarters;
        else ``df`` is the whole table.
        """
        version, path = self._new_version(name)
        df.write.mode("errorifexists").partitionBy(column).parquet(path)
        written = self.spark.read.schema(df.schema).parquet(path).select(column).distinct().collect()
        before = (self.latest(name) or {}).get("quarters") or {} if append or touched is not None else {}
        replaced = {str(t) for t in touched or ()}
        quarters = {q: list(folders) for q, folders in before.items() if q not in replaced}
        for (value,) in written:
            folder = NULL_FOLDER if value is None else str(value)
            quarters.setdefault(folder, []).append(f"{path}/{column}={folder}")
        self._record(name, version, path, "parquet", df.schema.json(), quarters)
        return path

    def latest(self, name: str) -> dict | None:
        """The newest committed version of ``name``, or None."""
        try:
            versions = self.spark.read.schema(RECORD).json(self._versions_path(name))
        except AnalysisException as error:
            if error.getCondition() == "PATH_NOT_FOUND":
                return None
            raise
        row = versions.orderBy(F.desc("version")).limit(1).collect()
        return row[0].asDict() if row else None

    def exists(self, name: str) -> bool:
        return self.latest(name) is not None

    def read(self, name: str, schema: str | None = None, **options) -> DataFrame:
        """Read the newest committed version of ``name``."""
        found = self.latest(name)
        if found is None:
            raise FileNotFoundError(f"no committed version of {name} in {self.root}")
        if found["quarters"] is not None:
            columns = T.StructType.fromJson(json.loads(found["schema"]))
            folders = [f for quarter in found["quarters"].values() for f in quarter]
            if not folders:
                return self.spark.createDataFrame([], columns)
            return self.spark.read.schema(columns).option("basePath", f"{self.root}/{name}") \
                .parquet(*folders).select(columns.names)
        reader = self.spark.read.format(found["format"])
        if schema is not None:
            reader = reader.schema(schema)
        for key, value in options.items():
            reader = reader.option(key, value)
        return reader.load(found["path"])
