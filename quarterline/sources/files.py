"""Delimited text and zipped archive sources, and the CSV sink.

Spark's CSV reader binds a partial schema by position, so every reader here
reads strings by header name and casts afterwards.  Zip archives are opened on
the executors, one task for each, through a data source of their own.
"""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import StringType, StructField, StructType

# First bytes of a zip archive: with and without members.
ZIP_MARKS = (b"PK\x03\x04", b"PK\x05\x06")
PIECE_CHARACTERS = 8 << 20


def scan_csv(spark: SparkSession, path: str, columns: dict[str, str],
             sep: str = ",", na_values: tuple[str, ...] = ()) -> DataFrame:
    """Read a headed delimited file, pick ``columns`` by name and cast them.

    ``columns`` maps a header name to a Spark SQL type.  Values equal to one
    of ``na_values`` become null before casting.
    """
    raw = (spark.read.option("header", True).option("sep", sep)
           .option("escape", '"').option("inferSchema", False).csv(path))
    out = []
    for name, dtype in columns.items():
        col = F.col(f"`{name}`")
        if na_values:
            col = F.when(col.isin(*na_values), F.lit(None)).otherwise(col)
        out.append(col.cast(dtype).alias(name))
    return raw.select(*out)


def scan_tsv(spark: SparkSession, path: str, columns: dict[str, str]) -> DataFrame:
    """Tab-separated variant of :func:`scan_csv`; codes stay strings."""
    return scan_csv(spark, path, columns, sep="\t")


def _archive_name(path: str) -> str:
    stem = path.rstrip("/").rsplit("/", 1)[-1]
    return stem[:-4] if stem.lower().endswith(".zip") else stem


@dataclass
class ArchivePartition(InputPartition):
    path: str


class ZipMembers(DataSource):
    """``spark.read.format("zip_members")``: rows of one named member of every zip
    archive in a folder, one partition per archive.

    Options: ``member`` (its exact path) and ``sep``.  The schema is given by the
    caller: text columns by header name, and ``archive`` for the archive's file name
    without ``.zip``.  Files of any length that are not zip archives are skipped; an
    archive without the member fails the job.  A task holds one piece of the member
    at a time.
    """

    @classmethod
    def name(cls) -> str:
        return "zip_members"

    def reader(self, schema: StructType) -> ZipMemberReader:
        return ZipMemberReader(schema, self.options)


class ZipMemberReader(DataSourceReader):
    def __init__(self, schema: StructType, options: dict[str, str]):
        self.names = schema.names
        self.folder, self.member = options["path"], options["member"]
        self.sep = options.get("sep", "\t")

    def partitions(self) -> list[ArchivePartition]:
        filesystem, inner = fs.FileSystem.from_uri(self.folder)
        found = filesystem.get_file_info(fs.FileSelector(inner))
        return [ArchivePartition(f.path) for f in found if f.type == fs.FileType.File]

    def read(self, partition: ArchivePartition) -> Iterator[pa.RecordBatch]:
        filesystem, _ = fs.FileSystem.from_uri(self.folder)
        with filesystem.open_input_file(partition.path) as handle:
            if handle.read(4) not in ZIP_MARKS:
                return
            handle.seek(0)
            with zipfile.ZipFile(handle) as archive:
                if self.member not in archive.namelist():
                    raise FileNotFoundError(f"{partition.path} has no member {self.member}")
                with archive.open(self.member) as raw:
                    yield from self._batches(raw, _archive_name(partition.path))

    def _batches(self, raw, archive: str) -> Iterator[pa.RecordBatch]:
        header = io.TextIOWrapper(raw, encoding="utf-8", errors="replace", newline="")
        columns = header.readline().rstrip("\r\n").split(self.sep)
        places = [columns.index(n) if n in columns else None for n in self.names]
        while lines := header.readlines(PIECE_CHARACTERS):
            rows = [line.rstrip("\r\n").split(self.sep) for line in lines if line.strip("\r\n")]
            values = [[archive] * len(rows) if name == "archive" else
                      [row[at] or None if at is not None and at < len(row) else None for row in rows]
                      for name, at in zip(self.names, places)]
            yield pa.RecordBatch.from_arrays([pa.array(v, pa.string()) for v in values], names=self.names)


def scan_zip_members(spark: SparkSession, folder: str, member: str,
                     columns: list[str], sep: str = "\t") -> DataFrame:
    """Text ``columns`` and ``archive`` of a member of every archive in ``folder``."""
    spark.dataSource.register(ZipMembers)
    schema = StructType([StructField(c, StringType()) for c in [*columns, "archive"]])
    return spark.read.format("zip_members").schema(schema).option("member", member).option("sep", sep) \
        .load(folder)


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` with a header row and no index, replacing ``path``."""
    (df.write.mode("overwrite").option("header", True).option("escape", '"')
     .csv(path))
