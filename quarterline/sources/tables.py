"""Input tables stored as Parquet, one folder or file per table.

Every reader selects columns by name so that the Parquet scan reads only what
a job needs; Catalyst then prunes further and pushes filters into the scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

# Columns of each input table, in stored order.
TABLE_COLUMNS = {
    "filings": ["adsh", "archive", "cik", "name", "sic", "countryinc", "form", "period",
                "fy", "fp", "filed", "accepted", "prevrpt", "instance"],
    "facts": ["adsh", "tag", "version", "ddate", "qtrs", "uom", "dimh", "iprx", "value",
              "footnote", "archive"],
    "deliveries": ["delivery", "archive", "filing_rows", "fact_rows"],
    "securities": ["ticker", "exchange", "name", "sector", "industry", "line_no"],
    "prices": ["ticker", "open", "close", "adj_close", "low", "high", "volume", "date"],
    "market": ["date", "open", "high", "low", "close", "adj_close", "volume"],
    "quotes": ["ticker", "date", "open", "high", "low", "close", "volume", "received_at"],
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table from ``root`` by column name."""
    df = spark.read.parquet(table_path(root, name))
    wanted = TABLE_COLUMNS.get(name)
    return df.select(*wanted) if wanted else df


@dataclass
class InputTables:
    """Lazy handles on the input tables under one folder."""

    spark: SparkSession
    root: str

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLE_COLUMNS:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)
