"""The merged filings table kept current while archives arrive.

Submissions and facts are one stream, and an archive may need many batches.  It
is cleaned once all the rows that its deliveries announced are there, since the
modes that cleaning relies on count every row.  Repeated rows can make an archive
look complete too early, so rows that arrive later open it again: it is cleaned
anew, and its merged rows are replaced.

A filing's facts may come in another archive than its submission, so a cleaned
archive is also joined with the other ones.  Cleaned rows are stored by the year in
the filing key, and only the years that the archive touches are read.

Every batch writes fresh folders and then one record that names them.  A batch
that stops halfway leaves no record, and its replay writes new folders; nothing
is overwritten.
"""

from __future__ import annotations

import uuid
from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterline.plans import filings as FL
from quarterline.sources.store import TableStore
from quarterline.streaming.prices import batch_limit, stream_path

SUBMISSION_ROWS = ("adsh string, archive string, cik string, name string, countryinc string, "
                   "form string, filed string, period string, fy string")
FACT_ROWS = ("adsh string, archive string, tag string, uom string, value double, ddate string, "
             "qtrs string, dimh string, iprx string")
BATCHES = ("batch_id long, folder string, cleaned array<string>, "
           "arrived array<struct<archive: string, filings: bigint, facts: bigint>>")


def key_year(adsh: str = "adsh") -> Column:
    """The two digits in the middle of a filing key, which say when it was given."""
    return F.substring(adsh, 12, 2)


class FilingStream:
    """One merged filings table under ``root``.

    ``deliveries`` announces the rows of each archive (``delivery``,
    ``archive``, ``filing_rows``, ``fact_rows``).  Rows of an archive that isn't
    announced wait until it is.
    """

    def __init__(self, spark: SparkSession, root: str, deliveries: DataFrame):
        self.spark = spark
        self.root = root.rstrip("/")
        self.store = TableStore(spark, f"{self.root}/progress")
        announced = deliveries.dropDuplicates(["delivery"]).groupBy("archive").agg(
            F.sum("filing_rows"), F.sum("fact_rows"))
        self.announced = {archive: (filings, facts) for archive, filings, facts in announced.collect()}
        filings = spark.createDataFrame([], SUBMISSION_ROWS)
        facts = spark.createDataFrame([], FACT_ROWS)
        self.arrived_schema = self._tagged(filings, facts).schema
        self.submissions_schema = self._dated(FL.clean_submissions(filings), 0).schema
        self.facts_schema = self._dated(FL.clean_facts(facts), 0).schema
        self.merged_columns = FL.build_filings(filings, facts).columns
        self.merged_schema = self._joined(*(spark.createDataFrame([], schema) for schema in
                                            (self.submissions_schema, self.facts_schema)), 0).schema

    @staticmethod
    def _tagged(filings: DataFrame, facts: DataFrame) -> DataFrame:
        return filings.withColumn("kind", F.lit("filing")).unionByName(
            facts.withColumn("kind", F.lit("fact")), allowMissingColumns=True)

    @staticmethod
    def _dated(cleaned: DataFrame, batch_id: int) -> DataFrame:
        return cleaned.withColumns({"batch_id": F.lit(batch_id).cast("long"), "year": key_year()})

    def _joined(self, submissions: DataFrame, facts: DataFrame, batch_id: int) -> DataFrame:
        facts = facts.withColumnRenamed("archive", "fact_archive").drop("batch_id", "year")
        return submissions.join(facts, "adsh").select(
            *self.merged_columns, "fact_archive", F.lit(batch_id).cast("long").alias("batch_id"))

    def batches(self) -> list[dict]:
        """Records of the batches applied so far: their folder, the rows of each
        archive that arrived and the archives that were cleaned."""
        if not self.store.exists("batches"):
            return []
        return sorted((b.asDict(recursive=True) for b in self.store.read("batches").collect()),
                      key=lambda b: b["batch_id"])

    def _read(self, table: str, batches: list[dict], schema) -> DataFrame:
        if not batches:
            return self.spark.createDataFrame([], schema)
        base = f"{self.root}/{table}"
        return self.spark.read.schema(schema).option("basePath", base).parquet(
            *[f"{base}/folder={b['folder']}" for b in batches]).drop("folder")

    @staticmethod
    def _latest(batches: list[dict], archive: str) -> Column:
        """The batch that last cleaned the archive named in a column."""
        last = {name: b["batch_id"] for b in batches for name in b["cleaned"]}
        pairs = [F.lit(x) for pair in last.items() for x in pair]
        return F.element_at(F.create_map(*pairs), F.col(archive)).cast("long") if pairs else F.lit(None)

    def table(self) -> DataFrame:
        """The merged filings of every complete archive."""
        batches = [b for b in self.batches() if b["cleaned"]]
        # A pair of archives is joined anew whenever one of them is cleaned.
        newest = F.greatest(self._latest(batches, "archive"), self._latest(batches, "fact_archive"))
        return self._read("merged", batches, self.merged_schema) \
            .where(F.col("batch_id") == newest).select(*self.merged_columns)

    def apply(self, rows: DataFrame, batch_id: int) -> None:
        """Store one batch of rows, then clean and merge the archives that it
        completes or adds to."""
        earlier = [b for b in self.batches() if b["batch_id"] != batch_id]
        batch = {"batch_id": batch_id, "folder": uuid.uuid4().hex}
        rows.write.partitionBy("kind", "archive").parquet(f"{self.root}/arrived/folder={batch['folder']}")
        counts = self._read("arrived", [batch], self.arrived_schema).groupBy("archive").agg(
            F.count_if(F.col("kind") == "filing").alias("filings"),
            F.count_if(F.col("kind") == "fact").alias("facts"))
        batch["arrived"] = [r.asDict() for r in counts.collect()]
        there = Counter()
        for archive in (a for b in [*earlier, batch] for a in b["arrived"]):
            there[archive["archive"], 0] += archive["filings"]
            there[archive["archive"], 1] += archive["facts"]
        batch["cleaned"] = sorted(
            name for name in {a["archive"] for a in batch["arrived"]} & self.announced.keys()
            if all(there[name, k] >= rows for k, rows in enumerate(self.announced[name])))
        if batch["cleaned"]:
            self._merge(earlier, batch)
        self.store.write("batches", self.spark.createDataFrame(
            [tuple(b[k] for k in ("batch_id", "folder", "cleaned", "arrived")) for b in [*earlier, batch]], BATCHES))

    def _merge(self, earlier: list[dict], batch: dict) -> None:
        names, number = batch["cleaned"], batch["batch_id"]
        holding = [b for b in [*earlier, batch] if any(a["archive"] in names for a in b["arrived"])]
        rows = self._read("arrived", holding, self.arrived_schema).where(F.col("archive").isin(names))
        for name, cleaned in (("submissions", FL.clean_submissions(rows.where("kind = 'filing'"))),
                              ("facts", FL.clean_facts(rows.where("kind = 'fact'")))):
            self._dated(cleaned, number).write.partitionBy("year").parquet(
                f"{self.root}/{name}/folder={batch['folder']}")
        submissions = self._read("submissions", [batch], self.submissions_schema)
        facts = self._read("facts", [batch], self.facts_schema)
        before = [b for b in earlier if b["cleaned"]]

        def others(table: str, schema, joined_with: DataFrame) -> DataFrame:
            """Rows of the other archives in the years that the new rows touch."""
            years = [r[0] for r in joined_with.select("year").distinct().collect()]
            return self._read(table, before, schema).where(
                F.col("year").isin(years) & ~F.col("archive").isin(names)
                & (F.col("batch_id") == self._latest(before, "archive")))

        merged = self._joined(submissions, facts.unionByName(others("facts", self.facts_schema, submissions)), number)
        merged.unionByName(self._joined(others("submissions", self.submissions_schema, facts), facts, number)) \
            .write.parquet(f"{self.root}/merged/folder={batch['folder']}")

    def run(self, filings_path: str, facts_path: str, files_per_batch: int | None = None) -> None:
        """Process every file available now, then stop.  Each batch takes up to
        ``files_per_batch`` files of either table, or else a bounded size."""
        filings, facts = (
            self.spark.readStream.schema(schema).options(**batch_limit(files_per_batch))
            .parquet(stream_path(self.spark, path))
            for schema, path in ((SUBMISSION_ROWS, filings_path), (FACT_ROWS, facts_path)))
        query = (self._tagged(filings, facts).writeStream
                 .foreachBatch(lambda df, i: self.apply(df, i))
                 .option("checkpointLocation", f"{self.root}/_checkpoint")
                 .trigger(availableNow=True).start())
        query.awaitTermination()
