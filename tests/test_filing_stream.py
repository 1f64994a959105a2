import pytest
from pyspark.sql import functions as F

from quarterline import jobs
from quarterline.operators.modal import modal_values
from quarterline.plans import filings as FL
from quarterline.plans import filings_sql as S
from quarterline.streaming import FilingStream
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ingest_matches_sql(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    assert_same_rows(jobs.stream_filing_ingest(spark, root), root, S.BUILD_FILINGS_SQL)


def _rows(df):
    return sorted(map(repr, df.collect()))


def test_archives_in_parts_with_a_stop_and_a_replay(spark, sf0001, tmp_path):
    """Every archive comes in two files, the newest archives first; one filing's
    facts come in another archive than its submission."""
    t = jobs._tables(spark, sf0001)
    order = ["2014q2", "2013q4", "2013q3"]
    filings = t.filings.where(F.col("archive").isin(order))
    facts = t.facts.where(F.col("archive").isin(order))
    moved = FL.build_filings(filings, facts).where("archive = '2013q4'").first()["adsh"]
    modes = {r["archive"]: r["ddate"] for r in modal_values(facts, "ddate", ["archive"]).collect()}
    late = (F.col("adsh") == moved) & (F.col("ddate") == modes["2013q4"])
    facts = facts.withColumns({
        "archive": F.when(late, "2013q3").otherwise(F.col("archive")),
        "ddate": F.when(late, modes["2013q3"]).otherwise(F.col("ddate"))})
    counts = facts.groupBy("archive").agg(F.count("*").alias("fact_rows"))
    deliveries = filings.groupBy("archive").agg(F.count("*").alias("filing_rows")) \
        .join(counts, "archive").withColumn("delivery", F.col("archive")).checkpoint()
    stream = FilingStream(spark, str(tmp_path / "tables"), deliveries)
    assert stream.table().count() == 0
    half = F.pmod(F.xxhash64("tag", "value"), F.lit(2))
    batches = []
    for archive in order:
        mine = facts.where(F.col("archive") == archive)
        batches.append(stream._tagged(filings.where(F.col("archive") == archive)
                                      .select(*FL.SUBMISSION_COLUMNS),
                                      mine.where(half == 0).select(*FL.FACT_KEY, "dimh", "iprx")))
        batches.append(stream._tagged(filings.where("false").select(*FL.SUBMISSION_COLUMNS),
                                      mine.where(half == 1).select(*FL.FACT_KEY, "dimh", "iprx")))
    for i, batch in enumerate(batches):
        stream.apply(batch, i)
        if i == 3:  # a new process repeats the batch that it can't know was applied
            stream = FilingStream(spark, str(tmp_path / "tables"), deliveries)
            stream.apply(batch, i)
        done = order[:(i + 1) // 2]
        expected = FL.build_filings(filings.where(F.col("archive").isin(done)),
                                    facts.where(F.col("archive").isin(done)))
        assert _rows(stream.table()) == _rows(expected)
    assert moved in {r["adsh"] for r in stream.table().collect()}


def test_repeated_rows_that_close_an_archive_early(spark, sf0001, tmp_path):
    """Repeats beyond the announced count arrive first, the last rows one by one;
    another archive's submission has facts in the archive that opens again."""
    t = jobs._tables(spark, sf0001)
    filings = t.filings.where("archive in ('2013q3', '2013q4')").select(*FL.SUBMISSION_COLUMNS)
    facts = t.facts.where("archive in ('2013q3', '2013q4')").select(*FL.FACT_KEY, "dimh", "iprx").checkpoint()
    moved = FL.build_filings(filings, facts).where("archive = '2013q3'").first()["adsh"]
    filings = filings.withColumn("archive", F.when(F.col("adsh") == moved, "2013q4").otherwise(F.col("archive")))
    filings = filings.withColumn("period", F.when(F.col("adsh") == moved, F.lit(
        modal_values(FL.parse_submissions(filings), "period", ["archive"]).where("archive = '2013q4'")
        .first()["period"].strftime("%Y%m%d"))).otherwise(F.col("period"))).checkpoint()
    deliveries = filings.groupBy("archive").agg(F.count("*").alias("filing_rows")).join(
        facts.groupBy("archive").agg(F.count("*").alias("fact_rows")), "archive") \
        .withColumn("delivery", F.col("archive"))
    stream = FilingStream(spark, str(tmp_path / "tables"), deliveries)
    part = F.pmod(F.xxhash64("adsh", "tag", "value"), F.lit(3))
    late, no_filings = F.col("archive") == "2013q3", filings.where("false")
    first = facts.where(~(late & (part > 0)))
    repeats = [first.where(late)] * 3
    for df in repeats:
        first = first.unionByName(df)
    batches = [(filings, first), (no_filings, facts.where(late & (part == 1))),
               (no_filings, facts.where(late & (part == 2)))]
    for i, batch in enumerate(batches):
        stream.apply(stream._tagged(*batch), i)
    assert sum("2013q3" in b["cleaned"] for b in stream.batches()) > 1
    arrived = facts
    for df in repeats:
        arrived = arrived.unionByName(df)
    expected = _rows(FL.build_filings(filings, arrived))
    assert _rows(stream.table()) == expected and any(moved in row for row in expected)


def test_many_small_files_share_a_batch(spark, sf0001, tmp_path):
    t = jobs._tables(spark, sf0001)
    for name in ("filings", "facts"):
        getattr(t, name).repartition(3).write.parquet(f"{tmp_path}/{name}")
    stream = FilingStream(spark, str(tmp_path / "tables"), t.deliveries)
    stream.run(f"{tmp_path}/filings", f"{tmp_path}/facts")
    assert len(stream.batches()) == 1
    assert _rows(stream.table()) == _rows(FL.build_filings(t.filings, t.facts))
