"""Quarterly filing archives: submissions and facts to one wide row per filing.

Each archive is cleaned on its own rows: the modal balance-sheet date of an
archive is counted over all of that archive's rows before any other test, and
duplicate facts are resolved within an archive.  Everything is keyed by
``archive`` so archives never mix.

Scale notes.  One filing may carry a large share of all fact rows.  No step
here gathers a filing's rows in one task: the fact rows are made distinct on
all seven identifying columns (hash-spread), and the wide pivot is a single
partial aggregation per (archive, filing) that combines map-side before its
shuffle.  The mode tables are one row per (archive, date) and are joined by a
semi-join that adaptive execution turns into a broadcast once measured.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarterline.functions import parse_compact_date
from quarterline.operators.modal import filter_modal, modal_values

PERIODIC_FORMS = ("10-Q", "10-K")
HOME_COUNTRY = "US"
NO_DIMENSION = "0x00000000"
UNITS = ("USD", "shares")

# Default accounting tags and the panel columns they become.
DEFAULT_TAGS = {
    "Assets": "assets",
    "EarningsPerShareBasic": "earnings_per_share_basic",
    "Liabilities": "liabilities",
    "NetIncomeLoss": "net_income_loss",
    "StockholdersEquity": "stockholders_equity",
    "WeightedAverageNumberOfSharesOutstandingBasic": "weighted_shares_outstanding_basic",
}

# Tags each candidate financial ratio needs.
RATIO_INPUTS = {
    "price_to_earnings": ["EarningsPerShareBasic"],
    "price_to_book": ["StockholdersEquity", "WeightedAverageNumberOfSharesOutstandingBasic"],
    "return_on_assets": ["NetIncomeLoss", "Assets"],
    "return_on_equity": ["NetIncomeLoss", "StockholdersEquity"],
    "debt_to_equity": ["Liabilities", "StockholdersEquity"],
    "profit_margin": ["NetIncomeLoss", "Revenues"],
    "current_ratio": ["AssetsCurrent", "LiabilitiesCurrent"],
    "quick_ratio": ["AssetsCurrent", "InventoryNet", "LiabilitiesCurrent"],
    "asset_turnover": ["Revenues", "Assets"],
    "operating_cash_flow_ratio": ["NetCashProvidedByUsedInOperatingActivities",
                                  "LiabilitiesCurrent"],
    "price_cash_flow_ratio": ["NetCashProvidedByUsedInOperatingActivities",
                              "WeightedAverageNumberOfSharesOutstandingBasic"],
}

SUBMISSION_COLUMNS = ["adsh", "archive", "cik", "name", "countryinc", "form", "filed",
                      "period", "fy"]
FACT_KEY = ["archive", "adsh", "tag", "uom", "value", "ddate", "qtrs"]


def _tag_map(tags) -> dict[str, str]:
    if tags is None:
        return dict(DEFAULT_TAGS)
    if isinstance(tags, dict):
        return dict(tags)
    return {t: DEFAULT_TAGS.get(t, t) for t in tags}


# ------------------------------------------------------------ submissions

def parse_submissions(filings: DataFrame) -> DataFrame:
    """Submission rows with ``period`` and ``filed`` parsed to dates."""
    return filings.select(
        "adsh", "archive", "cik", "name", "countryinc", "form",
        parse_compact_date("filed").alias("filed"),
        parse_compact_date("period").alias("period"), "fy")


def periodic_us_filing(form: Column, country: Column) -> Column:
    """Forms exactly 10-Q or 10-K (amendments drop out) from US registrants."""
    return form.isin(*PERIODIC_FORMS) & (country == F.lit(HOME_COUNTRY))


def clean_submissions(filings: DataFrame) -> DataFrame:
    """US quarterly and annual filings for each archive's modal period.

    The mode comes first, over all of the archive's rows; testing form or
    country first would change it.
    """
    subs = parse_submissions(filings)
    modal = filter_modal(subs, "period", ["archive"])
    kept = modal.where(periodic_us_filing(F.col("form"), F.col("countryinc")))
    return kept.select(*SUBMISSION_COLUMNS)


def dropped_submissions(filings: DataFrame) -> DataFrame:
    """Each submission row that :func:`clean_submissions` drops, with the
    first rule it fails: ``period``, ``form`` or ``country``."""
    subs = parse_submissions(filings)
    modes = modal_values(subs, "period", ["archive"]).withColumn("_modal", F.lit(True))
    flagged = subs.join(modes, ["archive", "period"], "left")
    reason = (F.when(F.col("_modal").isNull(), F.lit("period"))
              .when(~F.coalesce(F.col("form").isin(*PERIODIC_FORMS), F.lit(False)),
                    F.lit("form"))
              .when(~F.coalesce(F.col("countryinc") == F.lit(HOME_COUNTRY), F.lit(False)),
                    F.lit("country")))
    return (flagged.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("adsh", "archive", "form", "countryinc", "period", "reason"))


# ------------------------------------------------------------------ facts

def fact_row_rules(tags) -> Column:
    """Value, duration, unit, dimension, duplicate-marker and tag rules."""
    return (F.col("value").isNotNull() & (F.col("qtrs") <= F.lit("1"))
            & F.col("uom").isin(*UNITS) & (F.col("dimh") == F.lit(NO_DIMENSION))
            & (F.col("iprx") == F.lit("0")) & F.col("tag").isin(*list(tags)))


def modal_facts(facts: DataFrame) -> DataFrame:
    """Fact rows whose ``ddate`` is modal for their archive."""
    return filter_modal(facts, "ddate", ["archive"])


def distinct_fact_rows(facts: DataFrame, tags) -> DataFrame:
    """Modal, rule-passing fact rows made distinct on their identity."""
    return modal_facts(facts).where(fact_row_rules(tags)).select(*FACT_KEY).distinct()


def pivot_facts(distinct_facts: DataFrame, tags) -> DataFrame:
    """One row per (archive, adsh) with a surviving fact, one column per tag.

    Within an (archive, adsh, tag) cell a lone row survives; among several,
    the ``qtrs = '0'`` rows drop.  A cell left with two rows makes the job
    fail rather than choose.  Cells are resolved by conditional counts in a
    single aggregation, so a filing is never gathered in one place.
    """
    mapping = _tag_map(tags)
    nonzero = F.col("qtrs") != F.lit("0")
    aggs = []
    for tag in mapping:
        is_tag = F.col("tag") == F.lit(tag)
        aggs += [F.count_if(is_tag).alias(f"_n_{tag}"),
                 F.count_if(is_tag & nonzero).alias(f"_nz_{tag}"),
                 F.max(F.when(is_tag, F.col("value"))).alias(f"_v_{tag}"),
                 F.max(F.when(is_tag & nonzero, F.col("value"))).alias(f"_vnz_{tag}")]
    grouped = distinct_facts.groupBy("archive", "adsh").agg(*aggs)
    cells, survivors, conflicts = [], [], []
    for tag, column in mapping.items():
        n, nz = F.col(f"_n_{tag}"), F.col(f"_nz_{tag}")
        cells.append(F.when(n == 1, F.col(f"_v_{tag}"))
                     .when(nz == 1, F.col(f"_vnz_{tag}")).alias(column))
        survivors.append(F.when(n == 1, F.lit(1)).otherwise(F.least(nz, F.lit(1))))
        conflicts.append((n >= 2) & (nz >= 2))
    any_conflict = conflicts[0]
    for c in conflicts[1:]:
        any_conflict = any_conflict | c
    total = survivors[0]
    for s in survivors[1:]:
        total = total + s
    guarded = grouped.where(
        F.when(any_conflict, F.raise_error(F.concat(
            F.lit("two surviving values for one cell of filing "), F.col("adsh"),
            F.lit(" in archive "), F.col("archive"))).cast("boolean"))
        .otherwise(total > 0))
    return guarded.select("archive", "adsh", *cells)


def clean_facts(facts: DataFrame, tags=None) -> DataFrame:
    """One wide row per (archive, adsh) with its accounting values."""
    mapping = _tag_map(tags)
    return pivot_facts(distinct_fact_rows(facts, mapping), mapping)


def build_filings(filings: DataFrame, facts: DataFrame, tags=None) -> DataFrame:
    """Cleaned submissions joined to their wide fact rows on ``adsh``."""
    mapping = _tag_map(tags)
    return join_filings(clean_submissions(filings), clean_facts(facts, mapping), mapping)


def join_filings(submissions: DataFrame, wide_facts: DataFrame, tags=None) -> DataFrame:
    """Cleaned submissions joined to wide fact rows on ``adsh`` alone, so one
    filing whose facts came in two archives gives a row for each."""
    mapping = _tag_map(tags)
    return submissions.join(wide_facts.drop("archive"), "adsh").select(
        *SUBMISSION_COLUMNS, *mapping.values())


# ---------------------------------------------------------------- reports

def duplicate_fact_cells(facts: DataFrame, tags=None) -> DataFrame:
    """Filing-tag cells with several distinct rows, and how each resolves."""
    mapping = _tag_map(tags)
    nonzero = F.col("qtrs") != F.lit("0")
    cells = distinct_fact_rows(facts, mapping).groupBy("archive", "adsh", "tag").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(~nonzero).alias("n_instant"),
        F.max(F.when(nonzero, F.col("value"))).alias("_v"))
    n_other = F.col("n_rows") - F.col("n_instant")
    outcome = (F.when(n_other == 1, F.lit("kept")).when(n_other == 0, F.lit("vanished"))
               .otherwise(F.lit("conflict")))
    return cells.where(F.col("n_rows") >= 2).select(
        "archive", "adsh", "tag", F.col("n_rows").cast("bigint"),
        F.col("n_instant").cast("bigint"), outcome.alias("outcome"),
        F.when(n_other == 1, F.col("_v")).alias("value"))


def _surviving_rows(rows: DataFrame, date: str, rules: Column, prefix: str) -> DataFrame:
    """Per archive, all rows, those of its modal ``date``, and of these the ones
    that also pass ``rules``.  Rows are counted per date first, so an archive's
    most frequent date is never gathered in one place."""
    dates = rows.groupBy("archive", date).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.coalesce(rules, F.lit(False))).alias("kept"))
    most = F.max(F.when(F.col(date).isNotNull(), F.col("n"))).over(Window.partitionBy("archive"))
    modal = F.col(date).isNotNull() & (F.col("n") == F.col("most"))
    return dates.withColumn("most", most).groupBy("archive").agg(
        F.sum("n").alias(f"{prefix}_rows"), F.sum(F.when(modal, F.col("n"))).alias(f"{prefix}_modal"),
        F.sum(F.when(modal, F.col("kept"))).alias(f"{prefix}_kept"))


def filing_funnel(filings: DataFrame, facts: DataFrame, tags=None) -> DataFrame:
    """Per archive, the rows surviving each cleaning rule."""
    mapping = _tag_map(tags)
    wide = clean_facts(facts, mapping).checkpoint()
    parts = [
        _surviving_rows(parse_submissions(filings), "period",
                        periodic_us_filing(F.col("form"), F.col("countryinc")), "sub"),
        _surviving_rows(facts, "ddate", fact_row_rules(mapping), "fact"),
        wide.groupBy("archive").agg(F.count(F.lit(1)).alias("fact_filings")),
        join_filings(clean_submissions(filings), wide, mapping).groupBy("archive").agg(
            F.count(F.lit(1)).alias("joined"))]
    merged = parts[0]
    for part in parts[1:]:
        merged = merged.unionByName(part, allowMissingColumns=True)
    names = ["sub_rows", "sub_modal", "sub_kept", "fact_rows", "fact_modal", "fact_kept",
             "fact_filings", "joined"]
    return merged.groupBy("archive").agg(
        *[F.coalesce(F.sum(n), F.lit(0)).cast("bigint").alias(n) for n in names])


def reported_tags(filings: DataFrame, facts: DataFrame) -> DataFrame:
    """Distinct (archive, adsh, tag) that a kept filing reports as a plain,
    undimensioned, standard-taxonomy value; ``ddate`` is not tested."""
    plain = facts.where(
        F.col("value").isNotNull() & F.col("qtrs").isin("0", "1") & F.col("uom").isin(*UNITS)
        & (F.col("dimh") == F.lit(NO_DIMENSION)) & (F.col("iprx") == F.lit("0"))
        & ~F.col("version").eqNullSafe(F.col("adsh")))
    kept = clean_submissions(filings).select("archive", "adsh")
    return (plain.select("archive", "adsh", "tag").distinct()
            .join(kept, ["archive", "adsh"], "left_semi"))


def kept_per_archive(filings: DataFrame) -> DataFrame:
    return clean_submissions(filings).groupBy("archive").agg(F.count(F.lit(1)).alias("kept"))


def tag_availability(filings: DataFrame, facts: DataFrame) -> DataFrame:
    """Share of each archive's kept filings that report each tag."""
    per_tag = reported_tags(filings, facts).groupBy("archive", "tag").agg(
        F.count(F.lit(1)).alias("filings"))
    return per_tag.join(kept_per_archive(filings), "archive").select(
        "archive", "tag", F.col("filings").cast("bigint"), F.col("kept").cast("bigint"),
        (F.col("filings") / F.col("kept")).alias("share"))


def ratio_availability(filings: DataFrame, facts: DataFrame,
                       ratios: dict[str, list[str]] | None = None) -> DataFrame:
    """Per archive and candidate ratio, the share of kept filings that report
    every input tag of the ratio (zeros included)."""
    ratios = ratios or RATIO_INPUTS
    needed = sorted({t for inputs in ratios.values() for t in inputs})
    flags = (reported_tags(filings, facts).where(F.col("tag").isin(*needed))
             .groupBy("archive", "adsh")
             .agg(*[F.max((F.col("tag") == F.lit(t)).cast("int")).alias(t) for t in needed]))
    has = {name: F.least(*[F.col(t) for t in inputs]) if len(inputs) > 1 else F.col(inputs[0])
           for name, inputs in ratios.items()}
    per_archive = flags.groupBy("archive").agg(
        *[F.sum(expr).alias(name) for name, expr in has.items()])
    kept = kept_per_archive(filings)
    wide = kept.join(per_archive, "archive", "left")
    stacked = wide.unpivot(["archive", "kept"], list(ratios), "ratio", "filings")
    filings_col = F.coalesce(F.col("filings"), F.lit(0)).cast("bigint")
    return stacked.select("archive", "ratio", filings_col.alias("filings"),
                          F.col("kept").cast("bigint"),
                          (filings_col / F.col("kept")).alias("share"))
