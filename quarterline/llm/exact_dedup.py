"""Exact duplicates, found with a two-pass Bloom filter.

The first pass sets each text's positions in a filter and keeps the positions
that were set more than once.  The second pass tests every row against those:
a row that misses one is surely unique and goes straight through; only the
others are shuffled and grouped by the full digest.  All steps are built-in
DataFrame functions.

The filter grows with the table.  Where one would outgrow an executor, the digests are
dealt by their first letters to parts with a filter each, tested one after another.

Texts are equal when they are identical after lower-casing A-Z only; null
counts as the empty text.  Of equal texts the row with the largest id stays; a
null id is smaller than any other.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterline.llm.storage import HEAVY_GROUPS, join_groups, stored

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Positions for each row: about 1.4 % of the unique rows take the exact path.
BITS_PER_ROW = 16
# The filter of so many rows has 2^30 positions, which are 128 MB at most.
ROWS_PER_FILTER = 1 << 26
# Positions in one bitmap of Spark's bitmap functions.
BITMAP_BITS = 15
# Repeated texts whose surviving ids are broadcast; more are joined in a shuffle.
BROADCAST_TEXTS = 1 << 19


def text_digest(text: Column) -> Column:
    """SHA-256 (lowercase hex) of the text with A-Z lower-cased."""
    text = F.coalesce(text, F.lit(""))
    plain = F.octet_length(text) == F.char_length(text)
    lowered = F.when(plain, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))
    return F.sha2(lowered, 256)


def _positions(digest: Column, bits: int) -> list[Column]:
    return [F.pmod(F.xxhash64(digest, F.lit(seed)), F.lit(1 << bits)) for seed in (1, 2)]


def position_bitmaps(positions: DataFrame) -> DataFrame:
    """The positions ``p`` as bitmaps: ``bitmap`` number and its ``set`` bits."""
    return positions.groupBy(F.shiftright("p", BITMAP_BITS).alias("bitmap")).agg(
        F.bitmap_construct_agg(F.col("p") % (1 << BITMAP_BITS)).alias("set"))


def repeated_positions(digests: DataFrame, digest: str, bits: int) -> DataFrame:
    """First pass: the filter positions that more than one row sets."""
    position = F.explode(F.array(*_positions(F.col(digest), bits)))
    return position_bitmaps(digests.select(position.alias("p")).groupBy("p").count().where("count > 1"))


def flag_possible_repeats(df: DataFrame, digest: str, repeated: DataFrame, bits: int,
                          out: str) -> DataFrame:
    """Second pass: ``out`` is false for rows that are surely unique."""
    hits = []
    for k, position in enumerate(_positions(F.col(digest), bits)):
        bitmap, found, hit = f"{out}_bitmap{k}", f"{out}_set{k}", f"{out}_hit{k}"
        side = F.broadcast(repeated.select(F.col("bitmap").alias(bitmap), F.col("set").alias(found)))
        df = df.join(side, F.shiftright(position, BITMAP_BITS) == F.col(bitmap), "left")
        byte = F.substring(F.col(found), (F.shiftright(position, 3) % (1 << BITMAP_BITS - 3)).cast("int") + 1, F.lit(1))
        is_set = F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), (position % 8).cast("int")) == 1
        df = df.withColumn(hit, F.coalesce(is_set, F.lit(False))).drop(bitmap, found)
        hits.append(hit)
    return df.withColumn(out, F.col(hits[0]) & F.col(hits[1])).drop(*hits)


def filter_bits(rows: int) -> int:
    return max(16, (rows * BITS_PER_ROW - 1).bit_length())


def flagged_digests(docs: DataFrame, id_col: str, text_col: str,
                    rows_per_filter: int = ROWS_PER_FILTER) -> tuple[DataFrame, int]:
    """``id``, ``digest`` and ``possible`` of every row, and the number of rows.
    ``possible`` is true wherever another row has the same digest."""
    digests = docs.select(F.col(id_col).alias("id"), text_digest(F.col(text_col)).alias("digest"))
    # Sorted files let the test of one part skip the others' pages.
    digests = stored(digests.sortWithinPartitions("digest"), "digests")
    total = digests.count()
    parts = max(1, -(-total // rows_per_filter))
    edges = [f"{(k << 32) // parts:08x}" for k in range(parts)] + ["g"]
    bits = filter_bits(-(-total // parts))
    flagged = []
    for low, high in zip(edges, edges[1:]):
        part = digests.where((F.col("digest") >= low) & (F.col("digest") < high))
        repeated = repeated_positions(part, "digest", bits).checkpoint()
        flagged.append(stored(flag_possible_repeats(part, "digest", repeated, bits, "possible"), "repeats"))
    return reduce(DataFrame.unionByName, flagged), total


def mark_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          rows_per_filter: int = ROWS_PER_FILTER) -> DataFrame:
    """One row per input row: its id, ``keep_id`` (the id of the row that
    stays), ``group_size``, ``kept`` and ``text_sha256``.

    Rows that repeat an id and a text each count, and all carry the mark of
    their id.  An empty table gives no rows; other columns are ignored.
    """
    flagged, total = flagged_digests(docs, id_col, text_col, rows_per_filter)
    alone = flagged.where("not possible").select(
        "id", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), "digest")
    possible = flagged.where("possible").select("id", "digest")
    groups = possible.groupBy("digest").agg(F.max("id").alias("keep_id"),
                                            F.count(F.lit(1)).alias("group_size")).checkpoint()
    rows = alone.unionByName(join_groups(possible, groups, "digest", "group_size", total))
    return rows.select(F.col("id").alias(id_col), "keep_id", "group_size",
                       F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
                       F.col("digest").alias("text_sha256"))


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          rows_per_filter: int = ROWS_PER_FILTER,
                          broadcast_texts: int = BROADCAST_TEXTS) -> DataFrame:
    """The rows of ``docs`` with one row per distinct text, all columns kept.

    Exactly one row stays for each text, also where rows repeat an id.  Ids and digests
    alone decide which.  Texts are shuffled only where rows repeat both id and text, or
    where more than ``broadcast_texts`` texts have copies; then texts without copies
    still pass straight through, but for the filter's few errors.
    """
    digest, possible, keep, times = "__digest", "__possible", "__keep", "__times"
    flagged, total = flagged_digests(docs, id_col, text_col, rows_per_filter)
    # A struct's maximum counts a null id as the smallest.
    survivors = flagged.where("possible").groupBy("digest", "id").count() \
        .groupBy("digest").agg(F.max(F.struct("id", "count")).alias("best"), F.sum("count").alias("size")) \
        .where("size > 1").select(F.col("digest").alias(digest), F.col("best.id").alias(keep),
                                  F.col("best.count").alias(times), "size").checkpoint()
    texts, tied = survivors.agg(F.count(F.lit(1)), F.max(times)).first()

    def without_losers(rows: DataFrame, best: DataFrame) -> DataFrame:
        joined = rows.drop(keep, times).join(best.drop("size"), digest, "left")
        return joined.where(F.col(times).isNull() | F.col(id_col).eqNullSafe(F.col(keep)))

    rows = docs.withColumn(digest, text_digest(F.col(text_col)))
    if texts <= broadcast_texts:
        rows = without_losers(rows, F.broadcast(survivors))
    else:
        bits = filter_bits(min(texts, ROWS_PER_FILTER))
        positions = survivors.select(F.explode(F.array(*_positions(F.col(digest), bits))).alias("p"))
        rows = flag_possible_repeats(rows, digest, position_bitmaps(positions).checkpoint(), bits, possible)
        # Copies of the commonest texts go before the shuffle.
        common = F.broadcast(survivors.where(F.col("size") * HEAVY_GROUPS > total))
        copied = without_losers(without_losers(rows.where(possible), common), survivors)
        rows = rows.where(~F.col(possible)).withColumn(times, F.lit(None).cast("long")) \
            .unionByName(copied, allowMissingColumns=True)
    columns = [F.col(f"`{c}`") for c in docs.columns]
    if (tied or 0) < 2:
        return rows.select(*columns)
    one = rows.where(F.col(times) > 1).groupBy(digest).agg(F.first(F.struct(*columns)).alias("row"))
    return rows.where(F.coalesce(F.col(times), F.lit(1)) == 1).select(*columns).unionByName(one.select("row.*"))
