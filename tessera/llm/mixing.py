"""Mixing sources to target weights by a low-discrepancy schedule.

The words of each source, its documents shuffled, form a stream that is cut into blocks of equal
size.  The mix is a sequence of slots: slot t maps the golden-ratio point frac(t * phi) through the
cumulative target shares to a source, and the k-th slot of a source takes the k-th block of its
stream.  Every stretch of the mix thus holds the sources close to their shares.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.sources.tables import stored

GOLDEN = 0.6180339887498949
BLOCK_WORDS = 2048
CELLS = 1024


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; none in a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def shuffled_rows(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id", source_col: str = "source") -> DataFrame:
    """``docs`` with what mixing needs: ``_row`` (a number for each row), ``_source`` (never null), ``_size``
    in words and ``_shuffle`` (a hash of the id, by which a source's documents are shuffled).

    Row numbers hold for one reading only, so the result has to be stored before it is used twice.
    """
    return docs.withColumns({
        "_row": F.monotonically_increasing_id(), "_source": F.coalesce(F.concat(F.lit("="), source_col), F.lit("")),
        "_size": word_count(F.col(text_col)), "_shuffle": F.xxhash64(F.lit("shuffle"), id_col)})


def source_targets(rows: DataFrame, weights: list[float], total: float, most: float) -> DataFrame:
    """Words that each source should give: (_source, source_size, weight, target).

    Sources in code-point order, null last, weigh ``weights``, repeating.  They share ``total`` times
    all words; a source stops at ``most`` times its own size and the excess goes to the others by
    weight.  There is one row per source, so the windows here stay small.
    """
    by_name = Window.orderBy(F.col("_source") == "", "_source")
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    sizes = rows.groupBy("_source").agg(F.sum("_size").alias("source_size")).withColumn(
        "weight", F.element_at(cycle, (F.row_number().over(by_name) - 1) % len(weights) + 1))
    # Sources reach their limit in the order of limit / weight; from the first that does not, all share one level.
    limit = F.col("source_size") * F.lit(float(most))
    by_need = Window.orderBy(limit / F.col("weight"), "_source")
    everything = Window.partitionBy(F.lit(1))
    filled = F.coalesce(F.sum(limit).over(by_need.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    level = (F.sum("source_size").over(everything) * F.lit(float(total)) - filled) / F.sum("weight").over(by_need.rowsBetween(0, Window.unboundedFollowing))
    levels = sizes.withColumn("_need", limit / F.col("weight")).withColumn("_level", level)
    common = F.min(F.when(F.col("_level") < F.col("_need"), F.struct("_need", "_source", "_level"))).over(everything)["_level"]
    return levels.select("_source", "source_size", "weight", F.least(limit, common * F.col("weight")).alias("target"))


def _sum_before(rows: DataFrame, by: str, stretch: Column, order: list[str], size: Column, out: str) -> DataFrame:
    """Sum of ``size`` over all rows before each one, within ``by`` and in ``order``.

    ``stretch`` cuts that order into parts, which are summed first: no task holds a whole group.
    """
    rows = rows.withColumn("_stretch", stretch)
    parts = rows.groupBy(by, "_stretch").agg(F.sum(size).alias("_sum"))
    before = Window.partitionBy(by).orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(by, "_stretch", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy(by, "_stretch").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (rows.withColumn("_within", F.coalesce(F.sum(size).over(within), F.lit(0))).join(parts, [by, "_stretch"])
            .withColumn(out, F.col("_before") + F.col("_within")).drop("_stretch", "_within", "_before"))


def schedule(targets: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The mix in order: (slot, _source, turn), turn being the slot's place among those of its source, from 0.

    Points and sources meet in cells of equal width, an equality join whatever the number of sources.
    A source whose share is so small that no point falls on it gets one slot at the end.
    """
    total = targets.agg(F.sum("target")).first()[0] or 0.0
    slots = -int(-total // block_words)
    upto = F.sum("target").over(Window.orderBy("_source"))
    shares = (targets.filter("target > 0").withColumn("_upto", upto)
              .select("_source", ((F.col("_upto") - F.col("target")) / total).alias("low"), (F.col("_upto") / total).alias("high")))
    cells = shares.withColumn("cell", F.explode(F.sequence(F.floor(F.col("low") * CELLS), F.floor(F.col("high") * CELLS))))
    points = targets.sparkSession.range(slots).select(F.col("id").alias("slot"), F.pmod((F.col("id") + 0.5) * GOLDEN, F.lit(1.0)).alias("point"))
    hit = (points.withColumn("cell", F.floor(F.col("point") * CELLS)).join(cells, "cell")
           .filter((F.col("point") >= F.col("low")) & (F.col("point") < F.col("high"))).select("slot", "_source"))
    missed = shares.join(hit.select("_source").distinct(), "_source", "left_anti").select(F.lit(slots).cast("long").alias("slot"), "_source")
    return _sum_before(hit.unionByName(missed), "_source", F.floor(F.col("slot") / 65536), ["slot"], F.lit(1), "turn")


def mix(rows: DataFrame, targets: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The words that each slot of the mix takes: (slot, _row, pass, first_word, words).

    ``rows`` comes from :func:`shuffled_rows`, stored.  A source's target is cut into as many equal
    blocks as it has slots.  Where the target exceeds the source, its stream starts again and
    ``pass`` is 1; documents without words give nothing.
    """
    spark = rows.sparkSession
    turns = stored(schedule(targets, block_words), spark, "mix-schedule")
    per_block = targets.join(turns.groupBy("_source").agg(F.count(F.lit(1)).alias("_turns")), "_source").select(
        "_source", "source_size", F.round("target").alias("_target"), (F.round("target") / F.col("_turns")).alias("_block"))
    bits = max(1, int(spark.conf.get("spark.sql.shuffle.partitions"))).bit_length() + 2
    placed = _sum_before(rows.filter("_size > 0").select("_row", "_source", "_size", "_shuffle"), "_source",
                         F.shiftright("_shuffle", 64 - bits), ["_shuffle", "_size", "_row"], F.col("_size"), "_at")
    again = F.explode(F.sequence(F.lit(0), F.ceil(F.col("_target") / F.col("source_size")).cast("int")))
    passes = (placed.join(per_block, "_source").withColumn("pass", again)
              .withColumn("_from", F.col("_at") + F.col("pass") * F.col("source_size"))
              .withColumn("_to", F.least(F.col("_from") + F.col("_size"), F.col("_target").cast("long"))).filter("_from < _to"))
    pieces = passes.withColumn("turn", F.explode(F.sequence(F.floor(F.col("_from") / F.col("_block")), F.floor(F.col("_to") / F.col("_block")))))
    edge = lambda turn: F.floor(turn * F.col("_block") + F.lit(1e-6))  # rounding must not lose the last word
    start, end = F.greatest("_from", edge(F.col("turn"))), F.least("_to", edge(F.col("turn") + 1))
    spans = pieces.withColumn("_start", start).withColumn("words", end - F.col("_start")).filter("words > 0")
    return spans.join(turns, ["_source", "turn"]).select("slot", "_row", "pass", (F.col("_start") - F.col("_from")).alias("first_word"), "words")


def mixed_documents(docs: DataFrame, weights: list[float], total: float, most: float, block_words: int = BLOCK_WORDS) -> DataFrame:
    """``docs`` as the mix holds them: a document is there once for each pass that takes its first word.

    Rows are written in the order of the mix, so every stretch of the table holds the sources close to their shares.
    Columns are those of ``docs``, whatever their names.  Documents without words are in no mix.
    """
    whole = docs.select("text", "doc_id", "source", F.struct(*docs.columns).alias("_doc"))
    rows = stored(shuffled_rows(whole).drop("text", "doc_id", "source"), docs.sparkSession, "mix-documents")
    spans = mix(rows, source_targets(rows, weights, total, most), block_words)
    copies = stored(spans.filter("first_word = 0").select("_row", "slot"), docs.sparkSession, "mix-order")
    return rows.join(copies, "_row").repartitionByRange("slot").sortWithinPartitions("slot", "_row").select("_doc.*")
