"""Mixing document sources to target weights by whole blocks of words.

Each source's documents lie one after another in a seeded order and are cut
into blocks of equal word counts.  The blocks of the mix are apportioned to
the sources by highest quotients (Sainte-Laguë: target / 1, / 3, / 5, ...), so
quotas are whole numbers and add up exactly.  The mix is made up of shards of
equally many blocks: each takes the next highest quotients, so each shard, and
not only the whole, has every source in proportion.  A source gives its blocks in
order; a quota beyond its last block starts over from the first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5.0, 2.0, 1.0)
SHARE = 1.5  # words of the mix for each word of the input
MOST = 2.0  # times that a source, and so each of its words, is used at most
BLOCK_WORDS = 64
# Pieces that a source's seeded order is cut into, so that one large source
# spreads over many tasks.
PIECES = 1024
SHARDS = 16


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights=WEIGHTS, share: float = SHARE, most: float = MOST) -> DataFrame:
    """``target`` words for every row (source, source_size) of ``sizes``.

    Sources in code point order, null last, take ``weights`` in turn.  A target
    stops at ``most`` times the source's size, and what is cut off goes to the
    others by weight.  Equivalently, every target is the smaller of its bound
    and one common level times its weight: sources reach their bounds in the
    order of bound / weight, and the level is what is left to share, divided
    by the weights left, at the first source that stays below its bound.
    """
    everything = Window.partitionBy()  # a row per source
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    table = sizes.withColumn("_weight", weight).withColumn("_bound", F.col("source_size") * F.lit(most))
    table = table.withColumn("_fill", F.col("_bound") / F.col("_weight"))
    onward = Window.orderBy("_fill", F.col("source").asc_nulls_last())
    earlier = onward.rowsBetween(Window.unboundedPreceding, -1)
    later = onward.rowsBetween(0, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) * F.lit(share) - F.coalesce(F.sum("_bound").over(earlier), F.lit(0.0))
    table = table.withColumn("_level", left / F.sum("_weight").over(later))
    level = F.max(F.when(F.col("_fill") >= F.col("_level"), F.col("_level"))).over(everything)
    target = F.least(F.col("_bound"), F.coalesce(level, F.lit(0.0)) * F.col("_weight"))
    return table.select("source", "source_size", target.alias("target"))


def block_quotas(targets: DataFrame, block_words: int = BLOCK_WORDS, shards: int = SHARDS) -> DataFrame:
    """``targets`` with ``quotas``: the blocks that each source gives to the first 1, 2, ... ``shards`` shards.

    The k-th block of a source has the quotient target / (2k - 1).  Blocks go to
    the mix by falling quotient, and the first shard takes the first ones.  Blocks
    above a divisor that surely gives too few are counted by rounding; only the two
    per source around the right divisor are ranked.
    """
    everything = Window.partitionBy("_shard")  # a row per source
    wanted, sources = F.sum("target").over(everything), F.count(F.lit(1)).over(everything)
    table = targets.withColumn("_shard", F.explode(F.sequence(F.lit(1), F.lit(shards))))
    table = table.withColumn("_blocks", F.round(F.round(wanted / block_words) * F.col("_shard") / shards))
    half = sources / 2 + 1
    share = F.when(wanted > 0, F.col("target") / wanted).otherwise(0.0)
    table = table.withColumn("_sure", F.greatest(F.lit(0), F.round(share * (F.col("_blocks") - half))).cast("bigint"))
    table = table.withColumn("_most", F.round(share * (F.col("_blocks") + half)).cast("bigint"))
    seats = table.filter("_most > _sure").select(
        F.col("_shard").alias("_of"), F.col("source").alias("_source"), "target",
        F.explode(F.expr("sequence(_sure + 1, _most)")).alias("_seat"))
    rank = F.row_number().over(Window.partitionBy("_of").orderBy(
        F.desc(F.col("target") / (2 * F.col("_seat") - 1)), F.col("_source").asc_nulls_last(), "_seat"))
    missing = table.groupBy(F.col("_shard").alias("_of")).agg((F.max("_blocks") - F.sum("_sure")).alias("_missing"))
    won = seats.withColumn("_rank", rank).join(missing, "_of").filter("_rank <= _missing")
    won = won.groupBy("_of", "_source").agg(F.count(F.lit(1)).alias("_won"))
    same = (F.col("_shard") == F.col("_of")) & F.col("source").eqNullSafe(F.col("_source"))
    quota = F.struct("_shard", (F.col("_sure") + F.coalesce("_won", F.lit(0))).alias("quota"))
    return table.join(won, same, "left").groupBy("source", "source_size", "target").agg(
        F.transform(F.sort_array(F.collect_list(quota)), lambda q: q["quota"]).alias("quotas"))


def mix_sources(docs: DataFrame, seed: int = 0, block_words: int = BLOCK_WORDS, **shares) -> DataFrame:
    """``docs`` with size, source_size, target, taken and shard.

    ``taken`` counts the words that the mix takes from the document, repeats
    included; it is at most ``most`` times ``size``.  ``shard`` is the shard of the
    mix, from 0, that its first word goes to (null where none is taken); the block
    behind may be in the next one.  All rows and columns are
    kept (columns with the names of new ones are replaced), repeated rows
    count one by one, a null source is a source of its own, and documents
    without words have size 0 and are not taken.  The order of the documents
    depends on ``seed`` and ``doc_id`` only, so reruns agree.
    """
    made = ("size", "source_size", "target", "taken", "shard")
    order = F.xxhash64(F.lit(seed), F.col("doc_id"))
    rows = docs.select(
        *[F.col(f"`{c}`") for c in docs.columns if c not in made],
        word_count(F.col("text")).alias("size"),
        order.alias("_order"),
        F.pmod(F.shiftrightunsigned(order, 40), F.lit(PIECES)).alias("_piece"),
    )
    pieces = rows.groupBy("source", "_piece").agg(F.sum("size").alias("_words"))
    quotas = block_quotas(source_targets(pieces.groupBy("source").agg(F.sum("_words").alias("source_size")), **shares),
                          block_words)
    before = Window.partitionBy("source").orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.withColumn("_start", F.coalesce(F.sum("_words").over(before), F.lit(0)))
    named = pieces.join(quotas.withColumnRenamed("source", "_of"), F.col("source").eqNullSafe(F.col("_of"))).select(
        "_of", F.col("_piece").alias("_number"), "_start", "source_size", "target", "quotas")
    inside = Window.partitionBy("source", "_piece").orderBy("_order", "doc_id", "size").rowsBetween(
        Window.unboundedPreceding, -1)
    placed = rows.withColumn("_inside", F.coalesce(F.sum("size").over(inside), F.lit(0))).join(
        named, F.col("source").eqNullSafe(F.col("_of")) & (F.col("_piece") == F.col("_number")))
    words = F.least(F.element_at("quotas", -1) * block_words, (F.col("source_size") * shares.get("most", MOST)).cast("bigint"))
    start = F.col("_start") + F.col("_inside")
    turns = F.expr("_taken div greatest(source_size, 1)")
    rest = F.col("_taken") - turns * F.col("source_size")
    last = F.greatest(F.lit(0), F.least(F.col("size"), rest - start))
    taken = (turns * F.col("size") + last).cast("bigint")
    shard = F.size(F.filter("quotas", lambda q: q * block_words <= start))
    return placed.withColumn("_taken", words).select(
        *[F.col(f"`{c}`") for c in docs.columns if c not in made],
        "size", "source_size", "target", taken.alias("taken"), F.when(taken > 0, shard).alias("shard"),
    )


def mixed_sizes(docs: DataFrame, seed: int = 0) -> DataFrame:
    """What the mix takes of every document, without the texts."""
    return mix_sources(docs.select("doc_id", "source", "text"), seed).select(
        "doc_id", "size", "source_size", "target", "taken", "shard")


def repeat_documents(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The mix itself: each document as often as the mix takes it, to the nearest whole.

    Columns are those of ``docs``.  A document of which the mix takes less than
    half is left out.
    """
    mixed = mix_sources(docs.select(*[F.col(f"`{c}`") for c in docs.columns]), seed)
    times = F.round(F.col("taken") / F.greatest(F.col("size"), F.lit(1))).cast("int")
    return mixed.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), times))).select(
        *[F.col(f"`{c}`") for c in docs.columns])
