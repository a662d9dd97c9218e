"""Mixing sources to target weights by pivotal dependent rounding, in Spark SQL functions only.

A source's target over its size is the number of copies that each of its documents
should have on average.  The whole part is taken as it is; the fractions are
settled in pairs.  Two documents trade probability, weighted by their sizes, until
one of them is certain to get a further copy or none.  The words expected from the
source stay the same in every trade, so only one document per source is left open
at the end.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerpulse.llm.storage import stored

#: Documents that one array holds while their fractions are settled.
GROUP = 200
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float, most: float) -> DataFrame:
    """Words wanted from each source: ``source``, ``source_size``, ``target``.

    Sources in code point order, null last, take ``weights`` in turn and share ``share``
    of all words.  None gets more than ``most`` times its size; the excess goes to the
    others by weight, until none is above.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())  # one short row per source
    turn = (F.row_number().over(order) - 1) % len(weights)
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn(
        "weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int"))).cache()
    total = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    level, full = 0.0, -1
    while True:
        capped = level * F.col("weight") > most * F.col("source_size")
        count, taken, rest = sources.agg(
            F.count_if(capped), F.sum(F.when(capped, most * F.col("source_size"))), F.sum(F.when(~capped, F.col("weight")))).first()
        if count == full or not rest:
            break
        level, full = (total - (taken or 0)) / rest, count
    return sources.select("source", "source_size", F.least(level * F.col("weight"), most * F.col("source_size")).cast("double").alias("target"))


def _settle(open_docs: Column, salt: int) -> Column:
    """Trade along an array of (size, doc_id, part), carrying the one that stays open.

    Gives ``done``, the settled documents with their further copy (0 or 1), and ``left``, the open one.
    """
    kind = "struct<left:struct<size:bigint,doc_id:bigint,part:double>,done:array<struct<doc_id:bigint,extra:int>>>"

    def trade(state: Column, b: Column) -> Column:
        a = state["left"]
        up = F.least((1 - a["part"]) * a["size"], b["part"] * b["size"])  # words that can move from b to a
        down = F.least(a["part"] * a["size"], (1 - b["part"]) * b["size"])
        draw = F.pmod(F.xxhash64(b["doc_id"], a["doc_id"], F.lit(salt)), F.lit(1 << 40)) / float(1 << 40)
        moved = F.when(draw * (up + down) < down, up).otherwise(-down)
        return _after(state["done"], a, b, a["part"] + moved / a["size"], b["part"] - moved / b["size"])

    def _after(done: Column, a: Column, b: Column, pa: Column, pb: Column) -> Column:
        # Of the two parts the one nearer to a whole number is the settled one.
        first = F.least(pa, 1 - pa) <= F.least(pb, 1 - pb)
        return F.struct(
            F.struct(F.when(first, b["size"]).otherwise(a["size"]).alias("size"), F.when(first, b["doc_id"]).otherwise(a["doc_id"]).alias("doc_id"),
                     F.when(first, pb).otherwise(pa).alias("part")).alias("left"),
            F.concat(done, F.array(F.struct(F.when(first, a["doc_id"]).otherwise(b["doc_id"]).alias("doc_id"),
                                            F.round(F.when(first, pa).otherwise(pb)).cast("int").alias("extra")))).alias("done")).cast(kind)

    start = F.struct(F.element_at(open_docs, 1).alias("left"), F.array().cast("array<struct<doc_id:bigint,extra:int>>").alias("done")).cast(kind)
    return F.aggregate(F.slice(open_docs, F.lit(2), F.size(open_docs)), start, trade)


def _made_up(rounded: DataFrame, folder: str) -> DataFrame:
    """Give or take a further copy of a few small documents, so that each source comes nearest to its target.

    Each source turns the largest documents that fit into what it misses, of at most ``GROUP``
    for each power of two in size, and at last one more if that leaves less than before.  Less than half of
    its smallest document left to turn is then missing.
    """
    missing = rounded.groupBy(F.col("source").alias("of")).agg((F.max("target") - F.sum(F.col("size") * (F.col("whole") + F.col("extra")))).alias("missing"))
    able = rounded.where("size > 0 and part > 0").join(missing, F.col("source").eqNullSafe(F.col("of"))).where(
        (F.col("size") < 2 * F.abs("missing")) & (F.col("extra") == F.when(F.col("missing") > 0, 0).otherwise(1)))
    order = Window.partitionBy("source", F.floor(F.log2("size"))).orderBy("size", "doc_id")
    few = able.withColumn("n", F.row_number().over(order)).where(F.col("n") <= GROUP).groupBy("source").agg(
        F.max("missing").alias("missing"), F.sort_array(F.collect_set(F.struct("size", "doc_id")), asc=False).alias("few"))
    kind = "struct<left:double,ids:array<bigint>>"
    chosen = F.aggregate("few", F.struct(F.abs("missing").alias("left"), F.array().cast("array<bigint>").alias("ids")).cast(kind), lambda s, d: F.when(
        d["size"] <= s["left"], F.struct((s["left"] - d["size"]).alias("left"), F.array_append(s["ids"], d["doc_id"]).alias("ids")).cast(kind)).otherwise(s))
    other = F.array_min(F.filter("few", lambda d: ~F.array_contains("chosen.ids", d["doc_id"]) & (d["size"] < 2 * F.col("chosen.left"))))
    ids = F.array_distinct(F.array_compact(F.array_append("chosen.ids", other["doc_id"])))
    turned = stored(few.withColumn("chosen", chosen).select(F.col("source").alias("of"), F.explode(ids).alias("id")), folder, "turned")
    return rounded.join(turned, (F.col("doc_id") == F.col("id")) & F.col("source").eqNullSafe(F.col("of")), "left").select(
        "doc_id", "source", "size", "source_size", "target",
        (F.col("whole") + F.when(F.col("id").isNull(), F.col("extra")).otherwise(1 - F.col("extra"))).cast("int").alias("copies"))


def mix(docs: DataFrame, folder: str, weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """How often the mix takes each document: ``doc_id``, ``source``, ``size`` (words),
    ``source_size``, ``target`` (of the source) and ``copies``.

    Needs ``doc_id``, ``text`` and ``source``; other columns are ignored.  A null text has
    no words.  Documents without words add nothing to the mix and get the whole copies of
    their source.  Null is a source of its own.  Rows that repeat a doc_id get the same
    copies.  The choice depends on the ids alone, so reruns agree.  ``folder`` keeps the
    open documents between the steps.

    The last open document of a source goes to the nearer whole number.  What its source then
    misses is made up with smaller documents, as far as there are any.
    """
    sizes = stored(docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")), folder, "sizes")
    targets = source_targets(sizes, weights, share, most)
    copies = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    wanted = sizes.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).select(
        "doc_id", "source", "size", "source_size", "target", F.floor(copies).alias("whole"), (copies - F.floor(copies)).alias("part"))

    still = wanted.where("size > 0 and part > 0").select("source", "size", "doc_id", "part").distinct()
    settled, step, rows = [], 0, still.count()
    while rows:
        # A source is dealt to as many groups as it needs, so its size never reaches one task.
        groups = still.groupBy("source").agg(F.ceil(F.count("*") / GROUP).alias("groups"))
        dealt = still.join(groups.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).groupBy(
            "source", F.when(F.col("groups") == 1, 0).otherwise(F.pmod(F.xxhash64("doc_id", F.lit(step)), "groups")).alias("group"))
        # Large documents first: the small ones after them absorb what is left open.
        out = stored(dealt.agg(F.sort_array(F.collect_list(F.struct("size", "doc_id", "part")), asc=False).alias("open"))
                     .select("source", _settle(F.col("open"), step).alias("s")).select("source", "s.left", "s.done"), folder, f"step-{step}")
        settled.append(out.select(F.inline("done")))
        still, step, before = out.select("source", "left.*"), step + 1, rows
        rows = out.count()
        if rows == before or rows == out.select("source").distinct().count():
            settled.append(still.select("doc_id", F.round("part").cast("int").alias("extra")))
            break
    if not settled:
        return wanted.select("doc_id", "source", "size", "source_size", "target", F.col("whole").cast("int").alias("copies"))
    # Rows of one doc_id with different texts are settled apart; one decision serves them all.
    extra = reduce(DataFrame.unionByName, settled).groupBy("doc_id").agg(F.max("extra").alias("extra"))
    return _made_up(stored(wanted.join(extra, "doc_id", "left").withColumn("extra", F.coalesce("extra", F.lit(0))), folder, "rounded"), folder)
