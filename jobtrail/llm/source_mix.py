"""Mix sources to target weights by pivotal dependent rounding.

A source that should give ``r`` times its words gives each document ``r``
copies on average. The whole part of ``r`` is certain. The fraction is a copy
probability, and the fractions of a source are rounded against each other:
two documents meet, one passes words of probability to the other until one of
them is certain, and the undecided one meets the next. The direction is drawn
so that each document keeps its expected copies, while the words promised by
the pair never change. Long documents meet first, so that short ones make up
for them. The words taken miss the target by at most half of the one document
per source that is left at the very end.

Documents first meet within small blocks, each of which leaves one undecided
document. These meet in blocks again, up to a single one per source. A source
with a third of all rows is thus rounded by as many tasks as it has blocks.
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobtrail.llm.storage import saved

BLOCK = 128
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most: float = 3) -> DataFrame:
    """Words each source should give: source, source_size, n_units, target.

    ``sizes`` has one row per document or unit with its source and size.
    Sources in code point order (null last) get the weights in turn and share
    the words of all sources. A target stops at ``most`` times the source's
    own words; what lies above is shared again by weight among the rest until
    no target is above. A source without words has target 0.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n_units"))
    # one row per source is ranked here, not the documents
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (rank % len(weights) + 1).cast("int"))
    totals = saved(totals.withColumn("weight", weight), "source-totals")
    cap = most * F.col("source_size")
    full, share = 0, None
    while True:
        # a source reaches its cap at the current share per unit of weight
        capped = F.col("weight") * share > cap if share is not None else F.lit(False)
        row = totals.agg(
            F.sum("source_size").alias("words"),
            F.coalesce(F.sum(F.when(capped, cap)), F.lit(0.0)).alias("used"),
            F.sum(F.when(~capped, F.col("weight"))).alias("weight"),
            F.count_if(capped).alias("full"),
        ).first()
        if not row["weight"] or (share is not None and row["full"] == full):
            break
        full, share = row["full"], (row["words"] - row["used"]) / row["weight"]
    target = F.least(F.col("weight") * F.lit(share or 0.0), cap).cast("double")
    return totals.select("source", "source_size", "n_units", target.alias("target"))


def _uniform(*columns: Column) -> Column:
    """A repeatable number in [0, 1) drawn from the values of ``columns``."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / F.lit(float(2**53))


def _meet(held: Column, other: Column, seed: int) -> tuple[Column, Column]:
    """Chances of two units after one has passed words to the other."""
    a, p, b, q = held["mass"], held["chance"], other["mass"], other["chance"]
    room_up, room_down = F.least(a * (1 - p), b * q), F.least(a * p, b * (1 - q))
    up = _uniform(held["key"], other["key"], F.lit(seed)) * (room_up + room_down) < room_down
    new_p = (F.when(up & (a * (1 - p) <= b * q), 1.0).when(up, p + b * q / a)
             .when(a * p <= b * (1 - q), 0.0).otherwise(p - b * (1 - q) / a))
    new_q = (F.when(up & (a * (1 - p) <= b * q), q - a * (1 - p) / b).when(up, 0.0)
             .when(a * p <= b * (1 - q), q + a * p / b).otherwise(1.0))
    return new_p, new_q


def _round_blocks(units: DataFrame, seed: int) -> DataFrame:
    """One level of the tree: each block decides all of its units but one at most."""
    unit = F.struct("mass", "key", "chance")
    blocks = F.ceil(F.col("left") / BLOCK)
    grouped = units.withColumn("blocks", blocks).groupBy(
        "source", "blocks", F.pmod(F.xxhash64("key", F.lit(seed)), F.col("blocks")).alias("block")
    ).agg(F.sort_array(F.collect_list(unit), asc=False).alias("units"))

    def settle(state: Column, other: Column) -> Column:
        held = state["held"]
        p, q = _meet(held, other, seed)
        pair = F.array(F.struct(held["mass"].alias("mass"), held["key"].alias("key"), p.alias("chance")),
                       F.struct(other["mass"].alias("mass"), other["key"].alias("key"), q.alias("chance")))
        # the decided one leaves, the undecided one meets the next
        return F.transform(F.array(pair), lambda two: F.when(
            two[0]["chance"].isin(0.0, 1.0), F.struct(two[1].alias("held"), F.concat(state["done"], F.array(two[0])).alias("done"))
        ).otherwise(F.struct(two[0].alias("held"), F.concat(state["done"], F.array(two[1])).alias("done"))))[0]

    start = F.struct(F.col("units")[0].alias("held"), F.slice("units", 1, 0).alias("done"))
    rest = F.slice("units", 2, F.size("units"))
    result = F.aggregate(rest, start, settle, lambda s: F.concat(s["done"], F.array(s["held"])))
    return grouped.select("source", F.col("blocks").alias("left"), F.explode_outer(result).alias("unit")).select(
        "source", "left", "unit.*")


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most: int = 3, seed: int = 0) -> DataFrame:
    """How many copies of each document a mix takes.

    Returns a row per input row: doc_id, source, text_key (hash of the text),
    size (words between ASCII white space; null text has none), source_size,
    target (words wanted from its source) and copies. No document has more than
    ``most`` copies. Documents without words add nothing and get no copy. Rows
    equal in doc_id, source and text are taken or left together. The same input
    and seed give the same copies. An empty table gives an empty result.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    rows = docs.select("doc_id", "source", F.xxhash64("text").alias("text_key"), size.alias("size"))
    units = saved(rows.groupBy("doc_id", "source", "text_key", "size").agg(F.count(F.lit(1)).alias("rows")), "mix-units")
    wanted = saved(source_targets(units.select("source", (F.col("size") * F.col("rows")).alias("size")), weights, most),
                   "mix-targets")
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    planned = units.withColumnRenamed("source", "own").join(wanted, F.col("own").eqNullSafe(F.col("source"))).drop("own")
    planned = planned.withColumn("ratio", ratio).withColumn("whole", F.floor("ratio")).withColumn(
        "key", F.struct("doc_id", "text_key"))
    open_units = planned.where((F.col("size") > 0) & (F.col("ratio") > F.col("whole"))).select(
        "source", F.col("n_units").alias("left"), (F.col("size") * F.col("rows")).cast("double").alias("mass"), "key",
        (F.col("ratio") - F.col("whole")).alias("chance"))

    left = wanted.agg(F.max("n_units")).first()[0] or 0
    decided, level = [], seed
    while left:
        level += 1
        settled = saved(_round_blocks(open_units, level), "mix-level")
        undecided = ~F.col("chance").isin(0.0, 1.0)
        left = 0 if left <= BLOCK else -(-left // BLOCK)
        decided.append(settled.where(~undecided) if left else settled)
        open_units = settled.where(undecided)
    picked = planned.select("source", "key", F.lit(0).alias("extra")).limit(0)
    for settled in decided:
        # the last unit of a source may still be undecided and goes to the nearer side
        extra = F.when(F.col("chance") >= 0.5, 1).otherwise(0)
        picked = picked.unionByName(settled.select("source", "key", extra.alias("extra")))
    picked = picked.select(F.col("source").alias("s"), F.col("key").alias("k"), "extra")
    joined = planned.join(picked, F.col("source").eqNullSafe(F.col("s")) & (F.col("key") == F.col("k")), "left")
    copies = F.when(F.col("size") > 0, F.col("whole") + F.coalesce("extra", F.lit(0))).otherwise(0).cast("int")
    return joined.withColumn("copies", copies).withColumn(
        "row", F.explode(F.sequence(F.lit(1), F.col("rows").cast("int")))
    ).select("doc_id", "source", "text_key", "size", "source_size", "target", "copies")


def take_mix(docs: DataFrame, **settings) -> DataFrame:
    """``docs`` with each row repeated as often as ``mix_sources`` takes it.

    Rows without words are never taken. Other columns, of any name, are handed
    on. An empty table, or one without words, gives an empty result.
    """
    rows = docs.select("doc_id", "source", F.xxhash64("text").alias("text_key"), F.struct("*").alias("row"))
    copies = mix_sources(docs, **settings).select(
        F.col("doc_id").alias("mix_id"), F.col("source").alias("mix_source"), F.col("text_key").alias("mix_key"), "copies"
    ).where("copies > 0").distinct()
    same = (F.col("doc_id").eqNullSafe(F.col("mix_id")) & F.col("source").eqNullSafe(F.col("mix_source"))
            & (F.col("text_key") == F.col("mix_key")))
    return rows.join(copies, same).select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def run_source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix by weights 5, 2, 1 takes from each document of the corpus."""
    mix = mix_sources(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    taken = (F.col("copies") * F.col("size")).cast("long").alias("taken")
    return mix.select("doc_id", "size", "source_size", "target", taken)
