"""Mix sources to target weights.

Each source gets a target number of words and is dealt into blocks of random documents. How many
blocks of every source each output shard receives comes from a splitting tree: a node halves its
exact quotas by a multivariate hypergeometric draw, as if its blocks were shuffled and cut in two, so
every shard is a fair sample of the whole mix without the blocks themselves being moved to decide it.
Shards then take disjoint runs of each source's blocks and order their documents at random.

Everything here is built from DataFrame operations. The tree holds counts only; documents are touched
to measure them and to look up their block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.sources.files import read_table
from tablewright.sources.tables import ScratchTables

#: Weights of the sources in order of their names, repeating.
WEIGHTS = (3.0, 1.0, 2.0)
BLOCK_WORDS = 1 << 17
SHARD_BLOCKS = 64

# Blocks of one source in the left half: the value of a hypergeometric variable at quantile u, when
# `need` of `pop` blocks go left and k of them are the source's. Beyond 8 deviations and 30 counts from
# the mean the probability is below the resolution of u.
_MEAN = "(need * k / greatest(pop, 1))"
_SPREAD = f"(8 * sqrt({_MEAN} * (1 - k / greatest(pop, 1))) + 30)"
_LOW = f"greatest(0L, need - (pop - k), cast({_MEAN} - {_SPREAD} as bigint))"
_HIGH = f"least(need, k, cast({_MEAN} + {_SPREAD} as bigint))"
_NEXT = "s.w * (k - x) * (need - x) / ((x + 1D) * greatest(pop - k - need + x + 1, 1))"
_ALL = f"aggregate(span, named_struct('w', 1D, 'sum', 0D), (s, x) -> named_struct('w', {_NEXT}, 'sum', s.sum + s.w), s -> s.sum)"
_PICK = f"""aggregate(span, named_struct('w', 1D, 'left', u * {_ALL}, 'at', -1L),
    (s, x) -> named_struct('w', {_NEXT}, 'left', s.left - s.w, 'at', if(s.at < 0 and s.left <= s.w, x, s.at)),
    s -> if(s.at < 0, element_at(span, -1), s.at))"""


def _let(values: dict[str, str], body: str) -> str:
    """SQL for ``body`` with each name standing for its value, worked out once."""
    for name, value in reversed(values.items()):
        body = f"element_at(transform(array({value}), {name} -> {body}), 1)"
    return body


def _halves(seed: int) -> str:
    """SQL for how many blocks of each source in ``quotas`` go to the left child of a node."""
    u = f"(pmod(xxhash64({seed}, node, q.source), 1L << 52) + 0.5D) / (1L << 52)"
    draw = _let({"pop": "a.pop", "need": "a.need", "k": "q.blocks", "u": u, "span": f"sequence({_LOW}, {_HIGH})"}, _PICK)
    step = _let({"taken": draw}, "named_struct('pop', a.pop - q.blocks, 'need', a.need - taken, 'out', array_append(a.out, taken))")
    return f"aggregate(quotas, named_struct('pop', total, 'need', total div 2, 'out', cast(array() as array<bigint>)), (a, q) -> {step}, a -> a.out)"


def split_quotas(quotas: DataFrame, levels: int, seed: int) -> DataFrame:
    """Deal the ``blocks`` of each ``source`` to 2 ** levels shards: ``shard``, ``source``, ``blocks``."""
    nodes = quotas.agg(F.lit(0).cast("long").alias("node"), F.coalesce(F.sum("blocks"), F.lit(0)).alias("total"),
                       F.array_sort(F.collect_list(F.struct("source", "blocks"))).alias("quotas"))
    for _ in range(levels):
        nodes = nodes.withColumn("left", F.expr(_halves(seed))).select(F.expr("""inline(array(
            struct(node * 2 as node, total div 2 as total,
                   transform(quotas, (q, i) -> named_struct('source', q.source, 'blocks', left[i])) as quotas),
            struct(node * 2 + 1 as node, total - total div 2 as total,
                   transform(quotas, (q, i) -> named_struct('source', q.source, 'blocks', q.blocks - left[i])) as quotas)))"""))
    return nodes.select(F.col("node").alias("shard"), F.inline("quotas")).where("blocks > 0")


def source_targets(sizes: DataFrame, share: float, most: float, weights: Sequence[float]) -> DataFrame:
    """Per source its number in name order (null last), its words and its target.

    The sources share ``share`` times all words by weight. A target stops at ``most`` times its source's
    words, and the rest is shared again by weight until none is above: sources reach their limit in
    order of limit per weight, so one running sum over the sources finds the level at which that ends.
    """
    known = sizes.groupBy("source_name").agg(F.sum("size").alias("source_size"))
    every = Window.orderBy(F.col("source_name").asc_nulls_last())
    numbered = known.select("*", (F.row_number().over(every) - 1).alias("source"))
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("source") % len(weights) + 1).cast("int"))
    limited = numbered.withColumn("weight", weight).withColumn("limit", F.col("source_size") * F.lit(float(most)))
    order = Window.orderBy(F.col("limit") / F.col("weight"), "source")
    whole = Window.partitionBy()
    limited = (limited.withColumn("budget", F.sum("source_size").over(whole) * F.lit(float(share)))
               .withColumn("free", F.col("budget") - F.sum("limit").over(order) + F.col("limit"))
               .withColumn("open", F.sum("weight").over(whole) - F.sum("weight").over(order) + F.col("weight"))
               .withColumn("full", F.col("free") * F.col("weight") >= F.col("limit") * F.col("open")))
    rest = F.col("budget") - F.sum(F.when(F.col("full"), F.col("limit")).otherwise(0.0)).over(whole)
    level = F.try_divide(rest, F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(whole))
    target = F.when(F.col("full"), F.col("limit")).otherwise(F.least(F.col("limit"), level * F.col("weight")))
    return limited.select("source_name", "source", "source_size", target.alias("target"))


def mix_plan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", share: float = 1.5,
             most: float = 2.0, weights: Sequence[float] = WEIGHTS, seed: int = 17) -> DataFrame:
    """What the mix takes of each document.

    Columns: the id, ``size`` (its words), ``source_size`` and ``target`` (of its source), ``taken``
    (words taken, repeats counted) and ``shards`` (one entry for each time that it is drawn).
    A source's quota is met to the word: whole passes over the source, then blocks up to the quota, of
    which the last document may be cut. Null or empty texts have size 0; null is a source of its own.
    The result depends on ids, texts and ``seed`` only. Other columns are ignored.
    """
    scratch = ScratchTables(docs.sparkSession)
    size = F.coalesce(F.regexp_count(text_col, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    sizes = scratch.write(docs.select(F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source_name"), size.alias("size")), "sizes")
    targets = source_targets(sizes, share, most, weights)
    targets = (targets.withColumn("n_blocks", F.greatest(F.lit(1), F.ceil(F.col("source_size") / BLOCK_WORDS)))
               .withColumn("passes", F.when(F.col("source_size") > 0, F.floor(F.round("target") / F.col("source_size"))).otherwise(0))
               .withColumn("part", F.round("target").cast("long") - F.col("passes") * F.col("source_size")))
    targets = scratch.write(targets, "targets")

    key = F.xxhash64("id", F.lit(seed))
    dealt = (sizes.join(targets, sizes.source_name.eqNullSafe(targets.source_name)).drop("source_name")
             .withColumn("block", F.pmod(key, F.col("n_blocks"))))
    blocks = dealt.groupBy("source", "block").agg(F.sum("size").alias("words"), *[F.first(c).alias(c) for c in ("part", "passes", "n_blocks")])
    earlier = F.sum("words").over(Window.partitionBy("source").orderBy("block")) - F.col("words")
    blocks = scratch.write(blocks.withColumn("room", F.greatest(F.lit(0), F.col("part") - earlier)).drop("part"), "blocks")

    times = F.col("passes") + (F.col("room") > 0).cast("long")
    quotas = scratch.write(blocks.groupBy("source").agg(F.sum(times).alias("blocks")), "quotas")
    total = quotas.agg(F.sum("blocks")).first()[0] or 0
    shares = split_quotas(quotas, max(0, (total - 1) // SHARD_BLOCKS).bit_length(), seed)
    start = F.sum("blocks").over(Window.partitionBy("source").orderBy("shard")) - F.col("blocks")
    draws = shares.withColumn("start", start).select("source", "shard", F.explode(F.expr("sequence(start, start + blocks - 1)")).alias("draw"))
    # A source's passes follow one another, and every block with room comes before those without.
    draws = draws.join(targets.select("source", "n_blocks"), "source").withColumn("block", F.col("draw") % F.col("n_blocks"))
    shards = draws.groupBy("source", "block").agg(F.transform(F.array_sort(F.collect_list(F.struct("draw", "shard"))), lambda x: x.shard).alias("shards"))
    placed = blocks.select("source", "block", "room").join(shards, ["source", "block"], "left")

    inside = F.sum("size").over(Window.partitionBy("source", "block").orderBy(key, "id", "size").rowsBetween(Window.unboundedPreceding, -1))
    out = dealt.join(placed, ["source", "block"]).withColumn("cut", F.greatest(F.lit(0), F.least("size", F.col("room") - F.coalesce(inside, F.lit(0)))))
    return out.select(F.col("id").alias(id_col), "size", "source_size", "target", (F.col("passes") * F.col("size") + F.col("cut")).alias("taken"),
                      F.slice(F.coalesce("shards", F.array()), F.lit(1), (F.col("passes") + (F.col("cut") > 0).cast("long")).cast("int")).alias("shards"))


def mix_documents(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """The rows of ``docs``, each as often as the mix takes it, dealt to shards in random order.

    Documents stay whole: one that the quota would cut is taken if at least half of it fits. Empty
    documents belong to no quota and stay once. Rows with equal ids are taken equally often.
    """
    plan = mix_plan(docs, id_col, **options)
    times = F.when(F.col("size") == 0, 1).otherwise(F.round(F.col("taken") / F.greatest("size", F.lit(1)))).cast("int")
    drawn = plan.dropDuplicates([id_col]).where(times > 0).select(F.col(id_col).alias("_drawn"), F.explode(F.sequence(F.lit(1), times)).alias("_time"), "shards")
    drawn = drawn.select("_drawn", "_time", F.coalesce(F.get("shards", F.col("_time") - 1), F.lit(0)).alias("_shard"))
    mixed = docs.join(drawn, docs[id_col].eqNullSafe(drawn["_drawn"]))
    return mixed.repartition("_shard").sortWithinPartitions("_shard", F.xxhash64("_drawn", "_time")).select(*[docs[c] for c in docs.columns])


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """What a mix of all documents by source takes of each."""
    return mix_plan(read_table(spark, folder, "documents"))
