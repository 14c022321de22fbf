"""Near-duplicate texts: a self-join on the Jaccard similarity of word n-gram sets.

Prefix filtering: with every set in one global order, rarest n-gram first, two sets that reach the
similarity share an n-gram of their prefixes. Texts are joined on prefix n-grams, candidates that
cannot reach the overlap by length, position or suffix go, and each remaining pair is verified once.
Shingles that no other text has come first in that order and match nothing, so a text's prefix
reaches only so far into its shared shingles, and most texts have none left to join on.

Large groups of near copies would make a pair of every two members. They are joined in turns: first
each member of an n-gram's list meets only its neighbours in that list, and what turns out linked
becomes one class; the last turn then compares all pairs of different classes. Pairs inside a class
can add nothing to the classes, so no link between texts is lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.llm.components import components, name_classes
from tablewright.llm.shared_shingles import shared_shingles
from tablewright.sources.files import read_table
from tablewright.sources.tables import ScratchTables

#: Neighbours that a text meets in every n-gram's list, in each turn before the last.
NEIGHBOURS = (1, 8)
#: Parts of the suffix whose sizes bound the overlap of two sets.
SUFFIX_PARTS = 8


def _postings(sets: DataFrame, percent: int) -> DataFrame:
    """One row per text and shared n-gram of its prefix."""
    own = F.col("n_shingles") - F.size("shared")
    needed = F.ceil(F.col("n_shingles") * percent / 100)
    prefix = F.greatest(F.lit(0), F.col("n_shingles") - needed + 1 - own).cast("int")
    return (sets.select("doc_id", F.col("n_shingles").alias("n"), F.size("shared").alias("k"), "parts",
                        F.posexplode(F.slice("shared", F.lit(1), prefix)).alias("pos", "gram")))


def _can_reach(percent: int) -> F.Column:
    """Length, positional and suffix filters on a pair of postings ``l`` and ``r``."""
    least = F.col("l.n") + F.col("r.n")
    after = F.least(F.col("l.k") - F.col("l.pos"), F.col("r.k") - F.col("r.pos"))
    common = sum((F.least(F.col("l.parts")[k], F.col("r.parts")[k]) for k in range(SUFFIX_PARTS)), F.lit(0))
    return ((F.least("l.n", "r.n") * 100 >= F.greatest("l.n", "r.n") * percent)
            & (after * (100 + percent) >= least * percent)
            & (common * (100 + percent) >= least * percent))


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose sets are similar enough, each checked once."""
    side = lambda name: sets.select(F.col("doc_id").alias(name), F.col("n_shingles").alias(f"n_{name}"), F.col("shared").alias(f"set_{name}"))
    overlap = F.size(F.array_intersect("set_a", "set_b"))
    return (pairs.distinct().join(side("a"), "a").join(side("b"), "b")
            .where(overlap * (100 + percent) >= (F.col("n_a") + F.col("n_b")) * percent).select("a", "b"))


def _neighbours(postings: DataFrame, turn: int, percent: int) -> DataFrame:
    """Each text with the few before it in an n-gram's list.

    The first turn orders lists by set size. Later ones order each list in its own random way, so that a
    text of a large group meets other members of it in every list.
    """
    order = Window.partitionBy("gram").orderBy("n" if turn == 0 else F.xxhash64("doc_id", "gram", F.lit(turn)), "doc_id")
    row = F.struct("doc_id", "n", "k", "pos", "parts")
    before = F.collect_list(row).over(order.rowsBetween(-NEIGHBOURS[turn], -1))
    both = postings.select(row.alias("l"), before.alias("before")).select("l", F.explode("before").alias("r"))
    return both.where(_can_reach(percent)).select(F.least("l.doc_id", "r.doc_id").alias("a"), F.greatest("l.doc_id", "r.doc_id").alias("b"))


def _across(postings: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """All pairs of an n-gram's list whose texts are in different classes."""
    rows = (postings.join(classes, postings.doc_id == classes.node, "left")
            .withColumn("class", F.coalesce("component", "doc_id")).drop("node", "component"))
    mixed = rows.groupBy("gram").agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low < high").select("gram")
    rows = rows.join(mixed, "gram")
    pairs = rows.alias("l").join(rows.alias("r"), (F.col("l.gram") == F.col("r.gram")) & (F.col("l.class") < F.col("r.class")) & _can_reach(percent))
    return pairs.select(F.least("l.doc_id", "r.doc_id").alias("a"), F.greatest("l.doc_id", "r.doc_id").alias("b"))


def near_duplicate_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """One row per text: ``doc_id``, ``n_shingles`` and ``component_id``.

    Two texts are linked when their sets of ``width``-word n-grams have a Jaccard similarity of at
    least ``percent`` / 100; ``component_id`` is the smallest id reachable by links. A text with fewer
    words is one n-gram. A null or empty text, or one without words, has no n-grams and no links.
    Texts with equal sets are linked, and only one of them takes part in the join. Other columns of
    ``docs`` are ignored, whatever their names. An empty table gives an empty result.
    Each row counts for itself, so ids may be null or repeat; a class without any id has a null ``component_id``.
    ``docs`` must come from files or a written table, so that a task that runs again sees the same rows.
    """
    scratch = ScratchTables(docs.sparkSession)
    rows = docs.select(F.monotonically_increasing_id().alias("row_key"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    every = scratch.write(shared_shingles(rows, "row_key", "text", width, percent), "shingle-sets")
    key = ["set_key", "n_shingles"]
    one = every.where(F.size("shared") > 0).groupBy(*key).agg(F.min("doc_id").alias("doc_id"))
    parts = F.array(*[F.expr(f"size(filter(shared, x -> x % {SUFFIX_PARTS} = {k}))") for k in range(SUFFIX_PARTS)])
    sets = scratch.write(every.join(one, [*key, "doc_id"], "left_semi").withColumn("parts", parts), "distinct-sets")
    postings = scratch.write(_postings(sets, percent), "postings")

    links = None
    for turn in range(len(NEIGHBOURS)):
        found = _verified(_neighbours(postings, turn, percent), sets, percent)
        links = found if links is None else links.unionAll(found)
    classes = components(links, scratch)
    rest = _verified(_across(postings, classes, percent), sets, percent)
    final = components(classes.toDF("a", "b").unionAll(rest), scratch)

    same = one.join(final, one.doc_id == final.node, "left").select(*key, F.coalesce("component", "doc_id").alias("component"))
    out = every.select(F.col("doc_id").alias("row_key"), *key).join(same, key, "left")
    out = out.select("row_key", "n_shingles", F.coalesce("component", "row_key").alias("component")).join(rows.select("row_key", "id"), "row_key")
    classes = name_classes(scratch.write(out, "text-classes"))
    scratch.drop(every, sets, postings)
    return classes.select(F.col("id").alias("doc_id"), "n_shingles", "component_id")


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Classes of near-duplicate documents: four-word n-grams, similarity 0.85 or more."""
    return near_duplicate_classes(read_table(spark, folder, "documents"), width=4, percent=85)
