"""Mix sources to target weights, with DataFrame operations only.

Budgets flow from the root of a tree of sources to its leaves.  Siblings share
their parent's budget by weight.  A sibling that can't use its share, because
everything under it has been repeated as often as allowed, leaves the rest to
its siblings; only what they can't use either stays with the levels above.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.tables import stored
from quarry.sources.tables import read_table

#: Places in the random order of a leaf, and in each part of it; no task sums up more than a part.
PLACES, PART_PLACES = 1 << 40, 1 << 30
#: Documents of this many characters or more are the domain "long".
LONG_TEXT = 4000
#: How the corpus is to be made up: weights of domains, languages and sources.
WEIGHTS = {("long",): 2.0, ("short",): 3.0, ("long", "en"): 2.0, ("short", "en"): 2.0}


def _weight(weights: dict[tuple[str, ...], float], path: list[str]) -> Column:
    """Weight of the node that the columns of ``path`` name."""
    found = F.lit(1.0)
    for names, value in weights.items():
        if len(names) == len(path):
            here = F.lit(True)
            for column, name in zip(path, names):
                here &= F.col(column).eqNullSafe(F.lit(name))
            found = F.when(here, F.lit(float(value))).otherwise(found)
    return found


def _same(names: list[str], prefix: str) -> Column:
    """Null-safe equality of each column and the one of that name with ``prefix``."""
    condition = F.lit(True)
    for n in names:
        condition &= F.col(n).eqNullSafe(F.col(f"{prefix}{n}"))
    return condition


def leaf_budgets(leaves: DataFrame, levels: list[str], weights: dict[tuple[str, ...], float],
                 budget: Column, max_epochs: float) -> DataFrame:
    """Tokens to take from each leaf.

    ``leaves`` has the columns of ``levels``, one row for each leaf, and its
    ``supply`` in tokens; ``budget`` may use ``total``, the supply of all
    leaves.  A node that ``weights`` doesn't name weighs 1, and one that weighs
    0 is left out with all leaves below.  Returns the other leaves with
    ``tokens``, which together are the budget, or everything that
    ``max_epochs`` passes over them hold if that is less.
    """
    all_leaves = Window.partitionBy(F.lit(0))
    nodes = leaves.withColumn("total", F.sum("supply").over(all_leaves)).withColumn("most", F.col("supply") * max_epochs)
    for depth in range(len(levels)):
        nodes = nodes.where(_weight(weights, levels[:depth + 1]) > 0)
    nodes = nodes.withColumn("tokens", F.least(budget.cast("double"), F.sum("most").over(all_leaves))).drop("total")
    for depth in range(len(levels)):
        path, parent = levels[:depth + 1], levels[:depth]
        children = nodes.groupBy(*path).agg(F.sum("most").alias("room"), F.first("tokens").alias("given"))
        children = children.withColumn("weight", _weight(weights, path))
        # Fill siblings in the order in which they run out: each that is full before the water
        # level leaves its parent's remaining budget to the remaining weights.
        siblings = Window.partitionBy(*parent or [F.lit(0)])
        order = siblings.orderBy(F.col("room") / F.col("weight"), *path)
        earlier = order.rowsBetween(Window.unboundedPreceding, -1)
        rest = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
        children = (children.withColumn("level", F.greatest(F.lit(0.0), F.col("given") - F.coalesce(F.sum("room").over(earlier), F.lit(0.0)))
                                        / F.sum("weight").over(rest)))
        full = F.col("room") <= F.col("level") * F.col("weight")
        water = F.max(F.when(~full, F.col("level"))).over(siblings)
        shares = children.select(*(F.col(c).alias(f"of_{c}") for c in path),
                                 F.least("room", F.coalesce(water * F.col("weight"), F.col("room"))).alias("share"))
        nodes = nodes.join(shares, _same(path, "of_")).select(*levels, "supply", "most", F.col("share").alias("tokens"))
    return nodes.select(*levels, "supply", "tokens")


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def mix(docs: DataFrame, levels: list[str], weights: dict[tuple[str, ...], float], budget: Column,
        tokens: Column, max_epochs: float = 4.0, seed: int = 0) -> DataFrame:
    """Choose documents so that the sources reach their weights.

    Returns the columns of ``docs`` with ``n_tokens`` and ``epochs``, how often
    the document is used; if a column has such a name, the new one ends in an
    underscore.  A leaf repeats all its documents in whole epochs, and then
    takes the first ones of a random order that ``seed`` fixes.  The one that
    exceeds its budget is used if that comes closer to it.  Documents that
    aren't used are left out.  Rows that differ in no column but maps stand
    together in that order.  Null names are a node of their own; rows without
    tokens are left out.
    """
    names = [f"level_{i}" for i in range(len(levels))]
    # Maps have no hash in Spark.
    hashed = [c for c, kind in docs.dtypes if "map<" not in kind]
    # The given columns travel as one, so that their names can't clash with those used here.
    placed = docs.select(
        F.struct(*docs.columns).alias("doc"), tokens.cast("long").alias("n_tokens"), *(F.col(c).alias(n) for c, n in zip(levels, names)),
        F.pmod(F.xxhash64(F.lit(seed), *hashed), F.lit(PLACES)).alias("place")).where("n_tokens > 0")
    slim = placed.select(*names, "n_tokens", "place", F.floor(F.col("place") / PART_PLACES).alias("part"))
    parts = stored(slim.groupBy(*names, "part").agg(F.sum("n_tokens").alias("part_tokens")), "leaf-parts")
    leaves = leaf_budgets(parts.groupBy(*names).agg(F.sum("part_tokens").alias("supply")), names, weights, budget, max_epochs)
    whole = F.floor(F.col("tokens") / F.col("supply"))
    leaves = leaves.select(*(F.col(n).alias(f"leaf_{n}") for n in names), whole.alias("whole"),
                           (F.col("tokens") - whole * F.col("supply")).alias("left"))
    # The part of each leaf in which the rest of its budget ends, and what is left of it there.
    before = Window.partitionBy(*names).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ends = parts.withColumn("before", F.coalesce(F.sum("part_tokens").over(before), F.lit(0))).join(leaves, _same(names, "leaf_")).where(
        "before < left AND left <= before + part_tokens").select(
        *(F.col(n).alias(f"end_{n}") for n in names), F.col("part").alias("end_part"), (F.col("left") - F.col("before")).alias("room"))
    # Only there does the order of single documents count.
    order = Window.partitionBy(*names, "part").orderBy("place")
    without = F.coalesce(F.sum("n_tokens").over(order.rangeBetween(Window.unboundedPreceding, -1)), F.lit(0))
    running = F.sum("n_tokens").over(order.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    last = slim.join(ends, _same([*names, "part"], "end_")).withColumn(
        "taken", running - F.col("room") < F.col("room") - without).groupBy(*names, "part").agg(
        F.coalesce(F.max(F.when(F.col("taken"), F.col("place"))), F.col("part") * PART_PLACES - 1).alias("last")).drop("part")
    # So a document's epochs follow from its leaf and its place, and no text is sorted or summed.
    chosen = stored(leaves.join(last, _same(names, "leaf_"), "left").select(
        *(f"leaf_{n}" for n in names), "whole", F.coalesce("last", F.lit(-1)).alias("last")), "leaf-epochs")
    epochs = (F.col("whole") + (F.col("place") <= F.col("last")).cast("int")).cast("int")
    return placed.join(chosen, _same(names, "leaf_")).withColumn("epochs", epochs).where("epochs > 0").select(
        "doc.*", F.col("n_tokens").alias(free_name(docs, "n_tokens")), F.col("epochs").alias(free_name(docs, "epochs")))


def mix_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mix documents by length, language and source to half of their tokens, at four bytes a token.

    Adds the column ``domain`` and those of :func:`mix`.
    """
    domain = free_name(docs, "domain")
    docs = docs.withColumn(domain, F.when(F.length("text") >= LONG_TEXT, "long").otherwise("short"))
    return mix(docs, [domain, "lang", "source"], WEIGHTS, F.col("total") / 2, F.ceil(F.octet_length("text") / 4))


def documents_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The mix of all documents: which are used, how often, and from where."""
    docs = read_table(spark, folder, "documents").select("doc_id", "lang", "source", "text")
    return mix_documents(spark, docs, folder).select("doc_id", "domain", "lang", "source", "n_tokens", "epochs")
