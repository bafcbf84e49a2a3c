"""Mix the sources of a corpus to target weights.

Every document gets a hash-random key. Rows are range-sorted by source and
key, running sums of their word counts are taken over all ranges, and each
source is cut where its budget of words ends. A source whose budget exceeds
its size is read more than once. All of it is DataFrame work: a source that
holds most of the corpus spreads over as many ranges as it needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railgrid.llm.text_columns import word_count
from railgrid.operators.graph import cut_lineage

#: Weights given to the sources in code-point order, repeating.
WEIGHTS = (5, 2, 1)
#: Words of the mix as a percentage of all words.
SHARE_PERCENT = 150
#: A source is read at most so many times.
MAX_EPOCHS = 2


def running_sums(rows: DataFrame, group: list[str], order: list[str], sums: dict[str, str]) -> DataFrame:
    """Add, for each ``sums`` item (new column: summed column), the total of the rows before this one in its group.

    Groups may have any size: rows are sorted into ranges, summed within each
    range, and offset by the sums of the ranges before it. Null groups and
    keys sort last. Rows alike in all ``order`` columns follow in any order.
    """
    by_range = [F.col(c).asc_nulls_last() for c in (*group, *order)]
    ranged = cut_lineage(rows.repartitionByRange(*by_range).withColumn("_range", F.spark_partition_id()))
    within = Window.partitionBy(*group, "_range").orderBy(*by_range[len(group) :]).rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(*group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranged.groupBy(*group, "_range").agg(*(F.sum(v).alias(f"_{k}") for k, v in sums.items()))
    offsets = ranges.select(
        *(F.col(c).alias(f"_of_{c}") for c in group),
        F.col("_range").alias("_of_range"),
        *(F.coalesce(F.sum(f"_{k}").over(earlier), F.lit(0)).alias(f"_before_{k}") for k in sums),
    )
    same = F.col("_range") == F.col("_of_range")
    for c in group:
        same &= F.col(c).eqNullSafe(F.col(f"_of_{c}"))
    summed = ranged.withColumns({f"_in_{k}": F.coalesce(F.sum(v).over(within), F.lit(0)) for k, v in sums.items()})
    return summed.join(offsets, same).select(*rows.columns, *((F.col(f"_before_{k}") + F.col(f"_in_{k}")).alias(k) for k in sums))


def source_targets(sizes: DataFrame) -> DataFrame:
    """(source, source_size, target) from (source, source_size): each source's budget of words.

    Budgets follow the weights; none exceeds MAX_EPOCHS times its source, and
    what it can't take goes to the others by weight until all fit. Sources are
    filled up in the order in which a common level reaches their limits, so
    one pass of running sums finds the final level.
    """
    ranked = running_sums(sizes.withColumn("one", F.lit(1)), [], ["source"], {"rank": "one"})
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), (F.col("rank") % len(WEIGHTS) + 1).cast("int"))
    weighted = ranked.select(
        "source", "source_size", weight.alias("weight"), (MAX_EPOCHS * F.col("source_size")).alias("limit")
    ).withColumn("full_at", F.col("limit") / F.col("weight"))
    ordered = cut_lineage(running_sums(weighted, [], ["full_at", "source"], {"limits": "limit", "weights": "weight"}))
    all_words, all_weights = ordered.agg(F.sum("source_size"), F.sum("weight")).first()
    budget = SHARE_PERCENT * (all_words or 0) / 100
    full = F.col("limits") + F.col("full_at") * (F.lit(all_weights) - F.col("weights")) <= F.lit(budget)
    taken, weights = ordered.where(full).agg(F.sum("limit"), F.sum("weight")).first()
    left = (all_weights or 0) - (weights or 0)
    level = (budget - (taken or 0)) / left if left else 0.0
    target = F.when(full, F.col("limit").cast("double")).otherwise(F.lit(level) * F.col("weight"))
    return ordered.select("source", "source_size", target.alias("target"))


def mixing_key() -> Column:
    """A document's place in its source's random order, the same in every run."""
    return F.xxhash64("doc_id", "text")


def mixing_plan(docs: DataFrame) -> DataFrame:
    """(doc_id, source, size, key, source_size, target, taken) for every document.

    ``size`` counts words (0 for null text), ``taken`` the words that the mix
    takes, repeats included; the document at which a budget ends gives only
    its first words, so a source's sum is its target to the nearest word. A
    null source is a source of its own, last in order. Rows repeated with the
    same doc_id and text each count.
    """
    sized = cut_lineage(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), mixing_key().alias("key")))
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")))
    placed = running_sums(sized, ["source"], ["key", "doc_id"], {"before": "size"})
    of = targets.withColumnRenamed("source", "_source")
    budget = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    rest = budget - epochs * F.col("source_size")
    part = F.greatest(F.lit(0), F.least(F.col("size"), rest - F.col("before")))
    return placed.join(of, F.col("source").eqNullSafe(F.col("_source"))).select(
        "doc_id", "source", "size", "key", "source_size", "target", (epochs * F.col("size") + part).cast("long").alias("taken")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the mix takes."""
    plan = mixing_plan(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def mix_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents of the mix, one row for each time a document is taken.

    Documents stay whole: the one at which a source's budget ends is taken
    once more. The plan reduces to one row per source (full readings, and the
    key up to which documents are taken once more), so texts are not shuffled.
    Documents without words are not taken.
    """
    plan = mixing_plan(docs)
    epochs = F.floor(F.round("target") / F.col("source_size"))
    cuts = plan.where("source_size > 0").groupBy(F.col("source").alias("_source")).agg(
        F.max(epochs).alias("_epochs"), F.max(F.when(F.col("taken") > epochs * F.col("size"), F.col("key"))).alias("_cut")
    )
    times = F.col("_epochs") + F.when(mixing_key() <= F.col("_cut"), 1).otherwise(0)
    mixed = docs.join(cuts, F.col("source").eqNullSafe(F.col("_source"))).where(word_count(F.col("text")) > 0)
    return mixed.select(*docs.columns, F.explode(F.array_repeat(F.lit(1), times.cast("int"))).alias("_time")).drop("_time")
