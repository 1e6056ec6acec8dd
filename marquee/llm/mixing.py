"""Mixing of sources to target sizes by pivotal dependent rounding.

To reach its target, a source's documents are wanted a fractional number of
times each.  The whole part is taken; the fractions are rounded so that the
source's size is kept: two documents meet, and one hands words to the other
until one of them is in or out for certain.  Which way the words go is drawn
so that every document keeps its chance.  Documents meet in small groups, each
leaves one undecided document, and these meet again, as in a reduction tree.
Long documents meet first, so that the last one undecided tends to be short.
All steps are Spark expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.words import WORD_PATTERN
from marquee.operators.steps import written

#: Documents that meet in one group, on average.
GROUP = 64


def capped_targets(sizes: DataFrame, weights: tuple[int, ...] = (3, 1, 2),
                   share: float = 1.5, cap: float = 2.0) -> DataFrame:
    """``sizes`` (source, source_size) with ``target``: ``share`` of the total
    size, dealt by weight, but at most ``cap`` times a source's size, the
    excess going to the others by weight.

    Sources are ordered by code point, null last, and take the weights in
    turn.  All targets are the least of the cap and one level times the
    weight; the level is read off the sources in the order in which they reach
    their cap.
    """
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)),
                          (place % len(weights) + 1).cast("int"))
    full = sizes.withColumn("weight", weight).withColumn(
        "most", F.col("source_size") * cap)
    reach = Window.orderBy(F.col("most") / F.col("weight"), F.asc_nulls_last("source"))
    earlier = reach.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(1))
    level = ((F.sum("source_size").over(everything) * share
              - F.coalesce(F.sum("most").over(earlier), F.lit(0.0)))
             / (F.sum("weight").over(everything)
                - F.coalesce(F.sum("weight").over(earlier), F.lit(0))))
    ranked = full.withColumns({"level": level, "reached": F.row_number().over(reach)})
    fits = F.when(F.col("level") <= F.col("most") / F.col("weight"), F.col("reached"))
    return ranked.withColumn("common", F.min_by("level", fits).over(everything)).select(
        "source", "source_size",
        F.least("most", F.coalesce(F.col("common") * F.col("weight"), "most"))
         .alias("target"))


def _draw(a: Column, b: Column) -> Column:
    """A number from 0 to 1 that two documents always draw alike."""
    return F.pmod(F.xxhash64(a, b), F.lit(1 << 52)) / float(1 << 52)


def _meet(state: Column, other: Column) -> Column:
    """Let the undecided document of ``state`` meet ``other``."""
    def item(x: Column, part: Column) -> Column:
        return F.struct(x["size"].alias("size"), x["key"].alias("key"),
                        part.alias("part"))

    def outcome(pair: Column) -> Column:
        a, b = pair["a"], pair["b"]
        held_a, held_b = a["part"] * a["size"], b["part"] * b["size"]
        free_a, free_b = a["size"] - held_a, b["size"] - held_b
        give, take = F.least(held_a, free_b), F.least(free_a, held_b)
        gives = _draw(a["key"], b["key"]) * (give + take) < take

        def result(stays: Column, part: Column, gone: Column, taken: bool) -> Column:
            done = F.struct(gone["key"].alias("key"), F.lit(taken).alias("taken"))
            return F.struct(item(stays, part).alias("open"),
                            F.concat(state["done"], F.array(done)).alias("done"))

        return (F.when(gives & (held_a <= free_b),
                       result(b, (held_b + held_a) / b["size"], a, False))
                 .when(gives, result(a, (held_a - free_b) / a["size"], b, True))
                 .when(free_a <= held_b,
                       result(b, (held_b - free_a) / b["size"], a, True))
                 .otherwise(result(a, (held_a + held_b) / a["size"], b, False)))

    pair = F.struct(state["open"].alias("a"), other.alias("b"))
    return F.transform(F.array(pair), outcome)[0]


def rounded_parts(items: DataFrame) -> DataFrame:
    """(source, key, taken) for ``items`` (source, key, size, part): which
    documents are taken once more, so that a source's taken size is within one
    document of the sum of ``part * size``.

    Keys are distinct within a source, sizes positive and parts between 0 and
    1.  The draws depend on the keys alone, so a rerun decides alike.
    """
    current = written(items.select("source", "key", F.col("size").cast("double"),
                                   F.col("part").cast("double")), "mix")
    decided, level = [], 0
    done = "array<struct<key: bigint, taken: boolean>>"
    while True:
        counts = current.groupBy("source").agg(F.count(F.lit(1)).alias("n"))
        groups = F.ceil(F.col("n") / GROUP)
        most = counts.agg(F.max(groups)).first()[0]
        spread = current.join(
            counts.withColumnRenamed("source", "from"),
            F.col("source").eqNullSafe(F.col("from"))).withColumn(
            "group", F.pmod(F.xxhash64("key", F.lit(level)), groups))
        met = spread.groupBy("source", "group").agg(F.sort_array(F.collect_list(
            F.struct("size", "key", "part")), asc=False).alias("items")).select(
            "source", F.aggregate(
                F.slice("items", 2, F.size("items")),
                F.struct(F.col("items")[0].alias("open"),
                         F.array().cast(done).alias("done")), _meet).alias("state"))
        met = written(met, "mix")
        decided.append(met.select("source", F.explode("state.done").alias("x"))
                          .select("source", "x.*"))
        if most is None or most <= 1:
            # the last document of a source goes where its part is nearer to
            decided.append(met.select("source", "state.open.key",
                                      (F.col("state.open.part") >= 0.5).alias("taken")))
            return reduce(DataFrame.unionByName, decided)
        current, level = met.select("source", "state.open.*"), level + 1


def document_copies(docs: DataFrame, id_column: str = "doc_id",
                    text_column: str = "text",
                    source_column: str = "source") -> DataFrame:
    """(id, key, size, source_size, target, copies) for every row: how often
    the mix takes it, 0 to 2 times.  ``key`` is the hash of id and text.

    Size is the number of words, 0 for null; such rows are never taken beyond
    the whole part.  Rows repeated whole are taken alike.
    """
    sized = written(docs.select(
        F.col(id_column).cast("long").alias("id"),
        F.xxhash64(id_column, text_column).alias("key"),
        F.col(source_column).cast("string").alias("source"),
        F.coalesce(F.regexp_count(text_column, F.lit(WORD_PATTERN)), F.lit(0))
         .cast("long").alias("size")), "sizes")
    targets = written(capped_targets(
        sized.groupBy("source").agg(F.sum("size").alias("source_size"))), "targets")
    wanted = sized.join(targets.withColumnRenamed("source", "from"),
                        F.col("source").eqNullSafe(F.col("from"))).drop("from")
    times = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    wanted = wanted.withColumn("whole", F.floor(times)).withColumn(
        "part", times - F.col("whole"))
    taken = rounded_parts(
        wanted.where((F.col("size") > 0) & (F.col("part") > 0))
              .groupBy("source", "key").agg(F.sum("size").alias("size"),
                                            F.first("part").alias("part")))
    more = taken.where("taken").select(F.col("source").alias("from"),
                                       F.col("key").alias("more"))
    return wanted.join(more, F.col("source").eqNullSafe(F.col("from"))
                       & (F.col("key") == F.col("more")), "left").select(
        "id", "key", "size", "source_size", "target",
        (F.col("whole") + F.col("more").isNotNull().cast("long")).alias("copies"))


def mixed_documents(docs: DataFrame, id_column: str = "doc_id",
                    text_column: str = "text",
                    source_column: str = "source") -> DataFrame:
    """``docs`` with each row as often as the mix takes it."""
    copies = document_copies(docs, id_column, text_column, source_column).groupBy(
        F.col("key").alias("__key")).agg(F.max("copies").alias("__copies"))
    keyed = docs.withColumn("__row", F.xxhash64(id_column, text_column))
    return (keyed.join(copies, F.col("__row") == F.col("__key"))
                 .where(F.col("__copies") > 0)
                 .withColumn("__copy", F.explode(F.sequence(F.lit(1), "__copies")))
                 .select(*docs.columns))


def source_mix(spark, sf_dir: str) -> DataFrame:
    """Every document's size and how many of its words a mix of all sources
    takes that holds half as much again as the corpus."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return document_copies(docs).select(
        F.col("id").alias("doc_id"), "size", "source_size", "target",
        (F.col("copies") * F.col("size")).alias("taken"))
