"""Mix sources to target weights by systematic sampling.

Every document has an expected number of copies: its source's target size
over its source's present size.  Within a source, documents stand in a fixed
order by size; their expected copies are summed up along it, one random
offset is added, and a document is emitted once for each whole number that
its step crosses.  Sizes near each other in the order make the taken size
come close to the target.

Everything is a DataFrame expression.  The running count within a source is
taken in two steps, first over small groups of the order and then inside
each group, so no task ever sorts a whole source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from terrapane.session import shared_dir
from terrapane.sources.tables import table_path

#: Parts into which documents of about the same size are dealt, so that one size may hold most rows.
SALTS = 64


def word_count(text: Column) -> Column:
    """Number of words: runs of characters other than space, tab and the line-break controls."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (5, 2, 1),
                   ceiling: int = 3) -> DataFrame:
    """Target size per source, from rows of ``source`` and ``size``.

    Sources in code point order (null last) take the weights in turn and
    share the total size by them.  No target exceeds ``ceiling`` times its
    source's size: what lies above is shared among the others by weight until
    none is above.  That is the level at which the sum of
    min(ceiling * size, level * weight) equals the total; it is the largest of
    the levels found by holding the first k sources, in order of size over
    weight, at their ceilings.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    every = Window.partitionBy()
    by_ratio = Window.orderBy("ratio", F.col("source").asc_nulls_last())
    return (
        totals
        .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")))
        .withColumn("cap", F.lit(ceiling) * F.col("source_size"))
        .withColumn("ratio", F.col("cap") / F.col("weight"))
        .withColumn("held", F.sum("cap").over(by_ratio) - F.col("cap"))
        .withColumn("open", F.sum("weight").over(every) - F.sum("weight").over(by_ratio) + F.col("weight"))
        .withColumn("level", F.max((F.sum("source_size").over(every) - F.col("held")) / F.col("open")).over(every))
        .select("source", "source_size",
                F.least(F.col("cap").cast("double"), F.col("level") * F.col("weight")).alias("target"))
    )


def draw_copies(sizes: DataFrame, targets: DataFrame, seed: int = 7) -> DataFrame:
    """Number of copies of each document: adds source_size, target and copies to doc_id, source, size.

    ``targets`` holds source, source_size and target.  Runs with the same seed agree.
    """
    octave = F.floor(F.log2(F.col("size") + 1)).cast("int")
    step = F.floor(8 * (F.col("size") + 1) / F.pow(F.lit(2.0), octave)).cast("int") - 8
    salt = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(SALTS)).cast("int")
    placed = sizes.withColumn("part", (octave * 8 + step) * SALTS + salt)
    before = Window.partitionBy("p_source").orderBy("p_part").rowsBetween(Window.unboundedPreceding, -1)
    offset = F.pmod(F.xxhash64(F.lit(seed), F.lit("offset"), "p_source"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    parts = (
        placed.groupBy(F.col("source").alias("p_source"), F.col("part").alias("p_part"))
        .agg(F.count("*").alias("rows"))
        .withColumn("ahead", F.coalesce(F.sum("rows").over(before), F.lit(0)))
        .withColumn("offset", offset)
        .join(targets.withColumnRenamed("source", "t_source"), F.col("p_source").eqNullSafe(F.col("t_source")))
        .select("p_source", "p_part", "ahead", "offset", "source_size", "target")
    )
    inside = Window.partitionBy("source", "part").orderBy("size", "doc_id")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rank = F.col("ahead") + F.row_number().over(inside)
    crossed = F.floor(F.col("offset") + rate * rank) - F.floor(F.col("offset") + rate * (rank - 1))
    return (
        placed.join(parts, F.col("source").eqNullSafe(F.col("p_source")) & (F.col("part") == F.col("p_part")))
        .withColumn("copies", F.least(crossed, F.ceil(rate)))
        .select("doc_id", "source", "size", "source_size", "target", "copies")
    )


def document_sizes(docs: DataFrame) -> DataFrame:
    """Words per document, kept in the shared folder because three steps read them."""
    shared_dir(docs.sparkSession)
    return docs.select("doc_id", "source", word_count(F.col("text")).alias("size")).checkpoint()


def mix_documents(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), ceiling: int = 3,
                  seed: int = 7) -> DataFrame:
    """Copies of every document so that the sources' shares of all words come near their weights.

    Returns doc_id, source, size, source_size, target, copies.  Null and
    empty texts have size 0 and take part with no effect on sizes; a null
    source is a source of its own; equal rows are drawn independently.  An
    empty table gives an empty result.
    """
    sizes = document_sizes(docs)
    return draw_copies(sizes, source_targets(sizes, weights, ceiling), seed)


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mix all documents by source weights 5, 2, 1: words taken of each document, with its source's target."""
    mixed = mix_documents(spark.read.parquet(table_path(sf_dir, "documents")))
    return mixed.select("doc_id", "size", "source_size", "target",
                        (F.col("copies") * F.col("size")).cast("long").alias("taken"), "source", "copies")
