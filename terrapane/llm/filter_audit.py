"""Audit how document filters act together: which removes what, in every order.

Each document is reduced to the set of filters that it fails.  The removal
game of a part of the corpus gives a coalition of filters the number of
documents that fail at least one of them, so counts by failed set are all
that is needed, however large the corpus is:

* what a filter removes at a step of an order is the value of the coalition
  after the step less that of the coalition before it;
* the potential of Hart and Mas-Colell is found coalition by coalition, from
  |S| P(S) = v(S) + sum of P(S without i) over the filters i in S; a filter's
  Shapley value, its mean removal over all orders, is the potential of all
  filters less that of all others.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terrapane.llm.tables import stored
from terrapane.sources.tables import table_path

#: Filters on one text, by letter; a text fails where the rule holds.  E, a copy of an earlier text, needs the table.
TEXT_FILTERS = "ABCD"
FILTERS = TEXT_FILTERS + "E"


def text_failures(text: Column) -> Column:
    """Bits of the filters that a text fails (bit 0 for A): short, repetitive, shouting, with signs of markup."""
    words = F.regexp_extract_all(text, F.lit(r"([^\x20\x09-\x0D]+)"), F.lit(1))
    rules = [
        F.size(words) < 200,
        100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        100 * F.regexp_count(text, F.lit("[A-Z]")) > 2 * F.char_length(text),
        text.rlike("[#$%&*|]"),
    ]
    return sum((F.when(rule, 1 << i).otherwise(0) for i, rule in enumerate(rules)), F.lit(0))


def document_failures(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Failed filters of every document: part, failed (bits), good, toxic (0 or 1).

    ``part`` is the source, empty if null.  A null text is empty.  A document
    fails E if a smaller doc_id has the same text; rows that repeat a
    document do not fail for it, and rows without a doc_id neither fail E nor
    carry labels.  Several label rows of a document count as one that has
    all their marks.
    """
    text = F.coalesce("text", F.lit(""))
    facts = stored(docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"),
                               text_failures(text).alias("failed"), F.unhex(F.sha2(text, 256)).alias("digest")))
    marks = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("int")).alias("good"),
                                         F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    # Joined back on text and id together, so a text with very many copies stays spread.
    firsts = (facts.where("doc_id is not null").groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
              .withColumn("first", F.lit(True)))
    copy = F.col("first").isNull() & F.col("doc_id").isNotNull()
    return (facts.join(firsts, ["digest", "doc_id"], "left").join(marks, "doc_id", "left")
            .select("part", (F.col("failed") + F.when(copy, 1 << len(TEXT_FILTERS)).otherwise(0)).alias("failed"),
                    F.coalesce("good", F.lit(0)).alias("good"), F.coalesce("toxic", F.lit(0)).alias("toxic")))


def coalition_values(measure: Column, filters: int) -> Column:
    """Sum of a measure over the rows that fail a filter of a coalition, as an array by the coalition's bits."""
    return F.array(*[F.sum(F.when(F.col("failed").bitwiseAND(s) != 0, measure).otherwise(0)) for s in range(1 << filters)])


def potentials(values: Column, filters: int) -> Column:
    """Potential of every coalition, times the number of orders, which makes it a whole number."""
    def extend(known: Column, s: Column) -> Column:
        smaller = sum((F.when(s.bitwiseAND(1 << i) != 0, F.get(known, s.bitwiseXOR(F.lit(1 << i)))).otherwise(0)
                       for i in range(filters)), F.lit(0))
        total = factorial(filters) * F.get(values, s) + smaller
        return F.concat(known, F.array(F.call_function("div", total, F.bit_count(s))))

    return F.aggregate(F.sequence(F.lit(1), F.lit((1 << filters) - 1)), F.array(F.lit(0).cast("long")), extend)


def audit_filters(failures: DataFrame, filters: str, marks: tuple[str, ...] = ()) -> DataFrame:
    """Counts after every step of every order of the filters, for each part.

    ``failures`` has part, failed (bit i: the row fails the i-th letter of
    ``filters``) and a 0/1 column for each of ``marks``.  Returns part,
    filter_order, step, kept, removed, redundant (fails, but was removed
    earlier), unique_fails (fails nothing else), for each mark the marked
    rows removed as ``<mark>_lost``, and shapley, the filter's removals
    summed over all orders.  A part has a row for each order and step; an
    empty table has none.
    """
    n = len(filters)
    everything = (1 << n) - 1
    sums = failures.groupBy("part", "failed").agg(F.count("*").alias("rows"), *[F.sum(m).alias(m) for m in marks])
    games = (sums.groupBy("part").agg(F.sum("rows").alias("total"), coalition_values(F.col("rows"), n).alias("v"),
                                      *[coalition_values(F.col(m), n).alias(m) for m in marks])
             .withColumn("p", potentials(F.col("v"), n)))
    steps = (games.withColumn("filter_order", F.explode(F.array(*[F.lit("".join(o)) for o in permutations(filters)])))
             .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(n)))))
    letter = F.substring("filter_order", F.col("step"), F.lit(1))
    one = F.pow(F.lit(2), F.instr(F.lit(filters), letter) - 1).cast("int")
    after = sum((F.when(F.instr("filter_order", F.lit(x)) <= F.col("step"), 1 << i).otherwise(0)
                 for i, x in enumerate(filters)), F.lit(0))
    steps = steps.withColumn("one", one).withColumn("after", after).withColumn("before", F.col("after") - F.col("one"))
    gain = lambda m: F.get(m, F.col("after")) - F.get(m, F.col("before"))
    others = everything - F.col("one")
    return steps.select(
        "part", "filter_order", "step",
        (F.col("total") - F.get("v", F.col("after"))).alias("kept"),
        gain("v").alias("removed"),
        (F.get("v", F.col("one")) - gain("v")).alias("redundant"),
        (F.get("v", F.lit(everything)) - F.get("v", others)).alias("unique_fails"),
        *[gain(m).alias(f"{m}_lost") for m in marks],
        (F.get("p", F.lit(everything)) - F.get("p", others)).alias("shapley"))


def filter_interactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Audit five filters on all documents, by source, with the good and toxic documents that each step loses."""
    docs, labels = (spark.read.parquet(table_path(sf_dir, name)) for name in ("documents", "labels"))
    return audit_filters(document_failures(docs, labels), FILTERS, ("good", "toxic"))
