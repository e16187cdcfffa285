"""From raw documents to a training mix.

``run(spark, tables_folder)`` applies the stages in turn.  Each stage works on
all that the one before it kept, and its result is written as Parquet to the
shared folder and read again, so a lost executor never repeats earlier
stages.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrapane.llm.co_training import fit_co_training, keep_good_documents, quality_labels
from terrapane.llm.decontamination import find_leaks
from terrapane.llm.line_dedup import dedupe_lines
from terrapane.llm.mixing import mix_documents
from terrapane.llm.similarity_join import near_duplicate_classes
from terrapane.session import shared_dir
from terrapane.sources.tables import table_path


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the quality classifier accepts."""
    return keep_good_documents(docs, fit_co_training(docs, quality_labels(spark, sf_dir)))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out lines that many documents share, and state the new lengths."""
    out = dedupe_lines(docs).withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return out.select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate class: the one with the smallest id.

    Of several rows with one id, one stays; rows without an id all stay.
    """
    others = near_duplicate_classes(docs).where("component_id != doc_id").select("doc_id")
    kept = docs.join(others, "doc_id", "left_anti").select(docs.columns)
    return kept.where("doc_id is not null").dropDuplicates(["doc_id"]).union(kept.where("doc_id is null"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold a benchmark item."""
    leaks = find_leaks(docs, spark.read.parquet(table_path(sf_dir, "benchmark"))).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their shares of the mix.

    Adds the column ``copy``, 1 for the first; input columns named copy or copies are left out.  Rows without an
    id get the same number of copies.
    """
    docs = docs.drop("copy", "copies")
    copies = mix_documents(docs).where("copies > 0").groupBy(F.col("doc_id").alias("drawn_id")).agg(F.max("copies").alias("copies"))
    return (docs.join(copies, F.col("doc_id").eqNullSafe(F.col("drawn_id")))
            .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
            .select(*docs.columns, "copy"))


STAGES = [
    ("quality classifier", drop_poor_documents),
    ("shared lines", drop_shared_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The training mix of all documents: their columns, and the number of the copy."""
    folder = f"{shared_dir(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
