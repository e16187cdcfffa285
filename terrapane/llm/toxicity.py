"""Toxicity scores from boosted trees over a few dense features.

The lexicon is learned: beginnings of words, and whole words, that stand in
far more toxic than clean documents.  The trees then see how dense lexicon
hits are, how near they stand to second-person words, and how much of the
text is capitals, punctuation or disguised spelling.  Scores are calibrated
on labelled rows that neither the lexicon nor the trees saw.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrapane.llm.boosting import Isotonic, Trees, fit_isotonic, fit_trees
from terrapane.llm.folds import bounded_sample, fold
from terrapane.llm.textbytes import LETTER, SPACE, Block, KeyTable, blocks, fingerprint, owners, plain_words
from terrapane.sources.tables import table_path

#: Second-person words of the supported languages.
SECOND_PERSON = ("you", "your", "yours", "yourself", "u", "ur", "du", "dich", "dir", "dein", "deine", "ihr", "euch",
                 "sie", "tu", "te", "toi", "ton", "ta", "tes", "vous", "votre", "vos", "tú", "ti", "tus", "usted",
                 "ustedes", "vosotros")
#: Lengths in bytes of the word beginnings that may enter the lexicon; 0 is the whole word.
BEGINNINGS = (0, 4, 5, 6, 7, 8)
#: Words around a lexicon hit in which a second-person word counts as near.
NEAR = 5
#: Toxic documents that must hold an entry, and entries in the lexicon at most.
LEAST_DOCS, LEXICON_SIZE = 5, 20_000
#: Labelled documents used for fitting, at most about this many.
TRAINING_ROWS = 20_000

_UPPER = np.zeros(256, bool)
_UPPER[65:91] = True
_LOUD = np.zeros(256, bool)
_LOUD[list(b"!?")] = True
_INSIDE = ~LETTER & ~SPACE


def word_entries(block: Block, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Value of each beginning (rows, as in BEGINNINGS) of each word; 0 where the word is not longer."""
    sums = block.sums(fold=True)
    out = np.zeros((len(BEGINNINGS), len(start)), np.uint64)
    for k, size in enumerate(BEGINNINGS):
        long_enough = end - start > size
        stop = end if size == 0 else start + size
        value = fingerprint(sums, start[long_enough], stop[long_enough])
        out[k, long_enough] = value ^ np.uint64(k)
    return out


_YOU = KeyTable(np.unique(word_entries(*(lambda b: (b, *b.words()[:2]))(
    Block([w.encode() for w in SECOND_PERSON])))[0]))


@dataclass
class ToxicityModel:
    """Lexicon entries with their weights, trees and calibration curve."""
    entries: KeyTable
    weights: np.ndarray
    trees: Trees | None = None
    curve: Isotonic | None = None

    def features(self, block: Block) -> np.ndarray:
        """Dense features of each text, one row per text."""
        n, data = len(block), block.data
        plain, start, end, first = plain_words(block)
        row = owners(first)
        keys = word_entries(plain, start, end)
        weight = self.weights[self.entries.find(keys.ravel())].reshape(keys.shape)
        whole, part = weight[0], weight[1:].max(0, initial=0.0)
        best = np.maximum(whole, part)
        size = np.maximum(np.diff(first), 1)
        total = lambda v: np.bincount(row, v, n)
        hit = best >= 2.0
        you = np.append(0, np.cumsum(_YOU.find(keys[0]) >= 0))
        at = np.arange(len(row))
        near = you[np.minimum(at + NEAR + 1, first[row + 1])] - you[np.maximum(at - NEAR, first[row])]
        top = np.zeros(n)
        np.maximum.at(top, row, best)
        count = lambda flags: (lambda c: c[block.end] - c[block.start])(np.append(0, np.cumsum(flags)))
        chars = np.maximum(block.end - block.start, 1)
        inside = np.zeros(len(data), bool)
        inside[1:-1] = _INSIDE[data[1:-1]] & LETTER[data[:-2]] & LETTER[data[2:]]
        return np.stack([
            top, total(hit), total(hit) / size, total(best) / size, total(whole >= 2.0), total(part >= 2.0) / size,
            total(best >= 3.0), total(hit & (near > 0)), count(_UPPER[data]) / chars, count(_LOUD[data]) / chars,
            count(_INSIDE[data]) / chars, count(inside) / chars, np.log1p(np.diff(first))], 1)

    def score(self, block: Block) -> np.ndarray:
        return np.clip(self.curve(self.trees.raw(self.features(block))), 0, 1)


def _entry_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Toxic and clean documents that hold each entry, per task."""
    def flush(parts):
        keys, where = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
        toxic = np.concatenate([p[1] for p in parts])
        bad = np.bincount(where, toxic, len(keys)).astype(np.int64)
        return pa.RecordBatch.from_arrays(
            [pa.array(keys.view(np.int64)), pa.array(bad), pa.array(np.bincount(where, minlength=len(keys)) - bad)],
            names=["entry", "toxic", "clean"])

    parts, size = [], 0
    for batch, block in blocks(batches):
        label = batch.column(batch.schema.get_field_index("label")).to_numpy()
        plain, start, end, first = plain_words(block)
        keys = word_entries(plain, start, end)
        for i, (a, z) in enumerate(zip(first[:-1], first[1:])):
            own = np.unique(keys[:, a:z])
            parts.append((own[own > 255], np.full(int((own > 255).sum()), label[i])))
            size += len(own)
        if size > 1 << 22:
            yield flush(parts)
            parts, size = [], 0
    if parts:
        yield flush(parts)


def fit_toxicity(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Fit lexicon, trees and calibration on separate parts of about ``rows`` labelled documents.

    ``labels`` holds doc_id and label, 0 or 1.
    """
    known = bounded_sample(labels.where("doc_id is not null and label is not null"), rows)
    part = F.pmod(F.xxhash64(F.lit("part"), "doc_id"), F.lit(10))
    sample = (docs.select("doc_id", "text").join(known.select("doc_id", F.col("label").cast("double")), "doc_id")
              .select("text", "label", part.cast("int").alias("part")))
    counts = (sample.where("part < 5").mapInArrow(_entry_counts, "entry long, toxic long, clean long")
              .groupBy("entry").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))
    share = known.agg(F.avg(F.col("label").cast("double"))).first()[0] or 0.5
    odds = F.log((F.col("toxic") + 0.2) / (F.col("clean") + 0.5)) - float(np.log(share / max(1 - share, 1e-6)))
    lexicon = (counts.where(F.col("toxic") >= LEAST_DOCS).withColumn("weight", odds).where("weight > 1")
               .orderBy(F.desc("weight"), "entry").limit(LEXICON_SIZE).toArrow())
    keys = lexicon["entry"].to_numpy().astype(np.int64).view(np.uint64)
    model = ToxicityModel(KeyTable(keys), np.append(lexicon["weight"].to_numpy().astype(float), 0.0))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, block in blocks(batches):
            x = model.features(block)
            yield pa.RecordBatch.from_arrays(
                [batch.column(batch.schema.get_field_index("label")), batch.column(batch.schema.get_field_index("part")),
                 pa.array(list(x), pa.list_(pa.float64()))], names=["label", "part", "x"])

    table = sample.where("part >= 5").mapInArrow(run, "label double, part int, x array<double>").toArrow()
    y, held = table["label"].to_numpy().astype(float), table["part"].to_numpy() == 9
    x = np.array(table["x"].to_pylist(), float).reshape(len(y), 13)
    order = np.lexsort((*x.T, y))
    x, y, held = x[order], y[order], held[order]
    model.trees = fit_trees(x[~held], y[~held])
    model.curve = fit_isotonic(model.trees.raw(x[held]), y[held])
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Calibrated toxicity (0 to 1) of every document: doc_id, score.  Null texts are scored as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, block in blocks(batches):
            yield pa.RecordBatch.from_arrays([batch.column(batch.schema.get_field_index("doc_id")),
                                              pa.array(shared.value.score(block))], names=["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of four of five folds."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    labels = (spark.read.parquet(table_path(sf_dir, "labels")).where(fold(F.col("doc_id")) > 0)
              .select("doc_id", F.col("toxic").alias("label")))
    return score_toxicity(docs, fit_toxicity(docs, labels)).select(
        "doc_id", (fold(F.col("doc_id")) == 0).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
