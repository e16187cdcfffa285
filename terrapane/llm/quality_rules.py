"""Quality rules: fixed limits, then boosted trees over document statistics.

The statistics of whole texts are computed on byte arrays.  The trees are
fitted on a bounded sample of labelled documents, with scores that may only
fall as symbols, repeated lines and repeated passages grow.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrapane.llm.boosting import Isotonic, Trees, fit_isotonic, fit_trees
from terrapane.llm.folds import bounded_sample
from terrapane.llm.textbytes import Block, blocks, fingerprint, owners, shingles
from terrapane.sources.tables import table_path

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: Words in a passage whose repetition counts.
PASSAGE = 8
#: Features of the trees; -1: the score may only fall as the feature grows.
FEATURES = {"log_words": 0, "word_length": 0, "symbols": -1, "dup_lines": -1, "repeat_words": -1,
            "distinct_words": 0, "capitals": 0, "digits": 0, "marks": 0, "sentence_ends": 0,
            "short_words": 0, "repeat_neighbours": -1, "lone_marks": -1}
#: Labelled documents used for fitting, at most about this many.
TRAINING_ROWS = 20_000

_SYMBOL, _UPPER, _DIGIT, _MARK, _STOP = (np.zeros(256, bool) for _ in range(5))
_SYMBOL[list(b"#*$%&|<>")] = True
_UPPER[65:91] = True
_DIGIT[48:58] = True
_MARK[list(b"!?.,;:-_/\\()[]{}\"'=+~^@`")] = True
_STOP[list(b".!?")] = True


def _sum(flags: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    total = np.append(0, np.cumsum(flags))
    return total[end] - total[start]


def _earlier_equal(row: np.ndarray, value: np.ndarray) -> np.ndarray:
    """True for items whose value stands earlier in the same text."""
    order = np.lexsort((value, row))
    same = (value[order][1:] == value[order][:-1]) & (row[order][1:] == row[order][:-1])
    out = np.zeros(len(row), bool)
    out[order[1:][same]] = True
    return out


def document_statistics(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Counts (rows of COUNTS) and tree features (columns of FEATURES) of each text."""
    data, n = block.data, len(block)
    start, end, first = block.words()
    exact, folded = block.sums(), block.sums(fold=True)
    words, row = fingerprint(exact, start, end), owners(first)
    n_words = np.diff(first)
    solid = (data & 0xC0) != 0x80
    chars = _sum(solid, start, end)
    word_chars = np.bincount(row, chars, n).astype(np.int64)
    symbols = _sum(_SYMBOL[data], block.start, block.end)

    l_start, l_end, l_first = block.lines()
    l_row = owners(l_first)
    worded = np.searchsorted(start, l_end) > np.searchsorted(start, l_start)
    values = fingerprint(exact, l_start[worded], l_end[worded])
    dup_lines = np.bincount(l_row[worded][_earlier_equal(l_row[worded], values)], minlength=n)

    runs = shingles(words, PASSAGE)
    at = np.flatnonzero(row[:len(runs)] == row[PASSAGE - 1:]) if len(runs) else np.zeros(0, np.int64)
    key = runs[at]
    order = np.lexsort((key, row[at]))
    same = (key[order][1:] == key[order][:-1]) & (row[at][order][1:] == row[at][order][:-1])
    again = np.zeros(len(at), bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    cover = np.zeros(len(words) + 1, np.int64)
    np.add.at(cover, at[again], 1)
    np.add.at(cover, at[again] + PASSAGE, -1)
    repeats = np.bincount(row[np.cumsum(cover)[:-1] > 0], minlength=n)

    lower = fingerprint(folded, start, end)
    size = np.maximum(n_words, 1)
    total = np.maximum(word_chars, 1)
    neighbour = np.zeros(len(words), bool)
    neighbour[1:] = (lower[1:] == lower[:-1]) & (row[1:] == row[:-1])
    alone = _sum(_MARK[data] | _SYMBOL[data], start, end) == end - start
    per_word = lambda flags: np.bincount(row[flags], minlength=n) / size
    features = np.stack([
        np.log1p(n_words), word_chars / size, symbols / total,
        dup_lines / np.maximum(np.diff(l_first), 1), repeats / size,
        1 - np.bincount(row[_earlier_equal(row, lower)], minlength=n) / size,
        _sum(_UPPER[data], block.start, block.end) / total,
        _sum(_DIGIT[data], block.start, block.end) / total,
        _sum(_MARK[data], block.start, block.end) / total,
        _sum(_STOP[data], block.start, block.end) / size,
        per_word(chars <= 2), per_word(neighbour), per_word(alone)], 1)
    return np.stack([n_words, word_chars, symbols, dup_lines, repeats]), features


def base_failed(n_words, n_repeat_words):
    """The fixed limits: fewer than 20 words, or more than 30 % of them in repeated passages."""
    return (n_words < 20) | (100 * n_repeat_words > 30 * n_words)


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, block in blocks(batches):
        _, x = document_statistics(block)
        yield pa.RecordBatch.from_arrays(
            [batch.column(batch.schema.get_field_index("label")),
             pa.FixedSizeListArray.from_arrays(pa.array(x.ravel()), x.shape[1]).cast(pa.list_(pa.float64()))],
            names=["label", "features"])


def fit_quality(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> tuple[Trees, Isotonic]:
    """Fit trees and calibration on about ``rows`` labelled documents (``labels``: doc_id, label 0 or 1).

    Four fifths of the sample fit the trees, the rest the calibration.
    """
    known = bounded_sample(labels.where("doc_id is not null and label is not null"), rows)
    sample = (docs.select("doc_id", "text").join(known.select("doc_id", F.col("label").cast("double")), "doc_id")
              .select("text", "label").mapInArrow(_features, "label double, features array<double>"))
    table = sample.toArrow()
    y = table["label"].to_numpy().astype(float)
    x = np.array(table["features"].to_pylist(), float).reshape(len(y), len(FEATURES))
    order = np.lexsort((*x.T, y))
    x, y = x[order], y[order]
    held = np.arange(len(y)) % 5 == 0
    monotone = {i: sign for i, sign in enumerate(FEATURES.values()) if sign}
    trees = fit_trees(x[~held], y[~held], monotone)
    return trees, fit_isotonic(trees.raw(x[held]), y[held])


def apply_quality_rules(docs: DataFrame, model: tuple[Trees, Isotonic], threshold: float = 0.5) -> DataFrame:
    """Counts, verdict of the fixed limits, tree score and final verdict of every document.

    Returns doc_id, the columns of COUNTS, base_failed, kept, score.  A null
    or empty text has no words and fails.  Equal rows get equal results.
    """
    trees, curve = model

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, block in blocks(batches):
            counts, x = document_statistics(block)
            failed, score = base_failed(counts[0], counts[4]), curve(trees.raw(x))
            yield pa.RecordBatch.from_arrays(
                [batch.column(batch.schema.get_field_index("doc_id")), *map(pa.array, counts),
                 pa.array(failed), pa.array(~failed & (score >= threshold)), pa.array(score)],
                names=["doc_id", *COUNTS, "base_failed", "kept", "score"])

    schema = "doc_id long, " + ", ".join(f"{c} long" for c in COUNTS)
    return docs.select("doc_id", "text").mapInArrow(run, schema + ", base_failed boolean, kept boolean, score double")


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality counts and verdict for every document, with trees fitted on the quality labels."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    labels = spark.read.parquet(table_path(sf_dir, "labels")).select("doc_id", F.col("quality").alias("label"))
    return apply_quality_rules(docs, fit_quality(docs, labels))
