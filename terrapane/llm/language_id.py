"""Language identification with bit-sliced Bloom filters of byte n-grams.

One row of the filter holds one bit per language.  Hashing an n-gram to a
few rows and combining them with AND gives, in one step, all languages whose
filter contains it.  Each language's share of a text's n-grams, corrected
for the filter's false positives, decides.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrapane.llm.folds import bounded_sample, fold
from terrapane.llm.tables import stored
from terrapane.llm.textbytes import Block, blocks, mix
from terrapane.sources.tables import table_path

#: Bytes in an n-gram, and rows of the filter touched by each.
GRAM, HASHES = 4, 2
#: Rows of the filter, as a power of two.
ROW_BITS = 20
#: N-grams kept per language, the most frequent first.
GRAMS_PER_LANGUAGE = 50_000
#: An n-gram belongs to a language if it is at least this share as frequent there as where it is most frequent.
LEAST_SHARE = 0.3
#: Training documents used, at most about this many.
TRAINING_ROWS = 20_000
#: Prediction for texts without a letter.
UNDETERMINED = "und"

#: Letters in lower case; all other ASCII characters count as a space.
_FOLD = np.arange(256, dtype=np.uint32)
_FOLD[65:91] = _FOLD[97:123]
_FOLD[[i for i in range(128) if not chr(i).isalpha()]] = 32


def gram_codes(block: Block) -> np.ndarray:
    """Four-byte n-gram starting at each byte; those at the end of a text are filled up with spaces."""
    b = np.append(_FOLD[block.data], np.full(GRAM - 1, 32, np.uint32))
    n = len(block.data)
    codes = b[:n] | b[1:n + 1] << 8 | b[2:n + 2] << 16 | b[3:n + 3] << 24
    for own in range(GRAM - 2, 0, -1):
        bits = 8 * (own + 1)
        codes[block.end - own] = codes[block.end - own] & np.uint32((1 << bits) - 1) | np.uint32(0x20202020 >> bits << bits)
    return codes


def _rows(codes: np.ndarray) -> list[np.ndarray]:
    value = mix(codes.astype(np.uint64))
    return [((value >> np.uint64(ROW_BITS * k)) & np.uint64((1 << ROW_BITS) - 1)).astype(np.int32)
            for k in range(HASHES)]


@dataclass
class LanguageFilter:
    """Rows of language bits (64 languages per word), and each language's false-positive rate."""
    languages: list[str]
    words: list[np.ndarray]
    false_rate: np.ndarray

    @staticmethod
    def build(grams: dict[str, np.ndarray]) -> "LanguageFilter":
        languages = sorted(grams)
        words = [np.zeros(1 << ROW_BITS, np.uint64) for _ in range(-(-len(languages) // 64))]
        rate = np.zeros(len(languages))
        for i, name in enumerate(languages):
            word, bit = words[i // 64], np.uint64(1 << (i % 64))
            for rows in _rows(grams[name]):
                word[np.unique(rows)] |= bit
            rate[i] = ((word & bit) > 0).mean() ** HASHES
        narrow = next(t for t, n in ((np.uint8, 8), (np.uint16, 16), (np.uint32, 32), (np.uint64, 64))
                      if min(len(languages), 64) <= n)
        return LanguageFilter(languages, [w.astype(narrow) for w in words], rate)

    def predict(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """Index of the best language of each text, and its share of the evidence."""
        codes = gram_codes(block)
        rows = _rows(codes)
        start, count = block.start - 1, np.maximum(block.end - block.start, 1)
        hits = np.zeros((len(self.languages), len(block)))
        found = []
        for word in self.words:
            mask = word[rows[0]]
            for r in rows[1:]:
                mask &= word[r]
            mask[codes == 0x20202020] = 0
            found.append(mask)
        for i in range(len(self.languages)):
            mask = found[i // 64]
            total = np.append(0, np.cumsum((mask >> mask.dtype.type(i % 64)) & mask.dtype.type(1), dtype=np.int64))
            hits[i] = total[block.end] - total[start]
        share = np.clip((hits / count - self.false_rate[:, None]) / (1 - self.false_rate[:, None]), 0, 1)
        best = np.argmax(share, 0)
        top = share[best, np.arange(len(block))]
        return best, top / np.maximum(share.sum(0), 1e-9)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """N-gram counts per language of a task's rows."""
    held: dict[str, list[np.ndarray]] = defaultdict(list)

    def flush() -> pa.RecordBatch:
        names, grams, counts = [], [], []
        for lang, parts in held.items():
            gram, count = np.unique(np.concatenate(parts), return_counts=True)
            names += [lang] * len(gram)
            grams.append(gram), counts.append(count)
        held.clear()
        return pa.RecordBatch.from_arrays(
            [pa.array(names), pa.array(np.concatenate(grams).astype(np.int64)), pa.array(np.concatenate(counts))],
            names=["lang", "gram", "seen"])

    size = 0
    for batch, block in blocks(batches):
        codes = gram_codes(block)
        for lang, a, z in zip(batch.column(batch.schema.get_field_index("lang")).to_pylist(), block.start - 1, block.end):
            held[lang].append(codes[a:z])
        size += len(codes)
        if size > 1 << 24:
            yield flush()
            size = 0
    if held:
        yield flush()


def fit_languages(docs: DataFrame, rows: int = TRAINING_ROWS) -> LanguageFilter:
    """Fit the filter on about ``rows`` documents with text and lang."""
    sample = bounded_sample(docs.where("text is not null and lang is not null").select("doc_id", "text", "lang"), rows)
    # Stored, because every language reads it and the documents should be read once.
    counts = stored(sample.select("text", "lang").mapInArrow(_count, "lang string, gram long, seen long")
                    .groupBy("lang", "gram").agg(F.sum("seen").alias("seen")).where("seen > 1"))
    totals = {r["lang"]: r["n"] for r in counts.groupBy("lang").agg(F.sum("seen").alias("n")).collect()}
    if not totals:
        return LanguageFilter.build({})
    rate = F.col("seen") / F.create_map(*[F.lit(v) for kv in totals.items() for v in kv])[F.col("lang")]
    most = counts.withColumn("rate", rate)
    kept = stored(most.groupBy("gram")
                  .agg(F.max("rate").alias("top"), F.collect_list(F.struct("rate", "lang")).alias("in"))
                  .select("gram", "top", F.explode("in").alias("l"))
                  .where(F.col("l.rate") >= LEAST_SHARE * F.col("top")).select("gram", "l.lang", "l.rate"))
    grams = {}
    for lang in totals:
        top = kept.where(F.col("lang") == lang).orderBy(F.desc("rate"), "gram").limit(GRAMS_PER_LANGUAGE)
        grams[lang] = top.select("gram").toArrow()["gram"].to_numpy().astype(np.uint32)
    return LanguageFilter.build(grams)


def identify_languages(docs: DataFrame, model: LanguageFilter) -> DataFrame:
    """Predicted language and score (0 to 1) of every document: doc_id, lang_pred, score.

    Null texts and texts without a letter are ``und`` with score 0.  A text
    without any known n-gram gets the first language, with score 0; equal
    evidence goes to the language that comes first.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch, block in blocks(batches):
            letter = np.array(batch.column(batch.schema.get_field_index("letter")).to_pylist(), bool)
            if model.languages:
                best, score = model.predict(block)
                name = np.array(model.languages, object)[best]
            else:
                name, score = np.full(len(letter), UNDETERMINED, object), np.zeros(len(letter))
            yield pa.RecordBatch.from_arrays(
                [batch.column(batch.schema.get_field_index("doc_id")),
                 pa.array(np.where(letter, name, UNDETERMINED), pa.string()), pa.array(np.where(letter, score, 0.0))],
                names=["doc_id", "lang_pred", "score"])

    letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("letter")
    return docs.select("doc_id", "text", letter).mapInArrow(run, "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document, learned from four of five folds of the labelled documents."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    model = fit_languages(docs.where(fold(F.col("doc_id")) > 0))
    return identify_languages(docs, model).select(
        "doc_id", (fold(F.col("doc_id")) == 0).alias("held_out"), "lang_pred", "score")
