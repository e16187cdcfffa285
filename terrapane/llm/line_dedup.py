"""Drop lines that many documents repeat.

A line's key is the line without white space at its ends, with A-Z in lower
case.  Two Bloom filters come first, one for keys seen once and one for keys
seen again.  Every task notes which filter bits its documents touch, once or
repeatedly; merged per slice of the filter, a bit that two tasks or two
documents touched belongs to the twice-seen filter.  Only keys whose bits
are all in that filter can be repeats, and only those are shuffled, as
64-bit values, to be counted exactly and to choose the document that keeps
the line.  The filter's size is fixed, so what is broadcast does not grow.
On a corpus too large for it, more single lines are counted exactly; the
result is the same.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from terrapane.llm.textbytes import Block, blocks, fingerprint, mix
from terrapane.sources.tables import table_path

#: Bits of each Bloom filter (16 MB), and the slices in which it is merged.
FILTER_BITS, SLICES = 27, 256
#: Bits touched by each key.
HASHES = 2
#: Tasks among which the documents with one line are dealt.
SALTS = 8
_SLICE = 1 << (FILTER_BITS - SLICES.bit_length() + 1)


def line_keys(block: Block, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Key value of every line, whether it has ``least`` characters, and each text's first line."""
    start, end, first = block.lines()
    w_start, w_end, _ = block.words()
    a, z = np.searchsorted(w_start, start), np.searchsorted(w_start, end)
    full = np.flatnonzero(z > a)
    s, e = w_start[a[full]], w_end[z[full] - 1]
    chars = np.append(0, np.cumsum((block.data & 0xC0) != 0x80))
    keys = np.zeros(len(start), np.uint64)
    keys[full] = fingerprint(block.sums(fold=True), s, e)
    long_enough = np.zeros(len(start), bool)
    long_enough[full] = chars[e] - chars[s] >= least
    return keys, long_enough, first


def _distinct(block: Block, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct long keys of each text, with the index of the text."""
    keys, use, first = line_keys(block, least)
    row = np.repeat(np.arange(len(first) - 1), np.diff(first))[use]
    keys = keys[use]
    order = np.lexsort((keys, row))
    row, keys = row[order], keys[order]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (row[1:] != row[:-1])
    return row[new], keys[new]


def _bits(keys: np.ndarray) -> np.ndarray:
    """Filter bits of each key, one row per hash."""
    return np.stack([(mix(keys + np.uint64(k)) >> np.uint64(64 - FILTER_BITS)).astype(np.uint32)
                     for k in range(HASHES)])


def _touched(least: int):
    """Per task and slice, the filter bits touched once and those touched again."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def flush(parts: list[np.ndarray]) -> pa.RecordBatch:
            bits, count = np.unique(np.concatenate(parts), return_counts=True)
            cut = np.searchsorted(bits, np.arange(SLICES + 1, dtype=np.int64) * _SLICE)
            rows = [(i, bits[a:z] % _SLICE, count[a:z] > 1) for i, (a, z) in
                    enumerate(zip(cut[:-1], cut[1:])) if z > a]
            return pa.RecordBatch.from_arrays(
                [pa.array([r[0] for r in rows], pa.int32()),
                 pa.array([r[1].astype(np.uint32).tobytes() for r in rows], pa.binary()),
                 pa.array([r[1][r[2]].astype(np.uint32).tobytes() for r in rows], pa.binary())],
                names=["slice", "once", "again"])

        parts, size = [], 0
        for _, block in blocks(batches):
            parts.append(_bits(_distinct(block, least)[1]).ravel())
            size += len(parts[-1])
            if size > 1 << 23:
                yield flush(parts)
                parts, size = [], 0
        if size:
            yield flush(parts)
    return run


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Twice-seen filter of each slice; a task holds the bits of its own slices only."""
    once: dict[int, np.ndarray] = {}
    again: dict[int, np.ndarray] = {}
    for batch in batches:
        for i, a, b in zip(*(c.to_pylist() for c in batch.columns)):
            seen = once.setdefault(i, np.zeros(_SLICE, bool))
            twice = again.setdefault(i, np.zeros(_SLICE, bool))
            a, b = np.frombuffer(a, np.uint32), np.frombuffer(b, np.uint32)
            twice[a[seen[a]]] = True
            twice[b] = True
            seen[a] = True
    if once:
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(again), pa.int32()),
             pa.array([np.packbits(x).tobytes() for x in again.values()], pa.binary())],
            names=["slice", "bits"])


def repeated_bits(docs: DataFrame, least: int) -> np.ndarray:
    """The twice-seen Bloom filter over all line keys, packed: 2**FILTER_BITS bits."""
    touched = docs.select("text").mapInArrow(_touched(least), "slice int, once binary, again binary")
    merged = touched.repartition("slice").mapInArrow(_merge, "slice int, bits binary")
    out = np.zeros((SLICES, _SLICE // 8), np.uint8)
    for row in merged.toLocalIterator():
        out[row["slice"]] = np.frombuffer(row["bits"], np.uint8)
    return out.ravel()


def _suspects(shared, least: int):
    """Distinct keys per document whose bits are all in the twice-seen filter."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packed = shared.value
        for batch, block in blocks(batches):
            row, keys = _distinct(block, least)
            hit = np.ones(len(keys), bool)
            for bits in _bits(keys):
                hit &= (packed[bits >> 3] >> (7 - (bits & 7)).astype(np.uint8)) & 1 == 1
            ids = batch.column(batch.schema.get_field_index("doc_id"))
            yield pa.RecordBatch.from_arrays(
                [ids.take(pa.array(row[hit])), pa.array(keys[hit].view(np.int64))], names=["doc_id", "key"])
    return run


def _drop(least: int, names: list[str]):
    """Take the lines with dropped keys out of each text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, block in blocks(batches):
            keys, use, first = line_keys(block, least)
            drops = batch.column(batch.schema.get_field_index("drop_keys")).to_pylist()
            source = batch.column(batch.schema.get_field_index("text"))
            texts, dropped = source.to_pylist(), np.zeros(len(drops), np.int64)
            for i, drop in enumerate(drops):
                if drop:
                    a, z = first[i], first[i + 1]
                    gone = use[a:z] & np.isin(keys[a:z].view(np.int64), np.array(drop, np.int64))
                    dropped[i] = gone.sum()
                    lines = texts[i].split("\n")
                    texts[i] = "\n".join([x for x, g in zip(lines, gone) if not g])
            new = {"text": pa.array(texts, source.type), "n_lines": pa.array(np.diff(first)),
                   "n_dropped": pa.array(dropped)}
            yield pa.RecordBatch.from_arrays(
                [new[n] if n in new else batch.column(batch.schema.get_field_index(n)) for n in names],
                names=names)
    return run


def dedupe_lines(docs: DataFrame, least_chars: int = 20, least_docs: int = 3) -> DataFrame:
    """Documents without the lines that at least ``least_docs`` documents share.

    A line counts if its key has ``least_chars`` characters or more.  All
    lines with a shared key go, except those in the document with the
    largest doc_id that holds it.  Returns the columns of ``docs`` with the
    new text, and n_lines (before) and n_dropped (columns of those names in
    the input are replaced).  Null and empty texts have one empty line and
    stay as they are; rows with the same doc_id count as one document, and
    rows without a doc_id keep all lines.
    """
    spark = docs.sparkSession
    docs = docs.drop("n_lines", "n_dropped", "drop_keys", "drop_id")
    shared = spark.sparkContext.broadcast(repeated_bits(docs, least_chars))
    suspects = (docs.where(F.col("doc_id").isNotNull()).select("doc_id", "text")
                .mapInArrow(_suspects(shared, least_chars), "doc_id long, key long"))
    # Rows of one document count once; the lines are then summed within the tasks, so a frequent one stays spread.
    repeats = (suspects.distinct().groupBy("key")
               .agg(F.count("*").alias("docs"), F.max("doc_id").alias("keeper"), F.min("doc_id").alias("other"))
               .where((F.col("docs") >= least_docs) & (F.col("other") != F.col("keeper"))))
    # A line in most documents is dealt to several tasks, each with its own copy of the line's row.
    salt = F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).cast("int").alias("salt")
    repeats = repeats.select("key", "keeper", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    drops = (suspects.select("doc_id", "key", salt).join(repeats, ["key", "salt"])
             .where(F.col("doc_id") != F.col("keeper"))
             .groupBy("doc_id").agg(F.collect_list("key").alias("drop_keys"))
             .withColumnRenamed("doc_id", "drop_id"))
    schema = StructType(docs.schema.fields[:]).add("n_lines", LongType()).add("n_dropped", LongType())
    return (docs.join(drops, F.col("doc_id") == F.col("drop_id"), "left").drop("drop_id")
            .mapInArrow(_drop(least_chars, schema.names), schema))


def shared_line_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Lines before and dropped, and the digest of the text that stays, for every document."""
    out = dedupe_lines(spark.read.parquet(table_path(sf_dir, "documents")))
    kept = F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)
    return out.select("doc_id", "n_lines", "n_dropped", kept.alias("kept_sha256"))
