"""Remove long byte strings that stand more than once in a corpus.

A byte goes if any string of ``LENGTH`` bytes that covers it also starts
anywhere else.  Comparing all strings would shuffle the corpus many times
over, so positions are sorted into buckets that are refined step by step, as
in suffix sorting by bucket-pointer refinement:

1. Every string holds many short q-grams; the one with the smallest value is
   its anchor.  Equal strings have equal anchors at equal offsets, so the
   anchors, about one per 190 bytes, are the initial buckets.
2. The strings of one anchor are taken in ranges of neighbouring offsets.  A
   range's bucket is refined by identifiers of the text at further offsets:
   the core that all its strings share, and the whole that they cover.  If
   the core stands nowhere else, no string of the range repeats; if the
   whole does, all do.
3. Only buckets between these two cases are cut into smaller ranges, one of
   each kind, and go through the same step again, down to single strings.
   What a coarse step has settled is kept.

Identifiers are counted with partial sums, so a passage in most documents
costs no more than others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrapane.llm.key_filter import key_filter, may_hold
from terrapane.llm.tables import stored
from terrapane.llm.textbytes import Block, blocks, fingerprint, mix, pieces
from terrapane.sources.tables import table_path

#: Bytes in a string, and in the q-grams among which its anchor is chosen.
LENGTH, GRAM = 400, 17
#: Offsets of an anchor within a string, and the ranges of offsets of the refinement steps.
OFFSETS = LENGTH - GRAM + 1
STEPS = (OFFSETS // 2, OFFSETS // 16, 4, 1)
_RANGES = "row long, anchor int, low int, core long, whole long, strings long"


def anchors(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text index, anchor position and first offset of every range that holds a string."""
    none = np.zeros(0, np.int64)
    long_enough = np.flatnonzero(block.end - block.start >= LENGTH)
    if not len(long_enough):
        return none, none, none
    n = len(block.data)
    at = np.arange(n - GRAM + 1)
    value = fingerprint(block.sums(), at, at + GRAM) & np.uint64(0xFFFFFFFF00000000) | at.astype(np.uint64)
    table = np.append(value, np.full(-len(value) % OFFSETS, np.iinfo(np.uint64).max)).reshape(-1, OFFSETS)
    ahead = np.minimum.accumulate(table[:, ::-1], 1)[:, ::-1].ravel()
    behind = np.minimum.accumulate(table, 1).ravel()
    change = np.zeros(n + 1, np.int64)
    change[block.start[long_enough]] += 1
    change[block.end[long_enough] - LENGTH + 1] -= 1
    start = np.flatnonzero(np.cumsum(change))
    anchor = (np.minimum(ahead[start], behind[start + OFFSETS - 1]) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    part = (anchor - start) // STEPS[0]
    new = np.append(True, (anchor[1:] != anchor[:-1]) | (part[1:] != part[:-1]))
    return np.searchsorted(block.end, start[new]), anchor[new], part[new] * STEPS[0]


def identifiers(block: Block, row: np.ndarray, anchor: np.ndarray, low: np.ndarray, width: int):
    """Values of the core and the whole of each range, and its first and last string start in the text."""
    sums, start, end = block.sums(), block.start[row], block.end[row]
    core = fingerprint(sums, anchor - low, anchor - low - width + 1 + LENGTH)
    first = np.maximum(anchor - low - width + 1, start)
    last = np.minimum(anchor - low, end - LENGTH)
    place = ((anchor - first) * 1024 + (anchor - last)).astype(np.uint64)
    whole = mix(fingerprint(sums, first, last + LENGTH) + place)
    return mix(core + low.astype(np.uint64)), whole, first - start, last - start


def _rows(ids: pa.Array, block: Block, row, anchor, low, width, shift=0) -> pa.RecordBatch:
    core, whole, first, last = identifiers(block, row, anchor, low, width)
    return pa.RecordBatch.from_arrays(
        [ids.take(pa.array(row)), pa.array((anchor - block.start[row] + shift).astype(np.int32)),
         pa.array(low.astype(np.int32)), pa.array(core.view(np.int64)), pa.array(whole.view(np.int64)),
         pa.array((first + shift) << 32 | (last + shift))],
        names=["row", "anchor", "low", "core", "whole", "strings"])


def _first_cores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, block, _ in pieces(batches, LENGTH - 1):
        core = identifiers(block, *anchors(block), STEPS[0])[0]
        yield pa.RecordBatch.from_arrays([pa.array(core.view(np.int64))], names=["core"])


def _first_ranges(repeated):
    """Ranges of the first step, without those whose core is surely not repeated."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, block, shift in pieces(batches, LENGTH - 1):
            row, anchor, low = anchors(block)
            out = _rows(batch.column(batch.schema.get_field_index("row")), block, row, anchor, low, STEPS[0], shift[row])
            yield out.filter(pa.array(may_hold(repeated.value, out.column(3).to_numpy())))
    return run


def _with_row_in(shared):
    """Rows whose key may be in the filter."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(may_hold(shared.value, batch.column(batch.schema.get_field_index("row")).to_numpy())))
    return run


def _contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text around each unsettled range: all strings of the range."""
    names = ["row", "anchor", "home", "at", "text"]
    for batch in batches:
        get = lambda name: batch.column(batch.schema.get_field_index(name)).to_pylist()
        rows = []
        for row, text, ranges in zip(get("row"), get("text"), get("ranges")):
            text = text.encode()
            for code in ranges:
                anchor, low = code >> 32, code & 0xFFFFFFFF
                a = max(anchor - low - STEPS[0] + 1, 0)
                rows.append((row, anchor, low, a, text[a:anchor - low + LENGTH]))
            if len(rows) > 20_000:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _CONTEXT)], names=names)
                rows = []
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _CONTEXT)], names=names)


_CONTEXT = (pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.binary())


def _finer(width: int, parts: int):
    """Cut each range (``lows``: first offsets, of which a context may hold several) into ``parts`` of ``width`` offsets."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, block in blocks(batches):
            get = lambda name: batch.column(batch.schema.get_field_index(name)).to_numpy().astype(np.int64)
            lows = batch.column(batch.schema.get_field_index("lows"))
            row = np.repeat(np.repeat(np.arange(len(block)), lows.value_lengths().to_numpy()), parts)
            low = (lows.flatten().to_numpy().astype(np.int64)[:, None] + np.arange(parts) * width).ravel()
            at = get("at")[row]
            anchor = get("anchor")[row] - at + block.start[row]
            holds = np.maximum(anchor - low - width + 1, block.start[row]) <= np.minimum(anchor - low, block.end[row] - LENGTH)
            row, anchor, low, at = row[holds], anchor[holds], low[holds], at[holds]
            yield _rows(batch.column(batch.schema.get_field_index("row")), block, row, anchor, low, width, at)
    return run


def _repeated_cores(ranges: DataFrame) -> DataFrame:
    return ranges.groupBy("core").agg(F.count("*").alias("seen")).where("seen > 1").select("core")


def _settle(ranges: DataFrame, cores: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Ranges whose strings all repeat, and those to cut further.

    Ranges whose core stands nowhere else are dropped.  Where ranges share a
    core but differ as a whole, one of each kind goes on, also of a kind that
    is settled, because strings of the others may repeat in it.
    """
    live = stored(ranges.join(cores, "core"))
    kinds = live.groupBy("core", "whole").agg(F.count("*").alias("seen"),
                                              F.min(F.struct("row", "anchor", "low")).alias("one"))
    mixed = kinds.groupBy("core").agg(F.count("*").alias("kinds")).where("kinds > 1").select("core")
    return (live.join(kinds.where("seen > 1").select("core", "whole"), ["core", "whole"], "left_semi"),
            kinds.join(mixed, "core").select("one.*"))


def repeated_strings(texts: DataFrame) -> DataFrame:
    """Ranges of string starts that repeat, as first * 2**32 + last, for texts with a key ``row``: row, strings."""
    context = texts.sparkSession.sparkContext
    cores = stored(_repeated_cores(texts.mapInArrow(_first_cores, "core long")))
    near = context.broadcast(key_filter(cores))
    done, open_ranges = _settle(texts.mapInArrow(_first_ranges(near), _RANGES), cores)
    code = F.shiftleft(F.col("anchor").cast("long"), 32) + F.col("low")
    wanted = stored(open_ranges.groupBy("row").agg(F.collect_set(code).alias("ranges")))
    holders = context.broadcast(key_filter(wanted.select("row")))
    around = stored(texts.mapInArrow(_with_row_in(holders), texts.schema).join(wanted, "row")
                    .mapInArrow(_contexts, "row long, anchor int, home int, at int, text binary"))
    holders.unpersist()
    found = done.select("row", "strings")
    parts = around.withColumn("lows", F.array("home"))
    for wide, width in zip(STEPS, STEPS[1:]):
        pieces = parts.mapInArrow(_finer(width, wide // width), _RANGES)
        if width == 1:
            return found.union(pieces.join(_repeated_cores(pieces), "core", "left_semi").select("row", "strings"))
        done, rest = _settle(pieces, _repeated_cores(pieces))
        found = found.union(done.select("row", "strings"))
        home = (F.floor(F.col("low") / STEPS[0]) * STEPS[0]).cast("int").alias("home")
        parts = around.join(rest.groupBy("row", "anchor", home).agg(F.collect_set("low").alias("lows")),
                            ["row", "anchor", "home"])


def _cut_text(data: bytes, codes: list[int] | None) -> tuple[int, int, bytes]:
    """Bytes removed, removed runs, and what stays of a text with the given ranges of repeated strings."""
    if not codes:
        return 0, 0, data
    codes = np.unique(np.array(codes, np.int64))
    start, end = codes >> 32, np.maximum.accumulate((codes & 0xFFFFFFFF) + LENGTH)
    new = np.append(True, start[1:] > end[:-1])
    start, end = start[new].tolist(), end[np.append(new[1:], True)].tolist()
    kept = b"".join(data[a:z] for a, z in zip([0, *end], [*start, len(data)]))
    return len(data) - len(kept), len(start), kept


def _cut(untouched=None):
    """Take the repeated strings out; with a filter of rows that have some, pass on the others alone."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if untouched is not None:
                batch = batch.filter(pa.array(~may_hold(untouched.value, batch.column(batch.schema.get_field_index("row")).to_numpy())))
            column = lambda part, name: part.column(part.schema.get_field_index(name))
            for part in (batch.slice(i, 256) for i in range(0, batch.num_rows, 256)):
                texts = [(t or "").encode() for t in column(part, "text").to_pylist()]
                codes = column(part, "strings").to_pylist() if untouched is None else [None] * len(texts)
                removed, spans, kept = zip(*map(_cut_text, texts, codes))
                yield pa.RecordBatch.from_arrays(
                    [column(part, "doc_id"), *(pa.array(c, pa.int64()) for c in (map(len, texts), removed, spans)),
                     pa.array(kept, pa.binary())], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])
    return run


def remove_repeated_text(docs: DataFrame) -> DataFrame:
    """Remaining bytes of every document: doc_id, n_bytes, n_removed, n_spans, kept.

    All places of a repeated string lose it, also within one document;
    strings never cross documents.  ``kept`` is binary, since a cut may fall
    inside a character.  Null texts are empty.  Rows that repeat a document
    count as further copies of its text.
    """
    texts = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row"))
    found = stored(repeated_strings(texts.where(F.octet_length("text") >= LENGTH).select("row", "text"))
                   .groupBy("row").agg(F.collect_list("strings").alias("strings")))
    holders = docs.sparkSession.sparkContext.broadcast(key_filter(found.select("row")))
    touched = texts.mapInArrow(_with_row_in(holders), texts.schema).join(found, "row", "left")
    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    return touched.mapInArrow(_cut(), schema).union(texts.mapInArrow(_cut(holders), schema))


def repeated_text_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bytes removed from every document and the digest of those that stay."""
    out = remove_repeated_text(spark.read.parquet(table_path(sf_dir, "documents")))
    return out.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
