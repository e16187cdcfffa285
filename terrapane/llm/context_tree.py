"""Language-model scoring with context-tree weighting over bytes.

Each byte is coded as eight binary decisions.  For every decision and every
context of up to six preceding bytes there is a Krichevsky-Trofimov
estimate, and context-tree weighting mixes the estimates along all depths:
each context splits into longer ones as far as the training text supports
it.  Every context of the training text is a node of the tree, so the model
grows with the corpus.  What a context has never seen is left to the longest
shorter one that has, and probabilities still add up to one.

Such a tree does not fit into one process:

1. Counts are partitioned by the nearest three bytes of context, so whole
   branches of the tree meet in one task.
2. Contexts of up to two bytes, whose number is bounded, form the top of the
   tree.  It is weighed from sums over the branches and sent to all tasks.
3. Texts are dealt into chunks.  A chunk asks each branch once for every
   distinct context and byte in it, and adds up the answers per text.

A smoothed word-frequency score is computed beside it as a base line; its
counts take the same way.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terrapane.llm.folds import fold
from terrapane.llm.tables import stored
from terrapane.llm.textbytes import Block, KeyTable, blocks, fingerprint, owners
from terrapane.sources.tables import table_path

#: Bytes of context, and of those in the top of the tree.
DEPTH, TOP = 6, 2
#: Parts of the tree and of the vocabulary, as a power of two.
PART_BITS = 9
#: Bytes of text whose contexts and words are counted, or asked for, at once.
CHUNK_BYTES = 12 << 20
#: Key that stands for the end of a text among the words.
END_WORD = 1
_WORD, _GRAM = 0, 1
_KEY_BITS = {_WORD: 64, _GRAM: 8 * DEPTH + 8}
_BREAKS = int.from_bytes(b"\n" * DEPTH)
#: Spreads the nearest three bytes of context over the parts; the inverse gives them back.
_SPREAD = 0x9E3779
_GATHER = pow(_SPREAD, -1, 1 << 24)
_HALF = np.log(0.5)


def text_symbols(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Key of the context of DEPTH bytes and the coded byte at every position, and each text's first position.

    A text ends with a byte 0 and begins after line breaks.  From the highest
    byte down, a key holds the context from the nearest byte on, then the
    coded byte; the nearest three bytes are spread by a multiplication.
    """
    data = block.data.astype(np.uint64)
    seen = np.append(np.full(DEPTH, 10, np.uint64), data)
    n = len(data)
    context = np.zeros(n, np.uint64)
    for k in range(DEPTH):
        context |= seen[DEPTH - 1 - k:n + DEPTH - 1 - k] << np.uint64(8 * k)
    for k in range(DEPTH - 1):
        at = block.start + k
        at = at[at <= block.end]
        low = np.uint64((1 << 8 * (k + 1)) - 1)
        context[at] = context[at] & low | np.uint64(_BREAKS) & ~low
    data[block.end] = 0
    key = context.byteswap() >> np.uint64(8) | data
    near = (key >> np.uint64(32)) * np.uint64(_SPREAD) & np.uint64(0xFFFFFF)
    return (near << np.uint64(32) | key & np.uint64(0xFFFFFFFF))[1:], block.start - 1


def text_words(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Key of every word, and the index of each text's first word (one more at the end)."""
    start, end, first = block.words()
    return np.maximum(fingerprint(block.sums(fold=True), start, end), 2), first


def _counted(parts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys and how often each occurs."""
    keys = np.concatenate(parts or [np.zeros(0, np.uint64)])
    keys.sort()
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
    return keys[first], np.diff(np.append(first, len(keys)))


def _counted_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[int, tuple[np.ndarray, np.ndarray]]]:
    """Keys and counts of words and of contexts with bytes, for about CHUNK_BYTES of text at a time."""
    fresh, size = {_WORD: [], _GRAM: []}, 0
    for _, block in blocks(batches):
        fresh[_WORD] += [text_words(block)[0], np.full(len(block), END_WORD, np.uint64)]
        fresh[_GRAM].append(text_symbols(block)[0])
        size += len(block.data)
        if size >= CHUNK_BYTES:
            yield {kind: _counted(fresh.pop(kind)) for kind in (_WORD, _GRAM)}
            fresh, size = {_WORD: [], _GRAM: []}, 0
    if size:
        yield {kind: _counted(fresh.pop(kind)) for kind in (_WORD, _GRAM)}


def _pack(values: np.ndarray) -> bytes:
    """Bytes of equal rank side by side, which compress well in a shuffle."""
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def _unpack(data: bytes, kind: type) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def _pack_keys(keys: np.ndarray) -> bytes:
    return _pack(np.diff(keys, prepend=np.uint64(0)))


def _unpack_keys(data: bytes) -> np.ndarray:
    return np.cumsum(_unpack(data, np.uint64), dtype=np.uint64)


def _in_parts(kind: int, keys: np.ndarray) -> list[tuple[int, int, int]]:
    """Number, first and last position of every part that sorted keys fall into."""
    edge = np.arange(1, 1 << PART_BITS, dtype=np.uint64) << np.uint64(_KEY_BITS[kind] - PART_BITS)
    cut = [0, *np.searchsorted(keys, edge).tolist(), len(keys)]
    return [(kind << PART_BITS | k, a, z) for k, (a, z) in enumerate(zip(cut, cut[1:])) if z > a]


def _gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in _counted_chunks(batches):
        rows = [(part, _pack_keys(keys[a:z]), _pack(seen[a:z]))
                for kind, (keys, seen) in chunk.items() for part, a, z in _in_parts(kind, keys)]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.binary(), pa.binary()))],
                                         names=["part", "keys", "seen"])


def _add_up(table: pa.Table) -> pa.Table:
    """One row for all counts of a part."""
    keys = np.concatenate([_unpack_keys(k) for k in table["keys"].to_pylist()])
    seen = np.concatenate([_unpack(s, np.int64) for s in table["seen"].to_pylist()])
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    seen = np.add.reduceat(seen[order], first)
    return pa.table({"part": table["part"][:1], "keys": pa.array([_pack_keys(keys[first])], pa.binary()),
                     "seen": pa.array([_pack(seen)], pa.binary()), "total": [int(seen.sum())], "kinds": [len(first)]})


def gather_counts(docs: DataFrame) -> DataFrame:
    """Corpus counts of words and of contexts with their next byte, kept in the shared folder.

    One row for each part of the keys: part, keys, seen (both packed), total
    (sum of the counts) and kinds (number of keys).
    """
    return stored(docs.select("text").mapInArrow(_gather, "part int, keys binary, seen binary").groupBy("part")
                  .applyInArrow(_add_up, "part int, keys binary, seen binary, total long, kinds long"))


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function for x > 0 (Stirling's series after shifting x by 8)."""
    shift = np.ones_like(x)
    for k in range(8):
        shift = shift * (x + k)
    y = x + 8
    series = 1 / (12 * y) - 1 / (360 * y ** 3) + 1 / (1260 * y ** 5)
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + series - np.log(shift)


_SMALL = np.arange(1 << 12)
_SMALL_GAMMA = {x: _log_gamma(_SMALL + x) for x in (0.5, 1.0)}


def _count_gamma(counts: np.ndarray, more: float) -> np.ndarray:
    """Logarithm of the gamma function of counts + ``more``, small counts from a table."""
    out = _SMALL_GAMMA[more][np.minimum(counts, len(_SMALL) - 1)]
    large = np.flatnonzero(counts >= len(_SMALL))
    out[large] = _log_gamma(counts[large] + more)
    return out


def block_probability(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log-probability that the Krichevsky-Trofimov estimator gives to so many decisions."""
    return _count_gamma(zeros, 0.5) + _count_gamma(ones, 0.5) - _count_gamma(zeros + ones, 1.0) - np.log(np.pi)


class Branches:
    """Part of the tree below its top: all contexts of more than TOP bytes for some keys and their counts.

    Keys without a count are contexts or bytes that were asked for only.
    """

    def __init__(self, keys: np.ndarray, seen: np.ndarray):
        #: From DEPTH bytes of context up: distinct contexts with byte, their counts, and the place of each in the next list.
        self.pairs, self.seen, self.place = [keys], [seen], []
        for _ in range(DEPTH - TOP - 1):
            last = self.pairs[-1]
            pairs, place = np.unique(last >> np.uint64(16) << np.uint64(8) | last & np.uint64(255), return_inverse=True)
            self.seen.append(np.bincount(place, self.seen[-1], len(pairs)).astype(np.int64))
            self.pairs.append(pairs)
            self.place.append(place)
        near = (self.pairs[-1] >> np.uint64(8)) * np.uint64(_GATHER) & np.uint64(0xFFFFFF)
        self.top = (near >> np.uint64(8)).astype(np.int64)

    def weigh(self, bit: int) -> list[tuple]:
        """Nodes of one of the eight decisions, by depth from DEPTH up.

        Each depth has the first pair and the pairs' numbers of its nodes, their
        counts of zeros and ones, weighted log-probability, the share that stays
        with their own estimate, and their parents' numbers.
        """
        out = []
        for d, (pairs, seen) in enumerate(zip(self.pairs, self.seen)):
            node = pairs >> np.uint64(8 - bit)
            new = np.append(True, node[1:] != node[:-1])
            first, number = np.flatnonzero(new), np.cumsum(new) - 1
            ones = np.add.reduceat(seen * (pairs >> np.uint64(7 - bit) & np.uint64(1)).astype(np.int64), first)
            zeros = np.add.reduceat(seen, first) - ones
            own = weighted = block_probability(zeros, ones)
            stay, up = np.ones(len(first)), None
            if d:
                up = number[self.place[d - 1][out[-1][0]]]
                weighted = np.logaddexp(own, np.bincount(up, out[-1][4], len(first))) + _HALF
                stay = np.exp(own + _HALF - weighted)
                out[-1] = *out[-1][:6], up
            out.append((first, number, zeros, ones, weighted, stay, None))
        return out

    def sums(self) -> Iterator[tuple[np.ndarray, ...]]:
        """For the top of the tree: context, node of the byte tree, zeros, ones and log-probability of each branch."""
        for bit in range(8):
            first, _, zeros, ones, weighted, _, _ = self.weigh(bit)[-1]
            yield self.top[first], self._node(bit, first), zeros, ones, weighted

    def _node(self, bit: int, first: np.ndarray) -> np.ndarray:
        return (1 << bit) + ((self.pairs[-1][first] & np.uint64(255)) >> np.uint64(8 - bit)).astype(np.int64)

    def log2(self, tree: ContextTree) -> np.ndarray:
        """Log2-probability of every key's byte after its context."""
        out = np.zeros(len(self.pairs[0]))
        for bit in range(8):
            depths = self.weigh(bit)
            first = depths[-1][0]
            row, node = tree.row[self.top[first]], self._node(bit, first)
            mixed, left, last = (x[row, node].astype(np.float64) for x in (tree.mixed, tree.left, tree.last))
            for _, number, zeros, ones, _, stay, up in reversed(depths):
                if up is not None:
                    mixed, left, last = mixed[up], left[up], last[up]
                last = np.where(zeros + ones > 0, (ones + 0.5) / (zeros + ones + 1), last)
                mixed, left = mixed + left * stay * last, left * (1 - stay)
            one = np.clip(mixed, 1e-7, 1 - 1e-7)[number]
            out += np.log2(np.where(self.pairs[0] >> np.uint64(7 - bit) & np.uint64(1) == 1, one, 1 - one))
        return out


@dataclass
class ContextTree:
    """Top of the tree: the known contexts of up to TOP bytes (rows) with the nodes of the byte tree (columns).

    ``mixed`` is the probability of a one as far as it is settled, ``left`` the
    share that longer contexts decide, ``last`` the context's own estimate,
    and ``row`` the row of the longest known context for any TOP bytes.
    """
    mixed: np.ndarray
    left: np.ndarray
    last: np.ndarray
    row: np.ndarray

    @cached_property
    def table(self) -> np.ndarray:
        """Log2-probability of each byte (columns) where no longer context is known."""
        one = np.clip(self.mixed + self.left * self.last, 1e-7, 1 - 1e-7)
        log = np.zeros((len(one), 512), np.float32)
        for k in range(1, 256):
            log[:, 2 * k] = log[:, k] + np.log2(1 - one[:, k])
            log[:, 2 * k + 1] = log[:, k] + np.log2(one[:, k])
        return log[:, 256:]


def fit_context_tree(counts: DataFrame) -> ContextTree:
    """Weigh the top of the tree from sums over all branches."""
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys, seen in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                for columns in Branches(_unpack_keys(keys), _unpack(seen, np.int64)).sums():
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns],
                                                     names=["context", "node", "zeros", "ones", "below"])

    found = (counts.where(F.col("part") >= _GRAM << PART_BITS).select("keys", "seen")
             .mapInArrow(sums, "context long, node long, zeros long, ones long, below double")
             .groupBy("context", "node").agg(*(F.sum(c).alias(c) for c in ("zeros", "ones", "below"))).toArrow())
    context, node, *values = (found[c].to_numpy() for c in ("context", "node", "zeros", "ones", "below"))
    levels, known = [], context
    for depth in range(TOP, -1, -1):
        contexts, row = np.unique(known, return_inverse=True)
        if depth == TOP:
            zeros, ones, below = (np.zeros((len(contexts), 256), v.dtype) for v in values)
            for out, v in zip((zeros, ones, below), values):
                out[row, node] = v
        else:
            levels[-1][-1] = row
            size = len(contexts) if depth else 1
            zeros, ones, below = (_by_parent(v, row, size) for v in (zeros, ones, weighted))
        own = block_probability(zeros.ravel(), ones.ravel()).reshape(zeros.shape)
        weighted = np.logaddexp(own, below) + _HALF
        levels.append([contexts, zeros, ones, np.exp(own + _HALF - weighted), None])
        known = contexts >> 8 if depth > 1 else np.zeros_like(contexts)
    mixed, left, last = np.zeros((1, 256)), np.ones((1, 256)), np.full((1, 256), 0.5)
    rows, longest, offset = [], np.zeros(1 << 8 * TOP, np.int64), 0
    for depth, (contexts, zeros, ones, stay, up) in enumerate(reversed(levels)):
        if depth:
            mixed, left, last = mixed[up], left[up], last[up]
            every = np.arange(1 << 8 * TOP) >> 8 * (TOP - depth)
            place = np.minimum(np.searchsorted(contexts, every), max(len(contexts) - 1, 0))
            hit = contexts[place] == every if len(contexts) else np.zeros(len(every), bool)
            longest[hit] = place[hit] + offset
        last = np.where(zeros + ones > 0, (ones + 0.5) / (zeros + ones + 1), last)
        mixed, left = mixed + left * stay * last, left * (1 - stay)
        rows.append([x.astype(np.float32) for x in (mixed, left, last)])
        offset += len(mixed)
    return ContextTree(*(np.concatenate(x) for x in zip(*rows)), longest)


def _by_parent(values: np.ndarray, parent: np.ndarray, size: int) -> np.ndarray:
    out = np.zeros((size, values.shape[1]), values.dtype)
    np.add.at(out, parent, values)
    return out


def _ask(table: pa.Table) -> pa.Table:
    """The distinct keys of a chunk of texts, one row for each part."""
    rows = [(part, _pack_keys(keys[a:z])) for kind, keys in _chunk_keys(table).items() for part, a, z in _in_parts(kind, keys)]
    part, keys = zip(*rows)
    return pa.table({"part": pa.array(part, pa.int32()), "chunk": pa.array([table["chunk"][0].as_py()] * len(part), pa.int32()),
                     "keys": pa.array(keys, pa.binary())})


def _chunk_keys(table: pa.Table) -> dict[int, np.ndarray]:
    found = list(_counted_chunks(iter(table.to_batches())))
    return {kind: found[0][kind][0] if len(found) == 1 else _counted([x[kind][0] for x in found])[0] for kind in (_WORD, _GRAM)}


def _answer(tree):
    """Counts of the words, or log2-probabilities of the bytes, that the chunks ask a part for."""
    def run(asked: pa.Table, counts: pa.Table) -> pa.Table:
        if not len(asked):
            return pa.table({"chunk": pa.array([], pa.int32()), "part": pa.array([], pa.int32()), "values": pa.array([], pa.binary())})
        wanted = [_unpack_keys(k) for k in asked["keys"].to_pylist()]
        known, seen = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        if len(counts):
            known, seen = _unpack_keys(counts["keys"][0].as_py()), _unpack(counts["seen"][0].as_py(), np.int64)
        keys, _ = _counted([known, *wanted])
        values = np.zeros(len(keys), np.int64)
        values[np.searchsorted(keys, known)] = seen
        if asked["part"][0].as_py() >= _GRAM << PART_BITS:
            values = Branches(keys, values).log2(tree.value).astype(np.float32)
        return pa.table({"chunk": asked["chunk"], "part": asked["part"],
                         "values": pa.array([_pack(values[np.searchsorted(keys, k)]) for k in wanted], pa.binary())})
    return run


def _score(norm: float):
    """Add up the answers for every text of a chunk."""
    def run(texts: pa.Table, answers: pa.Table) -> pa.Table:
        order = np.argsort(answers["part"].to_numpy())
        part, values = answers["part"].to_numpy()[order], answers["values"].take(pa.array(order)).to_pylist()
        grams = int(np.searchsorted(part, _GRAM << PART_BITS))
        seen = np.concatenate([_unpack(v, np.int64) for v in values[:grams]])
        log2 = np.concatenate([_unpack(v, np.float32) for v in values[grams:]])
        keys = {kind: KeyTable(k) for kind, k in _chunk_keys(texts).items()}
        word_score = np.log10((seen + 0.5) / norm)
        end = keys[_WORD].find(np.array([END_WORD], np.uint64))[0]
        out = []
        for batch, block in blocks(iter(texts.to_batches())):
            words, first = text_words(block)
            at, row = keys[_WORD].find(words), owners(first)
            symbols, start = text_symbols(block)
            bits = np.add.reduceat(log2[keys[_GRAM].find(symbols)], start, dtype=np.float64)
            out.append(pa.RecordBatch.from_arrays(
                [batch.column(batch.schema.get_field_index("doc_id")), pa.array(np.diff(first) + 1),
                 pa.array(np.bincount(row[seen[at] > 0], minlength=len(block)) + int(seen[end] > 0)),
                 pa.array(np.bincount(row, word_score[at], len(block)) + word_score[end]), pa.array(bits * np.log10(2)),
                 pa.array(-bits / (block.end - block.start + 1))],
                names=["doc_id", "n_tokens", "n_known", "base_score", "score", "bits_per_byte"]))
        return pa.Table.from_batches(out)
    return run


def score_texts(docs: DataFrame, counts: DataFrame, tree: ContextTree) -> DataFrame:
    """Word counts, word-frequency score and context-tree score (log10) of every document.

    Returns doc_id, n_tokens, n_known, train_tokens, base_score, score,
    bits_per_byte.  Null texts are scored as empty ones, whose only token is
    the end.  Equal rows get equal results.
    """
    total, distinct = (counts.where(F.col("part") < _GRAM << PART_BITS)
                       .agg(F.coalesce(F.sum("total"), F.lit(0)), F.coalesce(F.sum("kinds"), F.lit(0))).first())
    size = docs.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 1)).first()[0] or 0
    chunk = F.pmod(F.xxhash64("doc_id", "text"), F.lit(size // CHUNK_BYTES + 1)).cast("int")
    texts = docs.select(chunk.alias("chunk"), "doc_id", "text").groupBy("chunk")
    answers = (texts.applyInArrow(_ask, "part int, chunk int, keys binary").groupBy("part")
               .cogroup(counts.select("part", "keys", "seen").groupBy("part"))
               .applyInArrow(_answer(docs.sparkSession.sparkContext.broadcast(tree)), "chunk int, part int, values binary"))
    return (texts.cogroup(answers.groupBy("chunk"))
            .applyInArrow(_score(total + 0.5 * (distinct + 1)), "doc_id long, n_tokens long, n_known long, base_score double, "
                                                                "score double, bits_per_byte double")
            .select("doc_id", "n_tokens", "n_known", F.lit(int(total)).cast("long").alias("train_tokens"), "base_score", "score",
                    "bits_per_byte"))


def document_likelihood(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log10-probability of every document under models of four of its five folds."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    held: Column = fold(F.col("doc_id")) == 1
    counts = gather_counts(docs.where(~held))
    return score_texts(docs, counts, fit_context_tree(counts)).select(
        "doc_id", fold(F.col("doc_id")).alias("fold"), "n_tokens", "n_known", "train_tokens", "base_score", "score",
        "bits_per_byte").withColumn("fold", F.col("fold") == 1).withColumnRenamed("fold", "held_out")
