"""Find benchmark items in documents, also when reworded, by latent semantic retrieval.

Benchmark items and passages of documents are word vectors weighted by
TF-IDF.  The items are dealt into small groups, and a distributed randomised
SVD of each group gives it a latent space; in these spaces, every passage of
every document is compared with every item.  The number of dimensions thus
grows with the benchmark, and an item lies within its space, however many
other items there are.  Pairs with a high cosine are then checked on the words
themselves: the longest common subsequence of item and passage must cover
most of the item, all its numbers, and enough of its last part, where the
answer stands.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrapane.llm.textbytes import DIGIT, Block, KeyTable, blocks, fingerprint, mix, owners, plain_words
from terrapane.sources.tables import table_path

#: Dimensions of a latent space, and extra ones that sharpen the randomised SVD.
DIMENSIONS, EXTRA = 128, 8
#: Items that share a latent space, on average.  With more items than dimensions, parts of the items lie outside
#: the space, and even word-for-word copies no longer come near them.
GROUP_ITEMS = 90
#: Words between the starts of passages, and in a passage: two steps.
STRIDE = 16
PASSAGE = 2 * STRIDE
#: Buckets in which document frequencies are counted.
BUCKETS = 1 << 16
#: Least cosine of a candidate, and least shares of the item and of its answer part found in order.
COSINE, ITEM_SHARE, ANSWER_SHARE = 0.35, 0.6, 0.5
#: Benchmark text searched for in one pass over the documents, in bytes; larger benchmarks take several passes.
PASS_BYTES = 1 << 20


def _words(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Value of every word without case and punctuation, and each text's first word."""
    plain, start, end, first = plain_words(block, restore=False)
    return fingerprint(plain.sums(fold=True), start, end), first


def _with_digits(block: Block) -> np.ndarray:
    """Whether each word of :func:`_words` holds a digit."""
    plain, start, end, _ = plain_words(block, restore=False)
    digits = np.append(0, np.cumsum(DIGIT[plain.data]))
    return digits[end] > digits[start]


def _bucket(words: np.ndarray) -> np.ndarray:
    return (mix(words) % np.uint64(BUCKETS)).astype(np.int64)


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total, rows = np.zeros(BUCKETS, np.int64), 0
    for _, block in blocks(batches):
        words, first = _words(block)
        key = np.unique(owners(first) * BUCKETS + _bucket(words))
        total += np.bincount(key % BUCKETS, minlength=BUCKETS)
        rows += len(block)
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(np.append(used, -1)), pa.array(np.append(total[used], rows))],
                                     names=["bucket", "docs"])


def word_weights(docs: DataFrame) -> np.ndarray:
    """Inverse document frequency of each word bucket, from all documents."""
    counts = (docs.select("text").mapInArrow(_document_counts, "bucket long, docs long")
              .groupBy("bucket").agg(F.sum("docs").alias("docs")).toArrow())
    bucket, seen = counts["bucket"].to_numpy(), counts["docs"].to_numpy()
    rows = seen[bucket < 0].sum() if len(seen) else 0
    total = np.zeros(BUCKETS)
    total[bucket[bucket >= 0]] = seen[bucket >= 0]
    return np.log((rows + 1) / (total + 1)) + 0.1


@dataclass
class ItemSpace:
    """Latent vectors of words and items, and the items' words for the exact checks."""
    vocabulary: KeyTable
    weights: np.ndarray
    basis: np.ndarray
    vectors: np.ndarray
    ids: list
    words: list[list[int]]
    numbers: list[list[int]]


def _item_rows(block: Block, vocabulary: KeyTable, weights: np.ndarray):
    """TF-IDF entries of unit length: text index, word index, value."""
    words, first = _words(block)
    key, count = np.unique(owners(first) * len(vocabulary.keys) + vocabulary.find(words), return_counts=True)
    row, word = key // len(vocabulary.keys), key % len(vocabulary.keys)
    value = count * weights[_bucket(vocabulary.keys[word])]
    norm = np.sqrt(np.bincount(row, value ** 2, len(block)))
    return row, word, value / norm[row]


def fit_items(items: DataFrame, weights: np.ndarray) -> ItemSpace:
    """Latent space of the items (``item_id``, ``text``), by a randomised SVD with one power step.

    Tasks project their items on random directions and return the items'
    share of the product; the sum's orthonormal basis spans the space.
    """
    table = items.select("item_id", "text").toArrow()
    block = Block([(t or "").encode() for t in table["text"].to_pylist()])
    words, first = _words(block)
    vocabulary = KeyTable(np.unique(words))
    size, width = len(vocabulary.keys), DIMENSIONS + EXTRA
    shared = items.sparkSession.sparkContext.broadcast((vocabulary, weights))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, weights = shared.value
        directions = np.random.default_rng(11).standard_normal((size, width)).astype(np.float32)
        out = np.zeros((size, width), np.float32)
        for _, block in blocks(batches):
            row, word, value = _item_rows(block, vocabulary, weights)
            near = np.zeros((len(block), width), np.float32)
            np.add.at(near, row, directions[word] * value[:, None].astype(np.float32))
            np.add.at(out, word, near[row] * value[:, None].astype(np.float32))
        cuts = range(0, size, 4096)
        yield pa.RecordBatch.from_arrays([pa.array(list(cuts), pa.int32()),
                                          pa.array([out[c:c + 4096].tobytes() for c in cuts], pa.binary())],
                                         names=["part", "sum"])

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(b, np.float32) for b in table["sum"].to_pylist())
        return pa.table({"part": table["part"][:1], "sum": pa.array([total.tobytes()], pa.binary())})

    parts = (items.select("text").mapInArrow(project, "part int, sum binary")
             .groupBy("part").applyInArrow(add, "part int, sum binary").collect())
    product = np.concatenate([np.frombuffer(p["sum"], np.float32) for p in sorted(parts)]).reshape(size, width)
    left, scale, _ = np.linalg.svd(product.astype(np.float64), full_matrices=False)
    basis = left[:, :DIMENSIONS][:, scale[:DIMENSIONS] > 1e-6 * max(scale[0], 1e-30)].astype(np.float32)
    row, word, value = _item_rows(block, vocabulary, weights)
    vectors = np.zeros((len(block), basis.shape[1]), np.float32)
    np.add.at(vectors, row, basis[word] * value[:, None].astype(np.float32))
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-6)
    number = _with_digits(block)
    texts = [words[a:z].tolist() for a, z in zip(first[:-1], first[1:])]
    numbers = [words[a:z][number[a:z]].tolist() for a, z in zip(first[:-1], first[1:])]
    return ItemSpace(vocabulary, weights, basis, vectors, table["item_id"].to_pylist(), texts, numbers)


def common_in_order(item: list[int], words: list[int]) -> int:
    """Length of the longest common subsequence, one bit per word of the item."""
    places: dict[int, int] = {}
    for k, word in enumerate(item):
        places[word] = places.get(word, 0) | 1 << k
    full = (1 << len(item)) - 1
    open_bits = full
    for word in words:
        match = open_bits & places.get(word, 0)
        open_bits = (open_bits + match | open_bits - match) & full
    return len(item) - open_bits.bit_count()


def candidates(space: ItemSpace, words: np.ndarray, first: np.ndarray):
    """Passages near an item: text index, passage start, item, cosine."""
    size = np.diff(first)
    passages = np.where(size > 0, np.maximum(-(-(size - PASSAGE) // STRIDE), 0) + 1, 0)
    row = np.repeat(np.arange(len(size)), passages)
    number = np.arange(len(row)) - np.repeat(np.cumsum(passages) - passages, passages)
    start = first[row] + number * STRIDE
    end = np.minimum(start + PASSAGE, first[row + 1])
    place = space.vocabulary.find(words)
    weight = space.weights[_bucket(words)]
    energy = np.append(0, np.cumsum(weight ** 2))
    known = np.append(0, np.cumsum(np.where(place >= 0, weight ** 2, 0)))
    norm = energy[end] - energy[start]
    # A cosine cannot exceed the share of a passage's length that the items' words make up.
    use = np.flatnonzero(known[end] - known[start] >= COSINE ** 2 * norm)
    out = []
    for at in range(0, len(use), 512):
        part = use[at:at + 512]
        # Neighbouring passages share a step of words, so each step is projected once.
        half = np.minimum(start[part] + STRIDE, end[part])
        two = half < end[part]
        begin, source, step = np.unique(np.append(start[part], half[two]), return_index=True, return_inverse=True)
        count = np.append(half, end[part][two])[source] - begin
        cut = np.cumsum(count) - count
        word = np.repeat(begin - cut, count) + np.arange(count.sum())
        own = place[word]
        value = np.where(own >= 0, weight[word], 0).astype(np.float32)
        sums = np.add.reduceat(space.basis[own] * value[:, None], cut, axis=0)
        near = sums[step[:len(part)]]
        near[two] += sums[step[len(part):]]
        cosine = near @ space.vectors.T / np.sqrt(norm[part])[:, None]
        p, item = np.nonzero(cosine >= COSINE)
        out.append((row[part[p]], start[part[p]], item, cosine[p, item]))
    return [np.concatenate(c) for c in zip(*out)] if out else [np.zeros(0, np.int64)] * 4


def _matches(space: ItemSpace, words: np.ndarray, first: np.ndarray) -> dict[tuple[int, int], tuple[float, float]]:
    """Cosine and share found in order, by text index and item, of the items that the texts hold."""
    row, start, item, cosine = candidates(space, words, first)
    found: dict[tuple[int, int], tuple[float, float]] = {}
    for k in np.argsort(-cosine, kind="stable").tolist():
        pair = int(row[k]), int(item[k])
        if pair in found:
            continue
        wanted = space.words[pair[1]]
        a = max(start[k] - len(wanted), first[pair[0]])
        near = words[a:min(start[k] + PASSAGE + len(wanted), first[pair[0] + 1])].tolist()
        # No subsequence is longer than the number of the item's words that occur at all.
        if sum(map(set(near).__contains__, wanted)) / len(wanted) < ITEM_SHARE:
            continue
        # The same exercise with other numbers is another exercise.
        numbers = space.numbers[pair[1]]
        if common_in_order(numbers, near) < len(numbers):
            continue
        share = common_in_order(wanted, near) / len(wanted)
        answer = wanted[-max(1, len(wanted) // 3):]
        if share >= ITEM_SHARE and common_in_order(answer, near) >= ANSWER_SHARE * len(answer):
            found[pair] = float(cosine[k]), share
    return found


def _search(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spaces: list[ItemSpace] = shared.value
        for batch, block in blocks(batches):
            words, first = _words(block)
            found = [(row, space.ids[item], *values) for space in spaces
                     for (row, item), values in _matches(space, words, first).items()]
            row, item, cosine, share = zip(*found) if found else [()] * 4
            ids = batch.column(batch.schema.get_field_index("doc_id"))
            yield pa.RecordBatch.from_arrays(
                [ids.take(pa.array(row, pa.int64())), pa.array(item, pa.int64()),
                 pa.array(cosine, pa.float64()), pa.array(share, pa.float64())],
                names=["doc_id", "item_id", "cosine", "item_share"])
    return run


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark items found in documents: doc_id, item_id, cosine, item_share.

    ``benchmark`` holds item_id and text; items without a word are never
    found.  A document appears once for each item that it holds, however
    often; documents without any do not appear.  Null and empty texts hold
    none.
    """
    spark = docs.sparkSession
    items = benchmark.where(F.col("text").rlike(r"\p{L}"))
    size, number = items.agg(F.sum(F.octet_length("text")), F.count("*")).first()
    schema = "doc_id long, item_id long, cosine double, item_share double"
    if not size:
        return spark.createDataFrame([], schema)
    weights = word_weights(docs)
    passes, out = -(-size // PASS_BYTES), None
    groups = passes * -(-number // (passes * GROUP_ITEMS))
    group = F.pmod(F.xxhash64("item_id", "text"), F.lit(groups))
    used = sorted(r[0] for r in items.select(group).distinct().collect())
    for k in range(passes):
        spaces = [fit_items(items.where(group == g), weights) for g in used if g % passes == k]
        if not spaces:
            continue
        shared = spark.sparkContext.broadcast(spaces)
        found = docs.select("doc_id", "text").mapInArrow(_search(shared), schema)
        out = found if out is None else out.union(found)
    return out


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All benchmark items found in the documents."""
    return find_leaks(spark.read.parquet(table_path(sf_dir, "documents")),
                      spark.read.parquet(table_path(sf_dir, "benchmark")))
