"""Quality classifier trained by two views that teach each other.

One classifier sees only statistics of the text, the other only the page's
metadata (source, language, stated length).  Both start from the labelled
documents.  In each round, each view scores all unlabelled documents and
labels those that it is surest about for the other view, leaving out what
that view was taught before.  At the end both are calibrated on
labelled documents they were not fitted on, and their evidence is added up.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from terrapane.llm.boosting import Isotonic, Trees, fit_isotonic, fit_trees
from terrapane.llm.folds import bounded_sample
from terrapane.llm.quality_rules import FEATURES, document_statistics
from terrapane.llm.textbytes import Block, blocks
from terrapane.session import shared_dir
from terrapane.sources.tables import table_path

#: Labelled documents used for fitting, at most about this many.
LABELLED_ROWS = 12_000
#: Rounds, and the documents that a view labels per round: this share of the unlabelled ones, up to a fixed number.
ROUNDS, SHARE, TAUGHT_ROWS = 3, 0.1, 1_200
#: A pseudo-label needs at least this probability.
SURE = 0.95
#: Documents' worth of prior that a source's or language's quality rate starts with.
PRIOR = 20.0


def _logit(p: np.ndarray) -> np.ndarray:
    p = np.clip(p, 1e-4, 1 - 1e-4)
    return np.log(p / (1 - p))


@dataclass
class PageView:
    """Features from metadata: quality rate of the source and of the language, and the stated length."""
    rates: list[dict[str | None, float]] = field(default_factory=list)
    mean: float = 0.5

    @staticmethod
    def fit(source: list, lang: list, y: np.ndarray) -> "PageView":
        view = PageView([], float(y.mean()) if len(y) else 0.5)
        for names in (source, lang):
            total: dict = {}
            for name, label in zip(names, y):
                s, n = total.get(name, (0.0, 0))
                total[name] = s + label, n + 1
            view.rates.append({k: (s + PRIOR * view.mean) / (n + PRIOR) for k, (s, n) in total.items()})
        return view

    def features(self, source: list, lang: list, chars: np.ndarray) -> np.ndarray:
        return np.stack([*([rate.get(v, self.mean) for v in names] for rate, names in zip(self.rates, (source, lang))),
                         np.log1p(np.maximum(chars, 0))], 1)


@dataclass
class QualityModel:
    """Both views with their calibration curves, and the share of good documents."""
    text: Trees
    text_curve: Isotonic
    page: Trees
    page_curve: Isotonic
    page_view: PageView
    good: float

    def score(self, text: np.ndarray, page: np.ndarray) -> np.ndarray:
        """Probability of good quality: the views' log-odds, with the prior counted once."""
        total = (_logit(self.text_curve(self.text.raw(text))) + _logit(self.page_curve(self.page.raw(page)))
                 - _logit(np.array(self.good)))
        return 1 / (1 + np.exp(-total))


def _metadata(batch: pa.RecordBatch) -> tuple[list, list, np.ndarray]:
    get = lambda name: batch.column(batch.schema.get_field_index(name))
    return get("source").to_pylist(), get("lang").to_pylist(), np.array(get("n_chars").fill_null(0).to_pylist(), float)


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, block in blocks(batches):
        names = [n for n in batch.schema.names if n != "text"]
        x = document_statistics(block)[1]
        yield pa.RecordBatch.from_arrays([*(batch.column(batch.schema.get_field_index(n)) for n in names),
                                          pa.array(list(x), pa.list_(pa.float64()))], names=[*names, "x"])


_PAGE = "source string, lang string, n_chars long, x array<double>"


def _unlabelled(columns: DataFrame, labels: DataFrame) -> DataFrame:
    """Features of all documents without a label, kept in the shared folder; rows of one document share a key."""
    shared_dir(columns.sparkSession)
    return (columns.mapInArrow(_features, f"doc_id long, {_PAGE}").join(labels, "doc_id", "left_anti")
            .select(F.xxhash64("doc_id", "source", "lang", "n_chars", "x").alias("key"), "source", "lang", "n_chars", "x")
            .dropDuplicates(["key"]).checkpoint())


def _surest(pool: DataFrame, score: Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]], taught: list[int],
            count: int) -> list[Row]:
    """The ``count`` surest documents of the pool, without those already taught.

    ``score`` gives the calibrated chance, which must reach SURE, and the raw
    score that ranks the documents, since a calibration curve has steps.
    """
    known = np.array(taught, np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chance, sure = score(batch)
            fresh = ~np.isin(batch.column(batch.schema.get_field_index("key")).to_numpy(), known)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(sure, pa.float64())],
                                             names=[*batch.schema.names, "sure"]).filter(pa.array(fresh & (chance >= SURE)))

    return (pool.mapInArrow(run, f"key long, {_PAGE}, sure double")
            .orderBy(F.desc("sure"), "key").limit(count).collect())


def fit_co_training(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Train both views on ``docs``; ``labels`` holds doc_id and label, 1 for good.

    The labelled documents are sampled if there are very many.  All others
    take part in every round, and the surest of them are added to the
    training set, whose size is bounded.
    """
    labels = labels.where("doc_id is not null and label is not null").select("doc_id", F.col("label").cast("double"))
    columns = docs.select("doc_id", "text", F.col("source").cast("string"), F.col("lang").cast("string"),
                          F.col("n_chars").cast("long"))
    table = (columns.join(bounded_sample(labels, LABELLED_ROWS), "doc_id").select("label", "text", "source", "lang", "n_chars")
             .mapInArrow(_features, f"label double, {_PAGE}").toArrow().combine_chunks())
    y = table["label"].to_numpy().astype(float)
    x = np.array(table["x"].to_pylist(), float).reshape(len(y), len(FEATURES))
    source, lang = np.array(table["source"].to_pylist(), object), np.array(table["lang"].to_pylist(), object)
    chars = np.array([v or 0 for v in table["n_chars"].to_pylist()], float)
    order = np.lexsort((*x.T, y)) if len(y) else np.zeros(0, int)
    x, y, source, lang, chars = x[order], y[order], source[order], lang[order], chars[order]

    held = np.arange(len(y))[::4]
    train = np.setdiff1d(np.arange(len(y)), held)
    view = PageView.fit(source[train].tolist(), lang[train].tolist(), y[train])
    views = (x, view.features(source.tolist(), lang.tolist(), chars))
    good = float(np.clip(y[held].mean(), 0.01, 0.99)) if len(held) else 0.5

    def features(k: int, batch: pa.RecordBatch) -> np.ndarray:
        if k:
            return view.features(*_metadata(batch))
        flat = batch.column(batch.schema.get_field_index("x")).flatten().to_numpy()
        return flat.reshape(batch.num_rows, len(FEATURES))

    # What each view was taught: features and label by document key.
    taught: tuple[dict, dict] = {}, {}

    def fitted(k: int) -> tuple[Trees, Isotonic]:
        more = [taught[k][key] for key in sorted(taught[k])]
        trees = fit_trees(np.concatenate([views[k][train], *(row for row, _ in more)]),
                          np.append(y[train], [label for _, label in more]), trees=50)
        return trees, fit_isotonic(trees.raw(views[k][held]), y[held])

    models = [fitted(0), fitted(1)]
    pool = _unlabelled(columns, labels)
    size = min(int(SHARE * pool.count()), TAUGHT_ROWS) if len(y) else 0
    for _ in range(ROUNDS if size else 0):
        for k, other in ((0, 1), (1, 0)):
            trees, curve = models[k]
            for label, share in ((1.0, good), (0.0, 1 - good)):
                def score(batch: pa.RecordBatch, k=k, trees=trees, curve=curve, label=label) -> tuple[np.ndarray, np.ndarray]:
                    raw = trees.raw(features(k, batch))
                    return (curve(raw), raw) if label else (1 - curve(raw), -raw)

                rows = _surest(pool, score, list(taught[other]), max(1, round(size * share)))
                own = (np.array([r.x for r in rows], float).reshape(len(rows), len(FEATURES)) if other == 0 else
                       view.features([r.source for r in rows], [r.lang for r in rows],
                                     np.array([r.n_chars or 0 for r in rows], float)))
                taught[other].update((r.key, (own[i:i + 1], label)) for i, r in enumerate(rows))
        models = [fitted(0), fitted(1)]
    return QualityModel(*models[0], *models[1], view, good)


def _scores(model: QualityModel, batch: pa.RecordBatch, block: Block) -> np.ndarray:
    return model.score(document_statistics(block)[1], model.page_view.features(*_metadata(batch)))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Quality (0 to 1) of every document: doc_id, score.

    Null texts are scored as empty; unknown or null sources and languages
    count as average.  Equal rows get equal scores.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, block in blocks(batches):
            yield pa.RecordBatch.from_arrays([batch.column(batch.schema.get_field_index("doc_id")),
                                              pa.array(_scores(shared.value, batch, block))], names=["doc_id", "score"])

    return docs.select("doc_id", "text", "source", "lang", "n_chars").mapInArrow(run, "doc_id long, score double")


def keep_good_documents(docs: DataFrame, model: QualityModel, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose quality reaches ``threshold``, with all columns, in one pass without a shuffle."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, block in blocks(batches):
            yield batch.filter(pa.array(_scores(shared.value, batch, block) >= threshold))

    return docs.mapInArrow(run, docs.schema)


def quality_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(sf_dir, "labels")).select("doc_id", F.col("quality").alias("label"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document, and whether it is good enough to keep."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    scored = score_quality(docs, fit_co_training(docs, quality_labels(spark, sf_dir)))
    return scored.withColumn("kept", F.col("score") >= 0.5)
