"""Count tokens, encoding every distinct text once and keeping the counts.

Counts are stored under two digests, one of the text and one of the
tokenizer (its file and the library's version).  A run joins the digests of
its documents to the stored counts, encodes one copy of each text that is
missing, and appends the new counts, so that later runs over a growing corpus
only encode what is new.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import cached_property
from importlib import metadata

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terrapane.llm.tables import stored
from terrapane.llm.textbytes import blocks
from terrapane.session import output_dir
from terrapane.sources.tables import table_path

#: The library that reads each kind of file.
LIBRARIES = {"json": "tokenizers", "model": "sentencepiece"}
#: Words whose counts a task remembers before it starts afresh.
WORDS_KEPT = 1_000_000
CACHE_SCHEMA = "digest binary, n_tokens long, version string"
#: White space between, before and after letters, digits and signs.
_PROBE = " a b\tc1 2\n\n3 , 'd 's  e .\r\n! f "


class TokenCounter:
    """Token counts by a tokenizer file: .json for tokenizers, .model for sentencepiece.

    No tokens are added to a text; strings of special tokens inside it count
    as the library treats them by default.
    """

    def __init__(self, content: bytes, kind: str):
        if kind not in LIBRARIES:
            raise ValueError(f"unknown kind of tokenizer file: .{kind}")
        self.content, self.kind = content, kind
        self._words: dict[str, int] = {}

    def __reduce__(self):
        return TokenCounter, (self.content, self.kind)

    @cached_property
    def _model(self):
        if self.kind == "model":
            from sentencepiece import SentencePieceProcessor
            return SentencePieceProcessor(model_proto=self.content)
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        model = Tokenizer.from_str(self.content.decode())
        model.no_truncation()
        model.no_padding()
        return model

    @cached_property
    def version(self) -> str:
        """Digest of the file and of the library's version."""
        library = LIBRARIES[self.kind]
        return hashlib.sha256(self.content + f"{library} {metadata.version(library)}".encode()).hexdigest()

    @cached_property
    def splits_at_blanks(self) -> bool:
        """Whether white space only separates words, so that a text's count is the sum of its words' counts.

        That is so if the pieces into which the tokenizer first cuts a text leave all white space out.
        """
        cutter = None if self.kind == "model" else self._model.pre_tokenizer
        if cutter is None:
            return False
        pieces = cutter.pre_tokenize_str(_PROBE)
        return not any(_PROBE[a:z].strip() != _PROBE[a:z] or " " in _PROBE[a:z] for _, (a, z) in pieces)

    def _encoded_sizes(self, texts: list[str]) -> list[int]:
        if self.kind == "model":
            return [len(x) for x in self._model.encode(texts, num_threads=1)]
        return [len(x) for x in self._model.encode_batch_fast(texts, add_special_tokens=False)]

    def count(self, texts: list[str]) -> list[int]:
        """Number of tokens of each text."""
        if not self.splits_at_blanks:
            return self._encoded_sizes(texts)
        for blank in "\t\n\v\f\r":
            texts = [x.replace(blank, " ") for x in texts]
        if len(self._words) > WORDS_KEPT:
            self._words.clear()
        split = [x.split(" ") for x in texts]
        new = list({w for words in split for w in words if w not in self._words})
        self._words.update(zip(new, self._encoded_sizes(new)))
        return [sum(map(self._words.__getitem__, words)) for words in split]


def open_tokenizer(path: str) -> TokenCounter:
    """The tokenizer in a local file; its content travels to the executors, which need no copy."""
    with open(path, "rb") as file:
        return TokenCounter(file.read(), path.rpartition(".")[2])


def normalised(text: Column, tokenizer: TokenCounter) -> Column:
    """The text in a form that all texts with the same tokens may share: blanks matter only to some tokenizers."""
    text = F.coalesce(text, F.lit(""))
    return F.trim(F.regexp_replace(text, r"[\x20\x09-\x0D]+", " ")) if tokenizer.splits_at_blanks else text


def _counted(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = shared.value
        for batch, _ in blocks(batches, "content"):
            column = lambda name: batch.column(batch.schema.get_field_index(name))
            yield pa.RecordBatch.from_arrays(
                [column("digest"), pa.array(tokenizer.count(column("content").to_pylist()), pa.int64())],
                names=["digest", "n_tokens"])
    return run


def count_tokens(docs: DataFrame, tokenizer: TokenCounter, cache: str) -> DataFrame:
    """Tokens of every document: doc_id, n_bytes, n_tokens.

    ``cache`` is a folder on shared storage, made if missing, that any number
    of tables and tokenizers may use.  Null texts are empty, and an empty
    text has no tokens unless the tokenizer says otherwise.  Each row of the
    input gives a row; equal rows may store their count twice, which does no
    harm.
    """
    spark = docs.sparkSession
    spark.createDataFrame([], CACHE_SCHEMA).write.mode("append").partitionBy("version").parquet(cache)

    def counts() -> DataFrame:
        saved = spark.read.schema(CACHE_SCHEMA).parquet(cache)
        return saved.where(F.col("version") == tokenizer.version).select("digest", "n_tokens")

    content = normalised(F.col("text"), tokenizer)
    texts = docs.select("doc_id", content.alias("content")).withColumn("digest", F.unhex(F.sha2("content", 256)))
    rows = stored(docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                              F.unhex(F.sha2(content, 256)).alias("digest")))
    distinct = rows.groupBy("digest").agg(F.min("doc_id").alias("one_id"))
    missing = stored(distinct.join(counts(), "digest", "left_anti").withColumnRenamed("digest", "missing"))
    # With the id among the keys, a text with very many copies is fetched once and does not meet in one task.
    fresh = (texts.join(missing, (F.col("digest") == F.col("missing")) & F.col("doc_id").eqNullSafe(F.col("one_id")))
             .select("digest", "content")
             .mapInArrow(_counted(spark.sparkContext.broadcast(tokenizer)), "digest binary, n_tokens long"))
    fresh.withColumn("version", F.lit(tokenizer.version)).write.mode("append").partitionBy("version").parquet(cache)
    # Runs at the same time may have stored a text twice.
    known = stored(counts().join(distinct, "digest", "left_semi").groupBy("digest").agg(F.max("n_tokens").alias("n_tokens")))
    return rows.join(known, "digest").select("doc_id", "n_bytes", "n_tokens")


def document_tokens(spark: SparkSession, sf_dir: str, limit: int = 2048) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of ``limit`` tokens.

    The tokenizer file is looked for in the folder that TOKENIZER_DIR names.
    """
    tokenizer = open_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    out = count_tokens(spark.read.parquet(table_path(sf_dir, "documents")), tokenizer,
                       output_dir(spark, sf_dir, "token_counts"))
    return out.withColumn("over_limit", F.col("n_tokens") > limit)
