"""Token counts against direct encoding, and what the stored counts save."""

import os
import uuid

import pytest
import sentencepiece
import tokenizers
from pyspark.sql import functions as F

from terrapane.llm import token_counts
from terrapane.session import shared_dir

FILES = {"word_bpe_49k.json": True, "byte_bpe_50k.json": False, "piece_bpe_32k.model": False}
TEXTS = [None, "", " ", "\n \t", "Plain words, don't they?", "Plain  words,\ndon't they?", "<|endoftext|> x<|startoftext|>y",
         "<|STARTOFTEXT|>", "é é ́x", "a b c \x1f d\x85e", "ΟΔΟΣ ΟΔΟΣ.", "漢字かな 12345 67", "x" * 3000,
         "word " * 40_000, "İstanbul ẞ ﬁ", "'s 't\t'll", "same", "same", "same"]


def direct(path: str) -> list[int]:
    texts = [t or "" for t in TEXTS]
    if path.endswith(".model"):
        return [len(x) for x in sentencepiece.SentencePieceProcessor(model_file=path).encode(texts)]
    return [len(x) for x in tokenizers.Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, 7) for i, t in enumerate(TEXTS)] + [(None, "same", 7), (None, "no id", 7), (None, "no id", 7), (3, TEXTS[3], 7)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens int").repartition(3)


@pytest.mark.parametrize("name", FILES)
def test_counts_match_the_library(spark, docs, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    tokenizer = token_counts.open_tokenizer(path)
    assert tokenizer.splits_at_blanks == FILES[name]
    got = token_counts.count_tokens(docs, tokenizer, f"{shared_dir(spark)}/counts-{uuid.uuid4().hex}").collect()
    want = direct(path)
    assert len(got) == docs.count()
    assert all((r.n_tokens, r.n_bytes) == (want[r.doc_id], len((TEXTS[r.doc_id] or "").encode()))
               for r in got if r.doc_id is not None)


def test_only_new_texts_are_encoded(spark, docs):
    words, pieces = (token_counts.open_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], n)) for n in ("word_bpe_49k.json", "piece_bpe_32k.model"))
    cache = f"{shared_dir(spark)}/counts-{uuid.uuid4().hex}"
    stored = lambda: spark.read.parquet(cache).groupBy("version").count().orderBy("count").collect()
    token_counts.count_tokens(docs.where("doc_id < 5"), words, cache)
    assert [r["count"] for r in stored()] == [2]
    token_counts.count_tokens(docs.where("doc_id < 6"), words, cache)
    assert [r["count"] for r in stored()] == [2]
    token_counts.count_tokens(docs.where("doc_id < 5"), pieces, cache)
    assert [r["count"] for r in stored()] == [2, 4 + 1]  # one row stands twice in the table
    assert token_counts.count_tokens(docs.where(F.lit(False)), words, cache).count() == 0
