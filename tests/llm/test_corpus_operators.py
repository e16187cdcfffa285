"""Corpus operators on small invented texts, against plain re-statements of their rules."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from terrapane.llm import (boosting, co_training, context_tree, decontamination, language_id, line_dedup, mixing,
                           quality_rules, repeated_text, toxicity)
from terrapane.llm.folds import fold
from terrapane.llm.textbytes import Block

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, copies int, row string"
LOWER_PAIRS = [(i, i + 32) for i in range(65, 91)]
LOWER = dict(LOWER_PAIRS)
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def prose(seed: int, words: int, stock: int = 4000) -> str:
    r = random.Random(seed)
    return " ".join("".join(r.choice("bdfglmnprst") + r.choice("aeiouéü") for _ in range(1 + r.randrange(stock) % 4))
                    for _ in range(words))


@pytest.fixture(scope="module")
def texts() -> dict:
    """Invented texts: plain, copied, edited, overlapping, repetitive, short, empty and null ones."""
    out = {i: prose(i, 40 + 7 * i) for i in range(30)}
    base = prose(900, 300)
    out |= {i: base for i in (40, 41, 42)}
    for i in range(43, 60):
        words = base.split(" ")
        for k in range(i - 42):
            words[(31 * k + 7 * i) % 300] = f"edit{i}x{k}"
        out[i] = " ".join(words)
    line = "This line stands in many documents."
    out |= {60 + i: f"{prose(60 + i, 30)}\n  {line.upper() if i % 2 else line}\t\n{prose(160 + i, 9)}\n{line}" for i in range(5)}
    out |= {70: None, 71: "", 72: " \n\t", 73: "a", 74: "one two three", 75: "One  two three", 76: "ab " * 700,
            77: "x" * 1500, 78: "é" * 700, 79: "\n\n\n", 80: "12 %% ..", 81: prose(1, 47)[50:], 82: "\x0b\x1f a b \r\n"}
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "ab"[i % 2] if i % 7 else None, None if i % 11 == 3 else f"s{i % 3}", len(t or ""), "x", 1, "y")
            for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


def test_line_dedup_matches_plain_rule(docs, texts):
    held = defaultdict(set)
    for i, t in texts.items():
        for line in (t or "").split("\n"):
            key = line.strip(" \t\n\x0b\x0c\r").translate(LOWER)
            if len(key) >= 20:
                held[key].add(i)
    for r in line_dedup.dedupe_lines(docs).collect():
        lines = (texts[r.doc_id] or "").split("\n")
        keys = [x.strip(" \t\n\x0b\x0c\r").translate(LOWER) for x in lines]
        kept = [x for x, k in zip(lines, keys) if len(held.get(k, ())) < 3 or max(held[k]) == r.doc_id]
        assert (r.text or "", r.n_lines, r.n_dropped) == ("\n".join(kept), len(lines), len(lines) - len(kept))


def test_repeated_rows_count_as_one_document_for_shared_lines(spark):
    two, three = "a line that two documents share", "a line that three documents share"
    rows = [(1, f"{two}\n{three}")] * 2 + [(2, f"{two}\n{three}"), (3, three)]
    out = line_dedup.dedupe_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.text) for r in out) == [(1, two), (1, two), (2, two), (3, three)]


def test_repeated_text_matches_all_strings(docs, texts):
    data = {i: (t or "").encode() for i, t in texts.items()}
    seen = Counter(d[k:k + 400] for d in data.values() for k in range(len(d) - 399))
    for r in repeated_text.remove_repeated_text(docs).collect():
        d, gone = data[r.doc_id], bytearray(len(data[r.doc_id]))
        for k in range(len(d) - 399):
            if seen[d[k:k + 400]] > 1:
                gone[k:k + 400] = b"\1" * 400
        spans = len([x for x in bytes(gone).split(b"\0") if x])
        assert bytes(r.kept) == bytes(b for b, g in zip(d, gone) if not g)
        assert (r.n_bytes, r.n_removed, r.n_spans) == (len(d), sum(gone), spans)


def test_quality_counts_match_plain_rules(docs, texts):
    trees = boosting.fit_trees(np.zeros((0, 13)), np.zeros(0))
    model = trees, boosting.Isotonic(np.zeros(1), np.ones(1))
    for r in quality_rules.apply_quality_rules(docs, model).collect():
        t = texts[r.doc_id] or ""
        w = WORD.findall(t)
        runs = Counter(tuple(w[k:k + 8]) for k in range(len(w) - 7))
        again = {j for k in range(len(w) - 7) if runs[tuple(w[k:k + 8])] > 1 for j in range(k, k + 8)}
        lines = [x for x in t.split("\n") if WORD.search(x)]
        failed = len(w) < 20 or 100 * len(again) > 30 * len(w)
        assert tuple(r)[1:8] == (len(w), sum(map(len, w)), sum(t.count(c) for c in "#*$%&|<>"),
                                 len(lines) - len(set(lines)), len(again), failed, not failed)


def test_word_scores_match_plain_rule_and_model_adds_up(docs, texts):
    counts = context_tree.gather_counts(docs.where("doc_id % 5 != 1"))
    tree = context_tree.fit_context_tree(counts)
    assert np.allclose(np.exp2(tree.table.astype(float)).sum(1), 1, atol=1e-3)
    words = {i: WORD.findall((t or "").translate(LOWER)) + [None] for i, t in texts.items()}
    seen = Counter(w for i, ws in words.items() if i % 5 != 1 for w in ws)
    total = sum(seen.values())
    for r in context_tree.score_texts(docs, counts, tree).collect():
        own = words[r.doc_id]
        want = sum(math.log10((seen[w] + 0.5) / (total + 0.5 * (len(seen) + 1))) for w in own)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(seen[w] > 0 for w in own), total)
        assert math.isclose(r.base_score, want, rel_tol=1e-9) and r.score < 0


def test_every_context_of_the_training_text_is_in_the_model(spark):
    """Scores equal a plain context-tree weighting over all contexts, however rare."""
    train = {i: prose(300 + i, 60, 40) for i in range(12)}
    docs = spark.createDataFrame(list((train | {20: prose(320, 50, 40), 21: "", 22: None, 23: train[3]}).items()), "doc_id long, text string")
    seen = defaultdict(lambda: [0, 0])

    def decisions(text):
        data = b"\n" * 6 + (text or "").encode() + b"\0"
        for k in range(6, len(data)):
            for j in range(8):
                yield data[k - 6:k], (1 << j) | data[k] >> (8 - j), data[k] >> (7 - j) & 1

    for text in train.values():
        for context, node, bit in decisions(text):
            for d in range(7):
                seen[context[6 - d:], node][bit] += 1
    longer = defaultdict(list)
    for context, node in list(seen):
        if context:
            longer[context[1:], node].append(context)
    weighted, own = {}, {}
    for context, node in sorted(seen, key=lambda x: -len(x[0])):
        a, b = seen[context, node]
        own[context, node] = math.lgamma(a + .5) + math.lgamma(b + .5) - math.lgamma(a + b + 1) - math.log(math.pi)
        below = sum(weighted[c, node] for c in longer[context, node])
        weighted[context, node] = np.logaddexp(own[context, node], below) - math.log(2) if len(context) < 6 else own[context, node]

    def one(context, node):
        mixed, left, last = 0, 1, 0.5
        for d in range(7):
            key = context[6 - d:], node
            if key not in seen:
                break
            last = (seen[key][1] + 0.5) / (sum(seen[key]) + 1)
            stay = math.exp(own[key] - math.log(2) - weighted[key]) if d < 6 else 1
            mixed, left = mixed + left * stay * last, left * (1 - stay)
        return mixed + left * last

    counts = context_tree.gather_counts(docs.where("doc_id < 20"))
    for r in context_tree.score_texts(docs, counts, context_tree.fit_context_tree(counts)).join(docs, "doc_id").collect():
        want = sum(math.log10(p if bit else 1 - p) for context, node, bit in decisions(r.text) for p in [one(context, node)])
        assert math.isclose(r.score, want, rel_tol=1e-4), r.doc_id


def test_mix_reaches_capped_targets(spark):
    rows = [(i, "w " * (1 + i % 9), "abcd"[min(i % 40, 3)]) for i in range(4000)] + [(5000, None, None), (5001, "", "e")]
    out = mixing.mix_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).toPandas()
    by = out.assign(taken=out.copies * out["size"]).groupby("source").agg(
        size=("source_size", "first"), target=("target", "first"), taken=("taken", "sum"))
    assert math.isclose(by.target.sum(), out["size"].sum())
    assert (by.target <= 3 * by["size"]).all() and math.isclose(by.target["a"], 3 * by["size"]["a"])
    assert ((by.taken - by.target).abs() <= 10).all() and out.copies.max() <= 3 and len(out) == len(rows)


def test_leaks_are_found_also_when_edited(spark, docs, texts):
    items = [(1, texts[5][:300]), (2, prose(777, 40)), (3, None), (4, "...")]
    edited = texts[5][:300].translate({v: k for k, v in LOWER_PAIRS}).split(" ")
    edited[3] = edited[20] = "other"
    more = spark.createDataFrame([(500, prose(501, 90) + " " + " ".join(edited) + ", " + prose(502, 60))], "doc_id long, text string")
    found = decontamination.find_leaks(docs.select("doc_id", "text").union(more),
                                       spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(5, 1), (500, 1)}


def test_copies_are_found_among_many_items(spark):
    items = [(i, prose(2000 + i, 15 + i % 45)) for i in range(1200)]
    rows = [(i, f"{prose(5000 + i, 50)} {text} {prose(8000 + i, 50)}") for i, text in items[::4]]
    found = decontamination.find_leaks(spark.createDataFrame(rows, "doc_id long, text string"),
                                       spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(i, i) for i, _ in rows}


def test_languages_of_held_out_texts(spark):
    stock = {"x": "the cat and dog ran over this hill with them", "y": "der hund und die katze liefen über den berg"}
    r = random.Random(5)
    rows = [(i, " ".join(r.choice(stock[lang].split()) for _ in range(12)), lang) for i in range(300) for lang in "xy"[i % 2]]
    rows += [(900, None, "x"), (901, "12 + 3", None), (902, "der berg", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.fit_languages(docs.where(fold(F.col("doc_id")) > 0))
    got = {r.doc_id: r.lang_pred for r in language_id.identify_languages(docs, model).collect()}
    assert all(got[i] == lang for i, _, lang in rows[:300])
    assert (got[900], got[901], got[902]) == ("und", "und", "y")


def test_toxicity_learns_its_lexicon(spark):
    # The insults are made up for the test.
    rows = [(i, prose(i, 60) + (" you grobnak! what a FLURBIST" if i % 4 == 0 else " you and me")) for i in range(1200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = docs.where("doc_id < 900").select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("label"))
    got = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels)).where("doc_id >= 900").collect()
    assert np.mean([(r.score >= 0.5) == (r.doc_id % 4 == 0) for r in got]) > 0.97


def test_each_round_of_co_training_adds_documents(spark, monkeypatch):
    # Made-up pages: good ones hold prose, poor ones mostly signs.
    rows = [(i, prose(i, 40) if i % 2 else "$ % 12 " * 20 + prose(i, 2), "ab"[i % 2], "x", 100) for i in range(2400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, n_chars long")
    labels = spark.createDataFrame([(i, i % 2) for i in range(800)], "doc_id long, label int")
    sizes, fit = [], co_training.fit_trees
    monkeypatch.setattr(co_training, "fit_trees", lambda x, y, **more: sizes.append(len(y)) or fit(x, y, **more))
    model = co_training.fit_co_training(docs, labels)
    assert sizes == [n for k in range(4) for n in [600 + 160 * k] * 2]
    assert all((r.score > 0.5) == r.doc_id % 2 for r in co_training.score_quality(docs, model).collect())


def test_monotone_trees_and_rising_calibration():
    r = np.random.default_rng(3)
    x = r.random((2000, 2))
    y = (x[:, 0] + 0.3 * np.sin(12 * x[:, 0]) + 0.2 * r.random(2000) > 0.6).astype(float)
    trees = boosting.fit_trees(x, y, {0: 1})
    line = trees.raw(np.stack([np.linspace(0, 1, 300), np.full(300, 0.4)], 1))
    assert (np.diff(line) >= -1e-9).all() and line[-1] > line[0]
    curve = boosting.fit_isotonic(trees.raw(x), y)
    assert (np.diff(curve.y) >= 0).all()


def test_repeated_text_in_texts_longer_than_a_block(spark):
    shared, long = prose(31, 300), prose(32, 150_000).replace("é", "e").replace("ü", "u")
    rows = [(1, f"{long[:500_000]}<{shared}>{long[500_000:]}"), (2, f"{prose(33, 50)}|{shared}"), (3, long[262_000:262_500]), (4, prose(34, 200))]
    got = {r.doc_id: r for r in repeated_text.remove_repeated_text(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    size = len(shared.encode())
    assert len(long) > 3 << 18 and got[4].n_removed == 0 and got[3].n_removed == len(rows[2][1].encode())
    assert got[2].n_removed == size and (got[1].n_removed, got[1].n_spans) == (size + got[3].n_removed, 2)


def test_languages_do_not_depend_on_neighbouring_texts():
    stock = [b"in", b"a", b"", None, b"the house", b"der stadt", b"xy z", b"\n", b"of"]
    alone = {t: sorted(language_id.gram_codes(b := Block([t]))[b.start[0] - 1:b.end[0]].tolist()) for t in stock}
    r = random.Random(8)
    for _ in range(50):
        texts = r.choices(stock, k=6)
        block = Block(texts)
        codes = language_id.gram_codes(block)
        assert [sorted(codes[a - 1:z].tolist()) for a, z in zip(block.start, block.end)] == [alone[t] for t in texts]


def test_items_with_other_numbers_are_no_leaks(spark):
    # Made-up exercises.
    item = "Tom has {} apples and buys {} more at the market. How many apples does Tom have in the end?"
    rows = [(1, item.format(26, 89)), (2, item.format(62, 98)), (3, "Well: " + item.format(26, 89).lower()), (4, item.format(26, 98))]
    found = decontamination.find_leaks(spark.createDataFrame(rows, "doc_id long, text string"),
                                       spark.createDataFrame([(7, item.format(26, 89))], "item_id long, text string"))
    assert sorted(r.doc_id for r in found.collect()) == [1, 3]


def test_reworded_items_are_found(spark):
    """Invented items with a tenth to a fifth of the words replaced, left out or added."""
    r = random.Random(4)
    items = [(i, prose(5000 + i, 20 + i % 30)) for i in range(200)]
    rows = []
    for i, text in items:
        words = []
        for k, word in enumerate(text.split(" ")):
            change = r.random() * 6
            words += [] if change < 0.3 else [f"other{k}"] if change < 0.7 else [word, "indeed"] if change < 1 else [word]
        rows.append((i, f"{prose(7000 + i, 60)} {' '.join(words)} {prose(8000 + i, 60)}"))
    rows += [(1000 + i, prose(9000 + i, 150)) for i in range(100)]
    found = decontamination.find_leaks(spark.createDataFrame(rows, "doc_id long, text string"),
                                       spark.createDataFrame(items, "item_id long, text string")).collect()
    right = {x.doc_id for x in found if x.doc_id == x.item_id}
    print("reworded items found:", len(right), "others:", len(found) - len(right))
    assert len(right) >= 180 and len(found) == len(right)


def test_stages_keep_documents_without_an_id_and_one_row_of_each_id(spark, odd):
    rows = [(None, prose(1, 60)), (None, prose(2, 60)), (3, prose(3, 60)), (3, prose(3, 60)), (4, prose(3, 60)), (5, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"source": F.lit("s"), "n_chars": F.lit(1)})
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, odd)
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 0, 3, 5]
    mixed = corpus_pipeline.mix_sources(spark, kept, odd).collect()
    assert sorted((r.doc_id or 0) for r in mixed) == [0, 0, 3, 5] and {r.copy for r in mixed} == {1}
    for name, stage in corpus_pipeline.STAGES[1:3] + corpus_pipeline.STAGES[4:]:
        assert stage(spark, docs.limit(0), odd).count() == 0, name
