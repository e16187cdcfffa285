"""Boundary sets against sorted lists, and rewritten texts against a plain rule."""

import hashlib
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from terrapane.llm import boundary_set, fill_middle

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


@given(st.lists(st.tuples(st.integers(0, 300_000), st.integers(1, 9000), st.sampled_from([1, 2, 40])), max_size=8))
@settings(max_examples=60, deadline=None)
def test_select_returns_the_position_of_every_rank(ranges):
    places = np.unique(np.concatenate([np.arange(a, a + n * gap, gap) for a, n, gap in ranges] or [np.zeros(0, np.int64)]))
    assert (boundary_set.BoundarySet(places).select(np.arange(len(places))) == places).all()


@pytest.mark.parametrize("places, kind", [
    (np.arange(0, 60_000, 40), boundary_set.ArrayContainer), (np.arange(0, 60_000, 3), boundary_set.BitmapContainer),
    (np.arange(100, 50_000), boundary_set.RunContainer)])
def test_the_smallest_container_is_taken(places, kind):
    assert type(boundary_set.container(places)) is kind


def plain_rule(doc_id, text):
    text = text or ""
    units = UNIT.findall(text)
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k:8 * k + 8], 16) for k in range(4)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return len(units), "plain", None, None, text
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h[3] % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_rewritten_texts_match_the_plain_rule_and_can_be_restored(spark):
    shapes = [None, "", " ", "word", " \n\t", "two words", "  led by blanks", "ends in blanks \n\n", "é ü\x0b漢字 \x1f x",
              "has <M> inside", "<S", "P> <", "a\n" * 40, "x " * 50_000, "lang " + "é" * 400_000 + " end"]
    rows = [(i, shapes[i % len(shapes)], i, "old") for i in range(15 * 12)] + [(None, "no id here", 1, "old")] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, n int, form string").repartition(3)
    out = fill_middle.fill_in_middle(docs)
    assert out.columns == ["doc_id", "text", "n", "form", "prefix_chars", "middle_chars", "output"]
    got = out.withColumn("restored", fill_middle.restore_text(F.col("output"), F.col("form"))).collect()
    assert len(got) == len(rows) and {r.form for r in got} == {"plain", "psm", "spm"}
    for r in got:
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == plain_rule(r.doc_id, r.text)
        assert r.restored == (r.text or "")
    assert fill_middle.fill_in_middle(docs.limit(0)).count() == 0
