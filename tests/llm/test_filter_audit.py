"""The audit of filters against a plain run of every order."""

import re
from itertools import permutations

import pytest

from terrapane.llm import filter_audit

SCHEMA = "doc_id long, text string, source string, part string, failed int"


def plain_failures(rows, labels):
    out = []
    for i, text, source, *_ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
                 "E": i is not None and any(j is not None and j < i and (t or "") == text for j, t, *_ in rows)}
        marks = [x for x in labels if x[0] == i and i is not None]
        out.append((source or "", {k for k, v in fails.items() if v}, any(x[1] == 1 for x in marks), any(x[2] == 1 for x in marks)))
    return out


@pytest.fixture(scope="module")
def rows():
    many = " ".join(f"wörd{k}" for k in range(220))
    texts = [many, many, many + " #", "Ab", "a " * 230, "a " * 230, None, "", "one | two", many.upper(), many + "\n", "A" + "é" * 49]
    rows = [(i, t, [None, "", "x", "y"][i % 4], "p", 9) for i, t in enumerate(texts * 3)]
    return rows + [(2, many + " #", "x", "p", 9), (None, many, "x", "p", 9), (None, many, None, "p", 9)]


def test_every_order_and_step_matches_a_plain_run(spark, rows):
    labels = [(i, i % 2, int(i % 3 == 0)) for i in range(30)] + [(1, 0, 1), (None, 1, 1), (4, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    failures = filter_audit.document_failures(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    got = filter_audit.audit_filters(failures, filter_audit.FILTERS, ("good", "toxic")).collect()
    plain, want, removals = plain_failures(rows, labels), {}, {}
    for part in {p[0] for p in plain}:
        for order in permutations("ABCDE"):
            left = [p for p in plain if p[0] == part]
            gone = []
            for step, f in enumerate(order, 1):
                out = [p for p in left if f in p[1]]
                left = [p for p in left if f not in p[1]]
                own = [p for p in plain if p[0] == part and p[1] == {f}]
                want[part, "".join(order), step] = (len(left), len(out), sum(f in p[1] for p in gone), len(own),
                                                    sum(p[2] for p in out), sum(p[3] for p in out))
                removals[part, f] = removals.get((part, f), 0) + len(out)
                gone += out
    assert len(got) == len(want) == 3 * 600
    for r in got:
        assert tuple(r)[3:9] == want[r.part, r.filter_order, r.step]
        assert r.shapley == removals[r.part, r.filter_order[r.step - 1]]


def test_no_documents_have_no_parts(spark):
    docs = spark.createDataFrame([], SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit_filters(filter_audit.document_failures(docs, labels), "ABCDE").count() == 0
