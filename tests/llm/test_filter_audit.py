"""Filter orders against applying the filters one after another in plain Python."""

from __future__ import annotations

import random
import re
from itertools import permutations

from odd_documents import documents, odd_documents

from curbside.llm import filter_audit

LABELS = "doc_id long, quality int, toxic int"


def applied(rows: list[tuple], labels: dict[int, tuple]) -> set[tuple]:
    """``rows``: doc_id, text and language."""
    fails = []
    for doc_id, text, lang in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        failed = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": doc_id is not None and any((t or "") == text and d is not None and d < doc_id for d, t, _ in rows),
        }
        fails.append((doc_id, lang or "", {name for name, failed in failed.items() if failed}))
    found = []
    for part in {lang for _, lang, _ in fails}:
        own = [(doc_id, failed) for doc_id, lang, failed in fails if lang == part]
        removed_by = dict.fromkeys("ABCDE", 0)
        steps = []
        for order in permutations("ABCDE"):
            left = own
            for step, name in enumerate(order, 1):
                removed = [doc_id for doc_id, failed in left if name in failed]
                redundant = sum(name in failed for _, failed in own) - sum(name in failed for _, failed in left)
                left = [(doc_id, failed) for doc_id, failed in left if name not in failed]
                removed_by[name] += len(removed)
                lost = [sum(labels.get(doc_id, (None, None))[k] == 1 for doc_id in removed) for k in (0, 1)]
                steps.append((part, "".join(order), step, len(left), len(removed), redundant, sum(failed == {name} for _, failed in own), *lost))
        found += [(*row, removed_by[row[1][row[2] - 1]]) for row in steps]
    return set(found)


def test_orders_equal_applied_filters(spark):
    draw = random.Random(2)
    rows = []
    for doc_id in range(120):
        words = [draw.choice(["tree", "Tree", "house#", "x"]) if draw.random() < 0.5 else f"w{draw.random()}" for _ in range(draw.choice([3, 250]))]
        text = draw.choice(["\t", " \n "]).join(words)
        rows.append((doc_id, draw.choice([text, text.lower(), "a common text", None, ""]), draw.choice(["en", "de", None, ""])))
    rows.append((None, "a common text", "en"))
    labels = {doc_id: (draw.choice([0, 1, None]), draw.choice([0, 1, None])) for doc_id in range(0, 120, 2)}
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = filter_audit.audit_filters(docs, spark.createDataFrame([(d, *own) for d, own in labels.items()], LABELS)).collect()
    assert {tuple(row) for row in found} == applied(rows, labels)
    assert len(found) == 600 * len({lang or "" for *_, lang in rows})


def test_odd_documents_count_once(spark):
    docs = odd_documents(spark, extra="part mask n good")
    labels = spark.createDataFrame([(4, 1, None), (4, 0, 1), (None, 1, 1)], LABELS)
    found = filter_audit.audit_filters(docs, labels).filter("step = 5").collect()
    removed = {(row.part, row.kept) for row in found}
    assert len(removed) == 2  # per language, what is left does not depend on the order
    assert filter_audit.audit_filters(documents(spark, []), labels).isEmpty()
