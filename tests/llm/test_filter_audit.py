"""The filter audit against filters applied one after another in every order."""

import random
import re
from itertools import permutations

import numpy as np

from emporia.llm import queries
from emporia.llm.filter_audit import position_counts
from tests.llm.tables import folder_with


def failed(docs):
    """The filters that each row fails, by their definitions."""
    out = []
    for doc_id, text, _ in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {
            "A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)), "E": any(other < doc_id and (t or "") == text for other, t, _ in docs),
        }
        out.append({f for f, failing in fails.items() if failing})
    return out


def brute(docs, labels):
    fails, marks = failed(docs), {doc_id: (quality, toxic) for doc_id, quality, toxic in labels}
    out, shapley = {}, {}
    for part in {lang or "" for *_, lang in docs}:
        rows = [k for k, (*_, lang) in enumerate(docs) if (lang or "") == part]
        for order in map("".join, permutations("ABCDE")):
            left = rows
            for step, f in enumerate(order, 1):
                gone = [k for k in left if f in fails[k]]
                left = [k for k in left if f not in fails[k]]
                shapley[part, f] = shapley.get((part, f), 0) + len(gone)
                label = lambda n: sum(marks.get(docs[k][0], (None, None))[n] == 1 for k in gone)
                out[part, order, step] = [len(left), len(gone), sum(f in fails[k] for k in rows) - len(gone), sum(fails[k] == {f} for k in rows), label(0), label(1)]
    return {key: [*counts, shapley[key[0], key[1][key[2] - 1]]] for key, counts in out.items()}


def made_up_documents():
    random.seed(3)
    names = [f"word{k}" for k in range(400)]
    docs = []
    for k in range(150):
        words = random.choices(names[: random.choice([60, 400])], k=random.choice([5, 99, 100, 130, 300]))
        if random.random() < 0.3:
            words = [w.upper() for w in words]
        if random.random() < 0.3:
            words[0] += random.choice("#$%&*|")
        docs.append((k, random.choice([" ", "\n", "  "]).join(words), random.choice(["en", "de", None, ""])))
    docs += [(200 + k, docs[k % 7][1], "en") for k in range(40)]
    # Odd rows: null, empty and very long texts, characters outside ASCII, and a repeated row.
    return [*docs, (300, None, "en"), (301, "", "de"), (302, "Ä" * 10 + "A", "de"), (303, "long and longer " * 100_000, "en"), (5, *docs[5][1:])]


def test_counts_equal_filters_applied_in_turn(spark):
    docs = made_up_documents()
    labels = [(k, random.choice([0, 1, None]), random.choice([0, 1])) for k in range(0, 320, 2)]
    folder = folder_with(spark, documents=(docs, "doc_id long, text string, lang string"), labels=(labels, "doc_id long, quality int, toxic int"))
    rows = queries.filter_interaction_counts(spark, folder).collect()
    counted = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    got = {(r.part, r.filter_order, r.step): [r[c] for c in counted] for r in rows}
    assert len(rows) == len(got) == 3 * 600 and got == brute(docs, labels)


def test_empty_tables(spark):
    folder = folder_with(spark, documents=([], "doc_id long, text string, lang string"), labels=([], "doc_id long, quality int, toxic int"))
    assert queries.filter_interaction_counts(spark, folder).count() == 0


def test_position_counts():
    values = np.random.default_rng(1).integers(0, 1 << 32, 1000, np.uint32)
    for n in (0, 1, 2, 3, 7, 1000):
        assert position_counts(values[:n]).tolist() == [int((values[:n] >> np.uint32(k) & 1).sum()) for k in range(32)]
