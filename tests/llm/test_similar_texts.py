"""The similarity join against a comparison of all pairs, on made-up texts."""

import random

import numpy as np
import pytest
from rows import ODD_TEXTS, documents

from evident.llm import similar_texts


def _set(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _components(sets, needed=(80, 100)):
    first = list(range(len(sets)))
    for a, x in enumerate(sets):
        for b in range(a):
            y = sets[b]
            if x and y and needed[1] * len(x & y) >= needed[0] * len(x | y) and first[a] != first[b]:
                old, new = max(first[a], first[b]), min(first[a], first[b])
                first = [new if f == old else f for f in first]
    return first


def _texts(draw, n):
    """Texts with copies that differ in some words, and passages that many share."""
    words = [f"w{i}" for i in range(400)]
    passage = draw.choices(words, k=40)
    texts = []
    for _ in range(n):
        if texts and draw.random() < 0.6:
            new = draw.choice(texts[-40:]).split()
            for _ in range(draw.randint(0, 6)):
                new[draw.randrange(len(new))] = draw.choice(words)
        else:
            new = draw.choices(words, k=draw.randint(1, 160)) + passage * draw.randint(0, 1)
        texts.append(" ".join(new))
    return texts


@pytest.mark.parametrize("changes", [{}, {"CROWDED": 5, "JOINED": 2000}])
def test_groups_equal_those_of_all_pairs(spark, monkeypatch, changes):
    for name, value in changes.items():
        monkeypatch.setattr(similar_texts, name, value)
    texts = _texts(random.Random(11), 500) + ODD_TEXTS
    texts += [t.upper() for t in texts[:5]]
    docs = documents(spark, texts).repartition(5)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_texts.similar_groups(docs).collect()}
    sets = [_set(t) for t in texts]
    assert [got[i] for i in range(len(texts))] == list(zip(map(len, sets), _components(sets)))


def test_the_index_links_what_all_pairs_link():
    draw = random.Random(12)
    sets = []
    for _ in range(400):
        near = set(draw.choice(sets)) if sets and draw.random() < 0.7 else set(draw.sample(range(300), draw.randint(1, 60)))
        sets.append(near ^ set(draw.sample(range(300), draw.randint(0, 5))) or {1})
    elements = np.concatenate([sorted(s) for s in sets]).astype(np.uint64)
    root = similar_texts.linked_sets(elements, np.array(list(map(len, sets))))
    assert root.tolist() == _components(sets)


def test_rows_without_id_and_repeated_rows(spark):
    rows = [(None, "a b c d e f"), (None, "a b c d e f"), (3, "A b c d e f"), (3, "A b c d e f"), (3, "x"), (None, "y"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = [(r.doc_id, r.component_id) for r in similar_texts.similar_groups(docs).collect()]
    assert sorted(found, key=str) == sorted([(None, 3)] * 2 + [(3, 3)] * 3 + [(None, None)] * 2, key=str)
    assert similar_texts.similar_groups(docs.where("false")).count() == 0
