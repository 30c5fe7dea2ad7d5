"""Collocations against a plain count of all phrases, on made-up texts."""

import random
import re
from collections import Counter

import pytest
from rows import ODD_TEXTS

from evident.llm import phrases


def _plain(rows, least, top):
    counts, words = {}, Counter()
    for lang, text in rows:
        found = counts.setdefault(lang or "und", Counter())
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            w = re.findall(r"[^\x20\x09]+", piece)
            words[lang or "und"] += len(w)
            found.update(tuple(w[i : i + n]) for n in range(1, 5) for i in range(len(w) - n + 1))
    result = []
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        covered = {q[i:j] for q, b in frequent.items() for i in range(len(q)) for j in range(i + 2, len(q) + 1) if j - i < len(q) and 100 * b >= 80 * f[q[i:j]]}
        scored = []
        for p, a in frequent.items():
            score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            if p not in covered:
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            result.append((lang, rank, phrase.decode(), -a, left, right, words[lang], -score))
    return sorted(result)


@pytest.mark.parametrize("top", [2000, 7])
@pytest.mark.parametrize("crowded", [phrases.CROWDED, 10**9])
def test_collocations_equal_a_plain_count(spark, monkeypatch, top, crowded):
    monkeypatch.setattr(phrases, "CROWDED", crowded)
    monkeypatch.setattr(phrases, "SLICE", 500)
    draw = random.Random(9)
    words = ["New", "york", "a", "b", "é", "Été", "c\x1fd", "😀", "of", "the"]
    ends = [" ", " ", " ", " ", "  \t", ". ", ",", "\n", "\x0b", "!?"]
    rows = [(draw.choice(["en", "fr", None, "und"]), "".join(draw.choices(words, range(10, 0, -1))[0] + draw.choice(ends) for _ in range(draw.randint(0, 40)))) for _ in range(300)]
    rows += [("en", t) for t in ODD_TEXTS] + rows[:20]
    docs = spark.createDataFrame([(*r, "own", 1) for r in rows], "lang string, text string, phrase string, n int")
    got = [tuple(r) for r in phrases.collocations(docs.repartition(5), least=5, top=top).collect()]
    assert sorted(got) == _plain(rows, 5, top)


def test_shares_of_a_stripe_in_several_partitions_have_one_total(spark):
    rows = [("en", "a b", share, 7 * (share == 0), f"w{share}", b"\x05\0\0\0") for share in range(50)]
    stripes = spark.createDataFrame(rows, phrases.STRIPES)
    apart = phrases.merged(stripes.repartition(20, "share"), 1).repartition(3)
    assert [r.n for r in apart.where("word IS NULL").collect()] == [7] and apart.count() == 51


def test_no_phrases_without_texts(spark):
    docs = spark.createDataFrame([("en", None), (None, ""), ("en", " . ")], "lang string, text string")
    assert phrases.collocations(docs).count() == phrases.collocations(docs.where("false")).count() == 0
