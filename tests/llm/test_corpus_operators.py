"""Operators that compare documents or learn from them, on made-up rows."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from rows import ODD_TEXTS, documents

from evident.llm import decontamination, language, quality_model, repeated_text, sharding, simhash


def _sets(n, links):
    first = list(range(n))
    for a, b in links:
        a, b = first[a], first[b]
        first = [min(a, b) if f in (a, b) else f for f in first]
    return first


@pytest.mark.parametrize("group", [simhash.GROUP, 3])
def test_trie_join_links_what_brute_force_links(spark, group):
    draw = np.random.default_rng(0)
    keys = set(draw.integers(0, 2**63, 150).tolist())
    for key in list(keys)[:60]:
        for _ in range(3):
            for bit in draw.integers(0, 63, 3).tolist():
                key ^= 1 << bit
            keys.add(key)
    keys = np.array(sorted(keys))
    near = np.argwhere(np.bitwise_count(keys[:, None] ^ keys) <= 3)
    want = _sets(len(keys), near.tolist())
    prints = spark.createDataFrame([(k,) for k in keys.tolist()], "print long")
    roots = {r.node: r.root for r in simhash.component_roots(simhash.linked_prints(prints, 3, group)).collect()}
    got = [roots.get(k, k) for k in keys.tolist()]
    assert len(set(zip(want, got))) == len(set(want)) == len(set(got))


def test_near_duplicates_keep_one_of_each_group(spark):
    text = " ".join(f"word{i}" for i in range(400))
    docs = documents(spark, [text, text.upper(), text + " more", "quite another text " * 3, None, ""])
    groups = {r.doc_id: r.component_id for r in simhash.near_duplicate_groups(docs).collect()}
    assert groups == {0: 0, 1: 0, 2: 0, 3: 3, 4: 4, 5: 4}
    kept = simhash.without_near_duplicates(docs.unionByName(docs))
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [0, 3, 4]
    assert simhash.near_duplicate_groups(docs.where("false")).count() == 0


def _without_repeats(texts, length=200):
    data = [(t or "").encode() for t in texts]
    seen = {}
    for t in data:
        for i in range(len(t) - length + 1):
            seen[t[i : i + length]] = seen.get(t[i : i + length], 0) + 1
    kept = []
    for t in data:
        gone = np.zeros(len(t) + 1, bool)
        for i in range(len(t) - length + 1):
            if seen[t[i : i + length]] > 1:
                gone[i : i + length] = True
        kept.append((bytes(b for b, g in zip(t, gone) if not g), int((gone[1:] < gone[:-1]).sum())))
    return kept


@pytest.mark.parametrize("crowded", [repeated_text.CROWDED, 2])
def test_repeated_passages_equal_brute_force(spark, monkeypatch, crowded):
    monkeypatch.setattr(repeated_text, "CROWDED", crowded)
    draw = random.Random(5)
    parts = ["".join(draw.choices("abcdefgh é", k=draw.randint(150, 700))) for _ in range(12)] + ["a" * 450, "ab" * 230, "x" * 199]
    texts = ["".join(draw.choice(parts)[draw.randint(0, 60) :] for _ in range(draw.randint(0, 4))) for _ in range(120)] + [None, "", "😀" * 99]
    got = {r.doc_id: (bytes(r.kept), r.n_spans) for r in repeated_text.without_repeated_text(documents(spark, texts)).collect()}
    assert [got[i] for i in range(len(texts))] == _without_repeats(texts)


def test_suffixes_that_share_only_one_hash_do_not_match():
    index = repeated_text.SuffixIndex()
    index.add(np.array([[5, 5, 7], [1, 2, 3]], np.uint64))
    assert not index.twice.any()
    index.add(np.array([[7, 7], [4, 3]], np.uint64)[:, :1])
    assert not index.twice.any()
    index.add(np.array([[9, 7], [9, 4]], np.uint64))
    assert index.twice.tolist() == [False, False, False, True, False, True]


def test_rows_without_id_keep_their_own_text(spark):
    texts = spark.range(200_000).select(F.repeat(F.sha2(F.col("id").cast("string"), 256), 2).alias("start"), F.sha2((-F.col("id")).cast("string"), 512).alias("end"))
    texts = texts.select(F.lit(None).cast("long").alias("doc_id"), F.concat("start", "end").alias("text")).withColumn("hash", F.hash("text"))
    alike = texts.join(texts.groupBy("hash").count().where("count > 1"), "hash").select("doc_id", "text").limit(2).collect()
    assert len(alike) == 2  # different texts of equal 32-bit hashes
    # A copy of the first within another text takes it away, and leaves the second as it is.
    docs = spark.createDataFrame([*alike, (1, alike[0].text + "z")], "doc_id long, text string")
    kept = [bytes(r.kept).decode() for r in repeated_text.without_repeated_text(docs).collect()]
    assert sorted(kept) == ["", alike[1].text, "z"]


def test_benchmark_questions_are_found_with_other_values(spark):
    # Made-up questions.
    question = "If {0} has {1} apples and buys {2} kg of pears from {3} in Paris then how much is it?"
    docs = documents(spark, [
        "Now. " + question.format("Anna", 3, 4, "Anna"), question.format("Lea", 7, 9, "Lea"), question.format("Bob", 7, 9, "Carl"), None, "a short one",
    ])
    items = spark.createDataFrame([(9, question.format("Anna", 3, 4, "Anna")), (8, None), (7, "short one")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.verbatim for r in decontamination.benchmark_matches(docs, items).collect()}
    assert found == {(0, 9): True, (1, 9): False, (4, 7): True}
    assert {r.doc_id for r in decontamination.without_benchmark(docs, items).collect()} == {2, 3}
    assert decontamination.benchmark_matches(docs, items.where("false")).count() == 0


def _matches(spark, texts, items):
    docs, items = documents(spark, texts), spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    return {(r.doc_id, r.item_id): r.verbatim for r in decontamination.benchmark_matches(docs, items).collect()}


def test_short_and_number_heavy_questions_are_found_as_a_whole(spark):
    # Made-up questions.
    numbers = "What is 1 plus 2 plus 3 plus 4 plus 5 plus 6?"
    texts = ["What is the weather like?", "Well, what is 15 plus 27? I know.", "What is 16 plus 27?", "So what is 1 plus 2 plus 8 plus 9?", numbers]
    assert _matches(spark, texts, ["What is 15 plus 27?", numbers]) == {(1, 0): True, (4, 1): True}


def test_names_that_begin_sentences_can_be_replaced(spark):
    # Made-up questions.
    question = "{0} has 5 apples. {0} buys 3 more apples. How many apples does {0} have?"
    married = "Yesterday Mr. {0} sold some old books. {0} wants to buy a new car. What does it cost?"
    texts = [question.format("Lisa"), "Then " + question.format("Tom"), married.format("Jones"), "the weather is fine. " * 5]
    assert _matches(spark, texts, [question.format("Tom"), married.format("Smith")]) == {(0, 0): False, (1, 0): True, (2, 1): False}


def test_words_that_begin_sentences_are_read_both_ways_in_all_combinations():
    templates = decontamination.Templates()

    def hashes(text):
        return {h for _, found, _ in templates.template(text).windows(8) for h in found.tolist()}

    # The second text joins the sentences of the first and has another name.
    assert hashes("Tom has some apples. How many are left?") & hashes("and Lisa has some apples, how many are left?")
    assert not hashes("Tom has some apples. How many are left?") & hashes("and Lisa has some apples, who knows what is left?")


def test_one_changed_value_does_not_hide_the_rest_of_a_question(spark):
    # Made-up questions.
    fruit = "If you pick {0} apples and then {1} pears how much fruit do you have in the end?"
    people = "When Anna went to the market with 3 baskets she met {0} who had 3 more and was on the way home."
    texts = [fruit.format(4, 5), fruit.format(3, 4), people.format("Carl"), people.format("Anna").replace("3 more", "4 more")]
    assert _matches(spark, texts, [fruit.format(3, 3), people.format("Anna")]) == {(0, 0): False, (1, 0): False, (2, 1): False, (3, 1): False}


def test_shards_have_gapless_slots_and_grow_into_the_new_one(spark):
    docs = documents(spark, ODD_TEXTS + ["t"] * 3000)
    rows = sharding.sharded(docs, [1.0, 1.0, 2.0]).toPandas()
    for _, slots in rows.groupby("shard").slot:
        assert sorted(slots) == list(range(len(slots)))
    moved = rows[rows.shard != rows.grown_shard]
    assert set(moved.grown_shard) == {3} and 0.1 < len(moved) / len(rows) < 0.3
    assert 0.45 < (rows.shard == 2).mean() < 0.55
    slots = sharding.with_slots(spark.range(1000).select("id", F.lit(0).alias("shard")), "id", block_rows=30).toPandas().slot
    assert sorted(slots) == list(range(1000))


def test_quality_and_language_are_learned_and_odd_texts_scored(spark):
    draw = random.Random(6)
    sets = {"aa": ["la", "le", "mo", "ni"], "bb": ["kr", "st", "gr", "ux"]}
    rows = []
    for i in range(600):
        lang = draw.choice(list(sets))
        text = " ".join("".join(draw.choices(sets[lang], k=3)) for _ in range(40))
        good = draw.random() < 0.6
        rows.append((i, text if good else text.upper().replace(" ", "!! "), lang, int(good)))
    rows += [(1000 + i, text, None, None) for i, text in enumerate(ODD_TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int")
    held_out = F.col("doc_id") % 3 == 1
    scores = {r.doc_id: r for r in quality_model.quality_scores(docs.drop("quality"), docs.select("doc_id", "quality"), held_out).collect()}
    langs = {r.doc_id: r for r in language.predicted_languages(docs, held_out).collect()}
    tested = [r for r in rows if r[0] % 3 == 1 and r[2]]
    assert np.mean([scores[i].predicted == quality for i, _, _, quality in tested]) > 0.97
    assert np.mean([langs[i].lang_pred == lang for i, _, lang, _ in tested]) > 0.97
    assert all(0 <= r.score <= 1 for r in [*scores.values(), *langs.values()]) and len(scores) == len(langs) == len(rows)
    assert langs[1000].lang_pred == langs[1002].lang_pred == "und"
    nothing = docs.where("false")
    assert quality_model.quality_scores(nothing, nothing, held_out).count() == language.predicted_languages(nothing, held_out).count() == 0


def test_rare_languages_are_learned_from_all_their_rows(spark):
    draw = random.Random(8)
    sets = {"aa": ["la", "le", "mo", "ni"], "bb": ["kr", "st", "gr", "ux"], "cc": ["pa", "zo", "vi", "du"]}
    langs = ["aa", "bb"] * 2000 + ["cc"] * 80
    rows = [(i, " ".join("".join(draw.choices(sets[lang], k=3)) for _ in range(20)), lang) for i, lang in enumerate(langs)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = language.predicted_languages(docs, F.col("doc_id") % 4 == 1, fitted_rows=15).where("held_out").collect()
    assert np.mean([r.lang_pred == "cc" for r in found if langs[r.doc_id] == "cc"]) > 0.9
    assert np.mean([r.lang_pred == langs[r.doc_id] for r in found]) > 0.97


def test_numbers_written_as_words_can_be_replaced(spark):
    # Made-up questions.
    question = "If you pick {0} apples and then {1} pears how much fruit do you have in the end?"
    texts = [question.format("twenty-five", "Six"), question.format(7, 9), question.format("some", "more")]
    assert _matches(spark, texts, [question.format("three", "four")]) == {(0, 0): False, (1, 0): False}


def test_a_phrase_of_many_questions_and_documents_pairs_none_of_them(spark):
    phrase = "read the following text with care and then answer the question below"

    def texts(kind):
        own = F.transform(F.sequence(F.lit(0), F.lit(30)), lambda i: F.translate(F.concat(F.lit(kind), F.col("id"), F.lit("x"), i), "0123456789", "abcdefghij"))
        return spark.range(1000).select("id", F.concat(F.lit(phrase + " "), F.array_join(own, " ")).alias("text"))

    items = decontamination._windows(texts("q")).withColumnRenamed("id", "item_id")
    found = decontamination._windows(texts("d")).withColumnRenamed("id", "doc_id")
    assert found.join(items, ["length", "window"]).count() > 1_000_000
    assert decontamination._candidates(found, items, decontamination.MIN_SHARE).count() == 0
    own = items.where("item_id < 3").withColumnRenamed("item_id", "doc_id")
    assert {tuple(r) for r in decontamination._candidates(own, items, decontamination.MIN_SHARE).collect()} == {(i, i) for i in range(3)}


def _share_by_brute_force(text, item, size=8):
    """The share of the item's windows in ``text``, for texts in lower case without units, and whether all are word for word."""

    def read(words):
        slots = ["<num>" if w.isdigit() else w for w in words]
        return {tuple(words)} | ({tuple(slots)} if size - slots.count("<num>") >= decontamination.MIN_LITERAL else set())

    def windows(t):
        return [t.split()[i : i + size] for i in range(len(t.split()) - size + 1)]

    have = set().union(*map(read, windows(text)))
    found = [w for w in windows(item) if read(w) & have]
    return len(found) / len(windows(item)), all(tuple(w) in have and w in windows(text) for w in found)


@pytest.mark.parametrize("min_share", [0.1, 0.5, 0.7, 1.0])
def test_matches_equal_brute_force(spark, min_share):
    draw = random.Random(11)
    parts = [" ".join(draw.choice(["red", "blue", "tree", "bird", "sings", "loud", "3", "47"]) for _ in range(draw.randint(6, 14))) for _ in range(9)]

    def text():
        chosen = " ".join(draw.choices(parts, k=draw.randint(2, 5)))
        return " ".join(draw.choice("123456") if w.isdigit() and draw.random() < 0.3 else w for w in chosen.split())

    texts, items = [text() for _ in range(60)], [text() for _ in range(40)]
    want = {(d, i): r for d, t in enumerate(texts) for i, q in enumerate(items) if (r := _share_by_brute_force(t, q))[0] >= min_share}
    table = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = decontamination.benchmark_matches(documents(spark, texts), table, min_share=min_share).collect()
    assert {(r.doc_id, r.item_id): (r.share, r.verbatim) for r in got} == want and want


def test_rows_without_id_are_judged_by_their_own_text(spark):
    # Made-up question.
    question = "how many red apples are left on the table when two of them roll off?"
    docs = spark.createDataFrame([(None, question), (None, "a clean text"), (1, question), (1, "another clean text"), (None, None)], "doc_id long, text string")
    items = spark.createDataFrame([(5, question)], "item_id long, text string")
    kept = decontamination.without_benchmark(docs, items)
    assert sorted(map(str, (r.text for r in kept.collect()))) == ["None", "a clean text", "another clean text"]
    found = decontamination.benchmark_matches(docs, items).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(None, 5), (1, 5)}
    assert decontamination.benchmark_matches(docs.where("false"), items).isEmpty()
