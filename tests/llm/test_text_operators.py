"""Encoding, chat formatting, rules and personal data against plain Python versions on made-up rows."""

import hashlib
import random
import re
import time

import numpy as np
import pyarrow as pa
import pytest
from rows import ODD_TEXTS, documents
from tokenizers import Tokenizer

from evident.llm import bpe, chat, personal_data, quality_rules


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(bpe.word_tokenizer_file())


def test_encoding_equals_the_tokenizer_library(spark, tokenizer):
    draw = random.Random(1)
    signs = "aAbé ñ́İß'sdll12٣\x1c\x85　\n!%ﬁ漢😀Σς\u0000"
    texts = ODD_TEXTS + ["".join(draw.choices(signs, k=draw.randint(0, 30))) for _ in range(500)] + ["so <|endoftext|> it"]
    got = {r.doc_id: r for r in bpe.encode_documents(documents(spark, texts), bpe.word_tokenizer_file()).collect()}
    for i, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(bytes(got[i].token_ids), "<u4").tolist() == ids and got[i].n_tokens == len(ids)
        assert got[i].decoded == tokenizer.decode(ids, skip_special_tokens=False)


def test_conversations_are_read_back_exactly(spark):
    draw = random.Random(2)
    # Made-up chat turns full of control strings.
    parts = ["\\", "<turn>", "</turn>", "\n", "a", "é", "<turn>user\n", "\n</turn>\n"]
    rows = [(draw.randint(0, 9), i, draw.choice(["user", "assistant", None]), "".join(draw.choices(parts, k=draw.randint(0, 6)))) for i in range(400)]
    rows += [(50, None, "user", None), (50, 1, "assistant", "twice"), (50, 1, "assistant", "twice")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in chat.conversation_contents(chat.formatted_conversations(turns)).collect()}
    said = {}
    for conv, _, role, text in rows:
        said.setdefault(conv, []).append((role or "", text or ""))
    assert set(got) == set(said)
    for conv, parts in said.items():
        assert got[conv].turns == "".join(f"{role}\n{text}\n" for role, text in parts)
        assert got[conv].loss == "".join(text for role, text in parts if role == "assistant")
    assert chat.formatted_conversations(turns.where("false")).count() == 0


def test_turns_copied_in_small_pieces_give_the_same_texts(monkeypatch):
    # Made-up turns, empty ones among them.
    texts = ["", "Good morning", "", "é" * 30, "x", ""]
    turns = pa.table({"conv_id": pa.array([1, 1, 1, 2, 2, None], pa.int64()), "role": ["user", "assistant"] * 3, "text": texts})
    at_once = chat.assembled(turns)
    for size in (1, 7, 64):
        monkeypatch.setattr(chat, "COPIED", size)
        assert chat.assembled(turns).equals(at_once)


def _counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    places = {}
    for i in range(len(words) - 7):
        places.setdefault(tuple(words[i : i + 8]), []).append(i)
    repeated = {i + k for found in places.values() if len(found) > 1 for i in found for k in range(8)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    joined = "".join(words)
    return len(words), len(joined), sum(c in "#*$%&|<>" for c in joined), len(lines) - len(set(lines)), len(repeated)


def test_rule_counts_equal_a_plain_version(spark):
    draw = random.Random(3)
    texts = ODD_TEXTS + [" ".join(draw.choices(["a", "b", "c\n", "<d>", "é\n"], k=draw.randint(0, 60))) for _ in range(200)]
    for r in quality_rules.quality_verdicts(documents(spark, texts)).collect():
        assert tuple(r[c] for c in quality_rules.COUNTS) == _counts(texts[r.doc_id])
        assert r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words)


def test_unusual_texts_fail_and_usual_ones_pass(spark):
    draw = random.Random(4)
    words = ["".join(draw.choices("abcdefghij", k=5)) for _ in range(3000)]
    usual = [" ".join(draw.sample(words, 60)).capitalize() + "." for _ in range(150)]
    docs = documents(spark, [*usual, usual[0].upper(), usual[1].replace(" ", "### "), None])
    kept = quality_rules.passing_documents(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(range(150))
    assert quality_rules.passing_documents(docs.where("false")).count() == 0


def test_much_junk_in_a_source_does_not_lift_its_limits(spark):
    draw = random.Random(7)
    words = ["".join(draw.choices("abcdefghij", k=5)) for _ in range(3000)]
    texts = [" ".join(draw.sample(words, 60)).capitalize() + "." for _ in range(300)]
    docs = documents(spark, [t.upper() if i < 120 else t for i, t in enumerate(texts)])
    assert {r.doc_id for r in quality_rules.passing_documents(docs).collect()} == set(range(120, 300))


PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _passes(kind, match):
    digits = re.sub("[^0-9]", "", match)
    luhn = sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0
    return {
        "email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in match.split(".")),
        "card": 13 <= len(digits) <= 19 and luhn, "phone": 9 <= len(digits) <= 15,
    }[kind]


def test_fixed_patterns_equal_plain_ones(spark):
    draw = random.Random(5)
    # Made-up identifiers, whole and in pieces.
    parts = ["1", "25", "255", ".", "-", " ", "+", "(", "@", "a", "b.c", "_", "é", "😀", "4111 1111 1111 1111", "a@b.c", "1.2.3.4", "+49 30 1234567"]
    texts = ODD_TEXTS + ["".join(draw.choices(parts, k=draw.randint(0, 25))) for _ in range(2000)]
    for r in personal_data.personal_data(documents(spark, texts)).collect():
        found = [f"{k}:{m.start()}:{m.end()}" for k, p in PLAIN.items() for m in re.finditer(p, texts[r.doc_id] or "") if _passes(k, m[0])]
        assert r.base_sha256 == hashlib.sha256(",".join(found).encode()).hexdigest()
        assert set(found) <= set(r.spans.split(","))


def test_context_discovers_and_masks_other_identifiers(spark):
    # Made-up phone numbers.
    texts = [f"Hello, my contact number: +1 555 010 0{i:03d} thanks" for i in range(10)] + ["so my contact number: 555-010-0999, bye", None]
    docs = documents(spark, texts)
    masked = {r.doc_id: r.text for r in personal_data.without_personal_data(docs).collect()}
    assert masked[3] == "Hello, my contact number: [PHONE] thanks"
    assert masked[10] == "so my contact number: [PHONE], bye"
    assert masked[11] is None


@pytest.mark.parametrize("number", ["555 010 0999", "(555) 010-0999", "(555) 010 0999", "GB00 TEST 0000 1234 5678 90", "FR00 2004 1010 0505 0001 3M02 606"])
def test_context_discovers_identifiers_written_in_groups(spark, number):
    # Made-up phone and account numbers.
    texts = [f"Hello, my contact number: +1 555 010 0{i:03d} thanks" for i in range(10)]
    texts += [f"so my contact number: {number}, bye", f"my contact number: {number} 192.0.2.1", "my contact number: 12345 192.0.2.1"]
    masked = {r.doc_id: r.text for r in personal_data.without_personal_data(documents(spark, texts)).collect()}
    assert masked[10] == "so my contact number: [PHONE], bye"
    assert masked[11] == masked[12] == "my contact number: [PHONE] [IP]"


def test_many_matches_in_one_text_take_time_in_proportion(spark):
    # Made-up addresses.
    def seconds(n):
        texts = [" ".join(f"write to us user{i}@example.org or 10.0.{i % 256}.7;" for i in range(n))]
        start = time.time()
        (masked,) = personal_data.without_personal_data(documents(spark, texts)).collect()
        assert masked.text == " ".join(["write to us [EMAIL] or [IP];"] * n)
        return time.time() - start

    seconds(10)
    assert seconds(20_000) < 3.5 * seconds(10_000) + 5


def test_patterns_are_two_whole_words(spark):
    # Made-up phone numbers behind words that end alike.
    long = "x" * 80
    texts = [f"Hello, contact a{long} +1 555 010 0{i:03d} thanks" for i in range(10)] + [f"so contact b{long} 555-010-0999, bye", f"so contact a{long} 555-010-0999, bye"]
    masked = {r.doc_id: r.text for r in personal_data.without_personal_data(documents(spark, texts)).collect()}
    assert masked[10] == texts[10] and masked[11] == f"so contact a{long} [PHONE], bye"
