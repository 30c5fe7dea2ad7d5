"""The whole corpus pipeline on a made-up corpus."""

import random
from pathlib import Path

import corpus_pipeline
from rows import ODD_TEXTS

from evident.session import require_checkpoint_dir


def _tables(spark):
    return set(Path(require_checkpoint_dir(spark).removeprefix("file:"), "tables").glob("*"))


def test_pipeline_keeps_clean_documents_and_drops_the_rest(spark, tmp_path):
    draw = random.Random(13)
    words = ["".join(draw.choices("abcdefghij", k=5)) for _ in range(4000)]
    usual = [" ".join(draw.sample(words, 80)).capitalize() + "." for _ in range(150)]
    # Made-up question and address.
    question = "If Anna has 3 apples and buys 4 kg of pears from the market in town then how much fruit is it?"
    texts = [*usual, usual[0], usual[1].replace(words[0], words[1]) + " more", usual[2] + " " + question, usual[3] + " Write to a.b@example.org", *ODD_TEXTS]
    rows = [(i, t, "en", "web", len(t or ""), "own") for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, kept string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    before = _tables(spark)
    encoded = corpus_pipeline.run(spark, str(tmp_path))
    assert len(_tables(spark) - before) == 1  # what the last stage reads
    # The tokenizer keeps lower-case letters, and marks the ends of words.
    decoded = {r.doc_id: r.decoded.replace("</w>", "").replace(" ", "") for r in encoded.collect()}
    assert set(range(4, 150)) <= set(decoded) and decoded[5] == usual[5].lower().replace(" ", "")
    assert 150 not in decoded and 152 not in decoded
    assert not any("example.org" in t for t in decoded.values())
    assert not set(range(154, 154 + len(ODD_TEXTS))) & set(decoded)
