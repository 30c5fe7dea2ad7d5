"""Mining phrases whose words occur together more often than apart.

Phrases are counted in stripes: each prefix of one to three words keys a counter
of the words that follow it.  Tasks count the stripes of their texts, and the
stripes of a prefix are merged word by word.  A merged stripe tells how often its
prefix occurs, which longer phrases it begins, and how often the most frequent of
them occurs.

A phrase can only be frequent if the phrases within it are.  Before longer
prefixes are counted, the frequent phrases found so far are therefore marked in a
bitmap of fixed size, and only their stripes are sent.  A mark that stands for
several phrases lets more stripes through and changes no count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from evident.llm.batches import whole_groups
from evident.llm.marks import is_marked, marks
from evident.llm.storage import written

MOST_WORDS = 4
LEAST_COUNT = 30
TOP = 2000
SCALE = 2_000_000
# A phrase is left out if a longer one around it has this share, in percent, of its occurrences.
COVERED_PERCENT = 80

# The stripes of words with more than one in so many occurrences are cut in as many shares.
CROWDED = 1000
SHARES = 64
# Bytes of text that are counted at once.
SLICE = 4 << 20

BLANK, BREAK = 1, 2
KINDS = np.zeros(256, np.uint8)
KINDS[list(b" \t")] = BLANK
KINDS[list(b".,;:!?\n\v\f\r")] = BREAK
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
FACTOR = np.uint64(0x9E3779B97F4A7C15)

COUNTS = "lang string, prefix string, word string, n long"
# The following words are joined by blanks (null: none), their counts are 32-bit numbers.
STRIPES = "lang string, prefix string, share int, total long, words string, counts binary"


def split_words(texts: pa.StringArray) -> tuple[pa.DictionaryArray, np.ndarray, np.ndarray]:
    """The lower-case words of all texts, the piece of text and the row that each lies in."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32, len(texts) + 1, texts.offset * 4).astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    kinds = KINDS[data]
    # Words end at the ends of texts, too.
    inside = np.concatenate([[False], kinds == 0, [False]])
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | edge[:-1]))
    ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | edge[1:])) + 1
    bounds = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int32)
    letters = LOWER[data[kinds == 0]]
    words = pa.Array.from_buffers(pa.string(), len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(letters)])
    rows = np.searchsorted(offsets, starts, side="right") - 1
    pieces = np.searchsorted(np.flatnonzero(kinds == BREAK), starts) + rows
    return words.dictionary_encode(), pieces, rows


def _hashes(values: pa.Array) -> np.ndarray:
    return np.fromiter(map(xxh64_intdigest, values.to_pylist()), np.uint64, len(values))


def _further(hashes: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Hashes of phrases with one more word."""
    return (hashes ^ (hashes >> np.uint64(29))) * FACTOR + word


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of (lang, text) in slices of about equal size."""
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch.column("text")).to_numpy(zero_copy_only=False))
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            end = max(at + 1, int(np.searchsorted(ends, before + SLICE, side="right")))
            yield batch.slice(at, end - at)
            at = end


def word_counts(texts: DataFrame) -> DataFrame:
    """(lang, word, n) of every word in ``texts`` (lang, text)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _slices(batches):
            words, _, rows = split_words(part.column("text"))
            langs = part.column("lang").dictionary_encode()
            size = max(1, len(words.dictionary))
            found, n = np.unique(langs.indices.to_numpy()[rows].astype(np.int64) * size + words.indices.to_numpy(), return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [langs.dictionary.take(pa.array(found // size)), words.dictionary.take(pa.array(found % size)), pa.array(n)], ["lang", "word", "n"]
            )

    found = texts.mapInArrow(count, "lang string, word string, n long")
    return found.groupBy("lang", "word").agg(F.sum("n").alias("n"))


def phrase_hashes(phrases: DataFrame) -> DataFrame:
    """The hash of each of ``phrases`` (lang, phrase), all of as many words."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                hashes = _hashes(batch.column("lang"))
                for word in _hashes(pc.split_pattern(batch.column("phrase"), " ").flatten()).reshape(batch.num_rows, -1).T:
                    hashes = _further(hashes, word)
                yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64))], ["hash"])

    return phrases.select("lang", "phrase").mapInArrow(hashed, "hash long")


def partial_stripes(part: pa.RecordBatch, length: int, bits: np.ndarray, crowded: set[tuple[str, str]]) -> pa.RecordBatch:
    """The stripes of all prefixes of ``length`` words in some texts, as far as they can be frequent."""
    words, pieces, rows = split_words(part.column("text"))
    langs = part.column("lang").dictionary_encode()
    ids, size = words.indices.to_numpy().astype(np.int64), max(1, len(words.dictionary))
    hashes = _hashes(langs.dictionary)[langs.indices.to_numpy()[rows]]
    word_hashes = _hashes(words.dictionary)
    n = max(0, len(ids) - length + 1)
    hashes = hashes[:n]
    for k in range(length):
        hashes = _further(hashes, word_hashes[ids[k : n + k]])
    known = is_marked(bits, hashes) & (pieces[:n] == pieces[length - 1 : n + length - 1])
    at = np.flatnonzero(known)
    # A number for each prefix, and where it is found first.
    prefix = langs.indices.to_numpy()[rows[at]].astype(np.int64)
    for k in range(length):
        _, first, prefix, totals = np.unique(prefix * size + ids[at + k], return_index=True, return_inverse=True, return_counts=True)
    goes_on = np.append(known[1:], False)[at] & (pieces[np.minimum(at + length, len(ids) - 1)] == pieces[at])
    followed, total = np.unique(prefix[goes_on] * size + ids[at[goes_on] + length], return_counts=True)
    prefix, word = followed // size, followed % size
    # The stripe of a crowded word goes in shares, by the words that follow.
    begins = at[first] if len(at) else at
    leads = list(zip(langs.dictionary.take(langs.indices.take(pa.array(rows[begins]))).to_pylist(), words.dictionary.take(pa.array(ids[begins])).to_pylist()))
    large = np.fromiter((x in crowded for x in leads), bool, len(leads))
    share = np.where(large[prefix], (word_hashes[word] % np.uint64(SHARES)).astype(np.int64), 0)
    order = np.argsort(prefix * SHARES + share, kind="stable")
    stripe = (prefix * SHARES + share)[order]
    stripes = np.union1d(np.arange(len(begins)) * SHARES, stripe)
    bounds = np.append(np.searchsorted(stripe, stripes), len(stripe)).astype(np.int32)
    joined = pc.binary_join(pa.ListArray.from_arrays(pa.array(bounds), words.dictionary.take(pa.array(word[order]))), " ")
    owner = stripes // SHARES
    texts = [words.dictionary.take(pa.array(ids[begins[owner] + k])) for k in range(length)]
    return pa.RecordBatch.from_arrays(
        [
            langs.dictionary.take(langs.indices.take(pa.array(rows[begins[owner]]))),
            pc.binary_join_element_wise(*texts, " "),
            pa.array((stripes % SHARES).astype(np.int32)),
            pa.array(np.where(stripes % SHARES == 0, totals[owner], 0) if len(at) else stripes),
            pc.if_else(pc.equal(joined, ""), None, joined),
            pa.Array.from_buffers(pa.binary(), len(stripes), [None, pa.py_buffer(bounds * np.int32(4)), pa.py_buffer(total[order].astype("<i4"))]),
        ],
        ["lang", "prefix", "share", "total", "words", "counts"],
    )


def merged(stripes: DataFrame, least: int) -> DataFrame:
    """Stripes added up word by word, as rows of (lang, prefix, word, n).

    Following words with fewer than ``least`` occurrences are left out.  The row without a
    word has the occurrences of the prefix itself.
    """
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in whole_groups(batches, keys):
            total = part.filter(pc.greater(part["total"], 0)).group_by(["lang", "prefix"]).aggregate([("total", "sum")])  # in one share only
            words = pc.split_pattern(part["words"].combine_chunks(), " ")
            of = pc.list_parent_indices(words)
            n = np.frombuffer(b"".join(part["counts"].to_pylist()), "<i4").astype(np.int64)
            counts = pa.table(
                [part["lang"].take(of), part["prefix"].take(of), words.flatten(), pa.array(n)], ["lang", "prefix", "word", "n"]
            ).group_by(["lang", "prefix", "word"]).aggregate([("n", "sum")])
            counts = counts.filter(pc.greater_equal(counts["n_sum"], least))
            names = ["lang", "prefix", "word", "n"]
            yield from counts.select(["lang", "prefix", "word", "n_sum"]).rename_columns(names).to_batches()
            own = pa.table([total["lang"], total["prefix"], pa.nulls(total.num_rows, pa.string()), total["total_sum"]], names)
            yield from own.to_batches()

    keys = ["lang", "prefix", "share"]
    return stripes.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(add, COUNTS)


def phrase_stripes(texts: DataFrame, words: DataFrame, least: int = LEAST_COUNT, most_words: int = MOST_WORDS) -> DataFrame:
    """:func:`merged` stripes of all frequent prefixes in ``texts`` (lang, text), given their ``words`` (lang, word, n)."""
    spark = texts.sparkSession
    all_words = words.groupBy("lang").agg(F.sum("n").alias("all"))
    # At most CROWDED words of each language.
    crowded = {(r.lang, r.word) for r in words.join(all_words, "lang").where(F.col("n") * CROWDED > F.col("all")).select("lang", "word").collect()}
    frequent = words.where(F.col("n") >= least).select("lang", F.col("word").alias("phrase"))
    found = None
    for length in range(1, most_words):
        bits = spark.sparkContext.broadcast(marks(phrase_hashes(frequent)))

        def count(batches: Iterator[pa.RecordBatch], length: int = length, bits=bits) -> Iterator[pa.RecordBatch]:
            for part in _slices(batches):
                yield partial_stripes(part, length, bits.value, crowded)

        stripes = written(merged(texts.mapInArrow(count, STRIPES), least))
        frequent = stripes.where("word IS NOT NULL").select("lang", F.concat_ws(" ", "prefix", "word").alias("phrase"))
        found = stripes if found is None else found.unionByName(stripes)
    return found


def collocations(docs: DataFrame, least: int = LEAST_COUNT, top: int = TOP, most_words: int = MOST_WORDS) -> DataFrame:
    """The ``top`` phrases of each language in ``docs``.

    ``docs`` has lang (null: 'und') and text; other columns are left out.  Phrases
    have two to ``most_words`` words, lie between two punctuation marks or line
    breaks, and occur ``least`` times.  The score of a phrase compares its
    occurrences with those of its parts, where it is cut at its weakest point.
    Phrases that mostly occur within a longer one are left out.

    Returns lang, rank (from 1), phrase, a (its occurrences), l and r (those of its
    parts), n (all words of the language) and score.  Null and empty texts add
    nothing; repeated rows count as often as they come; equal scores are ordered by
    occurrences, then by the phrase.
    """
    texts = docs.where("text IS NOT NULL").select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    words = written(word_counts(texts))
    stripes = phrase_stripes(texts, words, least, most_words)
    phrases = stripes.where("word IS NOT NULL").select("lang", F.concat_ws(" ", "prefix", "word").alias("phrase"), F.col("n").alias("a"))
    scored = written(_scored(phrases, stripes.where("word IS NULL").select("lang", F.col("prefix").alias("part"), "n")))
    # The most frequent phrase with one word more, behind or in front.
    longer = stripes.where("word IS NOT NULL").select("lang", F.col("prefix").alias("phrase"), "n").unionByName(
        phrases.select("lang", F.substring_index("phrase", " ", -1).alias("last"), "phrase", "a")
        .select("lang", F.expr("substring(phrase, instr(phrase, ' ') + 1)").alias("phrase"), F.col("a").alias("n"))
    )
    longest = longer.groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    kept = scored.join(longest, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (F.col("longer").cast("decimal(20,0)") * 100 < F.col("a").cast("decimal(20,0)") * COVERED_PERCENT)
    )
    order = [F.col("score").desc(), F.col("a").desc(), F.col("phrase")]
    # The best of each share first, so that no task sorts all phrases of a language.
    share = F.pmod(F.xxhash64("phrase"), F.lit(SHARES))
    best = kept.withColumn("share", share).withColumn("rank", F.row_number().over(Window.partitionBy("lang", "share").orderBy(*order))).where(F.col("rank") <= top)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= top)
    return ranked.join(words.groupBy("lang").agg(F.sum("n").alias("n")), "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def _scored(phrases: DataFrame, parts: DataFrame) -> DataFrame:
    """``phrases`` (lang, phrase, a) with the lowest score over all places where they can be cut."""
    words = F.split("phrase", " ", -1)
    cuts = phrases.select("lang", "phrase", "a", words.alias("w"), F.explode(F.sequence(F.lit(1), F.size(words) - 1)).alias("k")).select(
        "lang", "phrase", "a", "k",
        F.array_join(F.slice("w", 1, F.col("k")), " ").alias("head"),
        F.array_join(F.slice("w", F.col("k") + 1, F.size("w")), " ").alias("tail"),
    )
    heads = parts.select("lang", F.col("part").alias("head"), F.col("n").alias("l"))
    tails = parts.select("lang", F.col("part").alias("tail"), F.col("n").alias("r"))
    joined = cuts.join(heads, ["lang", "head"]).join(tails, ["lang", "tail"])
    score = F.expr(f"(CAST(a AS DECIMAL(20,0)) * {SCALE}) DIV (CAST(l AS DECIMAL(20,0)) + CAST(r AS DECIMAL(20,0)))")
    lowest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    return joined.groupBy("lang", "phrase", "a").agg(lowest).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Phrases of each language in the whole table ``documents``."""
    return collocations(spark.read.parquet(f"{folder}/documents.parquet"))
