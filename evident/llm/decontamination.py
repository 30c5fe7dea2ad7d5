"""Finding benchmark questions in documents, also with other numbers and names.

Texts are turned into templates: numbers, units and names become typed
placeholders, all other words are kept in lower case.  Windows of words are
hashed, as they are written and as templates, and joined between documents and
benchmark.  Windows with few words besides placeholders say little and are only
hashed as they are written.  Where windows meet, the values behind the
placeholders are compared: a question with other names must replace each name
by the same one everywhere.  Documents and items are first paired by the rarest
windows of each item, so that a phrase which many of both have costs little.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from evident.llm.batches import cells, gathered
from evident.llm.storage import saved, written

WINDOW_WORDS = 8
# A document contains an item if it has at least this share of the item's windows.
MIN_SHARE = 0.5
# Words that must not be placeholders in a window that may have other values.
MIN_LITERAL = 4

# Units of measure and currency that are replaced by a placeholder.
UNITS = (
    "mm cm m km in ft yd mi mg g kg t oz lb lbs ml l s sec min h hr hrs kb mb gb tb w kw v hz "
    "inch inches foot feet yard yards mile miles meter meters metre metres gram grams kilogram kilograms pound pounds "
    "liter liters litre litres second seconds minute minutes hour hours day days week weeks month months year years "
    "cent cents dollar dollars euro euros percent degree degrees"
).split()
UNIT_SET = frozenset(UNITS)
# Numbers written as words; "second" is a unit.
NUMBER_WORDS = frozenset(
    (
        "zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen "
        "eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen"
    ).split()
)
NUMBER = regex.compile(r"\d+(?:[.,:/]\d+)*")
NUMBER_WITH_UNIT = regex.compile(rf"(<num>)(?:{'|'.join(UNITS)}|[%°$€£])$|^[$€£](<num>)")
EDGES = regex.compile(r"^[^\p{L}\p{N}$€£%°]+|[^\p{L}\p{N}$€£%°]+$")
SENTENCE_END = regex.compile(r"[.!?:][^\p{L}\p{N}]*$")

# Different words of a task whose templates are remembered.
REMEMBERED = 400_000
# The filter of benchmark windows takes 2 ** 27 bits (16 MB) at most, however large the benchmark is.
FILTER_BITS = 27
FACTOR = np.uint64(0x9E3779B97F4A7C15)
# Windows of a text that are hashed at once.
STRETCH = 1 << 14


def template_word(word: str) -> tuple[str, str]:
    """What stands for ``word`` in a template, and the value that was replaced if any."""
    bare = word if word.isalpha() else EDGES.sub("", word)
    if not bare.isalpha() and (numbered := NUMBER.sub("<num>", bare)) != bare:
        return NUMBER_WITH_UNIT.sub(lambda m: f"{m[1] or m[2]}<unit>", numbered.lower()), bare.lower()
    if bare.lower() in UNIT_SET:
        return "<unit>", bare.lower()
    if NUMBER_WORDS.issuperset(bare.lower().split("-")):
        return "<num>", bare.lower()
    if bare[:1].isupper() and bare[1:].islower():
        return "<name>", bare
    return bare.lower(), ""


# What is known of a word: it is a placeholder; it is a name unless it only begins a sentence; it ends a sentence.
OPEN, NAME, ENDS = 1, 2, 4


class Templates(dict):
    """Templates of texts.  Different words are numbered; tables have what is known of each number."""

    def __init__(self):
        super().__init__()
        self._forget()

    def _forget(self) -> None:
        self.clear()
        self._names: dict[int, str] = {}
        # Hashes of each word as it is written, and what its placeholder adds to that.
        self._exact, self._change, self._flags = array("Q"), array("Q"), bytearray()

    def __missing__(self, word: str) -> int:
        number = self[word] = len(self._flags)
        change = flags = 0
        if word.isalpha() and word.islower() and word not in UNIT_SET and word not in NUMBER_WORDS:
            exact = xxh64_intdigest(word)
        else:
            template, value = template_word(word)
            exact = xxh64_intdigest(value.lower() or template) if template else 0
            if value:
                change = (xxh64_intdigest(template) - exact) % (1 << 64)
                flags = OPEN
            if template == "<name>":
                flags |= NAME
                self._names[number] = value
            if not word[-1].isalnum() and SENTENCE_END.search(word):
                flags |= ENDS
        self._exact.append(exact)
        self._change.append(change)
        self._flags.append(flags)
        return number

    def template(self, text: str) -> Template:
        """The template of ``text``, to be used before that of the next text is made."""
        if len(self) > REMEMBERED:
            self._forget()
        words = text.split()
        if not words:
            nothing = np.zeros(0, np.uint64)
            return Template(nothing, nothing, nothing > 0, nothing > 0, [])
        numbers = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        flags = np.frombuffer(self._flags, np.uint8)[numbers]
        exact = np.frombuffer(self._exact, np.uint64)[numbers]
        first = np.ones(len(words), bool)
        first[1:] = (flags[:-1] & ENDS) > 0
        first &= (flags & NAME) > 0
        kept = exact != 0
        numbers, first = numbers[kept], first[kept]
        opened = ((flags[kept] & OPEN) > 0) & ~first
        return Template(exact[kept], np.frombuffer(self._change, np.uint64)[numbers], opened, first, numbers)

    def names(self, template: Template, at: int, length: int) -> list[str]:
        """The names in a window, with empty strings for its other words."""
        return [self._names.get(i, "") for i in template.numbers[at : at + length].tolist()]


class Template(NamedTuple):
    """The words of a text: hashes, what placeholders add to them, where placeholders stand, capitals that begin sentences, numbers."""

    exact: np.ndarray
    change: np.ndarray
    opened: np.ndarray
    first: np.ndarray
    numbers: np.ndarray

    def windows(self, length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Places, hashes and word-for-word hashes of all windows of ``length`` words, in stretches of the text.

        Each window is read word for word and, if enough other words are left, with placeholders.
        """
        for start in range(0, len(self.exact) - length + 1, STRETCH):
            part = slice(start, start + STRETCH + length - 1)
            at, hashes, exact = _readings(self.exact[part], self.change[part], self.opened[part], self.first[part], length)
            yield at + start, hashes, exact


def _readings(exact, change, opened, first, length):
    n = len(exact) - length + 1
    powers = FACTOR ** np.arange(length, dtype=np.uint64)
    words = np.stack([exact, exact + change * opened])
    mixed = np.zeros((2, n), np.uint64)
    for k in range(length):
        mixed *= FACTOR
        mixed += words[:, k : k + n]
    plain, hashes = mixed
    at, slots = np.arange(n), _inside(opened, length)
    valued = np.flatnonzero(slots)
    # A capital at the start of a sentence may make a name: such words are read both ways, in all combinations.
    places, before, most = np.flatnonzero(first), np.append(0, np.cumsum(first)), _inside(first, length)
    for k in range(most.max()):
        more = (most[at] > k) & (slots < length - MIN_LITERAL)
        begin = at[more]
        place = places[before[begin] + k]
        hashes = np.concatenate([hashes, hashes[more] + change[place] * powers[begin + length - 1 - place]])
        at, slots = np.concatenate([at, begin]), np.concatenate([slots, slots[more] + 1])
    fits = (slots == 0) | (length - slots >= MIN_LITERAL)
    at = np.concatenate([valued, at[fits]])
    return at, np.concatenate([plain[valued], hashes[fits]]), plain[at]


def _inside(marked: np.ndarray, length: int) -> np.ndarray:
    """How many words of each window are marked."""
    before = np.append(0, np.cumsum(marked))
    return before[length:] - before[:-length]


WINDOWS = "id long, length int, window long, exact long, at long, names array<string>"


def _windows(texts: DataFrame, lengths: list[int] | None = None, window_words: int = WINDOW_WORDS, wanted: Broadcast | None = None) -> DataFrame:
    """Windows of ``texts`` (id, text), only those that may be ``wanted`` if that filter is given.

    Without ``lengths``, they have ``window_words`` words, or all words of a shorter text.
    """
    schema = pa.schema(
        [("id", pa.int64()), ("length", pa.int32()), ("window", pa.int64()), ("exact", pa.int64()), ("at", pa.int64()), ("names", pa.list_(pa.string()))]
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        templates = Templates()
        bits = None if wanted is None else np.frombuffer(wanted.value, np.uint8)

        def rows():
            for i, text in cells(batches):
                template = templates.template(text or "")
                size = len(template.exact)
                for length in lengths or [min(size, window_words)] * (size > 0):
                    for at, hashes, exact in template.windows(length):
                        if bits is not None:
                            place = hashes & np.uint64(len(bits) * 8 - 1)
                            found = (bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
                            at, hashes, exact = at[found], hashes[found], exact[found]
                        for a, h, e in zip(at.tolist(), hashes.view(np.int64).tolist(), exact.view(np.int64).tolist()):
                            yield i, length, h, e, a, templates.names(template, a, length)

        yield from gathered(rows(), schema)

    return texts.mapInArrow(cut, WINDOWS)


def _filter(windows: DataFrame) -> bytes:
    """A bitmap, of bounded size, of the places that the windows' hashes fall on."""
    bits = min(FILTER_BITS, max(15, windows.count().bit_length() + 7))
    place = F.col("window").bitwiseAND(F.lit((1 << bits) - 1)) + 1  # the bitmap functions count from 1
    parts = (
        windows.groupBy(F.bitmap_bucket_number(place).alias("part"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
        .collect()
    )
    bitmap = bytearray((1 << bits) // 8)
    for part, content in parts:
        start = (part - 1) * len(content)
        bitmap[start : start + len(content)] = content
    return bytes(bitmap)


def _candidates(found: DataFrame, items: DataFrame, min_share: float) -> DataFrame:
    """(doc_id, item_id) of all documents that may have ``min_share`` of an item's windows.

    Such a document has at least one of the item's windows even if all but the
    needed number, less one, are left out.  The most common ones are left out.
    """
    common = found.groupBy("length", "window").agg(F.count(F.lit(1)).alias("n"))
    windows = items.select("item_id", "at", "length", "window").distinct()
    places = windows.join(common, ["length", "window"], "left").groupBy("item_id", "at").agg(F.sum(F.coalesce("n", F.lit(0))).alias("n"))
    item = Window.partitionBy("item_id")
    needed = F.ceil(min_share * F.count(F.lit(1)).over(item) - 1e-9)  # never one more by rounding
    rare = (
        places.select("item_id", "at", "n", F.row_number().over(item.orderBy("n", "at")).alias("rank"), (F.count(F.lit(1)).over(item) - needed).alias("spare"))
        .where((F.col("rank") <= F.col("spare") + 1) & (F.col("n") > 0))
    )
    chosen = windows.join(rare.select("item_id", "at"), ["item_id", "at"]).select("item_id", "length", "window").distinct()
    return found.select("doc_id", "length", "window").join(chosen, ["length", "window"]).select("doc_id", "item_id").distinct()


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS, min_share: float = MIN_SHARE) -> DataFrame:
    """Documents that contain benchmark items, word for word or with other values.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text; other columns
    are left out.  Returns a row for each document and item found in it: doc_id,
    item_id, share (of the item's windows that the document has) and verbatim
    (false if values were replaced).  Null and empty texts contain nothing and
    are contained nowhere; items shorter than a window are looked for as a whole.
    Rows that share a doc_id or item_id count as one text in parts.
    """
    spark = docs.sparkSession
    texts = benchmark.where("item_id IS NOT NULL").select(F.col("item_id").alias("id"), "text")
    # Items too short for a full window have one window of their own length.
    items = written(_windows(texts, window_words=window_words).withColumnRenamed("id", "item_id"))
    lengths = [r.length for r in items.select("length").distinct().collect()]
    if not lengths:
        return spark.createDataFrame([], "doc_id long, item_id long, share double, verbatim boolean")
    wanted = spark.sparkContext.broadcast(_filter(items))
    found = written(
        _windows(docs.select(F.col("doc_id").alias("id"), "text"), lengths, wanted=wanted)
        .join(items.select("length", "window").distinct(), ["length", "window"], "left_semi")
        .select(F.col("id").alias("doc_id"), "length", "window", F.col("exact").alias("doc_exact"), F.col("at").alias("doc_at"), F.col("names").alias("doc_names"))
        .distinct()  # copies of one text may share their doc_id
    )
    same = F.col("exact") == F.col("doc_exact")
    pairs = saved(
        written(_candidates(found, items, min_share))
        .join(items, "item_id")
        .join(found.withColumnsRenamed({"doc_id": "d", "length": "l", "window": "w"}), F.expr("doc_id <=> d AND length = l AND window = w"))
        # Equal windows also meet with placeholders; once is enough.
        .where(~same | (F.col("window") == F.col("exact")))
        .select("doc_id", "item_id", "at", (F.col("doc_at") - F.col("at")).alias("shift"), same.alias("same"), "names", "doc_names")
    )
    # Where one name of the item is replaced by several, the windows around these places tell of another question.
    # Equal numbers may be equal by chance, so each of them may change by itself.
    replaced = "filter(arrays_zip(names, doc_names), v -> v.names <> '' AND v.doc_names <> '' AND v.names <> v.doc_names)"
    mixed = (
        pairs.where("NOT same").select("doc_id", "item_id", "shift", F.explode(F.expr(replaced)).alias("v"))
        .groupBy("doc_id", "item_id", "shift", "v.names")
        .agg(F.min("v.doc_names").alias("least"), F.max("v.doc_names").alias("most"))
        .where("least <> most")
        .groupBy("doc_id", "item_id", "shift").agg(F.collect_set("names").alias("mixed"))
    )
    sizes = items.groupBy("item_id").agg(F.count_distinct("at").alias("windows"))
    return (
        pairs.join(mixed, ["doc_id", "item_id", "shift"], "left")
        .where(F.col("same") | F.col("mixed").isNull() | ~F.expr(f"exists({replaced}, v -> array_contains(mixed, v.names))"))
        .groupBy("doc_id", "item_id", "at").agg(F.max("same").alias("same"))
        .groupBy("doc_id", "item_id").agg(F.count(F.lit(1)).alias("n"), F.min("same").alias("verbatim"))
        .join(sizes, "item_id")
        .select("doc_id", "item_id", (F.col("n") / F.col("windows")).alias("share"), "verbatim")
        .where(F.col("share") >= min_share)
    )


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that contain no benchmark item, with all their columns.

    Each row is judged by its own text, also where rows share a doc_id or have none.
    """
    texts = docs.select(F.xxhash64("text").alias("doc_id"), "text")
    found = written(benchmark_matches(texts, benchmark).select(F.col("doc_id").alias("digest")).distinct())
    return docs.join(found, F.xxhash64(docs["text"]) == found["digest"], "left_anti")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Items of the table ``benchmark`` in the whole table ``documents``."""
    tables = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "benchmark"))
    return benchmark_matches(*tables)
