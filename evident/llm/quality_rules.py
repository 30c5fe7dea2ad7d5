"""Rule-based filtering of documents with thresholds that follow the data.

Fixed rules reject documents that are very short or repeat themselves.  The
other limits are not fixed: for each language and source, quantile sketches
describe how much of a text is capitals, marks, symbols or repeated lines, and
a document is rejected that lies far outside what is usual there.  Sketches are
merged upwards, so that a small source is judged by its language and a small
language by the whole corpus.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from evident.llm.storage import written

SEPARATORS = " \t\n\x0b\x0c\r"
# Character classes.
SEPARATOR = r"\x20\x09-\x0D"
SYMBOL = "#*$%&|<>"
CAPITAL = r"\p{Lu}"
MARK = r"\p{Punct}"

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
WINDOW_WORDS = 8

# Shares that are judged, each with the least spread that counts as usual.
SHARES = {"capital_share": 0.02, "mark_share": 0.02, "symbol_share": 0.01, "dup_line_share": 0.1}
# A share is too high beyond the median plus this many times the distance from lower quartile to median.  Unlike the
# upper quartile, these two stay among the usual documents if up to half of a source is junk.
FENCE = 8.0
# Documents that a sketch needs before its quantiles are used.
MIN_DOCUMENTS = 100

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _count(characters: str) -> Column:
    """Code points of the text in the class ``characters``."""
    return F.length(F.regexp_replace("text", f"[^{characters}]+", "")).cast("long")


def with_measures(docs: DataFrame) -> DataFrame:
    """(row, counts, shares): each row of ``docs`` as a struct, what its text holds and the judged shares."""
    text = F.coalesce("text", F.lit(""))
    words = docs.select(
        F.struct("*").alias("row"),
        text.alias("text"),
        F.split(F.trim(text, F.lit(SEPARATORS)), f"[{SEPARATOR}]+").alias("words"),
        F.filter(F.split(text, "\n"), lambda line: F.trim(line, F.lit(SEPARATORS)) != "").alias("lines"),
    )
    hashed = words.select(
        "row", "text", "lines",
        F.when(F.element_at("words", 1) == "", F.lit(0)).otherwise(F.size("words")).alias("n_words"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("h"),
    )
    window = "xxhash64(" + ", ".join(f"h[i + {k}]" for k in range(WINDOW_WORDS)) + ")"
    windows = hashed.withColumn(
        "windows",
        F.expr(f"IF(n_words < {WINDOW_WORDS}, array(), transform(sequence(0, n_words - {WINDOW_WORDS}), i -> {window}))"),
    ).drop("h")
    # Only texts that do repeat a window pay for sorting their windows.
    ordered = windows.withColumn(
        "ordered",
        F.expr(
            "CASE WHEN size(array_distinct(windows)) < size(windows)"
            " THEN array_sort(transform(windows, (w, i) -> struct(w, i))) ELSE array() END"
        ),
    ).drop("windows")
    repeated = ordered.withColumn(
        "starts",
        F.expr(
            "array_sort(transform(filter(transform(ordered, (x, k) -> struct(x.i AS i,"
            " (k > 0 AND x.w = get(ordered, k - 1).w) OR coalesce(x.w = get(ordered, k + 1).w, false) AS twice)),"
            " x -> x.twice), x -> x.i))"
        ),
    ).drop("ordered")
    counts = repeated.select(
        "row",
        F.struct(
            F.col("n_words").cast("long").alias("n_words"),
            (F.length("text") - _count(SEPARATOR)).alias("word_chars"),
            _count(SYMBOL).alias("n_symbols"),
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
            F.expr(
                f"aggregate(starts, struct(0L AS n, {-WINDOW_WORDS} AS last),"
                f" (a, i) -> struct(a.n + least({WINDOW_WORDS}, i - a.last) AS n, i AS last), a -> a.n)"
            ).alias("n_repeat_words"),
        ).alias("counts"),
        _count(CAPITAL).alias("capitals"),
        _count(MARK).alias("marks"),
        F.size("lines").alias("n_lines"),
    )
    chars = F.greatest(F.col("counts.word_chars"), F.lit(1))
    return counts.select(
        "row",
        "counts",
        F.struct(
            (F.col("capitals") / chars).alias("capital_share"),
            (F.col("marks") / chars).alias("mark_share"),
            (F.col("counts.n_symbols") / chars).alias("symbol_share"),
            (F.col("counts.n_dup_lines") / F.greatest("n_lines", F.lit(1))).alias("dup_line_share"),
        ).alias("shares"),
    )


def limits(measured: DataFrame) -> DataFrame:
    """(lang, source, limits): the highest usual shares of each language and source.

    ``measured`` has lang, source and shares; null names form groups of their own.
    """
    names = list(SHARES)
    own = written(
        measured.groupBy("lang", "source").agg(
            F.count(F.lit(1)).alias("n"), *(F.kll_sketch_agg_double(f"shares.{s}").alias(s) for s in names)
        )
    )
    merged = [F.sum("n").alias("n"), *(F.kll_merge_agg_double(s).alias(s) for s in names)]
    language = own.groupBy("lang").agg(*merged).select("lang", F.struct("n", *names).alias("of_language"))
    corpus = own.agg(*merged).select(F.struct("n", *names).alias("of_all"))
    levels = (
        own.select("lang", "source", F.struct("n", *names).alias("of_source"))
        .join(language.withColumnRenamed("lang", "l"), F.col("lang").eqNullSafe(F.col("l")))
        .join(F.broadcast(corpus))  # one row
    )
    used = F.when(F.col("of_source.n") >= MIN_DOCUMENTS, F.col("of_source")).when(
        F.col("of_language.n") >= MIN_DOCUMENTS, F.col("of_language")
    ).otherwise(F.col("of_all"))

    def fence(share: str) -> Column:
        lower, middle = (F.kll_sketch_get_quantile_double(F.col(f"used.{share}"), F.lit(q)) for q in (0.25, 0.5))
        return (middle + FENCE * F.greatest(middle - lower, F.lit(SHARES[share]))).alias(share)

    return written(
        levels.select("lang", "source", used.alias("used")).select("lang", "source", F.struct(*map(fence, names)).alias("limits"))
    )


def _base_failed(counts: str = "counts") -> Column:
    n, repeated = F.col(f"{counts}.n_words"), F.col(f"{counts}.n_repeat_words")
    return (n < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * n)


def _judged(measured: DataFrame, usual: DataFrame) -> DataFrame:
    """``measured`` with base_failed and kept; it has lang, source, counts and shares."""
    usual = usual.select(F.col("lang").alias("l"), F.col("source").alias("s"), "limits")
    within = reduce(Column.__and__, (F.col(f"shares.{s}") <= F.col(f"limits.{s}") for s in SHARES))
    return (
        measured.join(usual, F.col("lang").eqNullSafe(F.col("l")) & F.col("source").eqNullSafe(F.col("s")), "left")
        .withColumn("base_failed", _base_failed())
        # One expression over both sides of the join: parts of it moved below the join would measure texts twice.
        .withColumn("kept", F.when(F.col("limits").isNull(), ~_base_failed()).otherwise(~_base_failed() & within))
        .drop("l", "s", "limits")
    )


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """What the rules find in each document.

    ``docs`` has doc_id, text, lang and source; other columns are left out.
    Returns one row per input row: doc_id, n_words, word_chars, n_symbols,
    n_dup_lines, n_repeat_words, base_failed and kept.  A null text counts as
    empty: it has no words and fails.  Null languages and sources are groups of
    their own.
    """
    measured = written(
        with_measures(docs.select("doc_id", "text", "lang", "source")).select("row.doc_id", "row.lang", "row.source", "counts", "shares")
    )
    return _judged(measured, limits(measured)).select("doc_id", "counts.*", "base_failed", "kept")


def passing_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass all rules, with all their columns.

    Rows are written once with their measures, which the limits and the verdicts then read.
    """
    measured = written(with_measures(docs).select("row", "row.lang", "row.source", "counts", "shares"))
    return _judged(measured, limits(measured)).where("kept").select("row.*")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Rule verdicts on the whole table ``documents``."""
    return quality_verdicts(spark.read.parquet(f"{folder}/documents.parquet"))
