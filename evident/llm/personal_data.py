"""Finding and masking personal data.

Fixed patterns find e-mail and IP addresses, card and phone numbers.  These are
the seeds of a search for identifiers written in other ways: the words in front
of them are patterns, patterns and the values that follow them form a graph, and
scores pass along it in turns, from known values to the patterns that they
follow and from patterns to unknown values.  Values after patterns that nearly
always introduce one kind of data are then taken for that kind, too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from evident.llm.storage import saved, written

# What is looked for, in the order of the results.  A match starts where a run of its characters starts or the last
# match ended, and never gives characters back: this finds what plain patterns find, in one pass over any text.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = list(PATTERNS)
NEEDS = {"email": "@", "ip": "[0-9]", "card": "[0-9]", "phone": "[+]"}
BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
LUHN = (
    "transform(array(reverse(regexp_replace({m}, '[^0-9]', ''))), d -> length(d) BETWEEN 13 AND 19 AND"
    " aggregate(sequence(1, length(d)), 0, (s, i) -> s + CASE WHEN i % 2 = 1 THEN int(substr(d, i, 1))"
    " ELSE int(substr('0246813579', int(substr(d, i, 1)) + 1, 1)) END) % 10 = 0)[0]"
)
CHECKS = {
    "email": "true",
    "ip": f"{{m}} RLIKE '^{BYTE}([.]{BYTE}){{3}}$'",
    "card": LUHN,
    "phone": "length(regexp_replace({m}, '[^0-9]', '')) BETWEEN 9 AND 15",
}

# What may be an identifier: a word, or groups of digits with single spaces between them, with an at sign or this many
# digits.  Later groups may have some capitals, as in account numbers.
GROUP = r"(?:[(]?[0-9][0-9()-]*+|(?=[A-Z]*[0-9])[A-Z0-9]{2,4}+)(?![^\s]*[A-Za-z0-9@])"
CANDIDATE = rf"(?<![^\s])(?:[^\s0-9@]*+[0-9][0-9()-]*+(?:\x20(?:[A-Z]{{4}}\x20)?+{GROUP})++|(?=[^\s0-9@]*+[0-9@])[^\s]++)"
MIN_DIGITS = 5
# Matches of a text that are worked on together, so that the time stays in proportion to their number.
BLOCK = 128
TURNS = 3
# Different known values that a pattern needs, and the mean score of all values after it.
MIN_VALUES = 4
MIN_SCORE = 0.8


SPAN = "struct<kind:int,start:int,end:int,value:string,pattern:string>"


def _blocks(items: str) -> str:
    """The array ``items`` in pieces of bounded length, at least one."""
    return f"transform(array({items}), s -> transform(sequence(0, greatest(size(s) - 1, 0) DIV {BLOCK}), i -> slice(s, int(i) * {BLOCK} + 1, {BLOCK})))[0]"


def _by_block(items: str, further: str, result: str) -> str:
    """``result`` for each block ``b`` of ``items``, given ``a0``: how far the text was read before it.

    ``further`` says how far it is read after the block.
    """
    before = (
        f"aggregate(z, struct(0 AS a0, cast(array() AS array<int>) AS all), (t, b) -> struct(transform(array(t.a0), a0 -> {further})[0] AS a0,"
        " concat(t.all, array(t.a0)) AS all), t -> t.all)"
    )
    return f"transform(array({_blocks(items)}), z -> zip_with(z, {before}, (b, a0) -> {result}))[0]"


def _matches(pattern: str, needs: str, check: str, kind: int | None = None) -> Column:
    """The spans of the matches of ``pattern`` in the column text that pass ``check``, without marks at their ends.

    Only texts with a character of ``needs`` are searched.  Each span has the match in lower case as its value and the two words before it as its pattern.
    """
    edges = "[^A-Za-z0-9@]+" if kind is None else "^$"  # fixed patterns say exactly where a match ends
    start = f"^(?![(][0-9]+[)][ -]?[0-9]){edges}"  # the bracket of an area code stays
    span = (
        f"struct({'cast(NULL AS int)' if kind is None else kind} AS kind,"
        f" a.at + x.n + length(regexp_extract(x.m, '{start}', 0)) AS start,"
        f" a.at + x.n + length(regexp_replace(x.m, '{edges}$', '')) AS end,"
        f" lower(regexp_replace(x.m, '{start}|{edges}$', '')) AS value,"
        r" lower(regexp_extract(x.p, '([^\\s]+\\s+[^\\s]+)\\s*$', 1)) AS pattern)"
    )
    quoted = pattern.replace("\\", "\\\\").replace("'", "\\'")
    # Of the text before a match its last two words are kept, whole.
    pieces = rf"transform(split(text, '{quoted}', -1), p -> struct(length(p) AS n, regexp_extract(p, '(?<![^\\s])[^\\s]++\\s++[^\\s]++\\s*+$', 0) AS p))"
    zipped = f"zip_with({pieces}, regexp_extract_all(text, '{quoted}', 0), (p, m) -> struct(p.n, p.p, m))"
    found = (
        f"aggregate(b, struct(a0 AS at, cast(array() AS array<{SPAN}>) AS found),"
        f" (a, x) -> struct(a.at + x.n + coalesce(length(x.m), 0) AS at,"
        f" CASE WHEN x.m IS NOT NULL AND {check} THEN concat(a.found, array({span})) ELSE a.found END AS found), a -> a.found)"
    )
    further = "aggregate(b, a0, (n, x) -> n + x.n + coalesce(length(x.m), 0))"
    return F.expr(f"CASE WHEN text RLIKE '{needs}' THEN flatten({_by_block(zipped, further, found)}) ELSE cast(array() AS array<{SPAN}>) END")


def base_spans() -> Column:
    """What the fixed patterns find in the column text, by kind and start."""
    return F.concat(*(_matches(p, NEEDS[k], CHECKS[k].replace("{m}", "x.m"), i) for i, (k, p) in enumerate(PATTERNS.items())))


def _candidates() -> Column:
    """Words and groups of digits that may be identifiers, of no kind yet."""
    return _matches(CANDIDATE, "[0-9@]", f"(contains(x.m, '@') OR length(regexp_replace(x.m, '[^0-9]+', '')) >= {MIN_DIGITS})")


def trusted_patterns(mentions: DataFrame) -> DataFrame:
    """(pattern, kind) of the patterns that introduce one kind of personal data.

    ``mentions`` has pattern, value and kind, which is null for values that no
    fixed pattern knows.  Repeated mentions of a value count once.
    """
    edges = saved(mentions.where("pattern <> ''").groupBy("pattern", "value").agg(F.max("kind").alias("kind")))
    totals = edges.groupBy("pattern").agg(F.count(F.lit(1)).alias("values"))
    known = edges.where("kind IS NOT NULL").select("value", "kind", F.lit(1.0).alias("score")).distinct()
    values, patterns = known, None
    for _ in range(TURNS):
        patterns = saved(
            edges.select("pattern", "value").join(values, "value")
            .groupBy("pattern", "kind").agg(F.sum("score").alias("sum"), F.count(F.lit(1)).alias("scored"))
            .where(F.col("scored") >= MIN_VALUES)
            .join(totals, "pattern").select("pattern", "kind", (F.col("sum") / F.col("values")).alias("score"))
        )
        reached = (
            edges.where("kind IS NULL").select("pattern", "value")
            .join(patterns.where(F.col("score") >= MIN_SCORE / 2), "pattern")
            .groupBy("value", "kind").agg(F.max("score").alias("score"))
        )
        values = known.unionByName(reached)
    return patterns.where(F.col("score") >= MIN_SCORE).select("pattern", "kind")


def found_spans(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What fixed patterns find in each row (doc_id, digest, base) and what was discovered besides (doc_id, digest, added).

    The digest of the text tells rows of one doc_id apart.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    read = saved(texts.select("doc_id", F.xxhash64("text").alias("digest"), base_spans().alias("base"), _candidates().alias("candidates")))
    # Blocks of known spans are passed over as a whole where they lie elsewhere.
    blocks = f"transform({_blocks('base')}, b -> struct(b, array_min(b.start) AS start, array_max(b.end) AS end))"
    unknown = F.expr(
        f"transform(array({blocks}), known -> filter(candidates, c -> NOT coalesce(exists(known, k -> k.start < c.end AND k.end > c.start"
        " AND exists(k.b, b -> b.start < c.end AND b.end > c.start)), false)))[0]"
    )
    mentions = read.select("doc_id", "digest", F.explode(F.concat("base", unknown)).alias("m")).select("doc_id", "digest", "m.*")
    trusted = trusted_patterns(mentions.select("pattern", "value", "kind"))
    added = (
        mentions.where("kind IS NULL").drop("kind").join(trusted, "pattern")
        .groupBy("doc_id", "digest").agg(F.collect_set(F.struct("kind", "start", "end")).alias("added"))
    )
    return read.select("doc_id", "digest", "base"), written(added)


def _with_added(rows: DataFrame, added: DataFrame) -> DataFrame:
    """``rows`` (doc_id, digest, base, ...) with spans, of (kind, start, end): the base spans and those added, by kind and start."""
    added = added.select(F.col("doc_id").alias("d"), F.col("digest").alias("h"), "added")
    base = F.expr("transform(base, b -> struct(b.kind AS kind, b.start AS start, b.end AS end))")
    both = F.when(F.col("added").isNull(), base).otherwise(F.array_sort(F.concat(base, "added")))
    return rows.join(added, F.col("doc_id").eqNullSafe(F.col("d")) & (F.col("digest") == F.col("h")), "left").withColumn("spans", both).drop("d", "h", "added")


def _as_text(spans: str) -> Column:
    kinds = ", ".join(f"'{k}'" for k in KINDS)
    return F.expr(f"array_join(transform({spans}, s -> concat_ws(':', array({kinds})[s.kind], s.start, s.end)), ',')")


def personal_data(docs: DataFrame) -> DataFrame:
    """Personal data in every row of ``docs``.

    ``docs`` has doc_id and text; other columns are left out.  Returns one row
    per input row: doc_id, the number of matches of each fixed pattern (n_email,
    n_ip, n_card, n_phone), base_sha256 (digest of their spans) and spans (theirs
    and those discovered by context, as kind:start:end in code points).  A null
    text counts as empty and has none.
    """
    base, added = found_spans(docs)
    counts = [F.expr(f"cast(size(filter(base, b -> b.kind = {i})) AS long)").alias(f"n_{k}") for i, k in enumerate(KINDS)]
    return _with_added(base, added).select("doc_id", *counts, F.sha2(_as_text("base"), 256).alias("base_sha256"), _as_text("spans").alias("spans"))


def without_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with each piece of personal data in text replaced by its kind in brackets, such as ``[EMAIL]``.

    Overlapping pieces are replaced together.  Null texts stay null.
    """
    _, added = found_spans(docs)
    rows = docs.select(F.struct("*").alias("row"), "doc_id", "text", F.xxhash64(F.coalesce("text", F.lit(""))).alias("digest"), base_spans().alias("base"))
    kinds = ", ".join(f"'[{k.upper()}]'" for k in KINDS)
    further = "greatest(a0, array_max(b.end))"
    said = (
        f"transform(array(substr(text, a0 + 1, {further} - a0)), part -> aggregate(b, struct(a0 AS at, '' AS said),"
        " (a, s) -> CASE WHEN s.start < a.at THEN struct(greatest(a.at, s.end) AS at, a.said AS said)"
        f" ELSE struct(s.end AS at, concat(a.said, substr(part, a.at - a0 + 1, s.start - a.at), array({kinds})[s.kind]) AS said) END, a -> a.said))[0]"
    )
    ordered = "array_sort(transform(spans, s -> struct(s.start, s.end, s.kind)))"
    masked = F.expr(
        f"CASE WHEN size(spans) > 0 THEN concat(array_join({_by_block(ordered, further, said)}, ''), substr(text, array_max(spans.end) + 1)) ELSE text END"
    )
    columns = [masked.alias("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns]
    return _with_added(rows, added).select(columns)


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in the whole table ``documents``."""
    return personal_data(spark.read.parquet(f"{folder}/documents.parquet"))
