"""Expressions over the payload of an evidence record."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def whole_number(text: Column) -> Column:
    """A number written as text, also as ``5.0``; NULL if it is none."""
    return text.try_cast("double").try_cast("bigint")


def location(payload: Column, build: Column) -> Column:
    """Where a record lies in its own build: chrom, ref, alt, start and end, each NULL if absent."""
    fields = F.from_json(payload, "map<string,string>")
    span = F.from_json(fields[build], "struct<start string, end string>")
    return F.struct(
        fields["chrom"].alias("chrom"), fields["ref"].alias("ref"), fields["alt"].alias("alt"),
        whole_number(span["start"]).alias("start"), whole_number(span["end"]).alias("end"),
    )


def chromosome_name(chrom: Column) -> Column:
    """A chromosome's name for comparisons: trimmed, lower-case, without a leading ``chr``."""
    return F.regexp_replace(F.lower(F.trim(chrom)), "^chr", "")
