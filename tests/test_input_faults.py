"""Faulty inputs: missing columns, numbers that aren't any, and sessions in other time zones."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from evident.functions.variants import chromosome_rank
from evident.operators.inputs import check_required_columns
from evident.operators.snapshot import snapshot_release_stats
from evident.sources.tables import read_table


def test_file_without_a_required_column_is_named(spark, tmp_path):
    rows = spark.createDataFrame([("GS1", 2, "1", 5, "A")], "study_id string, line_no long, chrom string, pos long, ref string")
    rows.write.parquet(f"{tmp_path}/variant_calls.parquet")
    calls = read_table(spark, str(tmp_path), "variant_calls")
    with pytest.raises(ValueError, match="alt"):
        check_required_columns(calls)
    assert calls.select("odds_ratio").first().odds_ratio is None


def test_chromosome_number_beyond_an_integer_ranks_last(spark):
    names = spark.createDataFrame([("99999999999",), ("chr7",), ("GL000220.1",)], "c string")
    assert [r[0] for r in names.select(chromosome_rank(F.col("c"))).collect()] == [30, 7, 30]


def test_late_rows_are_the_same_in_every_time_zone(spark):
    utc = dt.timezone.utc
    rows = [("v", "hg38", dt.date(2024, 1, 1), dt.datetime(2024, 1, 31, 2, tzinfo=utc))]
    records = spark.createDataFrame(rows, "hgvs_id string, build string, release_date date, ingested_at timestamp")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/New_York", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert snapshot_release_stats(records).first().n_late == 1
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
