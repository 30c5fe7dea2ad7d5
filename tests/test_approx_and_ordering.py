"""Approximate counts stay within their stated error; distributed positions are exact."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from table_files import data_root
from evident.operators import ordering
from evident.plans import queries


def test_approx_variants_by_condition_within_error(spark):
    d = str(data_root() / "sf0.01")
    approx = {(r["build"], r["condition"]): r["approx_variants"]
              for r in queries.approx_variants_by_condition(spark, d).collect()}
    exact = {(r["build"], r["condition"]): r["n"] for r in
             queries.flatten_evidence(spark, d).where(F.col("condition").isNotNull())
             .groupBy("build", "condition").agg(F.count_distinct("hgvs_id").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    errors = [abs(approx[k] - n) / n for k, n in exact.items()]
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)
    assert all(abs(approx[k] - n) <= 1 for k, n in exact.items() if n < 100)


def test_approx_per_study_within_error(spark):
    d = str(data_root() / "sf0.01")
    approx = {r["study_id"]: r["approx_variants"] for r in queries.approx_distinct_variants_per_study(spark, d).collect()}
    exact = {r["study_id"]: r["n"] for r in queries.clean_input_lines(spark, d).where(F.col("hgvs_id").isNotNull())
             .groupBy("study_id").agg(F.count_distinct("hgvs_id").alias("n")).collect()}
    for sid, n in exact.items():
        assert abs(approx[sid] - n) <= (0.05 if n >= 1000 else 0.10) * n


def test_position_within_groups_equals_row_number(spark):
    # Made-up rows with one group holding most of them.
    df = spark.range(0, 5000).select(
        F.when(F.col("id") % 10 < 7, F.lit("hot")).otherwise(F.concat(F.lit("g"), (F.col("id") % 13).cast("string"))).alias("g"),
        (F.col("id") * 7919 % 1000).alias("k"),
        F.col("id"),
    ).repartition(6)
    order = [F.col("k").desc(), F.col("id").asc()]
    got = ordering.position_within_groups(df, ["g"], order).select("g", "id", "position")
    want = df.withColumn("position", F.row_number().over(Window.partitionBy("g").orderBy(*order))).select("g", "id", "position")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_quantiles_rank_within_one_percent(spark):
    d = str(data_root() / "sf0.01")
    q = {r["clinical_significance"]: r for r in queries.p_value_quantiles_by_verdict(spark, d).collect()}
    lines = queries.clean_input_lines(spark, d).where(F.col("p_value").isNotNull()).select("study_id", "line_no", "p_value")
    ann = queries.annotated_summary(spark, d).select("study_id", "line_no", "clinical_significance")
    vals = {}
    for r in ann.join(lines, ["study_id", "line_no"]).collect():
        vals.setdefault(r["clinical_significance"], []).append(r["p_value"])
    for cs, ps in vals.items():
        ps.sort()
        n = len(ps)
        assert q[cs]["n_lines"] == n
        for frac, col in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            lo = sum(p < q[cs][col] for p in ps)
            hi = sum(p <= q[cs][col] for p in ps)
            target = frac * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1
