"""Physical plans: evidence keeps its variant layout; a hot variant is split."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from made_up import call, record, study, submission, write_folder
from table_files import data_root
from evident.operators import annotate, explore, snapshot, summary
from evident.plans.workspace import Workspace
from evident.session import layout_partitions


def _plan(df) -> str:
    """Final (adaptive) physical plan after running ``df`` inside the JVM."""
    df._jdf.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_per_variant_work_does_not_reshuffle_materialized_evidence(spark):
    ws = Workspace(spark, str(data_root() / "odd"), materialize=True)
    ev = ws.evidence
    from evident.operators import verdict

    for df in (verdict.variant_verdict(ev.rows), summary.flag_conflicting_condition(ev.rows),
               summary.variant_history(ev.rows), ev.label_sets.join(ev.stats, on=["build", "hgvs_id"])):
        plan = _plan(df)
        assert "Exchange hashpartitioning" not in plan, plan


def test_hot_variant_join_is_split_by_adaptive_execution(spark):
    # Made-up lines: one variant carries most of them.
    hot = spark.range(400_000).select(
        F.lit("S1").alias("study_id"), F.col("id").alias("line_no"), F.lit("hg19").alias("build"),
        F.when(F.col("id") % 10 < 8, F.lit("chr1:g.1A>G"))
        .otherwise(F.concat(F.lit("chr2:g."), F.col("id").cast("string"), F.lit("C>T"))).alias("hgvs_id"),
    )
    per_variant = spark.range(50_000).select(
        F.lit("hg19").alias("build"),
        F.concat(F.lit("chr2:g."), (F.col("id") * 10 + 9).cast("string"), F.lit("C>T")).alias("hgvs_id"),
        F.lit("reported").alias("status"), F.lit("Benign").alias("clinical_significance"),
        F.lit(2).alias("rule"), F.array(F.lit("Benign")).alias("labels"),
    ).unionByName(spark.createDataFrame(
        [("hg19", "chr1:g.1A>G", "reported", "Pathogenic", 1, ["Pathogenic"])],
        "build string, hgvs_id string, status string, clinical_significance string, rule int, labels array<string>",
    ))
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    previous = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        df = annotate.annotate_lines(hot, per_variant)
        plan = _plan(df)
        assert "skew=true" in plan, plan
        assert df.where(F.col("clinical_significance") == "Pathogenic").count() == 320_000
    finally:
        for k, v in previous.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_layout_partitions_grow_with_the_input(spark):
    from evident.session import layout_partitions

    assert layout_partitions(spark.range(10)) == spark.sparkContext.defaultParallelism
    try:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
        one, ten = (layout_partitions(spark.range(n)) for n in (100_000, 1_000_000))
        assert one > int(spark.conf.get("spark.sql.shuffle.partitions"))
        assert 9 * one <= ten <= 11 * one
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")


def test_payloads_are_not_decoded_again_in_filters(spark):
    from evident.operators import flatten

    records = spark.createDataFrame([("a", "hg19", "{}")], "hgvs_id string, build string, payload string").repartition(2)
    plan = _plan(flatten.condition_rows(flatten.submissions(flatten.parse_payloads(records))))
    assert "from_json" in plan
    assert not [line for line in plan.splitlines() if "Filter" in line and "from_json" in line], plan


def test_variant_layout_follows_the_size_of_decoded_payloads(spark, scratch_dir):
    # Made-up payloads that, like real ones, repeat the same field names and take little room in files.
    payload = F.concat(F.lit('{"_id":"'), F.col("id").cast("string"), F.lit('","rcv":"' + "clinical significance " * 40 + '"}'))
    path = f"{scratch_dir}/compressible-records"
    spark.range(0, 40_000, 1, 1).select(F.col("id").cast("string").alias("hgvs_id"), F.lit("hg19").alias("build"), payload.alias("payload")).write.parquet(path)
    records = spark.read.parquet(path)
    decoded = records.agg(F.sum(F.length("payload"))).first()[0]
    try:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1m")
        assert decoded / annotate.Evidence(records).partitions < 4 * 2**20
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")


def _one_study(spark, tmp_path) -> str:
    return write_folder(spark, tmp_path / "in", [call("S", 2)], [study("S")], [record("chr1:g.100A>G", submission("RCV1", "Benign"))])


def test_variants_of_a_group_are_not_gathered_again_to_count_them(spark, tmp_path):
    ws = Workspace(spark, _one_study(spark, tmp_path), materialize=True)
    plan = _plan(explore.group_counts(ws.lines, ws.evidence, ws.dimension, "condition", "condition", ws.study_pairs, ws.variant_display))
    assert "keys=[study_id#" in plan
    assert not re.search(r"keys=\[study_id#\d+, build#", plan), plan


def test_submissions_of_a_label_are_counted_once_for_all_studies(spark, tmp_path):
    ws = Workspace(spark, _one_study(spark, tmp_path), materialize=True)
    plan = _plan(explore.counts_by_rcv_label(ws.lines, ws.evidence, ws.dimension, ws.study_pairs))
    assert "collect_set" in plan
    assert not re.search(r"keys=\[[^]]*study_id#[^]]*\], functions=\[[^]]*collect_set", plan), plan


def test_tasks_of_the_variant_layout_have_room_for_payloads_and_what_is_decoded(spark, scratch_dir):
    path = f"{scratch_dir}/records-to-lay-out"
    spark.range(0, 100_000, 1, 1).select(F.sha2(F.col("id").cast("string"), 256).alias("payload")).write.parquet(path)
    records = spark.read.parquet(path)
    try:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1m")
        assert annotate.Evidence(records).partitions > 1.9 * layout_partitions(records, 12)
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")


def test_release_pairs_shuffle_the_payloads_once(spark):
    records = spark.range(100).select(
        F.expr("string(id DIV 2)").alias("hgvs_id"), F.expr("concat('hg', id % 3)").alias("build"),
        F.expr("date_from_unix_date(int(id))").alias("release_date"), F.timestamp_seconds("id").alias("ingested_at"),
        F.expr("concat('{', id, '}')").alias("payload"))
    plan = _plan(snapshot.latest_release_pairs(records)).split("Initial Plan")[0]
    assert plan.count("Exchange hashpartitioning") == 1, plan


def test_variant_layout_follows_the_number_of_records_whatever_their_files_take(spark, scratch_dir):
    # Made-up payloads that are all alike, so that their file is far smaller than the records.
    path = f"{scratch_dir}/records-alike"
    spark.range(0, 200_000, 1, 1).select(F.lit("{}").alias("payload")).write.parquet(path)
    assert annotate.Evidence(spark.read.parquet(path)).partitions == 10


def test_repeated_conditions_are_found_without_a_join(spark, tmp_path):
    ws = Workspace(spark, _one_study(spark, tmp_path), materialize=True)
    plan = _plan(summary.flag_duplicated_condition(ws.evidence.rows))
    assert "Join" not in plan and "Exchange" not in plan, plan


def test_pathogenic_rows_are_not_gathered_by_study_to_drop_copies(spark, tmp_path):
    ws = Workspace(spark, _one_study(spark, tmp_path), materialize=True)
    try:
        # As with tables that are too large to broadcast.
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        for table in (explore.pathogenic_variants(ws.annotated_variants, ws.evidence),
                      explore.pathogenic_details(ws.annotated_variants, ws.evidence, pairs=ws.study_pairs)):
            assert "hashpartitioning(study_id" not in _plan(table)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_chart_tables_store_neither_lines_nor_payloads(spark, tmp_path):
    ws = Workspace(spark, _one_study(spark, tmp_path), materialize=True)
    charts = explore.study_chart_tables(ws.gene_counts, ws.condition_counts, ws.dimension)
    assert [(r.chart, r.n_variants) for r in charts.collect()] == [("condition", 1)]
    assert "all_lines" not in vars(ws) and not {"current", "per_variant"} & set(vars(ws.evidence))


def test_counts_of_a_group_and_their_total_come_from_one_shuffle(spark, tmp_path):
    ws = Workspace(spark, _one_study(spark, tmp_path), materialize=True)
    plan = _plan(explore.group_counts(ws.study_pairs, ws.evidence, ws.dimension, "condition", "condition", ws.study_pairs, ws.variant_display))
    assert plan.split("Initial Plan")[0].count("Exchange hashpartitioning(study_id") == 1, plan


def test_charts_send_only_the_leading_groups_of_a_study(spark):
    counts = spark.range(3_000).select(
        F.expr("concat('S', id DIV 1500)").alias("study_id"), F.format_string("G%04d", F.expr("id DIV 3")).alias("gene"), F.format_string("c%d", F.col("id") % 3).alias("category"),
        (F.col("id") % 3).cast("int").alias("sort_order"), F.lit(1).cast("bigint").alias("n_variants"), F.lit(3).cast("bigint").alias("total"))
    dimension = spark.createDataFrame([(f"c{i}", f"c{i}", i, "0,0,0") for i in range(3)], "lookup_key string, label string, sort_order int, color_rgb string")
    try:
        # As with tables that are too large to broadcast.
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        charts = explore.study_chart_tables(counts, counts.withColumnRenamed("gene", "condition"), dimension)
        plan = _plan(charts)
        assert "hashpartitioning(study_id#" in plan and not re.search(r"hashpartitioning\(study_id#\d+, (gene|condition)#", plan), plan
        assert charts.count() == 2 * 2 * 25 * 3
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
