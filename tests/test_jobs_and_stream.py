"""Jobs that write, the snapshot-table merge, the annotation stream and release changes."""

from __future__ import annotations

import datetime as dt
from pathlib import Path
import tempfile
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from table_files import data_root, duck
from evident.operators import annotate, inputs, snapshot
from evident.operators.annotate import Evidence
from evident.plans import jobs
from evident.plans.compare import difference
from evident.plans.reference_sql import SHARED_STEPS, SQL_DIR
from evident.plans.workspace import Workspace
from evident.sources.tables import (
    ANNOTATION_RECORDS_SCHEMA,
    STUDY_REGISTRY_SCHEMA,
    VARIANT_CALLS_SCHEMA,
    InputTables,
)
from evident.streaming.annotate_stream import read_stream_output, start_annotation_stream

D = dt.date
TS = dt.datetime


def _payload(hgvs_id: str, label: str) -> str:
    # Made-up evidence record for the test.
    return (
        '{"_id": "%s", "rcv": {"accession": "RCV000000001", "clinical_significance": "%s", '
        '"review_status": "criteria provided", "conditions": {"name": "made-up condition"}}}' % (hgvs_id, label)
    )


def _records(spark, rows):
    return spark.createDataFrame(rows, ANNOTATION_RECORDS_SCHEMA)


def test_snapshot_table_merge_matches_current_snapshot_and_is_idempotent(spark):
    a, b, c, d = "chr1:g.100A>G", "chr1:g.200C>T", "chr2:g.300G>A", "chrX:g.400T>C"
    first = [
        (a, "hg19", D(2024, 1, 1), TS(2024, 1, 2), _payload(a, "Benign")),
        (b, "hg19", D(2024, 6, 1), TS(2024, 6, 2), _payload(b, "Pathogenic")),
        (c, "hg38", D(2024, 1, 1), TS(2024, 1, 3), _payload(c, "Likely benign")),
        (c, "hg38", D(2024, 1, 1), TS(2024, 1, 3), _payload(c, "Likely benign")),
    ]
    second = [
        (a, "hg19", D(2024, 3, 1), TS(2024, 3, 2), _payload(a, "Likely benign")),
        # Late backfill of an older release: must not replace the newer row.
        (b, "hg19", D(2024, 1, 1), TS(2025, 1, 1), _payload(b, "Benign")),
        (d, "hg38", D(2024, 2, 1), TS(2024, 2, 2), _payload(d, "not provided")),
        (c, "hg38", D(2024, 1, 1), TS(2024, 1, 3), _payload(c, "Likely benign")),
    ]
    path = tempfile.mkdtemp(prefix="run-snapshot-") + "/table"
    b1, b2 = _records(spark, first), _records(spark, second)
    snapshot.merge_into_snapshot_table(spark, b1, path, buckets=4)
    snapshot.merge_into_snapshot_table(spark, b2, path, buckets=4)
    once = snapshot.read_snapshot_table(spark, path).collect()
    snapshot.merge_into_snapshot_table(spark, b2, path, buckets=4)
    twice = snapshot.read_snapshot_table(spark, path).collect()
    want = snapshot.current_snapshot(b1.unionByName(b2)).collect()
    assert difference(once, want) == ""
    assert difference(twice, want) == ""
    by_key = {(r["hgvs_id"], r["build"]): r for r in twice}
    assert by_key[(b, "hg19")]["release_date"] == D(2024, 6, 1)
    assert by_key[(a, "hg19")]["release_date"] == D(2024, 3, 1)
    assert len(twice) == 4


def test_stream_gives_each_line_once_across_restarts(spark):
    registry = spark.createDataFrame(
        [("S1", "t", "hg19", "s1.txt", ["P-value"], TS(2024, 1, 1)),
         ("S2", None, "hg38", "s2.csv", None, TS(2024, 1, 1))],
        STUDY_REGISTRY_SCHEMA,
    )
    v1, v2 = "chr1:g.100A>G", "chr2:g.300G>A"
    records = _records(spark, [
        (v1, "hg19", D(2024, 1, 1), TS(2024, 1, 2), _payload(v1, "Benign")),
        (v2, "hg38", D(2024, 1, 1), TS(2024, 1, 2), _payload(v2, "Pathogenic, risk factor")),
    ])
    t = TS(2024, 5, 1)
    wave1 = [
        ("S1", 2, "1", 100, "A", "G", "rs1", None, 1e-8, 1.2, t),
        ("S1", 3, "chr1", 100, "A", "G", ".", None, None, None, t),
        ("S2", 2, "2", 300, "G", "A", None, "missense", 0.01, 0.9, t),
    ]
    wave2 = [
        ("S2", 2, "2", 300, "G", "A", None, "missense", 0.01, 0.9, t),  # re-delivery
        ("S2", 3, "2", None, "G", "A", None, None, None, None, t),      # cannot form an id
        ("S9", 2, "3", 5, "C", "T", None, None, None, None, t),         # unregistered study
    ]
    run = tempfile.mkdtemp(prefix="run-stream-")
    source, out, ckpt = f"{run}/in", f"{run}/out", f"{run}/ckpt"
    evidence = Evidence(records, materialize=True)
    spark.createDataFrame(wave1, VARIANT_CALLS_SCHEMA).write.mode("append").parquet(source)
    start_annotation_stream(spark, source, registry, evidence, out, ckpt).awaitTermination()
    spark.createDataFrame(wave2, VARIANT_CALLS_SCHEMA).write.mode("append").parquet(source)
    spark.createDataFrame(wave1, VARIANT_CALLS_SCHEMA).write.mode("append").parquet(source)
    start_annotation_stream(spark, source, registry, evidence, out, ckpt).awaitTermination()
    got = read_stream_output(spark, out).collect()
    calls = spark.createDataFrame(wave1 + wave2 + wave1, VARIANT_CALLS_SCHEMA)
    want = annotate.annotated_summary(inputs.input_lines(calls, registry), Evidence(records)).collect()
    assert difference(got, want) == ""
    # S2 line 2 carries a two-label submission: rule 1 gives one row per label.
    assert sorted((r["study_id"], r["line_no"]) for r in got) == [("S1", 2), ("S1", 3), ("S2", 2), ("S2", 2), ("S2", 3)]


def test_annotate_studies_restart_writes_no_duplicates(spark):
    data_dir = str(data_root() / "odd")
    ws = Workspace(spark, data_dir, materialize=True)
    out = tempfile.mkdtemp(prefix="run-annotate-")
    first = jobs.annotate_studies(ws, out).collect()
    again = jobs.annotate_studies(ws, out).collect()
    want = ws.annotated.collect()
    assert difference(first, want) == ""
    assert difference(again, want) == ""
    manifest = spark.read.parquet(f"{out}/manifest").select(*jobs.MANIFEST_COLUMNS).collect()
    assert difference(manifest, jobs.run_manifest(ws.lines, ws.tables.study_registry, ws.evidence).collect()) == ""


def test_annotate_study_matches_all_study_rows_and_rejects_unknown(spark):
    data_dir = str(data_root() / "odd")
    tables = InputTables.load(spark, data_dir)
    ws = Workspace(spark, data_dir)
    study = tables.study_registry.orderBy("study_id").first()["study_id"]
    got = jobs.annotate_study(spark, tables, study).collect()
    want = jobs.with_pass_through(ws.annotated_lines, ws.tables.study_registry).where(F.col("study_id") == study).collect()
    assert got and difference(got, want) == ""
    with pytest.raises(ValueError, match="NO_SUCH_STUDY"):
        jobs.annotate_study(spark, tables, "NO_SUCH_STUDY")


def test_summary_text_has_no_tabs_or_line_breaks(spark):
    # Made-up summary row with a tab and a line break inside values.
    rows = spark.createDataFrame(
        [("S1", 5, "hg19", "chr1:g.1A>G", "reported", "Benign\tx", None, ["a\nb", "c"])],
        "study_id string, line_no bigint, build string, hgvs_id string, status string, "
        "clinical_significance string, rule int, labels array<string>",
    )
    r = jobs.summary_as_text(rows).first()
    assert r["clinical_significance"] == "Benign x"
    assert r["rule"] == ""
    assert r["labels"] == "a b, c"
    assert r["line_no"] == "5"


def test_verdict_changes_match_verdicts_of_each_release(spark):
    data_dir = data_root() / "sf0.01"
    records = InputTables.load(spark, str(data_dir)).annotation_records
    got = jobs.verdict_changes_between_releases(records).select(
        "build", "hgvs_id", "old_verdicts", "new_verdicts"
    ).collect()
    prelude = (SQL_DIR / SHARED_STEPS).read_text().rstrip() + "\n"
    sets = prelude + (
        "SELECT build, hgvs_id, coalesce(list_sort(list(DISTINCT clinical_significance) "
        "FILTER (WHERE clinical_significance IS NOT NULL)), []) AS s FROM verdicts GROUP BY ALL"
    )
    new_con = duck(data_dir)
    old_con = duck(data_dir)
    old_con.execute("DROP VIEW annotation_records")
    old_con.execute(
        f"CREATE VIEW annotation_records AS SELECT * FROM '{data_dir}/annotation_records.parquet' "
        "QUALIFY release_date < max(release_date) OVER (PARTITION BY hgvs_id, build)"
    )
    keys = {(b, h) for h, b in old_con.execute("SELECT DISTINCT hgvs_id, build FROM annotation_records").fetchall()}

    def as_map(con):
        return {(b, h): (tuple(s) if s else ("UNREPORTED",)) for b, h, s in con.execute(sets).fetchall()}

    old, new = as_map(old_con), as_map(new_con)
    want = []
    for k in keys:
        o, n = old.get(k, ("UNREPORTED",)), new.get(k, ("UNREPORTED",))
        if o != n:
            want.append((k[0], k[1], list(o), list(n)))
    assert want
    assert difference(got, want) == ""
    with_current = jobs.verdict_changes_between_releases(records, Evidence(records)).select(
        "build", "hgvs_id", "old_verdicts", "new_verdicts"
    ).collect()
    assert difference(with_current, want) == ""


def test_unregistered_lines_are_flagged_once(spark):
    registry = spark.createDataFrame(
        [("S1", None, "hg19", "s1.txt", None, TS(2024, 1, 1))], STUDY_REGISTRY_SCHEMA
    )
    t = TS(2024, 5, 1)
    rows = [
        ("S1", 2, "1", 100, "A", "G", None, None, None, None, t),
        ("S9", 2, "3", 5, "C", "T", None, None, None, None, t),
        ("S9", 2, "3", 5, "C", "T", None, None, None, None, t),  # re-delivery
        ("S9", 3, "3", 6, "C", "T", None, None, None, None, t),
    ]
    flagged = inputs.lines_with_registration(spark.createDataFrame(rows, VARIANT_CALLS_SCHEMA), registry)
    assert flagged.where(~F.col("registered")).count() == 2
    clean = flagged.where(F.col("registered")).drop("registered").collect()
    assert [(r["study_id"], r["build"], r["hgvs_id"]) for r in clean] == [("S1", "hg19", "chr1:g.100A>G")]


def _read_tsv(spark, path):
    return spark.read.option("header", True).option("sep", "\t").csv(path)


def test_exploration_tables_are_written_as_text_with_headers(spark):
    data_dir = str(data_root() / "odd")
    ws = Workspace(spark, data_dir, materialize=True)
    out = tempfile.mkdtemp(prefix="run-explore-")
    summary = jobs.explore_annotations(ws, out, skip=("pathogenic_details",))
    written = _read_tsv(spark, f"{out}/data_summary")
    assert written.count() == summary.count()
    assert set(written.columns) == {"study_id", "category", "label", "n", "order_index"}
    categories = explore_categories(ws)
    wide = _read_tsv(spark, f"{out}/gene_counts")
    assert wide.columns[:2] == ["gene", "Total"] and wide.columns[-1] == "study_id"
    assert wide.columns[2:-1] == categories
    labels = _read_tsv(spark, f"{out}/rcv_label_counts")
    assert labels.columns[:3] == ["RCV-level clinical significance", "# of Variants", "# of distinct Variant-RCV pairs"]
    assert not jobs.path_exists(spark, f"{out}/pathogenic_details")
    manifest = {(r.study_id, r.table_name): r.n_rows for r in jobs.exploration_table_manifest(ws).collect()}
    per_study = {r.study_id: r["count"] for r in summary.groupBy("study_id").count().collect()}
    for study, n in per_study.items():
        assert manifest[(study, "data_summary")] == n
    for r in wide.groupBy("study_id").count().collect():
        assert manifest[(r.study_id, "gene_counts")] == r["count"]


def test_evidence_of_a_study_added_later_is_written(spark):
    out = tempfile.mkdtemp(prefix="run-annotate-later-")
    first = Workspace(spark, str(data_root() / "odd"), materialize=True)
    registry = first.tables.study_registry
    first.tables = replace(first.tables, study_registry=registry.where("study_id = 'GS0000003'"))
    jobs.annotate_studies(first, out)
    assert [r.study_id for r in spark.read.parquet(f"{out}/evidence").select("study_id").distinct().collect()] == ["GS0000003"]
    whole = Workspace(spark, str(data_root() / "odd"), materialize=True)
    jobs.annotate_studies(whole, out)
    found = inputs.lookup_found(whole.lines, whole.tables.annotation_records)
    evidence = annotate.annotated_evidence(whole.evidence, found)
    pairs = whole.lines.select("study_id", "build", "hgvs_id").distinct()
    want = evidence.join(pairs, on=["build", "hgvs_id"])
    assert difference(spark.read.parquet(f"{out}/evidence").select(*want.columns).collect(), want.collect()) == ""


def test_a_stopped_annotation_run_keeps_finished_studies(spark, monkeypatch):
    ws = Workspace(spark, str(data_root() / "odd"), materialize=True)
    out = tempfile.mkdtemp(prefix="run-annotate-stopped-")
    manifest, calls = jobs.run_manifest, []

    def stops_at_third(*args):
        calls.append(args)
        if len(calls) == 3:
            raise RuntimeError("stopped")
        return manifest(*args)

    monkeypatch.setattr(jobs, "run_manifest", stops_at_third)
    with pytest.raises(RuntimeError, match="stopped"):
        jobs.annotate_studies(ws, out, group_lines=1)
    finished = {r.study_id for r in spark.read.parquet(f"{out}/manifest").collect()}
    files = {f: f.stat().st_mtime_ns for s in finished for f in Path(out, "summary", f"study_id={s}").glob("*.parquet")}
    assert files
    again = jobs.annotate_studies(ws, out).collect()
    assert difference(again, ws.annotated.collect()) == ""
    assert files == {f: f.stat().st_mtime_ns for f in files}
    studies = [r.study_id for r in spark.read.parquet(f"{out}/manifest").collect()]
    assert sorted(studies) == sorted(r.study_id for r in ws.tables.study_registry.collect())


def test_running_stream_takes_up_new_evidence(spark):
    registry = spark.createDataFrame([("S1", None, "hg19", "s1.txt", None, TS(2024, 1, 1))], STUDY_REGISTRY_SCHEMA)
    v1 = "chr1:g.100A>G"
    releases = iter([
        Evidence(_records(spark, [(v1, "hg19", D(2024, n, 1), TS(2024, n, 2), _payload(v1, label))]))
        for n, label in enumerate(["Benign", "Pathogenic"], 1)
    ])
    run = tempfile.mkdtemp(prefix="run-stream-new-")
    for n in (2, 3):
        line = ("S1", n, "1", 100, "A", "G", None, None, None, None, TS(2024, 5, 1))
        spark.createDataFrame([line], VARIANT_CALLS_SCHEMA).coalesce(1).write.mode("append").parquet(f"{run}/in")
    start_annotation_stream(spark, f"{run}/in", registry, lambda: next(releases), f"{run}/out", f"{run}/ckpt",
                            max_files_per_trigger=1).awaitTermination()
    assert {r.clinical_significance for r in read_stream_output(spark, f"{run}/out").collect()} == {"Benign", "Pathogenic"}


def explore_categories(ws):
    from evident.operators import explore

    return explore.category_order(ws.tables.significance_categories)


def test_annotation_text_copy_has_header_and_all_rows(spark):
    data_dir = str(data_root() / "odd")
    ws = Workspace(spark, data_dir, materialize=True)
    out = tempfile.mkdtemp(prefix="run-annotate-text-")
    jobs.annotate_studies(ws, out, text_copy=True)
    text = _read_tsv(spark, f"{out}/summary_text")
    assert text.count() == ws.annotated.count()
    assert "clinical_significance" in text.columns and "labels" in text.columns
    assert _read_tsv(spark, f"{out}/evidence_text").count() == spark.read.parquet(f"{out}/evidence").count()


def test_lines_of_a_study_registered_late_come_through_when_delivered_again(spark):
    registry = spark.createDataFrame([("S1", None, "hg19", "s1.txt", None, TS(2024, 1, 1))], STUDY_REGISTRY_SCHEMA)
    v1 = "chr1:g.100A>G"
    records = _records(spark, [(v1, "hg19", D(2024, 1, 1), TS(2024, 1, 2), _payload(v1, "Benign"))])
    t = TS(2024, 5, 1)
    lines = [("S1", n, "1", 100, "A", "G", None, None, None, None, t) for n in (2, 3)]
    run = tempfile.mkdtemp(prefix="run-stream-late-")
    source, out, ckpt = f"{run}/in", f"{run}/out", f"{run}/ckpt"
    evidence = Evidence(records, materialize=True)
    for known in (registry.where("false"), registry):
        spark.createDataFrame(lines, VARIANT_CALLS_SCHEMA).write.mode("append").parquet(source)
        start_annotation_stream(spark, source, known, evidence, out, ckpt).awaitTermination()
    got = sorted((r.study_id, r.line_no, r.clinical_significance) for r in read_stream_output(spark, out).collect())
    assert got == [("S1", 2, "Benign"), ("S1", 3, "Benign")]


def test_study_summary_files_are_in_genome_order(spark):
    import pyarrow.parquet as pq
    from pathlib import Path

    data_dir = str(data_root() / "odd")
    ws = Workspace(spark, data_dir, materialize=True)
    out = tempfile.mkdtemp(prefix="run-annotate-order-")
    jobs.annotate_studies(ws, out)
    study = ws.tables.study_registry.orderBy("study_id").first()["study_id"]
    files = sorted(Path(out, "summary", f"study_id={study}").glob("part-*.parquet"))
    in_files = [(r["line_no"], r["clinical_significance"])
                for f in files for r in pq.read_table(f, columns=["line_no", "clinical_significance"]).to_pylist()]
    rows = ws.annotated_lines.where(F.col("study_id") == study).collect()

    def genome_key(r):
        return (r.chrom_rank if r.chrom_rank is not None else 1 << 30,
                r.pos if r.pos is not None else 1 << 62, r.line_no, r.clinical_significance)

    want = [(r.line_no, r.clinical_significance) for r in sorted(rows, key=genome_key)]
    assert in_files == want


def test_category_settings_file_gives_the_same_dimension(spark):
    from evident.operators import explore
    from evident.sources.tables import read_categories_file

    categories = InputTables.load(spark, str(data_root() / "sf0.001")).significance_categories
    rows = categories.collect()
    path = Path(tempfile.mkdtemp(prefix="run-categories-")) / "settings.txt"
    text = "label\tsort_order\tcolor_rgb\talias\n" + "".join(
        f"{r.label}\t{r.sort_order}\t{r.color_rgb}\t{r.alias or ''}\n" for r in rows
    )
    path.write_text(text)
    from_file = explore.alias_dimension(read_categories_file(spark, str(path))).collect()
    assert difference(from_file, explore.alias_dimension(categories).collect()) == ""


def test_label_count_text_is_in_category_order(spark):
    data_dir = str(data_root() / "odd")
    ws = Workspace(spark, data_dir, materialize=True)
    out = tempfile.mkdtemp(prefix="run-explore-order-")
    jobs.explore_annotations(ws, out, skip=("pathogenic_details", "pathogenic_variants"))
    study = ws.tables.study_registry.orderBy("study_id").first()["study_id"]
    files = sorted(Path(out, "variant_label_counts", f"study_id={study}").glob("part-*"))
    texts = [f.read_text().splitlines() for f in files]
    texts = [t for t in texts if t]
    column = texts[0][0].split("\t").index("sort_order")
    assert texts[0][0].split("\t")[:2] == ["Variant clinical significance", "# of distinct Variants"]
    values = [ln.split("\t")[column] for t in texts for ln in t[1:]]
    orders = [int(v) if v else 1 << 30 for v in values]
    assert orders and orders == sorted(orders)


def test_loading_twice_gives_the_same_tables(spark):
    data_dir = str(data_root() / "odd")
    ws = Workspace(spark, data_dir, materialize=True)
    out = tempfile.mkdtemp(prefix="run-load-")
    first = jobs.load_variant_calls(ws, out).collect()
    second = jobs.load_variant_calls(ws, out).collect()
    assert difference(first, second) == ""
    assert difference(first, ws.lines.collect()) == ""
    quarantine = spark.read.parquet(f"{out}/quarantine").select("study_id", "line_no", "reason").collect()
    assert difference(quarantine, inputs.invalid_call_rows(ws.lines).collect()) == ""


def test_single_study_build_override_changes_the_lookup(spark):
    data_dir = str(data_root() / "odd")
    tables = InputTables.load(spark, data_dir)
    reg = tables.study_registry.orderBy("study_id").first()
    other = "hg38" if reg["build"] == "hg19" else "hg19"
    registered = jobs.annotate_study(spark, tables, reg["study_id"]).collect()
    overridden = jobs.annotate_study(spark, tables, reg["study_id"], build=other).collect()
    assert {r.line_no for r in registered} == {r.line_no for r in overridden}
    records = tables.annotation_records.where(F.col("build") == other).select("hgvs_id").distinct()
    found = {r.hgvs_id for r in records.collect()}
    # Evidence is looked up in the overriding build only.
    assert all(r.hgvs_id in found for r in overridden if r.status == "reported")


def test_small_files_share_a_batch_of_the_stream(spark):
    registry = spark.createDataFrame([("S1", "t", "hg19", "s1.txt", None, TS(2024, 1, 1))], STUDY_REGISTRY_SCHEMA)
    run = tempfile.mkdtemp(prefix="run-small-files-")
    lines = [("S1", n, "1", 100 + n, "A", "G", None, None, None, None, TS(2024, 5, 1)) for n in range(6)]
    spark.createDataFrame(lines, VARIANT_CALLS_SCHEMA).repartition(6, "line_no").write.parquet(f"{run}/in")
    evidence = Evidence(_records(spark, []), materialize=True)
    for limit, batches in ((2**30, 1), (1, None)):
        start_annotation_stream(spark, f"{run}/in", registry, evidence, f"{run}/out-{limit}", f"{run}/ckpt-{limit}",
                                max_bytes_per_trigger=limit).awaitTermination()
        written = list(Path(f"{run}/out-{limit}").glob("batch_id=*"))
        assert len(written) == batches if batches else len(written) > 1
        assert read_stream_output(spark, f"{run}/out-{limit}").count() == 6
