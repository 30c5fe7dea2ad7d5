"""Jobs over made-up studies with cases that are rare in real tables."""

from __future__ import annotations

import logging

from pyspark.sql import functions as F

from evident.operators import explore
from evident.plans import jobs, queries
from evident.plans.workspace import workspace
from made_up import call, record, study, submission, write_folder


def test_study_ids_of_digits_stay_text_and_requested_columns_are_written(spark, tmp_path):
    folder = write_folder(spark, tmp_path / "in", [call("007", 2, dbsnp_id="rs1", p_value=0.5), call("8", 2, dbsnp_id="rs2")],
                          [study("007", requested=["dbSNP ID", "Fee"]), study("8")], [record("chr1:g.100A>G", submission("RCV1", "Benign"))])
    rows = jobs.annotate_studies(workspace(spark, folder), str(tmp_path / "out")).collect()
    assert {(r.study_id, r.clinical_significance) for r in rows} == {("007", "Benign"), ("8", "Benign")}
    written = spark.read.schema(jobs.SUMMARY_SCHEMA).parquet(str(tmp_path / "out/summary")).collect()
    assert {(r.study_id, r.dbsnp_id, r.p_value) for r in written} == {("007", "rs1", None), ("8", None, None)}


def test_annotation_without_any_line(spark, tmp_path):
    folder = write_folder(spark, tmp_path / "in", studies=[study("S")])
    assert jobs.annotate_studies(workspace(spark, folder), str(tmp_path / "out")).collect() == []


def test_studies_without_ids_have_a_total_of_zero(spark, tmp_path):
    folder = write_folder(spark, tmp_path / "in", [call("S", 2, alt=None)], [study("S")])
    assert {(r.label, r.n) for r in queries.dataset_summary(spark, folder).collect()} == {
        ("Total #", 0), ("# of distinct conditions", 0), ("# of distinct symbols", 0)}


def test_an_accession_on_two_variants_counts_once(spark, tmp_path):
    gene = {"gene": {"symbol": "G"}}
    folder = write_folder(spark, tmp_path / "in", records=[record("a", submission("RCV1", "Pathogenic"), **gene), record("b", submission("RCV1", "Benign"), **gene)])
    (row,) = queries.condition_gene_pairs(spark, folder).collect()
    assert (row.n_variants, row.n_accessions, row.n_pathogenic) == (2, 1, 1)


def test_labels_that_differ_in_case_count_apart(spark, tmp_path):
    labels = [submission("RCV1", "Benign, benign")]
    folder = write_folder(spark, tmp_path / "in", [call("S", 2)], [study("S")], [record("chr1:g.100A>G", *labels)])
    (row,) = queries.counts_by_condition(spark, folder).collect()
    assert (row.category, row.n_variants, row.total) == ("Benign", 2, 2)


def test_warnings_for_missing_columns_and_empty_lookups(spark, tmp_path, caplog):
    folder = write_folder(spark, tmp_path / "in", [call("S", 2)], [study("S", requested=["Fee"]), study("T", requested=["Fee", "P-value"])])
    with caplog.at_level(logging.WARNING):
        assert queries.lookup_not_found(spark, folder).count() == 1
        assert queries.input_column_projection(spark, folder).where(~F.col("present")).count() == 2
    assert [m.split(" ")[0] for m in caplog.messages] == ["none", "column"] and "2 studies" in caplog.messages[1]


def test_variants_are_counted_without_annotating_every_line(spark, tmp_path):
    folder = write_folder(spark, tmp_path / "in", [call("S", 2), call("S", 3), call("S", 4, pos=7)], [study("S")],
                          [record("chr1:g.100A>G", submission("RCV1", "Benign"))])
    rows = queries.counts_by_study_label(spark, folder).collect()
    assert {(r.clinical_significance, r.n_variants, r.share) for r in rows} == {("Benign", 1, 0.5), ("UNREPORTED", 1, 0.5)}
    assert "annotated_lines" not in vars(workspace(spark, folder))


def test_exploration_tables_are_made_once_for_their_files_and_counts(spark, tmp_path, monkeypatch):
    made, details = [], explore.pathogenic_details
    monkeypatch.setattr(explore, "pathogenic_details", lambda *args, **more: made.append(1) or details(*args, **more))
    folder = write_folder(spark, tmp_path / "in", [call("S", 2)], [study("S")], [record("chr1:g.100A>G", submission("RCV1", "Pathogenic"))])
    rows = {r.table_name: r.n_rows for r in queries.exploration_table_manifest(spark, folder).collect()}
    assert (rows["pathogenic_details"], rows["condition_counts"], rows["gene_counts"]) == (1, 1, 0)
    assert len(made) == 1
