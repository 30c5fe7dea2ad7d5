"""Variant report, chart tables, submission changes, summary refresh and study files."""

from __future__ import annotations

import datetime as dt
import json
from collections import defaultdict

import pytest

from table_files import data_root
from evident.operators.annotate import Evidence, annotated_summary
from evident.operators.submission_changes import review_status_changes
from evident.plans import queries, refresh
from evident.session import materialize
from evident.sources.study_files import read_study_files
from evident.sources.tables import ANNOTATION_RECORDS_SCHEMA

EARLY, LATE = dt.date(2025, 1, 1), dt.date(2025, 6, 1)


def _records(spark, *rows):
    """Made-up evidence records: (id, release, payload)."""
    loaded = dt.datetime(2025, 7, 1)
    return spark.createDataFrame([(i, "hg19", day, loaded, json.dumps(p)) for i, day, p in rows], ANNOTATION_RECORDS_SCHEMA)


def test_submission_changes(spark):
    def sub(accession, label, status="S"):
        return {"accession": accession, "clinical_significance": label, "review_status": status}

    old = {"rcv": [sub("same", "x, y"), sub("gone", "x"), sub("other", "x", " Kept "), sub(None, "x")]}
    new = {"rcv": [sub("same", "y, x"), sub("new", None), sub("other", "z", "kept")]}
    records = _records(spark, ("v", EARLY, old), ("v", LATE, new), ("v", dt.date(2024, 1, 1), {}), ("w", LATE, new))
    got = {r.accession: (r.change, r.old_review_statuses, r.new_review_statuses, r.old_labels, r.new_labels)
           for r in review_status_changes(records).collect()}
    assert got == {"gone": ("removed", ["s"], [], ["x"], []), "new": ("added", [], ["s"], [], []),
                   "other": ("changed", ["kept"], ["kept"], ["x"], ["z"])}


def test_chart_tables_give_every_bar_every_category(spark):
    folder = str(data_root() / "odd")
    want = {}
    for chart, counts, top in (("gene", queries.counts_by_gene, queries.top_genes),
                               ("condition", queries.counts_by_condition, queries.top_conditions)):
        bars = {(r.study_id, r[chart]): (r.position, r.total) for r in top(spark, folder).collect()}
        found, categories = {}, defaultdict(set)
        for r in counts(spark, folder).collect():
            if (r.study_id, r[chart]) in bars and r.n_variants:
                found[r.study_id, r[chart], r.category] = r.n_variants
                categories[r.study_id].add(r.category)
        want |= {(s, chart, name, c): (*bar, found.get((s, name, c), 0)) for (s, name), bar in bars.items() for c in categories[s]}
    got = queries.study_chart_tables(spark, folder).collect()
    assert {(r.study_id, r.chart, r.name, r.category): (r.position, r.total, r.n_variants) for r in got} == want
    assert len(got) == len(want) and all(r.color_rgb for r in got)


def _files(folder):
    """Names and times of the data files of each study."""
    return {study.name: {(f.name, f.stat().st_mtime_ns) for f in study.glob("*.parquet")} for study in folder.glob("study_id=*")}


def _study(folder, study, name, text):
    (folder / f"study_id={study}").mkdir(parents=True)
    (folder / f"study_id={study}" / name).write_text(text, newline="")


def test_study_files_by_their_own_headers(spark, tmp_path):
    registry = spark.createDataFrame(
        [("a", "hg19", ["P-value", "Note", "note"]), ("b", "hg38", None), ("c", "hg19", ["Note", "POS"])],
        "study_id string, build string, pass_through array<string>")
    _study(tmp_path, "a", "a.csv", 'LINE,CHR,POS,REF,ALT,Note,P-value\n2,1,10,A,C," a ""b"",\nc ",1e-5\n3,x,11,A,,,\n')
    _study(tmp_path, "b", "b.txt", "ALT\tREF\tPOS\tCHR\tLINE\nC\tA\t5\t2\t2\n")
    _study(tmp_path, "c", "c.tsv", "Note\tLINE\tCHR\tPOS\tREF\tALT\nd,e\t2\tchr3\t7\tG\tT\n")
    got = {(r.study_id, r.line_no): tuple(r)[2:] for r in read_study_files(spark, str(tmp_path), registry).collect()}
    assert got == {
        ("a", 2): ("hg19", "chr1:g.10A>C", 1e-5, None, {"Note": ' a "b",\nc '}),
        ("a", 3): ("hg19", None, None, None, {"Note": None}),
        ("b", 2): ("hg38", "chr2:g.5A>C", None, None, {}),
        ("c", 2): ("hg19", "chr3:g.7G>T", None, None, {"Note": "d,e", "POS": "7"}),
    }
    _study(tmp_path, "d", "d.csv", "LINE,CHR,POS,REF\n2,1,10,A\n")
    with pytest.raises(ValueError, match="d: ALT"):
        read_study_files(spark, str(tmp_path), registry)


def test_a_data_line_that_equals_the_header_stays(spark, tmp_path):
    # A made-up file that was put together from two, each with its header.
    _study(tmp_path, "A", "a.txt", "LINE\tCHR\tPOS\tREF\tALT\n2\t1\t5\tA\tG\nLINE\tCHR\tPOS\tREF\tALT\n4\t1\t6\tA\tG\n")
    registry = spark.createDataFrame([("A", "hg19", None)], "study_id string, build string, pass_through array<string>")
    rows = read_study_files(spark, str(tmp_path), registry).collect()
    assert sorted((r.line_no or 0, r.hgvs_id) for r in rows if r.hgvs_id) == [(2, "chr1:g.5A>G"), (4, "chr1:g.6A>G")] and len(rows) == 3
