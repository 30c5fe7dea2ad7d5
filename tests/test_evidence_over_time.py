"""Evidence as of a time and evidence that arrives, against plain versions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from evident.plans import queries
from evident.plans.reference_sql import reference_sql
from evident.plans.workspace import workspace
from evident.sources.tables import read_table
from evident.streaming.evidence_stream import read_verdict_changes, start_evidence_stream
from made_up import DAY, call, record, study, submission, write_folder
from table_files import data_root, duck


def _verdicts(con, folder, sources, until):
    """Release and verdicts of every variant by the evidence that had arrived ``until`` then."""
    files = " UNION ALL ".join(f"SELECT * FROM '{folder}/{s}.parquet'" for s in sources)
    con.execute(f"CREATE OR REPLACE VIEW annotation_records AS SELECT * FROM ({files}) WHERE ingested_at <= TIMESTAMP '{until}'")
    steps = reference_sql()["variant_verdict"].rsplit("SELECT", 1)[0]
    rows = con.execute(f"""{steps} SELECT build, hgvs_id, any_value(release_date),
        list_sort(list(DISTINCT coalesce(clinical_significance, 'UNREPORTED'))) FROM cur LEFT JOIN verdicts USING (build, hgvs_id) GROUP BY ALL""")
    return {(b, h): (release, labels) for b, h, release, labels in rows.fetchall()}


def test_evidence_as_of_submission_equals_a_run_for_each_study(spark):
    folder = data_root() / "odd"
    con = duck(folder)
    rows = queries.evidence_as_of_submission(spark, str(folder)).collect()
    submitted = {r.study_id: r.submitted_at for r in read_table(spark, str(folder), "study_registry").collect()}
    nothing = (None, ["UNREPORTED"])
    now = _verdicts(con, folder, ["annotation_records"], dt.datetime(9999, 1, 1))
    then = {s: _verdicts(con, folder, ["annotation_records"], t) for s, t in submitted.items()}
    assert len(rows) == len({(r.study_id, r.hgvs_id) for r in rows}) > 0
    for r in rows:
        assert (r.then_release, r.then_verdicts) == then[r.study_id].get((r.build, r.hgvs_id), nothing)
        assert (r.now_release, r.now_verdicts) == now.get((r.build, r.hgvs_id), nothing)


def test_late_records_of_older_releases_replace_nothing(spark, tmp_path):
    name = "chr1:g.100A>G"
    records = [record(name, submission("RCV1", "Benign"), day=10, ingested=10), record(name, submission("RCV1", "Pathogenic"), day=5, ingested=20),
               record(name, submission("RCV1", "other"), day=30, ingested=30)]
    times = {"A": 9, "B": 10, "C": 25, "D": 40}
    folder = write_folder(spark, tmp_path / "in", [call(s, 2) for s in times], [study(s, submitted=DAY + dt.timedelta(days=d)) for s, d in times.items()], records)
    got = {r.study_id: (r.then_verdicts, r.now_verdicts) for r in queries.evidence_as_of_submission(spark, folder).collect()}
    assert got == {s: ([v], ["other"]) for s, v in zip(times, ["UNREPORTED", "Benign", "Benign", "other"])}


def test_stream_reports_what_differs_in_the_end(spark, tmp_path):
    folder = data_root() / "odd"
    updates = read_table(spark, str(folder), "evidence_updates").withColumn("wave", F.pmod(F.xxhash64("hgvs_id", "payload"), F.lit(2)))
    paths = [str(tmp_path / p) for p in ("in", "out", "checkpoint")]
    for waves in ([0], [1, 0]):
        updates.where(F.col("wave").isin(waves)).drop("wave").write.mode("append").parquet(paths[0])
        start_evidence_stream(spark, paths[0], workspace(spark, str(folder)).evidence, *paths[1:]).awaitTermination()
    got = {(r.build, r.hgvs_id): (r.release_date, r.old_verdicts, r.new_verdicts) for r in read_verdict_changes(spark, paths[1]).collect()}
    con, end = duck(folder), dt.datetime(9999, 1, 1)
    old = _verdicts(con, folder, ["annotation_records"], end)
    new = _verdicts(con, folder, ["annotation_records", "evidence_updates"], end)
    touched = {(r.build, r.hgvs_id) for r in updates.collect()}
    before = {k: old.get(k, (None, ["UNREPORTED"]))[1] for k in touched}
    assert got == {k: (new[k][0], before[k], new[k][1]) for k in touched if before[k] != new[k][1]} != {}


def test_changes_that_are_taken_back_are_not_reported(spark, tmp_path):
    name = "chr1:g.100A>G"
    folder = write_folder(spark, tmp_path / "in", records=[record(name, submission("RCV1", "Benign"))])
    paths = [str(tmp_path / p) for p in ("new", "out", "checkpoint")]
    found = []
    for day, label in ((10, "Pathogenic"), (5, "other"), (20, "Benign")):
        write_folder(spark, tmp_path / str(day), updates=[record(name, submission("RCV1", label), day=day), record(f"new{day}", submission("RCV2", None), day=day)])
        read_table(spark, str(tmp_path / str(day)), "evidence_updates").write.mode("append").parquet(paths[0])
        start_evidence_stream(spark, paths[0], workspace(spark, folder).evidence, *paths[1:]).awaitTermination()
        found.append([(r.hgvs_id, r.new_verdicts) for r in read_verdict_changes(spark, paths[1]).collect()])
    assert found == [[(name, ["Pathogenic"])], [(name, ["Pathogenic"])], []]
