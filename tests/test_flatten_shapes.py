"""Flatten of the three submission shapes, condition shapes and label lists."""

from __future__ import annotations

import datetime as dt
import json

from evident.operators import flatten, snapshot

RECORD_SCHEMA = "hgvs_id string, build string, release_date date, ingested_at timestamp, payload string"


def record(hid, payload, release="2025-01-01", ingested="2025-01-02 00:00:00"):
    return (hid, "hg19", dt.date.fromisoformat(release), dt.datetime.fromisoformat(ingested), json.dumps(payload))


def test_shapes(spark):
    # Made-up evidence payloads, one per shape the snapshot may hold.
    recs = [
        record("a", {"_id": "a", "gene": {"symbol": "G1"}, "rsid": "rs1", "variant_id": 1, "rcv": [
            {"accession": "RCV1", "clinical_significance": "Benign, other", "review_status": " Reviewed by expert panel ",
             "number_submitters": 2, "conditions": [{"name": "X", "identifiers": {"medgen": "C1", "newsys": "Z9"}},
                                                     {"name": "x "}]},
            {"accession": "RCV2", "clinical_significance": "Pathogenic"},
        ]}),
        record("o", {"_id": "o", "gene": [{"symbol": "L1"}, {"symbol": "L2"}], "rcv": {
            "accession": "RCV3", "conditions": {"name": "Y", "synonyms": ["s2", "s1"]}}}),
        record("f", {"_id": "f", "rcv.accession": "RCV4", "rcv.clinical_significance": "Likely benign",
                     "rcv.number_submitters": 1, "rcv.conditions.identifiers.omim": "600"}),
        record("n", {"_id": "n"}),
    ]
    current = snapshot.current_snapshot(spark.createDataFrame(recs, RECORD_SCHEMA))
    rows = {tuple(r) for r in flatten.flatten_evidence(current).select(
        "hgvs_id", "accession", "condition", "label", "review_status", "gene_symbol").collect()}
    assert rows == {
        ("a", "RCV1", "X", "Benign", "reviewed by expert panel", "G1"),
        ("a", "RCV1", "X", "other", "reviewed by expert panel", "G1"),
        ("a", "RCV1", "x ", "Benign", "reviewed by expert panel", "G1"),
        ("a", "RCV1", "x ", "other", "reviewed by expert panel", "G1"),
        # RCV2 has no conditions: nested shape gives no row
        ("o", "RCV3", "Y", None, None, None),
        # flat shape without a condition name keeps one row with NULL condition
        ("f", "RCV4", None, "Likely benign", None, None),
    }
    ids = {tuple(r) for r in flatten.condition_identifiers(current).select(
        "hgvs_id", "condition", "system", "identifier").collect()}
    assert ids == {("a", "X", "medgen", "C1"), ("a", "X", "newsys", "Z9"), ("f", None, "omim", "600")}
    labels = {tuple(r) for r in flatten.split_label_lists(current).select("hgvs_id", "accession", "label").collect()}
    assert ("a", "RCV2", "Pathogenic") in labels and ("o", "RCV3", None) in labels
    shapes = {r["hgvs_id"]: (r["rcv_shape"], r["n_submissions"]) for r in snapshot.snapshot_validation(current).collect()}
    assert shapes == {"a": ("array", 2), "o": ("object", 1), "f": ("flat", 1), "n": ("none", 0)}
    genes = {r["hgvs_id"]: (r["gene_symbol"], r["gene_shape"]) for r in flatten.gene_symbol_per_variant(current).collect()}
    assert genes["o"] == (None, "list") and genes["a"] == ("G1", "object") and genes["f"] == (None, "absent")


def test_current_record_prefers_newer_release_over_late_ingest(spark):
    # Made-up records: an old release ingested late must not win.
    recs = [
        record("k", {"_id": "k", "v": 1}, release="2025-02-01", ingested="2025-02-02 00:00:00"),
        record("k", {"_id": "k", "v": 0}, release="2025-01-01", ingested="2025-06-01 00:00:00"),
        record("k", {"_id": "k", "v": 0}, release="2025-01-01", ingested="2025-06-01 00:00:00"),
    ]
    cur = snapshot.current_snapshot(spark.createDataFrame(recs, RECORD_SCHEMA)).collect()
    assert len(cur) == 1 and json.loads(cur[0]["payload"])["v"] == 1


def test_invalid_payload_is_quarantined(spark):
    # Made-up corrupted payloads: not JSON, and an id that does not match.
    recs = [record("a", {"_id": "a"}), ("b", "hg19", dt.date(2025, 1, 1), dt.datetime(2025, 1, 2), "{not json"),
            record("c", {"_id": "other"})]
    current = snapshot.current_snapshot(spark.createDataFrame(recs, RECORD_SCHEMA))
    valid, bad = snapshot.split_valid(current)
    assert [r["hgvs_id"] for r in valid.collect()] == ["a"]
    assert sorted(r["hgvs_id"] for r in bad.collect()) == ["b", "c"]


def test_rcv_shape_is_flat_only_without_rcv(spark):
    from evident.operators.snapshot import snapshot_validation

    # Made-up payloads: flat keys beside a scalar 'rcv', beside a null 'rcv', and alone.
    rows = [
        ("chr1:g.1A>G", "hg19", '{"_id": "chr1:g.1A>G", "rcv": "x", "rcv.accession": "RCV000000001"}'),
        ("chr1:g.2A>G", "hg19", '{"_id": "chr1:g.2A>G", "rcv": null, "rcv.accession": "RCV000000002"}'),
        ("chr1:g.3A>G", "hg19", '{"_id": "chr1:g.3A>G", "rcv.accession": "RCV000000003"}'),
        ("chr1:g.4A>G", "hg19", '[1, 2]'),
    ]
    df = spark.createDataFrame(rows, "hgvs_id string, build string, payload string")
    got = {r.hgvs_id: (r.valid, r.rcv_shape, r.n_submissions) for r in snapshot_validation(df).collect()}
    assert got == {
        "chr1:g.1A>G": (True, "none", 0),
        "chr1:g.2A>G": (True, "flat", 1),
        "chr1:g.3A>G": (True, "flat", 1),
        "chr1:g.4A>G": (False, "none", 0),
    }
