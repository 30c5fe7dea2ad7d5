"""The one-pass verdict equals a rule-by-rule reading, on built and random rows."""

from __future__ import annotations

import random

from pyspark.sql import types as T

from evident.functions.labels import CONFLICT
from evident.operators import verdict

EVIDENCE_SCHEMA = T.StructType([
    T.StructField("build", T.StringType()),
    T.StructField("hgvs_id", T.StringType()),
    T.StructField("accession", T.StringType()),
    T.StructField("condition", T.StringType()),
    T.StructField("label", T.StringType()),
    T.StructField("review_status", T.StringType()),
])

P = {"Pathogenic", "Likely pathogenic", "Pathogenic/Likely pathogenic"}
B = {"Benign", "Likely benign", "Benign/Likely benign"}


def sequential_verdict(rows):
    """Rules applied one after another to one variant's rows, as plain Python."""
    r = [x for x in rows if x["review_status"] != "no assertion provided"]
    if not r:
        return []
    accs = {x["accession"] for x in r if x["accession"] is not None}
    labels = sorted({x["label"] for x in r if x["label"] is not None})
    if len(accs) == 1:
        return [(lab, 1) for lab in labels] or [(None, 1)]
    if len(labels) == 1:
        return [(labels[0], 2)]
    not_np = [lab for lab in labels if lab != "not provided"]
    if len(not_np) == 1:
        return [(not_np[0], 3)]
    expert = [x for x in r if x["review_status"] == "reviewed by expert panel"]
    if expert:
        el = {x["label"] for x in expert if x["label"] is not None}
        return [(el.pop(), 4)] if len(el) == 1 else [(CONFLICT, 4)]
    q = [x for x in r if x["label"] != "not provided"]
    if any(x["label"] in P for x in q):
        conf = [x for x in q if x["review_status"] is None or not x["review_status"].startswith("no assertion")]

        def lower_set(rows_):
            if any(x["label"] is None for x in rows_):
                return None
            return {x["label"].strip().lower() for x in rows_}

        s1, s2 = lower_set(conf), lower_set(q)
        if s1 is not None and s1 == {"likely pathogenic"}:
            return [("Likely pathogenic", 5)]
        if s1 is not None and "pathogenic" in s1 and s1 <= {"pathogenic", "drug response", "risk factor", "affects", "association", "other"}:
            return [("Pathogenic", 5)]
        if s2 is not None and s2 == {"pathogenic", "likely pathogenic"}:
            return [("Likely pathogenic", 5)]
        if s2 and s2 <= {"pathogenic", "likely pathogenic", "pathogenic/likely pathogenic", "drug response"}:
            return [("Pathogenic/Likely pathogenic", 5)]
        return [(CONFLICT, 5)]
    if any(x["label"] in B for x in q):
        candidate = all(x["label"] is not None and x["label"] in B for x in q)
        edge = False
        for lab in {x["label"] for x in r if x["label"] is not None}:
            lr = [x for x in r if x["label"] == lab]
            if any(x["condition"] == "not provided" for x in lr) and len({x["accession"] for x in lr if x["accession"]}) == 1:
                edge = True
        return [("Benign/Likely benign" if candidate and not edge else CONFLICT, 6)]
    return [(CONFLICT, 7)]


LABELS = ["Pathogenic", "Likely pathogenic", "Pathogenic/Likely pathogenic", "Benign", "Likely benign",
          "Benign/Likely benign", "Uncertain significance", "not provided", "drug response", "other",
          "risk factor", "pathogenic", None]
REVIEWS = ["criteria provided, single submitter", "reviewed by expert panel", "no assertion provided",
           "no assertion criteria provided", None]
CONDITIONS = ["not provided", "not specified", "Disease A", "Disease B", None]


def random_rows(seed: int, n_variants: int):
    rnd = random.Random(seed)
    rows = []
    for v in range(n_variants):
        n = rnd.randint(1, 6)
        pool = rnd.sample(LABELS, rnd.randint(1, 4))
        for _ in range(n):
            rows.append(("hg19", f"v{v}", f"RCV{rnd.randint(1, 3)}", rnd.choice(CONDITIONS),
                         rnd.choice(pool), rnd.choice(REVIEWS)))
    return list(dict.fromkeys(rows))


def check(spark, rows):
    got = {}
    for r in verdict.variant_verdict(spark.createDataFrame(rows, EVIDENCE_SCHEMA)).collect():
        got.setdefault(r["hgvs_id"], []).append((r["clinical_significance"], r["rule"]))
    by_variant = {}
    for row in rows:
        by_variant.setdefault(row[1], []).append(dict(zip(EVIDENCE_SCHEMA.fieldNames(), row)))
    for vid, vrows in by_variant.items():
        want = sorted(sequential_verdict(vrows), key=str)
        assert sorted(got.get(vid, []), key=str) == want, (vid, vrows)


def test_random_label_sets_match_sequential_rules(spark):
    # Made-up submissions for the test: random labels, reviews and conditions.
    check(spark, random_rows(seed=7, n_variants=600))


def test_hand_made_cases(spark):
    # Made-up submissions covering each rule and the NULL-label cases.
    rows = [
        # rule 1: one accession, two labels -> two rows
        ("hg19", "r1", "RCV1", "D", "Benign", "criteria provided, single submitter"),
        ("hg19", "r1", "RCV1", "D", "other", "criteria provided, single submitter"),
        # rule 1 with only a NULL label -> one NULL verdict
        ("hg19", "r1n", "RCV1", "D", None, None),
        # all rows 'no assertion provided' -> no verdict row
        ("hg19", "none", "RCV1", "D", "Benign", "no assertion provided"),
        ("hg19", "none", "RCV2", "D", "Pathogenic", "no assertion provided"),
        # benign family with a NULL label -> conflict
        ("hg19", "bn", "RCV1", "D", "Benign", "criteria provided, single submitter"),
        ("hg19", "bn", "RCV2", "D", "Likely benign", "criteria provided, single submitter"),
        ("hg19", "bn", "RCV3", "D", None, "criteria provided, single submitter"),
        # benign family, edge case: label on condition 'not provided' from one accession
        ("hg19", "be", "RCV1", "not provided", "Benign", "criteria provided, single submitter"),
        ("hg19", "be", "RCV2", "D", "Likely benign", "criteria provided, single submitter"),
        ("hg19", "be", "RCV3", "D", "Likely benign", "criteria provided, single submitter"),
        # pathogenic family decided on the second step
        ("hg19", "p5b", "RCV1", "D", "Pathogenic", "no assertion criteria provided"),
        ("hg19", "p5b", "RCV2", "D", "Likely pathogenic", "criteria provided, single submitter"),
        ("hg19", "p5b", "RCV3", "D", "Likely pathogenic", "criteria provided, single submitter"),
        # expert panel with one label
        ("hg19", "ex", "RCV1", "D", "Benign", "reviewed by expert panel"),
        ("hg19", "ex", "RCV2", "D", "Pathogenic", "criteria provided, single submitter"),
        ("hg19", "ex", "RCV3", "D", "Uncertain significance", "criteria provided, single submitter"),
    ]
    check(spark, rows)
    got = {(r["hgvs_id"], r["clinical_significance"], r["rule"])
           for r in verdict.variant_verdict(spark.createDataFrame(rows, EVIDENCE_SCHEMA)).collect()}
    assert ("r1", "Benign", 1) in got and ("r1", "other", 1) in got
    assert ("r1n", None, 1) in got
    assert not any(v == "none" for v, _, _ in got)
    assert ("bn", CONFLICT, 6) in got
    assert ("be", CONFLICT, 6) in got
    assert ("p5b", "Likely pathogenic", 5) in got
    assert ("ex", "Benign", 4) in got
