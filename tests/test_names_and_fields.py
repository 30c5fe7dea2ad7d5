"""Condition entities, payload fields and cohort overlaps against plain versions."""

from __future__ import annotations

import json
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from evident.operators import cohorts
from evident.operators.components import connected
from evident.plans import queries
from evident.plans.workspace import workspace
from evident.sources.tables import read_table
from made_up import record, submission, write_folder
from table_files import data_root


def _entities(rows, identifiers):
    """Names of the same entity, found by joining all names of a key until nothing changes."""
    placeholders = ("not provided", "not specified")
    keys = defaultdict(set)
    names = {r.condition for r in rows}
    for r in rows:
        for text in (r.condition, *(r.synonyms or ())):
            keys[text and text.strip(" ").lower()].add(r.condition)
    for r in identifiers:
        keys[r.system, r.identifier].add(r.condition)
    first = {n: n for n in names}
    changed = True
    while changed:
        changed = False
        for key, of in keys.items():
            of = {n for n in of if n and n.strip(" ").lower() not in placeholders}
            if of and key and key not in placeholders and "" not in (key if isinstance(key, tuple) else ()) and len({first[n] for n in of}) > 1:
                least, joined = min(first[n] for n in of), {first[n] for n in of}
                first = {n: least if f in joined else f for n, f in first.items()}
                changed = True
    return first


def test_condition_entities_equal_a_plain_version(spark):
    folder = str(data_root() / "odd")
    rows = workspace(spark, folder).evidence.condition_rows.where("condition is not null").select("build", "hgvs_id", "condition", "synonyms").collect()
    first = _entities(rows, queries.condition_identifiers(spark, folder).where("condition is not null").collect())
    variants = defaultdict(set)
    for r in rows:
        variants[first[r.condition]].add((r.build, r.hgvs_id))
    sizes = defaultdict(int)
    for f in first.values():
        sizes[f] += 1
    got = {r.condition: (r.entity, r.n_names, r.n_variants) for r in queries.condition_entities(spark, folder).collect()}
    assert got == {n: (f, sizes[f], len(variants[f])) for n, f in first.items()}


def test_placeholders_link_nothing_and_chains_link_all(spark, tmp_path):
    names = [("B", {"synonyms": ["x"]}), ("x ", {"identifiers": {"omim": "1"}}), ("A", {"identifiers": {"omim": "1"}, "synonyms": ["not provided"]}),
             ("not provided", {"identifiers": {"omim": "1"}}), ("Not provided", {}), ("C", {"identifiers": {"other": "1"}, "synonyms": ["Not specified", ""]}), ("D", {"synonyms": [""]})]
    folder = write_folder(spark, tmp_path, records=[record(f"v{i}", submission(f"RCV{i}", "Benign", name, **more)) for i, (name, more) in enumerate(names)])
    got = {r.condition: (r.entity, r.n_names, r.n_variants) for r in queries.condition_entities(spark, folder).collect()}
    alone = {n: (n, 1, 1) for n in ("not provided", "Not provided", "C", "D")}
    assert got == alone | {n: ("A", 3, 3) for n in ("A", "B", "x ")}


def test_long_chains_are_connected(spark):
    links = spark.range(300).select(F.lpad(F.col("id").cast("string"), 3, "0").alias("a"), F.lpad((F.col("id") + 1).cast("string"), 3, "0").alias("b")).where("id <> 150")
    found = {r.node: r.first for r in connected(links).collect()}
    assert found == {f"{i:03d}": "000" if i <= 150 else "151" for i in range(301)}
    assert connected(links.where("false")).count() == 0


def _fields(value, path=()):
    kinds = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}
    inner = value.items() if isinstance(value, dict) else [("[]", v) for v in value] if isinstance(value, list) else []
    for step, v in inner:
        yield "/".join((*path, step)), kinds.get(type(v), "number")
        yield from _fields(v, (*path, step))


def test_payload_fields_equal_a_plain_walk(spark, tmp_path):
    odd = [record("a", x={"y/z": 1, "y": {"z": None}}, e=[[], {}, [True]]), (*record("a")[:4], "[1]"), (*record("b")[:4], "no JSON")]
    for folder in (str(data_root() / "odd"), write_folder(spark, tmp_path, records=odd)):
        records = read_table(spark, folder, "annotation_records").unionByName(read_table(spark, folder, "evidence_updates")).collect()
        found, first = defaultdict(set), {}
        for r in records:
            try:
                payload = json.loads(r.payload)
            except ValueError:
                continue
            for path, kind in _fields(payload) if isinstance(payload, dict) else ():
                found[r.release_date, path, kind].add((r.build, r.hgvs_id))
                first[path] = min(first.get(path, r.release_date), r.release_date)
        got = {tuple(r[:3]): (r.n_records, r.first_release) for r in queries.undeclared_payload_fields(spark, folder).collect()}
        assert got == {k: (len(v), first[k[1]]) for k, v in found.items()}


def test_cohort_overlaps_are_close_to_exact_counts(spark):
    for folder in (data_root() / "odd", data_root() / "sf0.1"):
        variants = defaultdict(set)
        for r in queries.clean_input_lines(spark, str(folder)).where("hgvs_id is not null").select("study_id", "build", "hgvs_id").distinct().collect():
            variants[r.study_id, r.build].add(r.hgvs_id)
        want = {(a, b): (len(x & y), len(x | y)) for (a, build), x in variants.items() for (b, other), y in variants.items() if build == other and a < b}
        got = {(r.study_a, r.study_b): (r.approx_shared, r.approx_either) for r in queries.cohort_overlap_sketches(spark, str(folder)).collect()}
        assert got.keys() == want.keys()
        assert all(abs(g - w) <= 0.05 * want[k][1] for k in want for g, w in zip(got[k], want[k]))


def test_pairs_of_many_studies_are_complete_and_shared_out(spark):
    lines = spark.range(300).selectExpr("concat('S', id % 100) as study_id", "if(id < 300, 'hg19', 'hg38') as build", "concat('v', id % 7) as hgvs_id")
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.shuffle.partitions": "64"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        pairs = cohorts.cohort_overlap(cohorts.study_sketches(lines)).select("study_a", "study_b", F.spark_partition_id().alias("task")).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    names = sorted(f"S{n}" for n in range(100))
    assert sorted((p.study_a, p.study_b) for p in pairs) == [(a, b) for i, a in enumerate(names) for b in names[i + 1:]]
    assert max(Counter(p.task for p in pairs).values()) < len(pairs) / 2
