"""Small data folders with made-up studies and evidence."""

from __future__ import annotations

import datetime as dt
import json

from evident.sources.tables import SCHEMAS

DAY = dt.datetime(2025, 1, 1)


def call(study_id, line_no, chrom="1", pos=100, ref="A", alt="G", dbsnp_id=None, p_value=None, odds_ratio=None):
    return study_id, line_no, chrom, pos, ref, alt, dbsnp_id, None, p_value, odds_ratio, DAY


def study(study_id, build="hg19", requested=None, submitted=DAY):
    return study_id, None, build, f"{study_id}.txt", requested, submitted


def submission(accession, label, condition="a disease", **more):
    return {"accession": accession, "clinical_significance": label, "review_status": "criteria provided",
            "conditions": {"name": condition, **more}}


def record(hgvs_id, *submissions, build="hg19", day=0, ingested=None, **fields):
    """An evidence record released ``day`` days and ingested ``ingested`` days after the first."""
    released = DAY + dt.timedelta(days=day)
    arrived = DAY + dt.timedelta(days=day if ingested is None else ingested)
    return hgvs_id, build, released.date(), arrived, json.dumps({"_id": hgvs_id, "rcv": submissions, **fields})


def write_folder(spark, path, calls=(), studies=(), records=(), updates=()):
    """Write the input tables under ``path`` and return it as text."""
    rows = {"variant_calls": calls, "study_registry": studies, "annotation_records": records, "evidence_updates": updates,
            "significance_categories": [("Pathogenic", "1", "red", None), ("Benign", "2", "blue", None)]}
    for name, table in rows.items():
        spark.createDataFrame(list(table), SCHEMAS[name]).coalesce(1).write.parquet(f"{path}/{name}.parquet")
    return str(path)
