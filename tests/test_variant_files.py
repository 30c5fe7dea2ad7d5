"""Reading submitted variant files: delimiter by name, required columns, line numbers."""

from __future__ import annotations

import tempfile
from pathlib import Path

import pytest

from evident.sources.variant_files import VariantFile, file_delimiter, read_variant_files

# Made-up variant files for the test: a tab-separated one with an extra
# column, a blank-padded lower-case chromosome and an unreadable position,
# and a comma-separated one with other column names.
TSV = (
    "CHROM\tPOS\tREF\tALT\tdbSNP ID\tP-value\tNotes\n"
    "1\t100\tA\tG\trs1\t1e-8\tx\n"
    " x \t200\tC\tT\t.\t0.5\ty\n"
    "7\tnot-a-number\tG\tA\trs3\t\tz\n"
    "1\t100\tA\tG\trs1\t1e-8\tx\n"
)
CSV = "chr,start,ref_allele,alt_allele,Odds ratio\nchr7,300,T,C,1.5\nchr7,301,TA,T,0.8\n"


@pytest.fixture(scope="module")
def files():
    folder = Path(tempfile.mkdtemp(prefix="run-variant-files-"))
    (folder / "s1.txt").write_text(TSV)
    (folder / "s2.csv").write_text(CSV)
    return folder


def test_delimiter_follows_file_name():
    assert file_delimiter("study.csv") == ","
    assert file_delimiter("study.tsv") == "\t"
    assert file_delimiter("study.txt.gz") == "\t"


def test_lines_are_numbered_in_file_order_with_requested_columns(spark, files):
    got = read_variant_files(spark, [
        VariantFile("S1", str(files / "s1.txt"), ("dbSNP ID", "P-value", "Notes", "Consequence")),
        VariantFile("S2", str(files / "s2.csv"), ("Odds ratio",), ("chr", "start", "ref_allele", "alt_allele")),
    ]).orderBy("study_id", "line_no").collect()
    rows = [(r.study_id, r.line_no, r.chrom, r.pos, r.ref, r.alt, r.dbsnp_id, r.p_value, r.odds_ratio) for r in got]
    assert rows == [
        ("S1", 2, "1", 100, "A", "G", "rs1", 1e-8, None),
        ("S1", 3, " x ", 200, "C", "T", ".", 0.5, None),
        ("S1", 4, "7", None, "G", "A", "rs3", None, None),
        ("S1", 5, "1", 100, "A", "G", "rs1", 1e-8, None),
        ("S2", 2, "chr7", 300, "T", "C", None, None, 1.5),
        ("S2", 3, "chr7", 301, "TA", "T", None, None, 0.8),
    ]
    assert all(r.loaded_at is not None for r in got)


def test_unrequested_columns_read_null(spark, files):
    got = read_variant_files(spark, [VariantFile("S1", str(files / "s1.txt"))]).collect()
    assert {r.dbsnp_id for r in got} == {None}
    assert {r.p_value for r in got} == {None}


def test_missing_variant_column_fails_naming_it(spark, files):
    with pytest.raises(ValueError, match="POS"):
        read_variant_files(spark, [VariantFile("S2", str(files / "s2.csv"))])


def test_registered_files_resolve_under_a_folder(spark):
    from evident.sources.tables import STUDY_REGISTRY_SCHEMA
    from evident.sources.variant_files import files_of_registry

    registry = spark.createDataFrame(
        [("S1", None, "hg19", "s1.txt", ["P-value"], None), ("S2", None, "hg38", "s2.csv", None, None)],
        STUDY_REGISTRY_SCHEMA,
    )
    files = sorted(files_of_registry(registry, "/in/"), key=lambda f: f.study_id)
    assert [(f.study_id, f.path, f.pass_through, f.delimiter) for f in files] == [
        ("S1", "/in/s1.txt", ("P-value",), "\t"),
        ("S2", "/in/s2.csv", (), ","),
    ]
