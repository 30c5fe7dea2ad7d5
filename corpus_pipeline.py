"""From raw documents to token ids for training a language model.

Documents that break the quality rules go, one document of each group of near
duplicates stays, documents that contain benchmark items go, personal data is
masked, and the texts that are left are encoded.  Each stage takes and returns
the columns of ``documents``; the last returns the encoded documents.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from evident.llm.bpe import encode_documents, word_tokenizer_file
from evident.llm.decontamination import without_benchmark
from evident.llm.personal_data import without_personal_data
from evident.llm.quality_rules import passing_documents
from evident.llm.simhash import without_near_duplicates
from evident.llm.storage import in_succession


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return passing_documents(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return without_near_duplicates(docs)


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return without_benchmark(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return without_personal_data(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return encode_documents(docs, word_tokenizer_file())


STAGES = [
    ("quality rules", apply_quality_rules),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_documents),
    ("personal data", mask_personal_data),
    ("byte-pair encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages on the table ``documents``; each one's result is written before the next reads it."""
    steps = [partial(stage, spark, sf_dir=sf_dir) for _, stage in STAGES]
    docs = in_succession(spark.read.parquet(f"{sf_dir}/documents.parquet"), steps[:-1])
    return steps[-1](docs)
