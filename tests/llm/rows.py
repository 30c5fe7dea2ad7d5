"""Documents made up for the tests, with odd rows among them."""

from pyspark.sql import functions as F

DOCS = "doc_id long, text string, lang string, source string"


def documents(spark, texts, lang="en", source="web"):
    """A table of ``texts``, numbered from 0, with columns whose names operators use themselves."""
    rows = [(i, t, lang, source) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).withColumns({"score": F.lit("own"), "row": F.lit(1), "spans": F.lit("own"), "kept": F.lit(0)})


ODD_TEXTS = [None, "", " \n\t", "a", "word " * 30_000, "\U0001f600" * 300, "same text", "same text", "x" * 50_000]
