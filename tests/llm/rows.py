"""Small document tables for the tests, made up, with odd rows."""

from __future__ import annotations

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, extra=""):
    """One row per text, doc_id counted from 0; ``extra`` names a further column to clash with."""
    rows = [(i, t, "en", "s", None) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, DOCS)
    return df.selectExpr("*", *[f"'x' as {c}" for c in extra.split()])


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}
