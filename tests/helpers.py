"""What several test modules use to make and read small tables."""

from __future__ import annotations


def sources_df(spark, rows, layout=None):
    """A ``sources`` DataFrame from ``(source_id, text)`` pairs."""
    df = spark.createDataFrame(rows, "source_id string, text string")
    if layout is not None:
        from pyspark.sql import functions as F

        df = df.withColumn("layout", F.lit(layout))
    return df


def collect(df, cols=None):
    """Rows of ``df`` as sorted tuples, without ``source_id``."""
    cols = cols or [c for c in df.columns if c != "source_id"]
    return sorted(tuple(r[c] for c in cols) for r in df.select(*cols).collect())
