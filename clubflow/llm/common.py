"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clubflow.operators.lookup import reshuffled
from clubflow.session import scratch_dir

__all__ = ["WORD_BREAK", "reshuffled", "shipped", "word_count", "written"]

# Runs of these characters separate words: space, tab, line breaks, vertical tab, form feed.
# Python's bytes.split() without arguments splits at exactly the same bytes.
WORD_BREAK = r"[\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words in a text; 0 for NULL."""
    words = F.filter(F.split(text, WORD_BREAK), lambda w: w != "")
    # Outside ANSI mode the size of NULL is -1.
    return F.when(text.isNull(), 0).otherwise(F.size(words)).cast("long")


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` stored once as Parquet under the shared checkpoint folder and read back.

    This cuts the lineage at a table that every executor can read again, so a
    lost executor costs only the tasks since then. Unlike ``checkpoint()`` it
    computes ``df`` once and keeps column pruning. The table stays until the
    owner of the checkpoint folder clears it.
    """
    path = scratch_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shipped(spark: SparkSession, value: object) -> Broadcast:
    """A broadcast of ``value`` in pickled form, which executors read without a copy of its class."""
    return spark.sparkContext.broadcast(cloudpickle.dumps(value))
