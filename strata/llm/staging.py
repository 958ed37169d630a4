"""Intermediate tables in the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.session import new_run_dir

# Up to so many ids, about 8 MB, are sent to every executor; more are shuffled.
BROADCAST_IDS = 1_000_000


def staged(frame: DataFrame, purpose: str) -> DataFrame:
    """Write ``frame`` to a new shared folder and return it as read back.

    Cuts the lineage, keeps a copy every executor can read, and gives the
    planner the table's true size.
    """
    spark = frame.sparkSession
    path = new_run_dir(spark, purpose)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def staged_ids(ids: DataFrame) -> DataFrame:
    """The distinct rows of a single integer column, to select rows of a large table with.

    A short list spares the join from shuffling the large table.
    """
    ids = staged(ids.distinct(), "ids")
    return F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids
