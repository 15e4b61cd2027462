"""Work tables between the steps of an operator."""

from __future__ import annotations

from pyspark.sql import DataFrame

from paylake.sources.sinks import materialize

_DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def work_table(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to the shared work folder and read back, with the write's shuffle files dropped at its end.

    Later steps read the table, so the shuffles behind it would only hold disk space until the next garbage collection.
    """
    conf = df.sparkSession.conf
    before = conf.get(_DROP_SHUFFLES, "false")
    conf.set(_DROP_SHUFFLES, "true")
    try:
        return materialize(df, purpose)
    finally:
        conf.set(_DROP_SHUFFLES, before)


def unused_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, or with underscores behind it where the table has such a column already."""
    taken = {name.lower() for name in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted
