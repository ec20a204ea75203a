"""Intermediate tables of the operators, kept where every executor can read them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidings.session import new_work_dir

ROWS_A_BATCH = 1000


def small_batches(texts: DataFrame) -> DataFrame:
    """The same rows, in a session that hands them to Python a thousand at a time.

    Whole texts are large rows. A batch lies in the executor twice, in the JVM and in Python,
    for each running task, and Spark's default of ten thousand rows suits narrow ones.
    """
    conf = texts.sparkSession.conf
    if not 0 < int(conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")) <= ROWS_A_BATCH:
        conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", ROWS_A_BATCH)
    return texts


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a result as Parquet under the shared checkpoint folder and read it back.

    This cuts the lineage, so a lost executor costs no earlier step, and gives Spark the
    true size of the table when it chooses how to join it.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
