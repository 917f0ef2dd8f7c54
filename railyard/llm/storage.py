"""Tables that a job writes once and reads several times."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railyard.session import run_dir


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` as Parquet into a fresh folder of the shared folder and read it from there.

    Later steps read the columns they need instead of computing them again,
    and a lost executor costs a re-read. The table lives as long as the shared
    folder's owner keeps it, because the returned DataFrame reads it lazily.
    """
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` as column doc, written with a number for each row, since ids may repeat or be null."""
    return stored(docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"),
                              F.monotonically_increasing_id().alias("row")), "documents")
