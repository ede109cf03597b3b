"""Small helpers the corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from talkpulse.session import work_dir
from talkpulse.sources import fs

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of a corpus folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str, rows_per_file: int = 0) -> DataFrame:
    """``df`` written as Parquet below the shared checkpoint folder and read back.

    This cuts the lineage, fixes whatever the rows depended on, and gives the
    planner the true size, so that only tables measured as small are broadcast.
    ``rows_per_file`` bounds what a scan of long rows holds (0: no bound).
    """
    path = work_dir(df.sparkSession, name)
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Rewritten:
    """A table that each round of a job writes anew below the shared checkpoint folder.

    The folders of a round go once the next one is complete, so that the job
    holds two rounds at most and a lost task reads files, not older rounds.
    """

    def __init__(self, name: str):
        self.name, self.folders, self.spark = name, [], None

    def write(self, df: DataFrame) -> DataFrame:
        path = work_dir(df.sparkSession, self.name)
        df.write.parquet(path)
        return self._now(df, [path])

    def write_moves(self, df: DataFrame, moves: str, places: list[str]) -> tuple[DataFrame, bool]:
        """Rows with ``moves`` are dealt out by ``places``, all others stay in the tasks that hold them.

        Returns the table without that column, and whether any row moved.
        """
        path, arrived = work_dir(df.sparkSession, self.name), work_dir(df.sparkSession, self.name)
        df.write.partitionBy(moves).parquet(path)
        stayed, left, rest = f"{path}/{moves}=false", f"{path}/{moves}=true", df.drop(moves)
        moved = fs.exists(df.sparkSession, left)
        kept = [stayed] if fs.exists(df.sparkSession, stayed) else []
        if moved:
            df.sparkSession.read.schema(rest.schema).parquet(left).repartition(*places).write.parquet(arrived)
            kept.append(arrived)
        return self._now(rest, kept, [path, arrived]), moved

    def _now(self, df: DataFrame, read: list[str], made: list[str] | None = None) -> DataFrame:
        self.remove()
        self.spark, self.folders = df.sparkSession, made or read
        return df.sparkSession.read.schema(df.schema).parquet(*read)

    def remove(self) -> None:
        for folder in self.folders:
            fs.remove(self.spark, folder)
        self.folders = []


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lower-cases A to Z only, so that no character changes its width."""
    return F.translate(text, UPPER, LOWER)


def packed(df: DataFrame, **columns: Column) -> DataFrame:
    """``row``, a struct of all input columns, beside the named working columns.

    Working names then never clash with the caller's columns.
    """
    return df.select(F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("row"), *[c.alias(k) for k, c in columns.items()])


def unpacked(df: DataFrame, **columns: Column) -> DataFrame:
    """The input columns again, with ``columns`` added; they replace columns of the same name."""
    new = {c.lower() for c in columns}
    kept = [F.col("row").getField(f).alias(f) for f in df.schema["row"].dataType.names if f.lower() not in new]
    return df.select(*kept, *[c.alias(k) for k, c in columns.items()])
