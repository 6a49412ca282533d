"""How far a job that appends its results has come."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from ledgerview.plans.stored_rows import read_if_any


class AppendedRanges:
    """The ranges of commits or times that a job has appended, one after the other.

    A range is named before its results are written. If the job stops there, its next run
    first writes that same range again, into the same place, whatever has come in since.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def _last(self, step: str) -> int | None:
        rows = read_if_any(self.spark, f"{self.path}/{step}")
        return None if rows is None else rows.agg(F.max("upto")).first()[0]

    def _record(self, step: str, upto: int) -> None:
        self.spark.createDataFrame([(upto,)], "upto bigint").coalesce(1).write.mode("append").parquet(f"{self.path}/{step}")

    def done(self) -> int | None:
        """The end of the last range written, None if there is none."""
        return self._last("done")

    def open(self, ends: list[int]) -> Iterator[tuple[int | None, int]]:
        """The ranges ``(after, upto]`` still to be written so that all of ``ends`` are reached.

        A range counts as written when the next one is asked for.
        """
        begun, done = self._last("begun"), self.done()
        unfinished = [begun] if begun is not None and (done is None or begun > done) else []
        for upto in sorted({*unfinished, *ends}):
            if (done is None or upto > done) and (not unfinished or upto >= begun):
                if upto != begun:
                    self._record("begun", upto)
                yield done, upto
                self._record("done", upto)
                done = upto
