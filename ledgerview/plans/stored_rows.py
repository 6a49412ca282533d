"""Keyed rows kept between batches: a table that each batch extends and later batches look rows up in.

Every batch writes the rows it changed into a folder of its own, ``changes/version=V``.
The state before a batch is the newest row of each identity in earlier versions, so a
batch that is repeated after a stop sees what it saw the first time and overwrites only
its own folder. Versions are whole numbers that grow (a commit, a day, a time).

Now and then the versions are folded into a base, dealt into buckets by key. The number
of buckets follows the number of rows each time, so buckets split as the table grows. A
lookup reads the buckets of the wanted keys and the versions since the base.

A version may be written anew; then all later ones must be too, in order, as they were
computed from it.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

ROWS_PER_BUCKET = 1_000_000
MOST_BUCKETS = 4096


class StoredRows:
    """The newest row of each ``identity``; ``key`` is the identity column that lookups go by."""

    def __init__(self, spark: SparkSession, path: str, identity: Sequence[str], key: str, rows_per_bucket: int = ROWS_PER_BUCKET, gone: str | None = None):
        """``gone`` says which rows stand for nothing any more, and are left out when a base is made."""
        self.gone = gone
        self.spark, self.path, self.identity, self.key = spark, path.rstrip("/"), tuple(identity), key
        self.rows_per_bucket = rows_per_bucket
        self._bases: list | None = None
        self._schema = None

    def write(self, version: int, rows: DataFrame) -> None:
        """Store the rows a version changed, one per identity, in place of what it stored before."""
        rows.write.mode("overwrite").parquet(f"{self.path}/changes/version={version}")
        base = self._base(version + 1)
        if base is not None and base.upto == version:
            self.compact(version)

    def written(self, version: int) -> DataFrame:
        """The rows that ``version`` stored."""
        return self.spark.read.parquet(f"{self.path}/changes/version={version}")

    def before(self, version: int, wanted: DataFrame | None = None) -> DataFrame | None:
        """The rows as they stood before ``version``; None if there was no version yet.

        ``wanted`` holds the values of some identity columns, the key among them, that
        the rows must match; repeated and null values do no harm.
        """
        return self._newest(version, self._base(version), wanted)

    def now(self) -> DataFrame | None:
        """The rows as they stand."""
        return self.before(1 << 62)

    def _newest(self, version: int, base, wanted: DataFrame | None) -> DataFrame | None:
        parts = []
        if base is not None and base.buckets:
            rows = self.spark.read.parquet(f"{self.path}/base/{base.number}")
            if wanted is not None:
                # At most as many numbers as there are buckets.
                found = wanted.select(self._bucket(base.buckets)).distinct().collect()
                rows = rows.where(F.col("bucket").isin([r.bucket for r in found]))
            parts.append(rows.drop("bucket").withColumn("version", F.lit(base.upto).cast("bigint")))
        changes = read_if_any(self.spark, f"{self.path}/changes", self._schema)
        if changes is not None:
            self._schema = changes.schema
            since = F.col("version") > F.lit(base.upto) if base is not None else F.lit(True)
            parts.append(changes.where((F.col("version") < F.lit(version)) & since).withColumn("version", F.col("version").cast("bigint")))
        if not parts:
            return None
        rows = reduce(DataFrame.unionByName, parts)
        if wanted is not None:
            rows = rows.join(wanted, wanted.columns, "left_semi")
        others = [c for c in rows.columns if c not in (*self.identity, "version")]
        newest = rows.groupBy(*self.identity).agg(F.max_by(F.struct(*others), "version").alias("newest"))
        return newest.select(*self.identity, "newest.*")

    def added(self, version: int, changes: DataFrame, *names: str) -> DataFrame:
        """``changes`` with each stored sum ``name`` as it was before ``version`` (``name_before``) and after ``d_name`` is added."""
        keys = list(self.identity)
        before = self.before(version, changes.select(*keys))
        if before is None:
            old = changes.select("*", *[F.lit(None).cast("int").alias(f"{n}_stored") for n in names])
        else:
            old = changes.join(before.select(*keys, *[F.col(n).alias(f"{n}_stored") for n in names]), keys, "left")
        start = {n: F.coalesce(F.col(f"{n}_stored"), F.lit(0)) for n in names}
        return old.select(
            *changes.columns, *[start[n].alias(f"{n}_before") for n in names], *[(start[n] + F.col(f"d_{n}")).alias(n) for n in names]
        )

    def compact(self, version: int) -> None:
        """Fold all versions up to ``version`` into a new base, with as many buckets as its rows need."""
        rows = self._newest(version + 1, self._base(version), None)
        if rows is None:
            return
        if self.gone:
            rows = rows.where(f"NOT ({self.gone})")
        buckets = min(MOST_BUCKETS, -(-rows.count() // self.rows_per_bucket))  # none without rows
        number = len(self._named_bases()) + 1
        dealt = rows.select("*", self._bucket(max(1, buckets))).repartition("bucket")
        dealt.write.mode("overwrite").partitionBy("bucket").parquet(f"{self.path}/base/{number}")
        # Readers use a base only once it is named here.
        named = self.spark.createDataFrame([(number, version, buckets)], "number int, upto bigint, buckets int")
        named.coalesce(1).write.mode("append").parquet(f"{self.path}/bases")
        self._bases = None

    def _base(self, version: int):
        """The newest base that holds nothing of ``version`` or later."""
        return max((b for b in self._named_bases() if b.upto < version), key=lambda b: (b.upto, b.number), default=None)

    def _named_bases(self) -> list:
        """One row per base; read once, as only one writer extends a table."""
        if self._bases is None:
            bases = read_if_any(self.spark, f"{self.path}/bases")
            self._bases = [] if bases is None else bases.collect()
        return self._bases

    def _bucket(self, buckets: int):
        return F.pmod(F.xxhash64(self.key), F.lit(buckets)).cast("int").alias("bucket")


def read_if_any(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame | None:
    """The table at ``path``, or None if there is none yet, or only what a first write left that was stopped."""
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None
