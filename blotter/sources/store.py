"""A keyed table kept as numbered versions with a commit ledger.

Each change writes a complete new version folder and then a small ledger
entry naming it; a version without its ledger entry is not visible. A job
that stops between the two steps simply writes the same version again on
restart, so every change is applied exactly once. The ledger entry records
what the change applied (batch dates, micro-batch ids), which is how a
restarted job knows where to resume.

Reading a version and writing the next one never touch the same folder, so
the table can be read and replaced within one Spark job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from blotter.operators.versions import first_per_key
from blotter.sources import fs

_LEDGER = "_ledger"


class VersionedTable:
    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    def _version_path(self, version: int) -> str:
        return f"{self.path}/v{version:012d}"

    def ledger(self) -> list[tuple[int, str]]:
        """Committed versions in order, with the text each commit recorded."""
        entries = []
        for name in fs.list_names(self.spark, f"{self.path}/{_LEDGER}"):
            if name.isdigit():
                entries.append((int(name), fs.read_text(self.spark, f"{self.path}/{_LEDGER}/{name}") or ""))
        return sorted(entries)

    def latest_version(self) -> int:
        entries = self.ledger()
        return entries[-1][0] if entries else 0

    def applied_tags(self) -> set[str]:
        """Every item recorded by any commit (one per line of a ledger entry)."""
        return {tag for _, text in self.ledger() for tag in text.splitlines() if tag}

    def read(self, version: int | None = None) -> DataFrame:
        """A committed version (default: the latest); empty before the first commit."""
        v = self.latest_version() if version is None else version
        if v == 0:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(self._version_path(v))

    def commit(self, df: DataFrame, tags: list[str], partition_key: str | None = None) -> int:
        """Write ``df`` as the next version, then record it with ``tags``.

        ``partition_key`` lays the version out hash-partitioned by that key,
        so key lookups and the next merge read co-located files.
        """
        version = self.latest_version() + 1
        out = df.repartition(partition_key) if partition_key else df
        out.write.mode("overwrite").parquet(self._version_path(version))
        fs.touch(self.spark, f"{self.path}/{_LEDGER}/{version:012d}", "\n".join(tags) + "\n")
        return version


class BatchLog:
    """An append-only table written one batch folder at a time, with a ledger.

    A batch is written to ``path/batch=<id>`` (replacing any partial earlier
    attempt) and becomes visible once committed. Readers see only committed
    batches, so a batch replayed after a failure is neither lost nor doubled.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    def committed(self) -> list[int]:
        return sorted(int(n) for n in fs.list_names(self.spark, f"{self.path}/{_LEDGER}") if n.isdigit())

    def write(self, batch_id: int, df: DataFrame) -> None:
        df.select(*self.schema.fieldNames()).write.mode("overwrite").parquet(f"{self.path}/batch={batch_id}")

    def commit(self, batch_id: int) -> None:
        fs.touch(self.spark, f"{self.path}/{_LEDGER}/{batch_id:012d}")

    def read(self) -> DataFrame:
        done = self.committed()
        if not done:
            return self.spark.createDataFrame([], self.schema)
        with_batch = StructType(self.schema.fields + [StructField("batch", IntegerType())])
        df = self.spark.read.schema(with_batch).parquet(self.path)
        return df.where(F.col("batch").isin(done)).drop("batch")


class KeyedTable:
    """A keyed table updated by small batches: merge on read, compact now and then.

    Each commit writes only its batch, reduced to one row per key, as a
    delta; a commit costs the batch, not the table. Reading resolves every
    key across the last base and the deltas after it in one aggregation:
    the row ranked first by ``order`` (ascending sort values, e.g. the newest
    version first) wins, and among equal ranks the latest commit wins. Every
    ``compact_every`` deltas the resolved table is written as a new base.
    The ledger records each commit's kind and tags, so a replayed batch is
    recognised and a stop between writing and recording is harmless.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType, keys: list[str],
                 order=None, compact_every: int = 16):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.keys = keys
        self.order = order or (lambda: [])
        self.compact_every = compact_every

    def _entries(self) -> list[tuple[int, str, list[str]]]:
        out = []
        for name in fs.list_names(self.spark, f"{self.path}/{_LEDGER}"):
            if name.isdigit():
                lines = (fs.read_text(self.spark, f"{self.path}/{_LEDGER}/{name}") or "").splitlines()
                out.append((int(name), lines[0] if lines else "delta", [t for t in lines[1:] if t]))
        return sorted(out)

    def applied_tags(self) -> set[str]:
        return {tag for _, _, tags in self._entries() for tag in tags}

    def _folder(self, commit: int) -> str:
        return f"{self.path}/c{commit:012d}"

    def _resolve(self, frames: list[DataFrame]) -> DataFrame:
        union = frames[0]
        for frame in frames[1:]:
            union = union.unionByName(frame)
        best = first_per_key(union, self.keys, [*self.order(), -F.col("_commit")])
        return best.drop("_commit").select(*self.schema.fieldNames())

    def read(self) -> DataFrame:
        entries = self._entries()
        bases = [c for c, kind, _ in entries if kind == "base"]
        start = bases[-1] if bases else 0
        live = [c for c, _, _ in entries if c >= start]
        if not live:
            return self.spark.createDataFrame([], self.schema)
        frames = [self.spark.read.schema(self.schema).parquet(self._folder(c)).withColumn("_commit", F.lit(c))
                  for c in live]
        if len(frames) == 1 and bases and live[0] == start:
            return frames[0].drop("_commit")
        return self._resolve(frames)

    def commit(self, batch: DataFrame, tags: list[str]) -> int:
        """Record ``batch`` as the next delta (one row per key); compact when due."""
        entries = self._entries()
        commit = entries[-1][0] + 1 if entries else 1
        reduced = self._resolve([batch.select(*self.schema.fieldNames()).withColumn("_commit", F.lit(commit))])
        reduced.write.mode("overwrite").parquet(self._folder(commit))
        fs.touch(self.spark, f"{self.path}/{_LEDGER}/{commit:012d}", "\n".join(["delta", *tags]) + "\n")
        bases = [c for c, kind, _ in entries if kind == "base"]
        deltas_since = len([c for c, _, _ in entries if c > (bases[-1] if bases else 0)]) + 1
        if deltas_since >= self.compact_every:
            self.compact()
        return commit

    def compact(self) -> int:
        """Write the resolved table as a new base; later reads start from it."""
        entries = self._entries()
        commit = entries[-1][0] + 1 if entries else 1
        resolved = self.read()
        resolved.repartition(*self.keys).write.mode("overwrite").parquet(self._folder(commit))
        fs.touch(self.spark, f"{self.path}/{_LEDGER}/{commit:012d}", "base\n")
        return commit
