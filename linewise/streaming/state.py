"""A table advanced once per micro-batch, exactly once.

``foreachBatch`` may run a batch again after a failure. Each batch writes its new table
contents to a fresh attempt folder and then records a commit marker naming that folder;
a batch whose marker exists is skipped on replay, and a failed attempt is never read.
The table is cut from the stream's lineage at every batch, so plans stay small.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from linewise.sources import fs

MARKERS = "_commits"


class BatchTable:
    def __init__(self, spark: SparkSession, root: str, schema: StructType, seed: DataFrame | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.seed = seed

    def _marker(self, batch_id: int) -> str:
        return f"{self.root}/{MARKERS}/batch-{batch_id:012d}"

    def _markers(self) -> list[str]:
        folder = f"{self.root}/{MARKERS}"
        if not fs.exists(self.spark, folder):
            return []
        return sorted(fs.list_files(self.spark, folder))

    def committed(self, batch_id: int) -> bool:
        return fs.exists(self.spark, self._marker(batch_id))

    def current(self) -> DataFrame:
        names = [m for m in self._markers() if m.startswith("batch-")]
        if not names:
            if self.seed is not None:
                return self.seed
            return self.spark.createDataFrame([], self.schema)
        attempt = fs.read_text(self.spark, f"{self.root}/{MARKERS}/{names[-1]}").strip()
        return self.spark.read.schema(self.schema).parquet(f"{self.root}/{attempt}").select(
            *[f.name for f in self.schema.fields]
        )

    def commit(self, df: DataFrame, batch_id: int) -> None:
        attempt = f"batch-{batch_id:012d}-{uuid.uuid4().hex}"
        df.select(*[f.name for f in self.schema.fields]).write.mode("errorifexists").parquet(
            f"{self.root}/{attempt}"
        )
        fs.write_text(self.spark, self._marker(batch_id), attempt)

    def advance(self, batch_id: int, update) -> None:
        """Apply ``update(current) -> new contents`` for ``batch_id`` unless already committed."""
        if self.committed(batch_id):
            return
        self.commit(update(self.current()), batch_id)
