"""Crash-safe partition rewrites using a write-ahead journal.

Spark overwrites a partition by deleting it and renaming the new one into place. If the new rows
were derived from the old ones, a crash in between loses both. To prevent this, rows are first staged
in a journal and committed with a marker file. The next run replays every rewrite whose marker is still open.
"""

import json
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from dailylake.runtime import get_hadoop_fs_and_path
from dailylake.sources.files import glob_paths, replacing, write_empty_partition

_DRAFT = "draft.json"
_OPEN = "open.json"
_CLOSED = "closed.json"


@dataclass(frozen=True)
class Journal:
    """A folder of in-progress partition rewrites. Assumes one writer at a time for its tables."""

    spark: SparkSession
    path: str

    def rewrite(
        self,
        table: str,
        rows: DataFrame,
        partitions: Sequence[str],
        clear: Iterable[tuple] = (),
    ) -> None:
        """Overwrite the partitions of `table` present in `rows`, and truncate any others listed in `clear`."""
        entry_path = f"{self.path}/{uuid.uuid4().hex}"
        rows.write.parquet(f"{entry_path}/rows")
        metadata = {
            "table": table,
            "schema": rows.schema.jsonValue(),
            "partitions": partitions,
            "clear": list(clear),
        }
        fs, draft_path = get_hadoop_fs_and_path(self.spark, f"{entry_path}/{_DRAFT}")
        stream = fs.create(draft_path)
        stream.write(json.dumps(metadata, default=str).encode())
        stream.close()
        self._rename(entry_path, _DRAFT, _OPEN)
        self._finish(entry_path)
        fs.delete(draft_path.getParent(), True)

    def finish_interrupted(self) -> None:
        """Replay rewrites left open by an earlier run. Call this before reading or writing the journal's tables."""
        for marker_path in glob_paths(self.spark, f"{self.path}/*/{_OPEN}"):
            self._finish(marker_path.rpartition("/")[0])

    def _finish(self, entry_path: str) -> None:
        fs, marker_path = get_hadoop_fs_and_path(self.spark, f"{entry_path}/{_OPEN}")
        stream = fs.open(marker_path)
        metadata = json.loads(stream.readAllBytes())
        stream.close()
        schema = StructType.fromJson(metadata["schema"])
        partitions = metadata["partitions"]
        staged_df = self.spark.read.schema(schema).parquet(f"{entry_path}/rows")
        replacing(staged_df.hint("rebalance", *partitions), *partitions).save(
            metadata["table"]
        )
        if partitions_to_clear := set(map(tuple, metadata["clear"])):
            written_partitions = json.loads(
                json.dumps(
                    staged_df.select(*partitions).distinct().collect(), default=str
                )
            )
            for values in partitions_to_clear - set(map(tuple, written_partitions)):
                write_empty_partition(
                    self.spark, metadata["table"], schema, dict(zip(partitions, values))
                )
        self._rename(entry_path, _OPEN, _CLOSED)

    def _rename(self, entry_path: str, old_name: str, new_name: str) -> None:
        fs, source = get_hadoop_fs_and_path(self.spark, f"{entry_path}/{old_name}")
        if not fs.rename(
            source, get_hadoop_fs_and_path(self.spark, f"{entry_path}/{new_name}")[1]
        ):
            raise OSError(f"could not rename {entry_path}/{old_name}")
