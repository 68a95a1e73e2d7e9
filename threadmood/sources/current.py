"""Keyed tables kept current by rewriting only the buckets a change touches.

Rows are dealt into buckets by a hash of their key.  A change writes new files
for its buckets alone and leaves the others' files as they are.  What it did
becomes visible at once, for all tables of the folder together, when a small
manifest is published; a change that stops half-way is invisible and simply
redone.  One writer at a time is assumed.

Layout: ``<path>/files/<change>/<table>/bucket=<n>/`` and one marked folder per
published version, whose note says which change holds each bucket.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from threadmood import workspace
from threadmood.functions.columns import keyed_bucket

BUCKET_BYTES = 256 * 1024 * 1024
MIN_BUCKETS, MAX_BUCKETS = 8, 8192


def bucket_count(spark: SparkSession, *paths: str) -> int:
    """Buckets for tables made from ``paths``: about one per 256 MB, within bounds."""
    return min(MAX_BUCKETS, max(MIN_BUCKETS, workspace.total_bytes(spark, *paths) // BUCKET_BYTES))


class CurrentTables:
    """Tables below ``path``; ``tables`` gives each one's schema and key column.

    The number of buckets is fixed when the first version is published.
    """

    def __init__(self, spark: SparkSession, path: str, tables: dict[str, tuple[T.StructType, str]], buckets: int = MIN_BUCKETS):
        self.spark, self.path, self.tables, self.buckets = spark, path.rstrip("/"), tables, buckets
        self.refresh()

    def versions(self) -> list[tuple[int, str]]:
        """Numbers and folders of the published versions, oldest first."""
        names = [n for n in workspace.list_children(self.spark, self.path) if n[:1] == "v" and n[1:].split("-")[0].isdigit()]
        return [(int(n[1:].split("-")[0]), f"{self.path}/{n}") for n in names if workspace.is_complete(self.spark, f"{self.path}/{n}")]

    def refresh(self) -> None:
        """Look at the newest published version and forget unpublished changes."""
        versions = self.versions()
        self.number = versions[-1][0] if versions else 0
        note = json.loads(workspace.read_text(self.spark, f"{versions[-1][1]}/{workspace.DONE_MARKER}")) if versions else {}
        self.buckets = note.get("buckets", self.buckets)
        self.places: dict[str, dict[str, str]] = {name: dict(note.get("tables", {}).get(name, {})) for name in self.tables}
        self.changed = False

    def bucket(self, key: str | Column) -> Column:
        return keyed_bucket("current", self.buckets, key)

    def buckets_of(self, rows: DataFrame, key: str) -> set[int]:
        """The buckets that hold the keys of ``rows``; at most as many as there are buckets."""
        return {r[0] for r in rows.select(self.bucket(key)).distinct().collect()}

    def read(self, name: str, buckets: Iterable[int] | None = None) -> DataFrame:
        """A table, or only some of its buckets, with this object's own unpublished changes."""
        schema, places = self.tables[name][0], self.places[name]
        wanted = places if buckets is None else [str(b) for b in buckets if str(b) in places]
        paths = [f"{self.path}/files/{places[b]}/{name}/bucket={b}" for b in sorted(wanted, key=int)]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def replace(self, name: str, rows: DataFrame, buckets: Iterable[int]) -> None:
        """Write ``rows`` as the new content of ``buckets``; others see it once it is published."""
        buckets = {str(b) for b in buckets}
        if not buckets:
            return
        schema, key = self.tables[name]
        change = uuid.uuid4().hex[:12]
        folder = f"{self.path}/files/{change}/{name}"
        dealt = rows.select(*schema.fieldNames(), self.bucket(key).alias("bucket"))
        # Rebalancing gives even files: large buckets are split over tasks, small ones share one.
        dealt.hint("rebalance", "bucket").write.partitionBy("bucket").parquet(folder)
        written = {n.split("=")[1] for n in workspace.list_children(self.spark, folder) if n.startswith("bucket=")}
        if not written <= buckets:
            raise ValueError(f"rows of {name} lie outside the buckets to replace")
        kept = {b: place for b, place in self.places[name].items() if b not in buckets}
        self.places[name] = kept | dict.fromkeys(written, change)
        self.changed = True

    def publish(self) -> None:
        """Make the changes of all tables visible together."""
        if self.changed:
            self.number += 1
            note = json.dumps({"buckets": self.buckets, "tables": self.places})
            workspace.mark_complete(self.spark, f"{self.path}/v{self.number:08d}-{uuid.uuid4().hex[:10]}", note)
            self.changed = False

    def outdated_files(self) -> list[str]:
        """Folders that the current version does not read, old text included.

        They serve readers of earlier versions.  Delete them when those are done;
        after a purge, that is what removes the purged text from the disk.
        """
        used = {f"{place}/{name}/bucket={b}" for name, places in self.places.items() for b, place in places.items()}
        found = []
        for change in workspace.list_children(self.spark, f"{self.path}/files"):
            for name in workspace.list_children(self.spark, f"{self.path}/files/{change}"):
                buckets = workspace.list_children(self.spark, f"{self.path}/files/{change}/{name}")
                found += [f"{change}/{name}/{b}" for b in buckets if b.startswith("bucket=")]
        return [f"{self.path}/files/{f}" for f in found if f not in used]
