"""A replica table laid out by day of ``created_at``, with atomic commits.

Parquet on its own has no row-level ``MERGE``/``DELETE`` and Spark's dynamic
partition overwrite neither drops emptied days nor commits several days
atomically. The store therefore keeps a small manifest that maps each day
(``None`` for rows with a NULL ``created_at``) to the folders holding its
files, and every write is published by committing a new manifest version:

* a write lands in a fresh folder, partitioned by ``created_date`` and sorted
  by ``customer_id, last_status`` within each day (the replica's clustering);
* days listed in ``replace`` take the new files only (days left without rows
  disappear); other written days get the new files appended;
* a store can adopt an existing table: its days then point at that table's own
  files, read with a filter on ``created_at``, until a write replaces them. Taking
  over a replica of any size therefore copies nothing;
* the manifest version ``n + 1`` is created with an atomic rename, so readers
  and restarted jobs see either the old or the new state, never a mix. The
  manifest also carries a progress record, so a backfill's "window applied"
  record and its data change are one commit.

Readers prune by day through the manifest (a mandatory-range scan reads only
the days its bounds touch) and Parquet min/max statistics prune further.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablesync.sources import fs

NULL_DAY = "__HIVE_DEFAULT_PARTITION__"
DAY_COLUMN = "created_date"
CLUSTER_COLUMNS = ("customer_id", "last_status")
ADOPTED = "adopted:"  # marks a folder that holds other days too


@dataclass
class Manifest:
    version: int = 0
    days: dict[str | None, list[str]] = field(default_factory=dict)
    progress: dict = field(default_factory=dict)

    def to_json(self) -> str:
        days = {("null" if k is None else k): v for k, v in self.days.items()}
        return json.dumps({"version": self.version, "days": days, "progress": self.progress}, sort_keys=True)

    @classmethod
    def from_json(cls, text: str) -> "Manifest":
        raw = json.loads(text)
        days = {(None if k == "null" else k): v for k, v in raw["days"].items()}
        return cls(raw["version"], days, raw.get("progress", {}))


class ReplicaStore:
    """A day-partitioned replica at ``root`` with the given row schema."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, scope_col: str = "created_at"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.scope_col = scope_col

    # -- manifest -----------------------------------------------------------
    @property
    def _manifest_dir(self) -> str:
        return f"{self.root}/_manifest"

    def _versions(self) -> list[int]:
        names = fs.list_names(self.spark, self._manifest_dir)
        return sorted(int(n[1:-5]) for n in names if n.startswith("v") and n.endswith(".json"))

    def manifest(self) -> Manifest:
        versions = self._versions()
        if not versions:
            raise FileNotFoundError(f"no replica at {self.root}")
        return Manifest.from_json(fs.read_text(self.spark, f"{self._manifest_dir}/v{versions[-1]:08d}.json"))

    def exists(self) -> bool:
        return bool(self._versions())

    def create(self) -> bool:
        """Create an empty replica if absent; an existing one is left alone."""
        if self.exists():
            return False
        fs.mkdirs(self.spark, self._manifest_dir)
        return fs.write_text_once(self.spark, f"{self._manifest_dir}/v{0:08d}.json", Manifest().to_json())

    def _commit(self, base: Manifest, new: Manifest) -> None:
        new.version = base.version + 1
        path = f"{self._manifest_dir}/v{new.version:08d}.json"
        if not fs.write_text_once(self.spark, path, new.to_json()):
            raise RuntimeError(f"concurrent write to replica {self.root}: version {new.version} exists")

    # -- reads --------------------------------------------------------------
    def days(self) -> list[str | None]:
        return list(self.manifest().days)

    def read(self, days=None) -> DataFrame:
        """Rows of the given days (all days when ``days`` is None)."""
        m = self.manifest()
        wanted = m.days if days is None else {d: m.days[d] for d in days if d in m.days}
        own = [p for ps in wanted.values() for p in ps if not p.startswith(ADOPTED)]
        adopted: dict[str, list[str | None]] = {}
        for day, paths in wanted.items():
            for path in paths:
                if path.startswith(ADOPTED):
                    adopted.setdefault(path.removeprefix(ADOPTED), []).append(day)
        parts = [self.spark.read.schema(self.schema).parquet(*own)] if own else []
        parts += [self.spark.read.schema(self.schema).parquet(p).where(self._on_days(d)) for p, d in adopted.items()]
        return reduce(DataFrame.unionByName, parts) if parts else self.spark.createDataFrame([], self.schema)

    def _on_days(self, days: list[str | None]) -> Column:
        """Rows of the given days; the outer bounds are plain comparisons that reach the scan."""
        c, dates = F.col(self.scope_col), sorted(d for d in days if d is not None)
        wanted = c.isNull() if None in days else F.lit(False)
        if dates:
            first, after = dt.datetime.fromisoformat(dates[0]), dt.datetime.fromisoformat(dates[-1]) + dt.timedelta(days=1)
            inside = (c >= F.lit(first).cast("timestamp_ntz")) & (c < F.lit(after).cast("timestamp_ntz"))
            wanted = wanted | (inside & F.to_date(c).cast("string").isin(dates))
        return wanted

    def days_between(self, lo: dt.datetime, hi: dt.datetime) -> list[str]:
        """Stored days that values in ``[lo, hi]`` can fall on."""
        lo_d, hi_d = lo.date().isoformat(), hi.date().isoformat()
        return [d for d in self.days() if d is not None and lo_d <= d <= hi_d]

    def scan(self, lo: dt.datetime | None, hi: dt.datetime | None) -> DataFrame:
        """Rows with ``lo <= created_at <= hi``; both bounds are mandatory.

        Only the days the bounds touch are read.
        """
        if lo is None or hi is None:
            raise ValueError("scan_replica needs both a lower and an upper created_at bound")
        if lo > hi:
            raise ValueError("scan_replica bounds are reversed")
        c = F.col(self.scope_col)
        return self.read(self.days_between(lo, hi)).where(
            c.isNotNull() & (c >= F.lit(lo).cast("timestamp_ntz")) & (c <= F.lit(hi).cast("timestamp_ntz"))
        )

    # -- writes -------------------------------------------------------------
    def write(
        self,
        rows: DataFrame,
        replace=(),
        progress: dict | None = None,
    ) -> Manifest:
        """Write ``rows`` and publish them in one manifest commit.

        Days in ``replace`` are replaced by the written rows (and dropped when
        none are written); rows of other days are appended to them. ``progress``
        is added to the progress record.
        """
        base = self.manifest()
        out = f"{self.root}/data/w-{uuid.uuid4().hex}"
        cols = [f.name for f in self.schema.fields]
        dated = rows.select(*cols).withColumn(DAY_COLUMN, F.to_date(F.col(self.scope_col)))
        # Rows of a day go to one task unless the day is large; adaptive
        # execution then splits it (and merges small days), with no sampling pass.
        spread = dated.hint("rebalance", DAY_COLUMN)
        laid_out = spread.sortWithinPartitions(DAY_COLUMN, *CLUSTER_COLUMNS)
        laid_out.write.mode("errorifexists").partitionBy(DAY_COLUMN).parquet(out)
        written = {}
        for name in fs.list_names(self.spark, out):
            if name.startswith(f"{DAY_COLUMN}="):
                raw = name.split("=", 1)[1]
                written[None if raw == NULL_DAY else raw] = f"{out}/{name}"
        replace = set(replace)
        days = {d: list(p) for d, p in base.days.items() if d not in replace}
        for day, path in written.items():
            days[day] = ([] if day in replace else days.get(day, [])) + [path]
        new = Manifest(days=days, progress=base.progress | (progress or {}))
        self._commit(base, new)
        return new

    def record_progress(self, progress: dict) -> None:
        """Add to the progress record without changing any rows."""
        base = self.manifest()
        self._commit(base, Manifest(days=dict(base.days), progress=base.progress | progress))

    def adopt(self, path: str, progress: dict | None = None) -> Manifest:
        """Take over the table at ``path`` without copying it; refuses if the replica holds rows.

        Only ``created_at`` is read, to list the days. The table's files must stay as they are.
        """
        self.create()
        base = self.manifest()
        if base.days:
            raise RuntimeError(f"replica {self.root} already holds rows; refusing to adopt {path}")
        day = F.to_date(self.scope_col).cast("string").alias("day")
        rows = self.spark.read.schema(self.schema).parquet(path).select(day).distinct().collect()
        new = Manifest(days={row["day"]: [ADOPTED + path] for row in rows}, progress=base.progress | (progress or {}))
        self._commit(base, new)
        return new

    def bootstrap(self, rows: DataFrame) -> Manifest:
        """First full load; refuses to overwrite a replica that holds rows."""
        self.create()
        m = self.manifest()
        if m.days:
            raise RuntimeError(f"replica {self.root} already holds rows; refusing to bootstrap over it")
        return self.write(rows)

    def compact(self) -> Manifest:
        """Rewrite every day into few files, sorted by customer and status.

        The number of tasks follows the volume of each day.
        """
        m = self.manifest()
        return self.write(self.read(), replace=list(m.days))
