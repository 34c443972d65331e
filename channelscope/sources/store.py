"""Result tables with atomic overwrite, append and upsert.

Spark's overwrite mode deletes the old rows before the new ones exist. Here each write goes to a new
folder and becomes visible once a small commit file references it, so a job that fails mid-write leaves
the table unchanged. Each table supports only one writer at a time.
"""

from __future__ import annotations

import bisect
import functools
import json
import logging
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from channelscope.errors import InputError
from channelscope.sources import filesystem

logger = logging.getLogger(__name__)

# Upserted changes are compacted into one folder once a reader would have to merge this many folders.
MAX_MERGED_FOLDERS = 16
# Compaction rewrites the base folder only once the changes reach this fraction of its row count.
MAX_CHANGED_SHARE = 0.25

# These options preserve quotes, backslashes, line breaks and leading/trailing whitespace on a round trip.
FORMAT_OPTIONS = {
    "parquet": {},
    "csv": {
        "header": "true",
        "encoding": "UTF-8",
        "escape": '"',
        "multiLine": "true",
        "lineSep": "\n",
        "emptyValue": "",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}
GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "FOUR"}

CommitMetadata = Mapping[str, Any]


@dataclass(frozen=True)
class _Commit:
    number: int = 0
    schema: dict | None = None
    file_format: str | None = None
    keys: list[str] = field(default_factory=list)
    folders: list[str] = field(default_factory=list)
    notes: dict[str, Any] = field(default_factory=dict)


def _union_layers(layers: Sequence[DataFrame]) -> DataFrame:
    indexed_layers = (
        layer.withColumn("_layer", F.lit(index)) for index, layer in enumerate(layers)
    )
    return functools.reduce(DataFrame.unionByName, indexed_layers)


def _get_latest_per_key(layered_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    recency_rank = F.row_number().over(
        Window.partitionBy(*keys).orderBy(F.desc("_layer"))
    )
    return (
        layered_df.withColumn("_recency", recency_rank)
        .filter("_recency = 1")
        .drop("_layer", "_recency")
    )


def _apply_upserts(
    base: DataFrame, changes: Sequence[DataFrame], keys: Sequence[str]
) -> DataFrame:
    """Upsert the changes into the base by key. The base is not shuffled as long as the changes are small."""
    all_changes = _union_layers(changes)
    join_condition = F.expr(
        " AND ".join(f"base.{name} <=> changed.{name}" for name in keys)
    )
    unchanged_df = base.alias("base").join(
        all_changes.select(*keys).alias("changed"), join_condition, "anti"
    )
    return unchanged_df.unionByName(_get_latest_per_key(all_changes, keys))


class StoredTable:
    """A versioned table at ``location``. Only writers need to specify the format, plus ``keys`` for upserts.

    A write can include metadata (``notes``), such as the delivery it applies. Metadata is committed
    atomically with the rows, so a restarted job can tell exactly what has been processed.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        keys: Sequence[str] = (),
        file_format: str = "parquet",
        gzipped: bool = False,
    ):
        self.spark = spark
        self.location = location
        self.keys = list(keys)
        self.file_format = file_format
        self.gzipped = gzipped
        self._own_folders: set[str] = set()

    def version(self) -> int:
        """Return the latest commit number. Commits are numbered without gaps, which allows an exponential search."""

        def is_commit_missing(number: int) -> bool:
            return not filesystem.exists(self.spark, self._commit_path(number))

        upper_bound = 1
        while not is_commit_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect.bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_commit_missing
            )
            - 1
        )

    def exists(self) -> bool:
        return self.version() > 0

    def notes(self) -> dict[str, Any]:
        """Return the merged metadata of all commits, with the latest value for each key."""
        return self._last_commit().notes

    def folders(self) -> list[str]:
        """Return the data folders of the current version, for tools that read the files directly."""
        return self._paths(self._last_commit())

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally semi-joined to ``matching`` on the key columns it contains."""
        commit = self._last_commit()
        if not commit.number:
            raise InputError(f"no table has been written at {self.location}")
        layers = (
            self._layers(commit)
            if commit.keys
            else [self._load(commit, self._paths(commit))]
        )
        if matching is None:
            return (
                _apply_upserts(layers[0], layers[1:], commit.keys)
                if layers[1:]
                else layers[0]
            )
        rows = _union_layers(layers)
        join_keys = [name for name in commit.keys if name in matching.columns]
        return _get_latest_per_key(
            rows.join(matching.select(*join_keys), join_keys, "semi").select(
                *rows.columns
            ),
            commit.keys,
        )

    def read_touched(self, keys: Sequence[str]) -> DataFrame:
        """Read the current rows that match a row from the latest write on the given key columns."""
        commit = self._last_commit()
        latest_layer = self._load(commit, self._paths(commit)[-1:])
        return (
            latest_layer
            if len(commit.folders) == 1
            else self.read(matching=latest_layer.select(*keys).distinct())
        )

    def replace(
        self, rows: DataFrame, notes: CommitMetadata | None = None
    ) -> StoredTable:
        """Overwrite the table with ``rows``."""
        return self._write(rows, self._last_commit(), [], notes)

    def append(
        self, rows: DataFrame, notes: CommitMetadata | None = None
    ) -> StoredTable:
        last_commit = self._last_commit()
        return self._write(rows, last_commit, last_commit.folders, notes)

    def upsert(
        self, rows: DataFrame, notes: CommitMetadata | None = None
    ) -> StoredTable:
        """Insert or replace one row per key. Changes are written incrementally and merged on read until compacted."""
        if not self.keys:
            raise ValueError("merging needs a table with keys")
        last_commit = self._last_commit()
        if len(last_commit.folders) < MAX_MERGED_FOLDERS:
            return self._write(rows, last_commit, last_commit.folders, notes)
        base, *changes = self._layers(last_commit)
        if _union_layers(changes).count() < MAX_CHANGED_SHARE * base.count():
            return self._write(
                _get_latest_per_key(_union_layers([*changes, rows]), self.keys),
                last_commit,
                last_commit.folders[:1],
                notes,
            )
        return self._write(
            _apply_upserts(base, [*changes, rows], self.keys), last_commit, [], notes
        )

    def _commit_path(self, number: int) -> str:
        return f"{self.location}/_commits/{number:012d}.json"

    def _last_commit(self) -> _Commit:
        number = self.version()
        if not number:
            return _Commit()
        return _Commit(
            **json.loads(filesystem.read_text(self.spark, self._commit_path(number)))
        )

    def _paths(self, commit: _Commit) -> list[str]:
        return [f"{self.location}/{folder}" for folder in commit.folders]

    def _load(self, commit: _Commit, paths: list[str]) -> DataFrame:
        schema = StructType.fromJson(commit.schema)
        options = FORMAT_OPTIONS[commit.file_format] | {"maxColumns": len(schema) + 1}
        return self.spark.read.load(paths, commit.file_format, schema, **options)

    def _layers(self, commit: _Commit) -> list[DataFrame]:
        return [self._load(commit, [path]) for path in self._paths(commit)]

    def _write(
        self,
        rows: DataFrame,
        last_commit: _Commit,
        kept: list[str],
        notes: CommitMetadata | None,
    ) -> StoredTable:
        number = last_commit.number + 1
        folder = f"v{number:06d}-{uuid.uuid4().hex[:12]}"
        path = f"{self.location}/{folder}"
        options = FORMAT_OPTIONS[self.file_format] | (
            GZIP_OPTIONS if self.gzipped else {}
        )
        rows.write.save(path, self.file_format, **options)
        self._own_folders.add(folder)
        merged_notes = {**last_commit.notes, **(notes or {})}
        commit = _Commit(
            number,
            rows.schema.jsonValue(),
            self.file_format,
            self.keys,
            [*kept, folder],
            merged_notes,
        )
        filesystem.create_text_atomically(
            self.spark,
            self._commit_path(number),
            json.dumps(asdict(commit)),
            f"{path}/_draft",
        )
        logger.info("committed %s", path)
        self._tidy(still_read={*last_commit.folders, *commit.folders})
        return self

    def _tidy(self, still_read: set[str]) -> None:
        """Delete stale folders to limit storage use in long-running streams. Folders from other runs are kept."""
        for folder in self._own_folders - still_read:
            filesystem.remove_owned_folder(self.spark, f"{self.location}/{folder}")
        self._own_folders &= still_read


def publish(rows: DataFrame, location: str, file_format: str = "parquet") -> DataFrame:
    """Overwrite the table at ``location`` and return its stored rows."""
    return (
        StoredTable(rows.sparkSession, location, file_format=file_format)
        .replace(rows)
        .read()
    )
