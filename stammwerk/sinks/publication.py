"""Atomic publication of multiple datasets.

Spark commits one dataset at a time, but an extract or a report bundle must be replaced atomically. Each run writes
to a new folder under the target, then commits by adding a numbered index file that lists its datasets:

    target/run-20260901T140500-1a2b3c4d/Artikelstamm/part-...
    target/_releases/00000001.json

Readers use the highest-numbered index. They see the previous release until that file exists, and only the new one
afterwards. Earlier runs are never deleted or overwritten; retention is up to the target's owner.
"""

import json
import re
import uuid
import zlib
from collections import Counter
from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stammwerk.errors import ConcurrentUpdateError, MissingInputError
from stammwerk.session import run_concurrently, new_scratch_path
from stammwerk.sinks import delimited
from stammwerk.storage import Folder

RELEASES = "_releases"
PROGRESS = "_progress"
PART = "stored_part"
FOLDERS_PER_MERGE = 8
WRITE_OPTIONS = {"parquet": {"compression": "zstd"}, "csv": delimited.WRITE_OPTIONS}
READ_OPTIONS = {"parquet": {}, "csv": delimited.READ_OPTIONS}


@dataclass(frozen=True)
class Dataset:
    """Metadata for a fully written dataset. `folders` are relative to the target, so the target can be moved."""

    folders: list[str]
    format: str
    schema: dict
    rows: int
    writes: int = 1


@dataclass(frozen=True)
class Release:
    """A complete snapshot of the datasets at a target."""

    spark: SparkSession
    target: str
    number: int
    datasets: dict[str, Dataset]
    properties: dict

    def paths(self, name: str) -> list[str]:
        if name not in self.datasets:
            raise MissingInputError(f"{self.target} holds no dataset named {name}.")
        return [f"{self.target}/{folder}" for folder in self.datasets[name].folders]

    def read(self, name: str) -> DataFrame:
        paths = self.paths(name)
        dataset = self.datasets[name]
        reader = self.spark.read.schema(StructType.fromJson(dataset.schema)).options(
            **READ_OPTIONS[dataset.format]
        )
        return reader.load(paths, dataset.format)

    def size_in_bytes(self, *names: str) -> int:
        """Return the total file size of the named datasets, or of all datasets if none are given."""
        target = Folder(self.spark, self.target)
        folders = [
            folder
            for name in names or self.datasets
            for folder in self.datasets[name].folders
        ]
        return sum(map(target.size_in_bytes, folders))


def get_latest_release(spark: SparkSession, target: str) -> Release | None:
    folder = Folder(spark, target)
    release_number = _get_latest_release_number(folder)
    if not release_number:
        return None
    index = json.loads(folder.read_text(_get_index_path(release_number)))
    datasets = {name: Dataset(**entry) for name, entry in index["datasets"].items()}
    return Release(spark, folder.path, release_number, datasets, index["properties"])


def open_release(
    spark: SparkSession, target: str, description: str = "output"
) -> Release:
    """Return the latest release, or raise `MissingInputError` with `description` naming what is missing."""
    release = get_latest_release(spark, target)
    if release is None:
        raise MissingInputError(f"There is no finished {description} at {target}.")
    return release


class DraftRelease:
    """A staged release, invisible to readers until `publish`, which fails if another writer has published first.

    With `base`, the draft inherits that release's datasets. With `run_id`, each resumable write records a
    checkpoint, so a later draft with the same ID can resume an interrupted run by reusing its completed datasets.
    Checkpoints no longer apply once a release is published.
    """

    def __init__(
        self,
        spark: SparkSession,
        target: str,
        *,
        base: Release | None = None,
        run_id: str | None = None,
    ):
        self.spark = spark
        self.datasets = dict(base.datasets) if base else {}
        self._properties = base.properties if base else {}
        self._target = Folder(spark, target)
        self._number = (
            base.number if base else _get_latest_release_number(self._target)
        ) + 1
        self._run_folder = (
            f"run-{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        )
        self._receipts = (
            f"{PROGRESS}/{self._number:08d}-{_sanitize_folder_name(run_id)}"
            if run_id
            else None
        )

    def write(
        self,
        name: str,
        df: DataFrame,
        format: str = "parquet",
        partition_by: Sequence[str] = (),
        options: Mapping[str, str] | None = None,
        resumable: bool = False,
    ) -> Dataset:
        """Write a dataset, replacing any with the same name. The row count is collected during the write."""
        checkpoint = (
            f"{self._receipts}/{_sanitize_folder_name(name)}.json"
            if resumable and self._receipts
            else None
        )
        dataset = self._finished_earlier(checkpoint, df) if checkpoint else None
        if dataset is None:
            folder = f"{self._run_folder}/{_sanitize_folder_name(name)}"
            observation = Observation()
            writer = df.observe(observation, F.count("*").alias("rows")).write
            writer.options(**{**WRITE_OPTIONS[format], **(options or {})}).save(
                f"{self._target.path}/{folder}",
                format,
                partitionBy=list(partition_by) or None,
            )
            dataset = Dataset(
                [folder], format, df.schema.jsonValue(), observation.get["rows"]
            )
            if checkpoint:
                self._target.create_text(checkpoint, json.dumps(asdict(dataset)))
        self.datasets[name] = dataset
        return dataset

    def write_all(self, dfs: Mapping[str, DataFrame], format: str = "parquet") -> None:
        run_concurrently(
            self.spark, lambda name: self.write(name, dfs[name], format), dfs
        )

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append to a Parquet dataset with the same schema without rewriting it, and read back the new rows."""
        existing = self.datasets.get(name)
        added = self.write(name, df)
        added_df = self.read(name)
        if existing:
            folders = existing.folders + added.folders
            row_count = existing.rows + added.rows
            self.datasets[name] = replace(
                added, folders=folders, rows=row_count, writes=existing.writes + 1
            )
        return added_df

    def compact(self, name: str) -> None:
        """Merge the most recent folders using tiered compaction. Call this after every `append`.

        After n appends, a dataset has O(log n) folders and each row has been rewritten O(log n) times.
        """
        dataset, full_tiers = self.datasets[name], 0
        while dataset.writes % FOLDERS_PER_MERGE ** (full_tiers + 1) == 0:
            full_tiers += 1
        if full_tiers:
            folder_count = 1 + full_tiers * (FOLDERS_PER_MERGE - 1)
            merged_folder = f"{dataset.folders[-1]}-merged"
            self.read(name, dataset.folders[-folder_count:]).write.parquet(
                f"{self._target.path}/{merged_folder}"
            )
            self.datasets[name] = replace(
                dataset, folders=[*dataset.folders[:-folder_count], merged_folder]
            )

    def write_parts(
        self,
        name: str,
        df: DataFrame,
        partition_expr: Column,
        replacing: Collection[int] = (),
    ) -> None:
        """Append rows to a partitioned Parquet dataset, overwriting the partitions listed in `replacing`.

        `partition_expr` computes each row's partition number. Existing folders of other partitions are unchanged.
        """
        existing = self.datasets.get(name)
        replaced_folders = self._part_folders(name, replacing)
        retained_folders = (
            [folder for folder in existing.folders if folder not in replaced_folders]
            if existing
            else []
        )
        retained_row_count = (
            existing.rows - self.read(name, replaced_folders).count()
            if retained_folders
            else 0
        )

        added = self.write(
            name,
            df.withColumn(PART, partition_expr).hint("rebalance", PART),
            partition_by=[PART],
        )
        (parent,) = added.folders
        new_folders = [
            f"{parent}/{entry}"
            for entry in self._target.names(parent)
            if entry.startswith(f"{PART}=")
        ]
        self.datasets[name] = Dataset(
            retained_folders + new_folders,
            added.format,
            df.schema.jsonValue(),
            retained_row_count + added.rows,
        )

    def parts(self, name: str) -> Counter[int]:
        """Return the folder count for each partition of a dataset."""
        return Counter(
            map(
                _parse_part_number,
                self.datasets[name].folders if name in self.datasets else [],
            )
        )

    def read_parts(self, name: str, partitions: Collection[int]) -> DataFrame:
        return self.read(name, self._part_folders(name, partitions))

    def read(self, name: str, folders: Sequence[str] | None = None) -> DataFrame:
        """Read a staged dataset, optionally limited to `folders`, so downstream datasets can be derived from it."""
        release = self._release(self._properties)
        if folders is not None:
            release.datasets[name] = replace(
                release.datasets[name], folders=list(folders)
            )
        return release.read(name)

    def publish(self, **properties) -> Release:
        release = self._release({**self._properties, **properties})
        datasets = {name: asdict(dataset) for name, dataset in release.datasets.items()}
        index = json.dumps(
            {"properties": release.properties, "datasets": datasets}, indent=1
        )
        if not self._target.create_text(_get_index_path(release.number), index):
            raise ConcurrentUpdateError(
                f"Another run published to {release.target} first. Run this one again."
            )
        return release

    def _release(self, properties: dict) -> Release:
        return Release(
            self.spark,
            self._target.path,
            self._number,
            dict(sorted(self.datasets.items())),
            properties,
        )

    def _part_folders(self, name: str, partitions: Collection[int]) -> list[str]:
        folders = self.datasets[name].folders if name in self.datasets else []
        return [
            folder for folder in folders if _parse_part_number(folder) in partitions
        ]

    def _finished_earlier(self, checkpoint: str, df: DataFrame) -> Dataset | None:
        if not self._target.exists(checkpoint):
            return None
        dataset = Dataset(**json.loads(self._target.read_text(checkpoint)))
        return dataset if dataset.schema == df.schema.jsonValue() else None


def publish(
    dfs: Mapping[str, DataFrame], target: str | None, format: str = "parquet"
) -> Release:
    """Publish `dfs` as a release that replaces the one at `target`. Without a target, use a new scratch folder."""
    spark = next(iter(dfs.values())).sparkSession
    draft = DraftRelease(spark, target or new_scratch_path(spark, "output"))
    draft.write_all(dfs, format)
    return draft.publish()


def publish_table(
    name: str, df: DataFrame, target: str | None, format: str = "parquet"
) -> DataFrame:
    """Publish a single dataset and return a DataFrame backed by the published files."""
    return publish({name: df}, target, format).read(name)


def _get_index_path(release_number: int) -> str:
    return f"{RELEASES}/{release_number:08d}.json"


def _parse_part_number(folder: str) -> int:
    return int(folder.rpartition(f"/{PART}=")[2])


def _get_latest_release_number(target: Folder) -> int:
    index_files = [
        name for name in target.names(RELEASES) if re.fullmatch(r"\d+\.json", name)
    ]
    return max((int(name.removesuffix(".json")) for name in index_files), default=0)


def _sanitize_folder_name(name: str) -> str:
    """Return a path-safe name that Spark won't treat as hidden. Altered names get a checksum to avoid collisions."""
    sanitized = re.sub(r"[^A-Za-z0-9_.-]", "_", name).lstrip("_.")
    return name if sanitized == name else f"{sanitized}-{zlib.crc32(name.encode()):08x}"
