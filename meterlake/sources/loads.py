"""Track a table's completed loads and active partitions.

Streaming micro-batches and upserts are numbered loads in a *series*. A *compaction* (named ``fold``
on disk) rewrites them into a few large files. A small manifest, written last, records each series'
high-water mark and lists the output partitions. Readers therefore see either the original loads
or the compacted output, never both.
"""

import json
import re
import uuid
from dataclasses import asdict, dataclass, field
from urllib.parse import quote, unquote

from pyspark.sql import SparkSession

from meterlake.sources import files
from meterlake.sources.tables import Table

UPSERT_SERIES = "upsert"
COMPACTION_PREFIX = "fold-"
_LOAD_ID_PATTERN = re.compile(rf"({UPSERT_SERIES}|stream-[\w-]+)-(\d{{9}})", re.ASCII)


def format_load_id(series: str, sequence_number: int) -> str:
    """Build a load ID, zero-padded so that IDs in a series sort by sequence number."""
    return f"{series}-{sequence_number:09}"


def place_in_series(load_id: str) -> tuple[str, int] | None:
    """Return a load's series and sequence number, or None if it is not part of a series."""
    match = _LOAD_ID_PATTERN.fullmatch(load_id)
    return match and (match[1], int(match[2]))


def parse_load_id(folder: str) -> str:
    """The load of a folder such as ``year_month=202402/load_id=fold-000000003``."""
    return folder.rpartition("=")[2]


def is_fold(folder: str) -> bool:
    """Return whether a partition was written by a compaction."""
    return parse_load_id(folder).startswith(COMPACTION_PREFIX)


@dataclass(frozen=True)
class CompactionState:
    """Per-series high-water marks and output partitions after ``number`` compactions."""

    number: int = 0
    through: dict[str, int] = field(default_factory=dict)
    folders: list[str] = field(default_factory=list)

    @property
    def name(self) -> str:
        """This compaction's manifest name. Only one of two concurrent compactions can claim it."""
        return f"{COMPACTION_PREFIX}{self.number:09}"

    def new_load_id(self) -> str:
        """Generate a load ID for this compaction's output that is unique to the attempt."""
        return f"{self.name}-{uuid.uuid4().hex[:12]}"

    def outdates(self, folder: str) -> bool:
        """Return whether a partition is obsolete: inactive and not from an ongoing compaction."""
        in_progress = (
            is_fold(folder) and parse_load_id(folder)[: len(self.name)] > self.name
        )
        return not self.counts(folder) and not in_progress

    def covers(self, load_id: str) -> bool:
        """Return whether a load has been compacted."""
        position = place_in_series(load_id)
        return bool(position) and position[1] <= self.through.get(position[0], -1)

    def counts(self, folder: str) -> bool:
        """Return whether a partition is active, meaning its rows are part of the table."""
        return (
            folder in self.folders
            if is_fold(folder)
            else not self.covers(parse_load_id(folder))
        )

    def condition(self, table: Table) -> str:
        """Return :meth:`counts` as a SQL predicate on partition columns only, to allow pruning."""
        path_parts_sql = ", ".join(
            f"'{name}=' || {name}" for name in table.partition_types
        )
        compacted_paths_sql = ", ".join(f"'{name}'" for name in ["", *self.folders])
        predicates = [
            f"(load_id NOT LIKE '{COMPACTION_PREFIX}%' OR concat_ws('/', {path_parts_sql}) IN ({compacted_paths_sql}))"
        ]
        for series, high_water_mark in self.through.items():
            predicates.append(
                f"load_id NOT BETWEEN '{series}-0' AND '{format_load_id(series, high_water_mark)}'"
            )
        return " AND ".join(predicates)


@dataclass(frozen=True)
class LoadLog:
    """A table's load completion markers and compaction manifests, in a dedicated directory."""

    spark: SparkSession
    folder: str

    def completed(self) -> dict[str, int]:
        """Return the row count of each completed load. Compacted loads may be omitted."""
        markers = (
            name.rpartition("@") for name in files.list_names(self.spark, self._marks)
        )
        return {unquote(load_id): int(row_count) for load_id, _, row_count in markers}

    def note_completed(self, load_id: str, row_count: int) -> None:
        """Write a load's completion marker."""
        files.make_folder(self.spark, self._mark(load_id, row_count))
        files.track_created_path(self._mark(load_id, row_count))

    def folds(self) -> CompactionState:
        """Read the latest committed compaction state."""
        manifests = [
            name
            for name in files.list_names(self.spark, self.folder)
            if name.endswith(".json")
        ]
        if not manifests:
            return CompactionState()
        return CompactionState(
            **json.loads(
                files.read_text(self.spark, files.join_path(self.folder, manifests[-1]))
            )
        )

    def next_fold(self) -> CompactionState:
        """Plan a compaction through each series' last completed load, leaving ``folders`` empty."""
        latest = self.folds()
        positions = filter(None, map(place_in_series, self.completed()))
        return CompactionState(
            latest.number + 1, dict(sorted([*latest.through.items(), *positions]))
        )

    def commit(self, state: CompactionState) -> None:
        """Commit a compaction and delete obsolete manifests and markers created by this run."""
        files.write_text_atomic(
            self.spark, self._note(state.number), json.dumps(asdict(state))
        )
        files.track_created_path(self._note(state.number))
        # Keep the previous manifest in case a concurrent reader has just listed it.
        files.remove_if_own(self.spark, self._note(state.number - 2))
        for load_id, row_count in self.completed().items():
            if state.covers(load_id):
                files.remove_if_own(self.spark, self._mark(load_id, row_count))

    @property
    def _marks(self) -> str:
        return files.join_path(self.folder, "loads")

    def _mark(self, load_id: str, row_count: int) -> str:
        return files.join_path(self._marks, f"{quote(load_id, safe='')}@{row_count}")

    def _note(self, compaction_number: int) -> str:
        return files.join_path(
            self.folder, f"{CompactionState(compaction_number).name}.json"
        )
