"""Merge-on-read streaming tables whose write cost is proportional to the micro-batch size.

Updating Parquet in place would rewrite whole partitions for a few events. Instead, each batch
writes only its own rows as a journal *entry*, and readers merge the entries. Periodically, a batch
compacts the entries into one and moves finalized rows out of the journal.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from contextlib import suppress
from dataclasses import asdict, dataclass, replace
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spinlake.sources.filesystem import Location
from spinlake.sources.scratch import materialize
from spinlake.sources.tables import Layout, Table


@dataclass(frozen=True)
class JournalCheckpoint:
    """A journal's last committed batch and the ``slots`` that hold its entries.

    ``horizon`` is the watermark; ``overrun`` records whether any events arrived behind it.
    """

    batch_id: int = -1
    slots: Sequence[int] = ()
    horizon: int = -(2**62)
    overrun: bool = False


@dataclass(frozen=True)
class Journal:
    """Rows stored in numbered slot directories, with a checkpoint file listing the committed slots.

    An entry is written to a free slot before the checkpoint advances, so each batch commits
    atomically even if the job is interrupted. Slots are reused once compaction frees them.
    """

    table: Table

    def position(self) -> JournalCheckpoint:
        """Return the latest checkpoint. A crash can corrupt only one of the two checkpoint files."""
        return max(
            self._positions().values(), key=lambda checkpoint: checkpoint.batch_id
        )

    def read(self, checkpoint: JournalCheckpoint | None = None) -> DataFrame:
        """Read all committed entries directly by their slot paths."""
        partitions = [f"slot={slot}" for slot in (checkpoint or self.position()).slots]
        return self._slots().read(partitions).drop("slot")

    def write(self, df: DataFrame, next_checkpoint: JournalCheckpoint) -> None:
        """Write an entry to a free slot, then commit ``next_checkpoint`` with that slot added."""
        checkpoints = self._positions()
        older_file, current_file = sorted(
            checkpoints, key=lambda name: checkpoints[name].batch_id
        )
        slot = next(
            slot for slot in count() if slot not in checkpoints[current_file].slots
        )
        self._slots().overwrite_partition(f"slot={slot}", df.hint("rebalance"))
        updated_checkpoint = replace(
            next_checkpoint, slots=[*next_checkpoint.slots, slot]
        )
        self._file(older_file).write_text(json.dumps(asdict(updated_checkpoint)))

    def _slots(self) -> Table:
        layout = replace(self.table.layout.plus(slot="int"), partition_by=("slot",))
        return replace(self.table, layout=layout)

    def _file(self, name: str) -> Location:
        return Location(self.table.spark, f"{self.table.path}/{name}")

    def _positions(self) -> dict[str, JournalCheckpoint]:
        checkpoints = dict.fromkeys(("_position_a", "_position_b"), JournalCheckpoint())
        for name in checkpoints:
            if (file := self._file(name)).exists():
                with suppress(json.JSONDecodeError):
                    checkpoints[name] = JournalCheckpoint(
                        **json.loads(file.read_text())
                    )
        return checkpoints


@dataclass(frozen=True)
class LateDataTable:
    """A table whose rows can be updated by late events for a few days before being finalized.

    ``combine`` merges updates with earlier results. Rows whose event time, ``instant``, is before
    the watermark are appended to the table under the ``batch_id`` that finalized them. The rest
    stay in the journal ``open_NAME``, which is compacted whenever the watermark advances (daily).
    """

    table: Table
    combine: Callable[[DataFrame], DataFrame]
    instant: Column

    @property
    def journal(self) -> Journal:
        """The journal of updates to rows that are not yet finalized."""
        columns = {
            k: dtype
            for k, dtype in self.table.layout.columns.items()
            if k != "batch_id"
        }
        layout = Layout(f"open_{self.table.layout.name}", columns)
        return Journal(replace(self.table, layout=layout))

    def read(self) -> DataFrame:
        """Read all finalized and open results as of the last committed batch."""
        checkpoint = self.journal.position()
        finalized_df = (
            self.table.read()
            .filter(F.col("batch_id") <= checkpoint.batch_id)
            .drop("batch_id")
        )
        if checkpoint.overrun:
            return self.combine(finalized_df.unionByName(self.journal.read(checkpoint)))
        return finalized_df.unionByName(self.combine(self.journal.read(checkpoint)))

    def add(
        self, updates_df: DataFrame, batch_id: int, min_ts: int, watermark: int
    ) -> None:
        """Apply a batch, given its earliest event time and the ``watermark`` derived from it."""
        checkpoint = self.journal.position()
        if batch_id <= checkpoint.batch_id:
            return
        has_late_data = checkpoint.overrun or min_ts < checkpoint.horizon
        next_checkpoint = replace(checkpoint, batch_id=batch_id, overrun=has_late_data)
        if watermark > checkpoint.horizon:
            merged_df = materialize(
                self.combine(self.journal.read(checkpoint).unionByName(updates_df))
            )
            is_final = self.instant < watermark
            self.table.overwrite_partition(
                f"batch_id={batch_id}", merged_df.filter(is_final)
            )
            updates_df = merged_df.filter(~is_final)
            next_checkpoint = replace(next_checkpoint, slots=(), horizon=watermark)
        self.journal.write(updates_df, next_checkpoint)
