"""Offset checkpoints for a batch job that consumes a topic in numbered runs."""

import json
from dataclasses import dataclass

from lootline.sinks.warehouse import Warehouse
from lootline.sources.topic import Offsets, offsets_from_json
from lootline.storage import Storage


@dataclass(frozen=True)
class Run:
    """The offset range of one run. ``is_retry`` means an earlier attempt started it and may have written rows."""

    number: int
    after: Offsets
    through: Offsets
    is_retry: bool


class RunCheckpointLog:
    """Tracks each run with two small files: its end offsets, written before it starts, and a completion marker."""

    def __init__(self, warehouse: Warehouse, job: str):
        self._storage = Storage(warehouse.spark)
        self._folder = warehouse.progress_folder(job)

    def saved_offsets(self) -> Offsets:
        """Return the end offsets of the last completed run."""
        run_number = self._last_finished()
        return self._end_of(run_number) if run_number else {}

    def begin(self, through: Offsets) -> Run | None:
        """Resume the incomplete run, or start a new one up to ``through``. Return None if there is no new data."""
        after = self.saved_offsets()
        run_number = self._last_finished() + 1
        if self._storage.is_file(self._path(run_number, "begun")):
            return Run(run_number, after, self._end_of(run_number), is_retry=True)
        end_offsets = {
            **after,
            **{
                part: max(offset, after.get(part, offset))
                for part, offset in through.items()
            },
        }
        if end_offsets == after and run_number > 1:
            return None
        self._storage.create_text(
            self._path(run_number, "begun"), json.dumps(end_offsets)
        )
        return Run(run_number, after, end_offsets, is_retry=False)

    def finish(self, run: Run) -> None:
        """Mark the run as complete, so that the next run starts from its end offsets."""
        self._storage.create_text(self._path(run.number, "finished"), "")

    def _last_finished(self) -> int:
        names = self._storage.children(self._folder)
        return max(
            (
                int(name.removesuffix(".finished"))
                for name in names
                if name.endswith(".finished")
            ),
            default=0,
        )

    def _end_of(self, run_number: int) -> Offsets:
        return offsets_from_json(
            json.loads(self._storage.read_text(self._path(run_number, "begun")))
        )

    def _path(self, run_number: int, status: str) -> str:
        return f"{self._folder}/{run_number}.{status}"
