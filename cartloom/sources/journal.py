"""A commit log of small, sequentially numbered JSON entries on the cluster's file system.

Jobs write their data to a new folder, then append an entry that points to it. Entries are
committed atomically, so readers never see partial writes and nothing has to be deleted.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import SparkSession

from cartloom.sources.filesystem import get_file_system, to_hadoop_path


class Journal:
    """An append-only log stored in one folder. Supports one writer at a time."""

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self._spark = spark
        self._files = get_file_system(spark, folder)
        self._notes: dict[int, dict] = {}

    def __len__(self) -> int:
        if not self._notes:
            return len(self._files.globStatus(self._path("*.json")) or ())
        count = max(self._notes)
        while self._files.exists(self._note_path(count + 1)):
            count += 1
        return count

    def latest(self) -> dict | None:
        """Return the latest entry, or None if the journal is empty."""
        count = len(self)
        return self._read(count) if count else None

    def notes(self, after: int = 0) -> list[dict]:
        """Return the entries in commit order, skipping the first ``after``."""
        return [self._read(index + 1) for index in range(after, len(self))]

    def append(self, entry: dict) -> None:
        """Append an entry by writing it to a hidden temporary file and renaming it."""
        seq_num = len(self) + 1
        payload = json.dumps(entry, default=str)
        temp_path = self._path(f"_{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(payload.encode())
        finally:
            stream.close()
        final_path = self._note_path(seq_num)
        if self._files.exists(final_path) or not self._files.rename(
            temp_path, final_path
        ):
            raise OSError(
                f"another job wrote note {seq_num} in {self.folder} at the same time"
            )
        self._notes[seq_num] = json.loads(payload)

    def _read(self, seq_num: int) -> dict:
        if seq_num not in self._notes:
            stream = self._files.open(self._note_path(seq_num))
            try:
                self._notes[seq_num] = json.loads(bytes(stream.readAllBytes()))
            finally:
                stream.close()
        return self._notes[seq_num]

    def _note_path(self, seq_num: int):
        return self._path(f"{seq_num:08d}.json")

    def _path(self, name: str):
        return to_hadoop_path(self._spark, f"{self.folder}/{name}")
