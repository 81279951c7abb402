"""Atomic, labelled commits to a dataset."""

import posixpath
from collections.abc import Sequence
from dataclasses import dataclass
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession

from starsift.sources.filesystem import file_size, literal_pattern, matching_paths

_FOLDER_PATTERN = "[0-9]*.*.*"


@dataclass(frozen=True)
class Commit:
    """A single write, stored in the Parquet directory ``<number>.<kind>.<label>``."""

    number: int
    kind: str
    label: str
    folder: str


class CommitLog:
    """An append-only log of numbered Parquet directories, each committed by Spark's ``_SUCCESS`` marker.

    Nothing is overwritten or deleted. An interrupted write leaves a directory without the marker,
    and that directory is ignored. Supports concurrent readers but only one writer at a time.
    Opening the log takes a single directory listing; markers are checked lazily.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self.begun = [
            _parse_commit(folder)
            for folder in matching_paths(
                spark, f"{literal_pattern(path)}/{_FOLDER_PATTERN}"
            )
        ]
        self._spark = spark
        self._finished: dict[int, bool] = {}

    @property
    def next_number(self) -> int:
        """The sequence number of the next commit."""
        return self.begun[-1].number + 1 if self.begun else 1

    @property
    def commits(self) -> list[Commit]:
        """The completed commits, oldest first."""
        return [commit for commit in self.begun if self.is_finished(commit)]

    def is_finished(self, commit: Commit) -> bool:
        """Return whether the commit has a ``_SUCCESS`` marker, caching the result."""
        if commit.number not in self._finished:
            self._finished[commit.number] = (
                file_size(self._spark, f"{commit.folder}/_SUCCESS") is not None
            )
        return self._finished[commit.number]

    def folders(self) -> list[str]:
        """Return the directories of all completed commits, oldest first."""
        return [commit.folder for commit in self.commits]

    def find(self, label: str) -> Commit | None:
        """Return the latest completed commit with this label, or ``None``."""
        return next(
            (
                c
                for c in reversed(self.begun)
                if c.label == label and self.is_finished(c)
            ),
            None,
        )

    def append(
        self, df: DataFrame, kind: str, label: str, partition_by: Sequence[str] = ()
    ) -> None:
        """Write the DataFrame as the next commit."""
        commit = _parse_commit(
            f"{self.path}/{self.next_number:010d}.{kind}.{quote(label, safe='')}"
        )
        self.begun.append(commit)
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.parquet(commit.folder, partitionBy=list(partition_by) or None)
        self._finished[commit.number] = True


def _parse_commit(folder: str) -> Commit:
    number, kind, label = posixpath.basename(folder).split(".", 2)
    return Commit(int(number), kind, unquote(label), folder)
