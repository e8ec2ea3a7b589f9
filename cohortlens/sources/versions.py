"""Atomic commits for versioned output directories.

Each write goes to a new numbered directory, adds a commit marker and then updates the ``_CURRENT`` pointer file. If a
job fails midway, the previous version stays active and a rerun supersedes the partial write. Readers resolve the active
versions from the pointer alone, regardless of history length, and fall back to listing committed versions only if it
is missing or partially written. No data is renamed or deleted, so the protocol is also safe on object stores. Each
directory supports only one writer at a time.
"""

import posixpath
import re
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import count

from pyspark.sql import SparkSession

from cohortlens.sources import files

COMMIT_MARKER = "_COMMITTED"

# Lists the active versions, newest first, one per line.
POINTER_FILE = "_CURRENT"

# A version is either a full copy of the data or a delta against the previous version.
FULL, CHANGES = "full", "changes"

_VERSION_DIR_PATTERN = re.compile(
    rf"v(?P<number>\d+)-(?P<kind>{FULL}|{CHANGES})(?:-batch(?P<batch>\d+))?"
)


@dataclass(frozen=True)
class Version:
    """Metadata for a single write to an output directory. ``batch_id`` is set for streaming writes."""

    number: int
    kind: str
    batch_id: int | None
    path: str


@contextmanager
def new_version(
    spark: SparkSession,
    root: str,
    on_top_of: Sequence[Version] = (),
    batch_id: int | None = None,
) -> Iterator[str]:
    """Yield a new version directory to write to, and commit it if the block exits without an exception.

    The version is a delta against the active versions in ``on_top_of``, or a full version if none are given.
    """
    latest_number = max(
        (
            version.number
            for version in _read_pointer_versions(spark, root)
            or _list_all_versions(spark, root)
        ),
        default=0,
    )
    suffix = (CHANGES if on_top_of else FULL) + (
        "" if batch_id is None else f"-batch{batch_id}"
    )
    candidate_dirs = (
        posixpath.join(root, f"v{number:08d}-{suffix}")
        for number in count(latest_number + 1)
    )
    version_dir = next(path for path in candidate_dirs if not files.exists(spark, path))
    yield version_dir
    files.create_marker(spark, posixpath.join(version_dir, COMMIT_MARKER))
    active_dirs = [version_dir, *(version.path for version in reversed(on_top_of))]
    files.write_text(
        spark,
        posixpath.join(root, POINTER_FILE),
        "".join(f"{posixpath.basename(path)}\n" for path in active_dirs),
    )


def list_active_versions(spark: SparkSession, root: str) -> list[Version]:
    """Return the latest committed full version and the deltas committed after it, oldest first."""
    if active_versions := _read_pointer_versions(spark, root):
        return active_versions
    for version in reversed(_list_all_versions(spark, root)):
        if files.exists(spark, posixpath.join(version.path, COMMIT_MARKER)):
            active_versions.append(version)
            if version.kind == FULL:
                break
    return active_versions[::-1]


def get_current_version_dir(spark: SparkSession, root: str, description: str) -> str:
    """Return the path of the latest committed version of ``root``. Raises ``FileNotFoundError`` if there is none."""
    active_versions = list_active_versions(spark, root)
    if not active_versions:
        raise FileNotFoundError(f"No complete {description} in {root}")
    return active_versions[-1].path


def list_superseded_dirs(spark: SparkSession, root: str) -> list[str]:
    """List superseded and abandoned version directories that a retention job may delete once their readers finish."""
    active_versions = list_active_versions(spark, root)
    latest_number = active_versions[-1].number if active_versions else 0
    return [
        version.path
        for version in _list_all_versions(spark, root)
        if version.number <= latest_number and version not in active_versions
    ]


def _read_pointer_versions(spark: SparkSession, root: str) -> list[Version]:
    """Read the versions in the pointer file. It is valid only if it ends with a complete line for a full version."""
    text = files.read_text(spark, posixpath.join(root, POINTER_FILE)) or ""
    versions = _parse_versions(root, text.splitlines())
    return (
        versions
        if text.endswith("\n") and versions and versions[0].kind == FULL
        else []
    )


def _list_all_versions(spark: SparkSession, root: str) -> list[Version]:
    """List all versions, including uncommitted ones, oldest first."""
    return _parse_versions(root, files.children(spark, root))


def _parse_versions(root: str, dir_names: Iterable[str]) -> list[Version]:
    versions = [
        Version(
            number=int(match["number"]),
            kind=match["kind"],
            batch_id=None if match["batch"] is None else int(match["batch"]),
            path=posixpath.join(root, name),
        )
        for name in dir_names
        if (match := _VERSION_DIR_PATTERN.fullmatch(name))
    ]
    return sorted(versions, key=lambda version: version.number)
