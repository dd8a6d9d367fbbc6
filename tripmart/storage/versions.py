"""Replace output atomically using versioned directories.

Spark's overwrite mode empties a directory before writing. Instead, each run writes its own numbered
directory and adds a completion marker; the highest-numbered complete version is the current one.
Versions from earlier runs are retained for in-flight readers and rollback.
"""

import re
from collections.abc import Iterator
from contextlib import contextmanager

from tripmart.storage.files import Files

COMPLETE_MARKER = ".complete"


def get_current_version(files: Files, parent: str) -> str | None:
    """Return the path of the latest complete version under ``parent``, or None."""
    paths = (
        _version_path(parent, version)
        for version in reversed(_list_version_numbers(files, parent))
    )
    return next(
        (path for path in paths if files.exists(f"{path}/{COMPLETE_MARKER}")), None
    )


def list_outdated_versions(files: Files, parent: str) -> list[str]:
    """List the version paths under ``parent``, complete or not, older than the current one."""
    current_path = get_current_version(files, parent)
    paths = [
        _version_path(parent, version)
        for version in _list_version_numbers(files, parent)
    ]
    return paths[: paths.index(current_path)] if current_path else []


@contextmanager
def next_version(files: Files, parent: str, keep_all: bool = False) -> Iterator[str]:
    """Yield a new, empty directory that becomes the current version if the block succeeds.

    A run that writes many versions, such as a stream, retains its last two unless ``keep_all``
    is set.
    """
    version = max(_list_version_numbers(files, parent), default=0) + 1
    path = _version_path(parent, version)
    outdated_path = _version_path(parent, version - 2)
    files.create_folder(path)
    yield path
    files.touch(f"{path}/{COMPLETE_MARKER}")
    if not keep_all and files.has_created(f"{outdated_path}/{COMPLETE_MARKER}"):
        discard_version(files, outdated_path)


def discard_version(files: Files, path: str) -> None:
    """Delete a version from this run, marker first so a partial delete never looks complete."""
    files.discard(f"{path}/{COMPLETE_MARKER}")
    files.discard(path)


def _list_version_numbers(files: Files, parent: str) -> list[int]:
    return sorted(
        int(name[1:]) for name in files.names(parent) if re.fullmatch(r"v[0-9]+", name)
    )


def _version_path(parent: str, version: int) -> str:
    return f"{parent}/v{version:06d}"
