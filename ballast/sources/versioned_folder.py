"""Versioned directories for atomically replacing multi-file output.

No file system swaps two directories atomically, so each version is written to its own subdirectory
and ``current.json`` points to the current one. Nothing is deleted, so readers still loading the
previous version are unaffected. Unpublished versions are never read.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from typing import Any

from pyspark.sql import SparkSession

from ballast.sources import files

_POINTER_FILE = "current.json"
# The last two entries belong to an MLlib pipeline saved directly in the directory.
_ALLOWED_ENTRIES_GLOB = (
    f"{{version=*,{_POINTER_FILE},.{_POINTER_FILE}.*,metadata,stages}}"
)


def stage_version(
    spark: SparkSession, path: str, write_fn: Callable[[str], None], **metadata: Any
) -> files.StagedFile:
    """Write a new version with ``write_fn``. Publishing the returned pointer makes it and its metadata current."""
    require_versioned_dir(spark, path)
    version = f"version={uuid.uuid4().hex}"
    write_fn(f"{path}/{version}")
    return files.draft_json(
        spark, f"{path}/{_POINTER_FILE}", {"folder": version, **metadata}
    )


def get_current_version_dir(spark: SparkSession, path: str) -> str:
    """Return the current version's subdirectory, or ``path`` itself if no version has been published."""
    if not files.exists(spark, f"{path}/{_POINTER_FILE}"):
        return path
    return f"{path}/{files.read_json(spark, f'{path}/{_POINTER_FILE}')['folder']}"


def require_versioned_dir(spark: SparkSession, path: str) -> None:
    """Raise if ``path`` contains anything but previous output, so a mistyped path cannot affect other data."""
    if files.exists(spark, path) and not files.all_entries_match(
        spark, path, _ALLOWED_ENTRIES_GLOB
    ):
        raise FileExistsError(
            f"{path} holds something that is not an earlier output, so it is not replaced"
        )
