"""Small-file I/O and folder listing through the same Hadoop file systems that Spark uses."""

from __future__ import annotations

import json
import os
import re
import uuid
from collections.abc import Iterable
from typing import Any
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.errors import IllegalArgumentException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, concat_ws, count, xxhash64

# Entries that Spark creates in a table's folder, including leftovers from an interrupted write.
_OUTPUT_FILES_GLOB = (
    "{_SUCCESS,_temporary,part-[0-9][0-9][0-9][0-9][0-9]*,.part-*.crc,._SUCCESS.crc}"
)
# The subfolders of a partitioned table and of a saved model.
_OUTPUT_FOLDERS_GLOB = "{*=*,metadata,stages,[0-9]*_*_*,data,treesMetadata}"


def _locate(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def to_absolute_path(spark: SparkSession, path: str) -> str:
    """Return an absolute path that does not depend on the working directory."""
    fs, hadoop_path = _locate(spark, path)
    return (
        path if hadoop_path.isAbsolute() else fs.makeQualified(hadoop_path).toString()
    )


def to_local_path(spark: SparkSession, path: str) -> str | None:
    """Return the OS path, or ``None`` if the path is not on a local or mounted file system."""
    fs, hadoop_path = _locate(spark, path)
    uri = fs.makeQualified(hadoop_path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of a folder's contents."""
    fs, hadoop_path = _locate(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def has_supported_scheme(spark: SparkSession, path: str) -> bool:
    """Return whether Spark supports the URI scheme (false for ``runs:/abc``, for example). No file is read."""
    try:
        _locate(spark, path)
    except IllegalArgumentException:
        return False
    except Py4JJavaError as error:
        if (
            error.java_exception.getClass().getSimpleName()
            != "UnsupportedFileSystemException"
        ):
            raise
        return False
    return True


def list_names(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the names in a folder that match a glob pattern."""
    return [
        status.getPath().getName() for status in _glob_status(spark, folder, pattern)
    ]


def all_entries_match(spark: SparkSession, path: str, pattern: str) -> bool:
    """Return whether the path is a folder whose entries all match a glob pattern."""
    fs, hadoop_path = _locate(spark, path)
    glob_filter = getattr(spark._jvm, "org.apache.hadoop.fs.GlobFilter")(pattern)
    return fs.isDirectory(hadoop_path) and all(
        glob_filter.accept(status.getPath()) for status in fs.listStatus(hadoop_path)
    )


def require_safe_to_overwrite(
    spark: SparkSession, path: str, df: DataFrame | None = None
) -> None:
    """Raise if the path exists and is not a folder containing only earlier output.

    This prevents a mistyped output path from destroying unrelated data. The folder must also
    not contain the input files of ``df``.
    """
    fs, hadoop_path = _locate(spark, path)
    if not fs.exists(hadoop_path):
        return
    if not fs.getFileStatus(hadoop_path).isDirectory() or not _contains_only_output(
        spark, path
    ):
        raise FileExistsError(
            f"{path} holds something that is not an earlier output, so it is not replaced"
        )
    if df is not None:
        require_disjoint_paths(
            spark,
            [path],
            {file.rpartition("/")[0] for file in map(unquote, df.inputFiles())},
        )


def require_disjoint_paths(
    spark: SparkSession, outputs: Iterable[str], inputs: Iterable[str]
) -> None:
    """Raise if an output equals or contains an input or another output, comparing canonical paths."""
    output_paths = [(path, _canonicalize_path(spark, path)) for path in outputs]
    input_paths = [(path, _canonicalize_path(spark, path)) for path in inputs]
    for i, (output, canonical_output) in enumerate(output_paths):
        for other, canonical_other in [
            *input_paths,
            *output_paths[:i],
            *output_paths[i + 1 :],
        ]:
            if canonical_other.startswith(canonical_output):
                raise FileExistsError(
                    f"writing {output} would destroy {other}, which the job also uses"
                )


def _canonicalize_path(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _locate(spark, path)
    uri = fs.makeQualified(hadoop_path).toUri()
    if uri.getScheme() == "file":
        return f"file:{os.path.realpath(uri.getPath()).rstrip('/')}/"
    return f"{uri.toString().rstrip('/')}/"


def _glob_status(spark: SparkSession, folder: str, pattern: str) -> list[JavaObject]:
    escaped_folder = re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", folder)
    fs, hadoop_path = _locate(spark, f"{escaped_folder}/{pattern}")
    return fs.globStatus(hadoop_path) or []


def _contains_only_output(spark: SparkSession, folder: str) -> bool:
    """Return whether a folder contains only Spark output. Counting glob matches avoids a call per file."""
    subfolders = _glob_status(spark, folder, _OUTPUT_FOLDERS_GLOB)
    n_output_entries = len(subfolders) + len(
        _glob_status(spark, folder, _OUTPUT_FILES_GLOB)
    )
    return n_output_entries == len(_glob_status(spark, folder, "*")) and all(
        entry.isDirectory() and _contains_only_output(spark, entry.getPath().toString())
        for entry in subfolders
    )


def first_data_file(spark: SparkSession, path: str) -> str | None:
    """Return the name of any one file at or under the path that Spark would read, or ``None``."""
    fs, hadoop_path = _locate(spark, path)
    listing = fs.listFiles(hadoop_path, True)
    while listing.hasNext():
        name = listing.next().getPath().getName()
        if not name.startswith(("_", ".")):
            return name
    return None


def read_first_bytes(spark: SparkSession, path: str, n_bytes: int) -> bytes:
    """Read the first ``n_bytes`` of a file, decompressing it if its extension matches a codec."""
    fs, hadoop_path = _locate(spark, path)
    codec_factory = getattr(
        spark._jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
    )(fs.getConf())
    codec = codec_factory.getCodec(hadoop_path)
    stream = fs.open(hadoop_path)
    try:
        stream = stream if codec is None else codec.createInputStream(stream)
        return bytes(stream.readNBytes(n_bytes))
    finally:
        stream.close()


class UniqueFolder:
    """A uniquely named subfolder owned by a single writer."""

    PREFIX = "write="

    def __init__(self, spark: SparkSession, parent: str) -> None:
        self.name = f"{self.PREFIX}{uuid.uuid4().hex}"
        self.path = f"{parent}/{self.name}"
        self._system, self._location = _locate(spark, self.path)

    def discard(self) -> None:
        """Delete the folder and its contents."""
        self._system.delete(self._location, True)


class StagedFile:
    """A small file that is fully written to a hidden staging path next to its target, then moved into place.

    The move is atomic on HDFS, local file systems and NFS. An object store that renames by copying
    never exposes a partial file either, but may let two concurrent claims both succeed.
    """

    def __init__(self, spark: SparkSession, target: str, content: bytes) -> None:
        fs, hadoop_path = _resolve_without_checksum(spark, target)
        if fs.isDirectory(hadoop_path):
            raise FileExistsError(
                f"{target} is a folder, so it is not replaced by a file"
            )
        self._spark = spark
        self._target = fs.makeQualified(hadoop_path)
        self._is_local = self._target.toUri().getScheme() == "file"
        # If the existing target has a checksum file, it must be replaced too.
        self._has_checksum = self._is_local and os.path.exists(
            _checksum_file(self._target)
        )
        staging_path = f"{self._target.getParent().toString()}/.{hadoop_path.getName()}.{uuid.uuid4().hex}"
        self._system, self._draft = (
            _locate if self._has_checksum else _resolve_without_checksum
        )(spark, staging_path)
        stream = self._system.create(self._draft, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def publish(self) -> None:
        """Move the staged file to the target, overwriting any existing file."""
        if self._is_local:
            os.replace(self._draft.toUri().getPath(), self._target.toUri().getPath())
            if self._has_checksum:
                os.replace(_checksum_file(self._draft), _checksum_file(self._target))
        elif not self._system.rename(self._draft, self._target):
            rename_enum = getattr(
                self._spark._jvm, "org.apache.hadoop.fs.Options$Rename"
            )
            rename_options = self._spark.sparkContext._gateway.new_array(rename_enum, 1)
            rename_options[0] = rename_enum.OVERWRITE
            file_context_cls = getattr(
                self._spark._jvm, "org.apache.hadoop.fs.FileContext"
            )
            file_context = file_context_cls.getFileContext(
                self._target.toUri(), self._system.getConf()
            )
            file_context.rename(self._draft, self._target, rename_options)

    def claim(self) -> bool:
        """Publish only if the target is absent, and return whether that succeeded. One concurrent claim wins."""
        try:
            if self._is_local:
                os.link(self._draft.toUri().getPath(), self._target.toUri().getPath())
                return True
            if not self._system.exists(self._target) and self._system.rename(
                self._draft, self._target
            ):
                return True
            if not self._system.exists(self._target):
                raise OSError(f"{self._target.toString()} could not be written")
            return False
        except FileExistsError:
            return False
        finally:
            self._system.delete(self._draft, False)


def _resolve_without_checksum(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Resolve a path, bypassing Hadoop's local checksum sidecar, which cannot be updated atomically with the file."""
    fs, hadoop_path = _locate(spark, path)
    if fs.getUri().getScheme() != "file":
        return fs, hadoop_path
    raw_fs = getattr(spark._jvm, "org.apache.hadoop.fs.RawLocalFileSystem")()
    raw_fs.initialize(fs.getUri(), fs.getConf())
    return raw_fs, hadoop_path


def _checksum_file(hadoop_path: JavaObject) -> str:
    return f"{hadoop_path.getParent().toUri().getPath()}/.{hadoop_path.getName()}.crc"


def draft_json(spark: SparkSession, path: str, record: dict[str, Any]) -> StagedFile:
    """Stage one record as a JSON file without publishing it."""
    return StagedFile(spark, path, (json.dumps(record, indent=2) + "\n").encode())


def write_json(spark: SparkSession, path: str, record: dict[str, Any]) -> None:
    """Write one record as a JSON file, atomically replacing any existing file."""
    draft_json(spark, path, record).publish()


def read_json(spark: SparkSession, path: str) -> dict[str, Any]:
    """Read a record written by :func:`write_json`."""
    fs, hadoop_path = _resolve_without_checksum(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def fingerprint(spark: SparkSession, paths: list[str]) -> str | None:
    """Compute a digest of the names, sizes and modification times of all files under the paths.

    Return ``None`` if any path is missing. Spark aggregates the listing, and no file is opened.
    """
    if not all(exists(spark, path) for path in paths):
        return None
    listing = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    )
    digest = bit_xor(xxhash64("path", "length", "modificationTime"))
    return listing.agg(concat_ws(":", count("*"), digest)).first()[0]
