"""Classify read errors so that cluster failures are never reported as bad input files."""

from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

# Spark error conditions that indicate a problem with a file or its contents.
_BAD_FILE_CONDITIONS = (
    "PATH_NOT_FOUND",
    "UNABLE_TO_INFER_SCHEMA",
    "FAILED_READ_FILE",
    "CANNOT_READ_FILE_FOOTER",
    "MALFORMED_RECORD_IN_PARSING",
    "COLUMN_ALREADY_EXISTS",
    "PARQUET_TYPE_ILLEGAL",
)

# Spark wraps outages in the same conditions, so check the root cause. A file is considered bad if
# it is missing, is truncated or fails its checksum, or if a decoder raised the error.
_BAD_FILE_CAUSES = ("FileNotFoundException", "EOFException", "ChecksumException")
_DECODER_PACKAGES = (
    "org.apache.parquet.",
    "shaded.parquet.",
    "org.apache.spark.sql.",
    "org.xerial.snappy.",
    "com.github.luben.zstd.",
    "org.apache.hadoop.io.compress.",
    "com.univocity.",
)
_RUNTIME_PACKAGES = ("java.", "jdk.", "sun.", "scala.")


class UnreadableFileError(OSError):
    """An input file is missing, truncated or not in the format that its name indicates."""


@contextmanager
def reading(path: str) -> Iterator[None]:
    """Convert Spark errors caused by the input file to `UnreadableFileError`; re-raise others."""
    try:
        yield
    except (PySparkException, Py4JJavaError) as error:
        message = str(error)
        condition = next(
            (name for name in _BAD_FILE_CONDITIONS if name in message), None
        )
        if condition is None or not _is_caused_by_file(error):
            raise
        raise UnreadableFileError(f"cannot read {path}: {condition}") from error


def _is_caused_by_file(error: Exception) -> bool:
    cause = getattr(error, "java_exception", None) or getattr(error, "_origin", None)
    if cause is None or cause.getCause() is None:
        return True
    while cause.getCause() is not None:
        cause = cause.getCause()
    cause_class = cause.getClass().getName()
    callers = (frame.getClassName() for frame in cause.getStackTrace())
    raised_by = next(
        (name for name in callers if not name.startswith(_RUNTIME_PACKAGES)), ""
    )
    is_decode_error = raised_by.startswith(
        _DECODER_PACKAGES
    ) and not cause_class.endswith("Error")
    return cause_class.endswith(_BAD_FILE_CAUSES) or is_decode_error
