"""Export tables as JSON Lines for downstream systems."""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rolemill.functions.json_values import to_json_object
from rolemill.functions.times import iso_text
from rolemill.sources.folders import Location

# JSON allows these code points unescaped, but some readers treat them as line breaks.
_LINE_SEPARATORS = (0x85, 0x2028, 0x2029)

_EXPORT_MARKER = "_EXPORT"


class NotAnExportError(ValueError):
    """Raised when the output directory contains something other than a previous export."""


def to_json_lines(df: DataFrame) -> DataFrame:
    """Serialize each row to a JSON `document` with all keys present and ISO 8601 UTC timestamps."""
    values = {
        name: iso_text(name) if dtype == "timestamp" else F.col(name)
        for name, dtype in df.dtypes
    }
    document = to_json_object(**values)
    for code_point in _LINE_SEPARATORS:
        document = F.replace(
            document, F.lit(chr(code_point)), F.lit(f"\\u{code_point:04x}")
        )
    return df.select(document.alias("document"))


def export_json(df: DataFrame, path: str) -> None:
    """Write a DataFrame to a directory as JSON Lines, replacing any previous export.

    Files are written to a staging directory that is renamed to `path` once complete. The previous
    export is moved to `<path>.replaced-<id>` rather than deleted. Raises `NotAnExportError` if
    `path` is a non-empty directory that is not an export.
    """
    output_dir = Location(df.sparkSession, path)
    if output_dir.names() and not (output_dir / _EXPORT_MARKER).exists():
        raise NotAnExportError(f"{path} holds files that are not an earlier export")
    staging_dir, backup_dir = (
        Location(output_dir.spark, f"{output_dir.path}.{state}-{uuid.uuid4().hex[:12]}")
        for state in ("draft", "replaced")
    )
    to_json_lines(df).write.text(staging_dir.path)
    (staging_dir / _EXPORT_MARKER).create(b"")
    if output_dir.exists():
        output_dir.move_to(backup_dir)
    staging_dir.move_to(output_dir)
