"""Export tables as UTF-8 CSV with minimal quoting and CRLF line endings."""

import csv
import gzip
import io
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.text import quote_identifier
from tillstar.sources.files import Folder

LINE_END = "\r\n"
VERSIONS_FOLDER = "_versions"
# The lower 33 bits of this ID hold the row number within the partition.
_FIRST_ROW_OF_PARTITION = f"monotonically_increasing_id() % {2**33} = 0"


def _format_cell_sql(column: str) -> str:
    text = f"string({quote_identifier(column)})"
    return rf"""if({text} RLIKE '[,"\r\n]', '"' || replace({text}, '"', '""') || '"', coalesce({text}, ''))"""


def _format_header(columns: Sequence[str]) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=LINE_END).writerow(columns)
    return buffer.getvalue()


def export_csv(
    df: DataFrame,
    folder: str,
    name: str,
    columns: Sequence[str] | None = None,
    *,
    gzipped: bool = False,
) -> None:
    """Create or replace ``<folder>/<name>.csv`` as a folder of part files, each with a header.

    Fields are quoted only if they contain a comma, quote or line break. Null and '' are both written as empty
    fields. Records are formatted with SQL expressions and written as text, because Spark's CSV writer also
    rewrites line breaks inside fields when the line separator is CRLF.

    Part files are staged under ``<folder>/_versions`` and moved into place once complete. The previous export
    is archived there for a retention job to delete. Reading ``gzipped`` parts needs no special handling.
    """
    target_dir = f"{name}.csv"
    staging_dir = f"{VERSIONS_FOLDER}/{uuid.uuid4().hex}_{name}"
    path = f"{folder}/{staging_dir}"
    columns = list(columns or df.columns)
    header = _format_header(columns)
    record_sql = (
        f"concat_ws(',', {', '.join(_format_cell_sql(column) for column in columns)})"
    )
    if len(columns) == 1:
        # Quote a single empty field so it is not read back as a blank line.
        record_sql = f"""coalesce(nullif({record_sql}, ''), '""')"""
    header_prefix = F.when(F.expr(_FIRST_ROW_OF_PARTITION), header).otherwise("")
    # explode forces evaluation in the write task; a projection of literal rows would be folded before partitioning.
    lines = df.select(F.explode(F.array(F.concat(header_prefix, F.expr(record_sql)))))
    lines.write.option("maxRecordsPerFile", 0).text(
        path, compression="gzip" if gzipped else "none", lineSep=LINE_END
    )
    # Spark writes a file for the first partition even when it is empty, and that file still needs a header.
    staged_export = Folder(df.sparkSession, path)
    encode = gzip.compress if gzipped else bytes
    for part in staged_export.empty_files("part-00000-*", framing=len(encode(b""))):
        staged_export.write_bytes(part, encode(header.encode()))

    export_root = Folder(df.sparkSession, folder)
    if export_root.has(target_dir):
        export_root.move(target_dir, f"{staging_dir}_replaced")
    export_root.move(staging_dir, target_dir)
