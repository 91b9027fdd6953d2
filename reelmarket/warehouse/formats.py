"""Storage formats for warehouse tables."""

from collections.abc import Mapping
from dataclasses import dataclass, field


@dataclass(frozen=True)
class FileFormat:
    """A Spark data source and the options needed for a lossless write/read round trip."""

    name: str
    stores_types: bool = True
    gathers_partitions: bool = True
    options: Mapping[str, str] = field(default_factory=dict)


PARQUET = FileFormat("parquet")

# For rows that contain entire files. They are too large to shuffle just to reduce the file count,
# and by default Parquet buffers 100 rows before checking their size.
BINARY_FILE_PARQUET = FileFormat(
    "parquet",
    gathers_partitions=False,
    options={
        "parquet.block.size": str(16 * 1024 * 1024),
        "parquet.page.size.row.check.min": "1",
        "parquet.page.size.row.check.max": "1",
    },
)

# RFC 4180 with a header. Spark's defaults would trim spaces and treat backslash and NUL as escapes.
CSV = FileFormat(
    "csv",
    stores_types=False,
    options={
        "header": "true",
        "enforceSchema": "false",
        "mode": "FAILFAST",
        "multiLine": "true",
        "lineSep": "\n",
        "escape": '"',
        "charToEscapeQuoteEscaping": '"',
        "emptyValue": "",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
        "maxRecordsPerFile": "2000000",
    },
)
