"""Column expressions for file paths. All matching is case-sensitive."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import length, substring, substring_index

from reelmarket.functions.columns import ColumnOrName, as_column

CSV_EXTENSION = ".csv"


def is_csv(path: ColumnOrName) -> Column:
    """Check whether the path ends in ``.csv``."""
    return as_column(path).endswith(CSV_EXTENSION)


def base_name(path: ColumnOrName) -> Column:
    """Return the path's last segment."""
    return substring_index(path, "/", -1)


def stem(path: ColumnOrName) -> Column:
    """Return a CSV file's name without its extension, e.g. ``X.B`` for ``a/X.B.csv``."""
    name = base_name(path)
    return substring(name, 1, length(name) - len(CSV_EXTENSION))


def has_parent_folder(path: ColumnOrName, folder: str) -> Column:
    """Check whether the file's immediate parent directory is named ``folder``, at any depth."""
    return as_column(path).rlike(rf"(?:\A|/){re.escape(folder)}/[^/]*\z")
