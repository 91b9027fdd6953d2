"""Genre parsing and flag naming. The catalogue provides genres as a single delimited string."""

import re
import unicodedata
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_remove,
    coalesce,
    lit,
    split,
)

from reelmarket.functions.columns import ColumnOrName

SEPARATOR = ", "

# Genres covered by the movie dimension and the reports.
MAIN_GENRES = ("Action", "Adventure", "Comedy", "Drama")

# Standard catalogue genres. Each has a 0/1 flag column in the staged movies table.
STANDARD_GENRES = (
    "Action",
    "Adventure",
    "Animation",
    "Comedy",
    "Crime",
    "Documentary",
    "Drama",
    "Family",
    "Fantasy",
    "History",
    "Horror",
    "Music",
    "Mystery",
    "Romance",
    "Science Fiction",
    "Thriller",
    "TV Movie",
    "War",
    "Western",
)

FLAG_PREFIX = "genre_"


def split_genres(text: ColumnOrName) -> Column:
    """Split a string into distinct, non-empty, untrimmed genres; null yields an empty array."""
    genres = split(coalesce(text, lit("")), re.escape(SEPARATOR))
    return array_remove(array_distinct(genres), "")


def filter_genres(genres: ColumnOrName, allowed_genres: Sequence[str]) -> Column:
    """Filter a movie's genres to those in ``allowed_genres``."""
    return array_intersect(genres, lit(list(allowed_genres)))


def slugify(genre: str) -> str:
    """Normalize a genre to lowercase letters, digits and underscores for use in a column name."""
    ascii_name = unicodedata.normalize("NFKD", genre).encode("ascii", "ignore").decode()
    return "_".join(re.findall(r"[a-z0-9]+", ascii_name.lower())) or "other"


def flag_name(genre: str) -> str:
    """Return the name of a genre's 0/1 flag column, such as ``genre_science_fiction``."""
    return FLAG_PREFIX + slugify(genre)
