"""Multi-hot encoding of movie genres: one 0/1 flag column per genre.

Each flag column stores the original genre string in its metadata, which Parquet preserves. A
stored table is therefore self-describing, even when a column name was sanitized or suffixed.
"""

from collections.abc import Iterable, Sequence
from itertools import chain, count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    explode,
    expr,
    get,
    posexplode,
)
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from reelmarket.functions.columns import array_literal
from reelmarket.functions.genres import STANDARD_GENRES, flag_name

_GENRE_KEY = "genre"


def find_genres(movies: DataFrame) -> list[str]:
    """Return the distinct values in the ``genres`` arrays, sorted by code point."""
    return sorted(
        genre for (genre,) in movies.select(explode("genres")).distinct().collect()
    )


def build_flag_names(
    genres: Sequence[str], existing_columns: Iterable[str]
) -> dict[str, str]:
    """Map each genre to a unique flag column name.

    Standard genres are named first. Colliding variants such as ``comedy`` get a numeric suffix.
    """
    used_names = {column.lower() for column in existing_columns}
    names = {}
    for genre in sorted(genres, key=lambda genre: genre not in STANDARD_GENRES):
        base_name = flag_name(genre)
        candidates = chain(
            [base_name], (f"{base_name}_{suffix}" for suffix in count(2))
        )
        names[genre] = next(name for name in candidates if name not in used_names)
        used_names.add(names[genre])
    return {genre: names[genre] for genre in genres}


def encode_genre_flags(movies: DataFrame, genres: Sequence[str]) -> DataFrame:
    """Replace the ``genres`` array with one flag column per given genre, in the given order."""
    base_schema = movies.drop("genres").schema
    names = build_flag_names(genres, base_schema.names)
    flag_exprs = [
        f"int(array_contains(genres, {_to_sql_literal(genre)})) AS `{names[genre]}`"
        for genre in names
    ]
    flag_fields = [
        StructField(names[genre], IntegerType(), True, {_GENRE_KEY: genre})
        for genre in names
    ]
    return movies.selectExpr("*", *flag_exprs).to(
        StructType([*base_schema, *flag_fields])
    )


def get_flag_columns(df: DataFrame) -> dict[str, str]:
    """Return a mapping of genre to flag column name, in schema order."""
    flag_fields = (field for field in df.schema if _GENRE_KEY in field.metadata)
    return {field.metadata[_GENRE_KEY]: field.name for field in flag_fields}


def decode_genre_flags(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Replace the flag columns with a ``genres`` array, optionally restricted to ``subset``."""
    flags = get_flag_columns(df)
    selected = [genre for genre in flags if subset is None or genre in subset]
    labels_sql = ", ".join(
        f"if(`{flags[genre]}` = 1, {_to_sql_literal(genre)}, NULL)"
        for genre in selected
    )
    genres = array_compact(expr(f"array({labels_sql})").cast("array<string>"))
    other_columns = [
        field.name for field in df.schema if _GENRE_KEY not in field.metadata
    ]
    return df.select(*other_columns, genres.alias("genres"))


def count_flags(df: DataFrame) -> DataFrame:
    """Return each flag's genre, position and counts of ones and zeros, in a single scan."""
    flags = get_flag_columns(df)
    sums = array(*map(F.sum, flags.values())).cast("array<bigint>")
    totals = df.agg(F.count("*").alias("movies"), sums.alias("sums"))
    return totals.select("movies", posexplode("sums").alias("place", "ones")).select(
        get(array_literal(list(flags), StringType()), "place").alias("genre"),
        (col("place") + 1).alias("position"),
        "ones",
        (col("movies") - col("ones")).alias("zeros"),
    )


def _to_sql_literal(text: str) -> str:
    """Encode an arbitrary string as a hex SQL literal.

    With thousands of flags, parsing SQL is much faster than building Column expressions.
    """
    return f"string(X'{text.encode().hex()}')"
