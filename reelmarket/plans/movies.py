"""Movie catalogue aggregations. ``movies`` is the output of ``staging.clean_movies``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    lit,
    lower,
    lpad,
    min_by,
    size,
    struct,
    trim,
    try_divide,
    when,
    year,
)

from reelmarket.operators.ranking import get_top_n_per_group

ALL_LABEL = "(all)"
NONE_LABEL = "(none)"


def most_popular_record(*extra_columns: str) -> Column:
    """Aggregate to a struct of the most popular record, breaking ties by lowest ``row_id``."""
    sort_key = struct(-col("popularity"), "row_id")
    return min_by(struct("row_id", "popularity", *extra_columns), sort_key)


def get_top_movies_per_genre(movies: DataFrame, limit: int = 10) -> DataFrame:
    """Rank each genre's most popular movies, deduplicated by title and release date."""
    exploded = movies.dropna(subset="popularity").withColumn("genre", explode("genres"))
    releases = (
        exploded.groupBy("genre", "title", "release_date")
        .agg(most_popular_record().alias("best"))
        .select("genre", "title", "release_date", "best.*")
    )
    top = get_top_n_per_group(releases, "genre", [desc("popularity"), "row_id"], limit)
    return top.select(
        "genre", "position", "row_id", "title", "release_date", "popularity"
    )


def build_genre_language_year_cube(movies: DataFrame) -> DataFrame:
    """Build a cube of movie count, mean popularity and mean vote by genre, language and year.

    A standard cube over exploded genres would double-count multi-genre movies in the genre
    totals. Instead, ``ALL_LABEL`` is added to each movie as an extra genre, and only the
    pre-aggregated cells are exploded into the language and year totals.
    """
    genres = when(size("genres") > 0, col("genres")).otherwise(array(lit(NONE_LABEL)))
    cells = (
        movies.withColumn("genre", _explode_with_total(genres))
        .groupBy(
            "genre",
            coalesce("original_language", lit(NONE_LABEL)).alias("language"),
            lpad(year("release_date").cast("string"), 4, "0").alias("release_year"),
        )
        .agg(
            count("*").alias("movies"),
            F.sum("popularity").alias("popularity_sum"),
            count("popularity").alias("popularities"),
            F.sum("vote_average").alias("vote_sum"),
            count("vote_average").alias("votes"),
        )
    )
    return (
        cells.withColumn("language", _explode_with_total(array("language")))
        .withColumn("release_year", _explode_with_total(array("release_year")))
        .groupBy("genre", "language", "release_year")
        .agg(
            F.sum("movies").alias("movie_count"),
            try_divide(F.sum("popularity_sum"), F.sum("popularities")).alias(
                "mean_popularity"
            ),
            try_divide(F.sum("vote_sum"), F.sum("votes")).alias("mean_vote"),
        )
    )


def _explode_with_total(values: Column) -> Column:
    return explode(array_union(values, array(lit(ALL_LABEL))))


def find_duplicate_releases(movies: DataFrame) -> DataFrame:
    """Find duplicate releases by trimmed, lowercased title and release date."""
    titled = movies.dropna(subset="title")
    groups = titled.groupBy(
        lower(trim("title")).alias("title_key"), "release_date"
    ).agg(
        count("*").alias("record_count"),
        F.min("row_id").alias("first_row_id"),
        count_distinct("title").alias("spellings"),
        count_distinct("genre").alias("genre_texts"),
    )
    return groups.filter(col("record_count") > 1)
