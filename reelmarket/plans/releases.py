"""Event studies of market behaviour around movie releases.

*Day 0* is the first trading day on or after a release, provided it falls within a week, so weekend
and holiday releases roll forward. All window functions run on the small daily sector table before
it is joined to movies, and aggregate reports join pre-aggregated counts per release date rather
than individual movies.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    avg,
    coalesce,
    col,
    collect_list,
    count_if,
    date_add,
    datediff,
    explode,
    floor,
    format_string,
    isnotnull,
    lead,
    least,
    lit,
    log1p,
    min_by,
    posexplode,
    product,
    quarter,
    sequence,
    sqrt,
    stddev_samp,
    trunc,
    try_divide,
    when,
)

from reelmarket.functions.dates import weekday_name
from reelmarket.functions.numbers import positive
from reelmarket.functions.statistics import correlation, welch_t
from reelmarket.operators.cleaning import stack
from reelmarket.operators.joins import join_calendar, lookup_join
from reelmarket.operators.timeseries import (
    date_ordered_window,
    expand_for_asof_join,
    aggregate_over_full_window,
)
from reelmarket.plans.movies import most_popular_record
from reelmarket.plans.returns import compute_market_returns
from reelmarket.scratch import materialize

SECTOR = "sector_name"

ASOF_TOLERANCE_DAYS = 7
EVENT_WINDOW = 5
BASELINE_VOLUME_DAYS = 20
TIE_TOLERANCE = 1e-12


def major_releases(movies: DataFrame) -> DataFrame:
    """Return each calendar month's most popular movie."""
    by_month = movies.dropna(subset="popularity").groupBy(
        trunc("release_date", "month")
    )
    return by_month.agg(
        most_popular_record("release_date", "title").alias("best")
    ).select("best.*")


def log_total_popularity(condition: Column | None = None) -> Column:
    """Aggregate to ``log1p`` of total popularity, optionally filtered by ``condition``."""
    popularity = (
        positive("popularity")
        if condition is None
        else when(condition, positive("popularity"))
    )
    return log1p(coalesce(F.sum(popularity), lit(0.0)))


def with_popularity_measures(
    daily: DataFrame, movies: DataFrame, **measures: Column
) -> DataFrame:
    """Add popularity ``measures`` for the movies released on each ``trade_date``, or 0 if none."""
    measures = measures or {"buzz": log_total_popularity()}
    release_stats = movies.groupBy(col("release_date").alias("trade_date")).agg(
        *(measure.alias(name) for name, measure in measures.items())
    )
    return join_calendar(daily, release_stats, "left").fillna(0.0, list(measures))


def expand_by_release_date(daily: DataFrame) -> DataFrame:
    """Expand each daily sector row to one row per ``release_date`` that maps to it as day 0."""
    return expand_for_asof_join(daily, SECTOR, "release_date", ASOF_TOLERANCE_DAYS)


def _with_day_zero(movies: DataFrame, daily: DataFrame) -> DataFrame:
    """Join every movie to each sector's day 0 row."""
    day_zero_lookup = materialize(expand_by_release_date(daily))
    return lookup_join(
        movies.select("row_id", "release_date"), day_zero_lookup, "release_date"
    )


def _expand_day_zero_candidates(major_movies: DataFrame) -> DataFrame:
    """Expand each release date to one row per candidate day 0 ``trade_date``."""
    candidates = sequence("release_date", date_add("release_date", ASOF_TOLERANCE_DAYS))
    return major_movies.select("release_date", explode(candidates).alias("trade_date"))


def with_release_count(
    daily: DataFrame, major_movies: DataFrame, key: str = SECTOR
) -> DataFrame:
    """Add ``releases``, the number of major releases for which each row is the key's day 0."""
    recent = _expand_day_zero_candidates(major_movies).groupBy("trade_date")
    recent = recent.agg(collect_list("release_date").alias("recent"))
    joined = join_calendar(daily, recent, "left").withColumn(
        "previous_day", F.lag("trade_date").over(date_ordered_window(key))
    )
    new_releases = F.filter(
        "recent", lambda day: coalesce(day > col("previous_day"), lit(True))
    )
    release_count = coalesce(array_size(new_releases), lit(0))
    return joined.select(*daily.columns, release_count.alias("releases"))


def match_next_trading_day(movies: DataFrame, daily: DataFrame) -> DataFrame:
    """As-of join every movie to each sector's first price level on or after its release date."""
    levels = daily.select(SECTOR, "trade_date", "average_close_price").dropna()
    return _with_day_zero(movies, levels).select(
        "row_id",
        SECTOR,
        "release_date",
        "trade_date",
        datediff("trade_date", "release_date").alias("days_waited"),
        "average_close_price",
    )


def compute_window_returns(
    movies: DataFrame, sector_returns: DataFrame, window_days: int = EVENT_WINDOW
) -> DataFrame:
    """Compute each sector's compounded return before, on and after every movie's day 0."""
    window_returns = sector_returns.select(
        SECTOR, "trade_date", *_event_window_return_columns(window_days)
    )
    return _with_day_zero(movies, window_returns).select(
        "row_id", *window_returns.columns
    )


def _event_window_return_columns(window_days: int) -> list[Column]:
    growth = product(1 + col("sector_return"))
    return [
        (aggregate_over_full_window(growth, SECTOR, -window_days, -1) - 1).alias(
            "return_before"
        ),
        col("sector_return").alias("day_return"),
        (aggregate_over_full_window(growth, SECTOR, 1, window_days) - 1).alias(
            "return_after"
        ),
    ]


def count_release_groups(movies: DataFrame, movie_genres: DataFrame) -> DataFrame:
    """Count movies per release date, ``topic`` and ``label``.

    The topics are release rank (major or other), genre, quarter and weekday.
    """

    def count_by_label(df: DataFrame, topic: str, label: Column) -> DataFrame:
        groups = df.groupBy(
            lit(topic).alias("topic"), label.alias("label"), "release_date"
        )
        return groups.agg(F.count("*").alias("movies"))

    major_movies = materialize(
        major_releases(movies).select("row_id", lit("major").alias("rank"))
    )
    ranked = movies.select("row_id", "release_date").join(
        major_movies, "row_id", "left"
    )
    return stack(
        [
            count_by_label(ranked, "release", coalesce("rank", lit("other"))),
            count_by_label(movie_genres, "genre", col("genre")),
            count_by_label(
                movies, "quarter", format_string("Q%d", quarter("release_date"))
            ),
            count_by_label(movies, "weekday", weekday_name("release_date")),
        ]
    )


def run_grouped_event_study(
    group_counts: DataFrame, sector_returns: DataFrame, window_days: int = EVENT_WINDOW
) -> DataFrame:
    """Average each sector's returns and volatility around day 0 per release group.

    ``group_counts`` is the output of ``count_release_groups``.
    """
    stddev = stddev_samp("sector_return")
    before = aggregate_over_full_window(stddev, SECTOR, -window_days, -1)
    after = aggregate_over_full_window(stddev, SECTOR, 0, window_days - 1)
    window_stats = sector_returns.select(
        SECTOR,
        "trade_date",
        *_event_window_return_columns(window_days),
        when(after.isNotNull(), before).alias("volatility_before"),
        when(before.isNotNull(), after).alias("volatility_after"),
    )

    def weighted_avg(column: str) -> Column:
        weight = when(isnotnull(column), col("movies"))
        return try_divide(F.sum(col(column) * weight), F.sum(weight)).alias(column)

    return (
        group_counts.join(expand_by_release_date(window_stats), "release_date")
        .groupBy(SECTOR, "topic", "label")
        .agg(
            F.sum("movies").alias("movie_count"),
            *map(weighted_avg, window_stats.columns[2:]),
        )
    )


def run_event_study(
    major_movies: DataFrame, sector_returns: DataFrame, window_days: int = EVENT_WINDOW
) -> DataFrame:
    """Compute each sector's mean, abnormal and cumulative abnormal return by offset from day 0.

    The abnormal return is the sector's return minus that day's mean across all sectors.
    """
    benchmark = avg("sector_return").over(Window.partitionBy("trade_date"))
    daily = sector_returns.withColumn("abnormal", col("sector_return") - benchmark)
    offsets = range(-window_days, window_days + 1)
    lagged = with_release_count(daily, major_movies).withColumn(
        "releases",
        array(
            *(
                F.lag("releases", offset).over(date_ordered_window(SECTOR))
                for offset in offsets
            )
        ),
    )
    exploded = lagged.select("*", posexplode("releases").alias("place", "weight"))
    weight = col("weight")
    means = (
        exploded.filter(weight > 0)
        .groupBy(SECTOR, (col("place") - window_days).alias("day_offset"))
        .agg(
            F.sum(weight).alias("release_count"),
            _weighted_mean("sector_return", "weight").alias("mean_return"),
            _weighted_mean("abnormal", "weight").alias("mean_abnormal_return"),
        )
    )
    cumulative_window = Window.partitionBy(SECTOR).orderBy("day_offset")
    cumulative = F.sum("mean_abnormal_return").over(cumulative_window)
    return means.withColumn("cumulative_abnormal_return", cumulative)


def compute_genre_effect(movies: DataFrame, sector_returns: DataFrame) -> DataFrame:
    """Compute summary statistics of day 0 returns by genre and sector."""
    release_stats = (
        movies.withColumn("genre", explode("genres"))
        .groupBy("genre", "release_date")
        .agg(
            F.count("*").alias("movies"),
            F.sum(positive("popularity")).alias("popularity"),
        )
    )
    joined = release_stats.join(expand_by_release_date(sector_returns), "release_date")

    # Use squared deviations from the mean for numerical stability when returns are nearly equal.
    window = Window.partitionBy("genre", SECTOR)
    count = col("movies")
    sector_return = col("sector_return")
    mean = F.sum(count * sector_return).over(window) / F.sum(count).over(window)
    deviations = joined.withColumn("squares", count * (sector_return - mean) ** 2)
    return deviations.groupBy("genre", SECTOR).agg(
        F.sum(count).alias("movie_count"),
        _weighted_mean("sector_return", "movies").alias("mean_return"),
        sqrt(try_divide(F.sum("squares"), F.sum(count) - 1)).alias("return_stddev"),
        _weighted_mean("sector_return", "popularity").alias("weighted_return"),
    )


def compare_volatility_by_release_timing(
    movies: DataFrame, sector_returns: DataFrame, window_days: int = EVENT_WINDOW
) -> DataFrame:
    """Compare sector volatility before day 0 and from day 0 on, by release quarter and weekday."""
    stddev = stddev_samp("sector_return")
    volatility = sector_returns.select(
        SECTOR,
        "trade_date",
        aggregate_over_full_window(stddev, SECTOR, -window_days, -1).alias("before"),
        aggregate_over_full_window(stddev, SECTOR, 0, window_days - 1).alias("after"),
    )
    release_counts = movies.groupBy("release_date").agg(
        quarter("release_date").alias("quarter"),
        weekday_name("release_date").alias("weekday"),
        F.count("*").alias("movies"),
    )
    return (
        release_counts.join(expand_by_release_date(volatility).dropna(), "release_date")
        .groupBy(SECTOR, "quarter", "weekday")
        .agg(
            F.sum("movies").alias("movie_count"),
            _weighted_mean("before", "movies").alias("volatility_before"),
            _weighted_mean("after", "movies").alias("volatility_after"),
        )
    )


def _weighted_mean(value_column: str, weight_column: str) -> Column:
    return try_divide(
        F.sum(col(value_column) * col(weight_column)), F.sum(weight_column)
    )


def run_release_day_t_test(
    major_movies: DataFrame, sector_returns: DataFrame
) -> DataFrame:
    """Run Welch's t-test per sector, comparing day 0 returns with returns on other days."""
    is_release_day = col("releases") > 0
    sector_return = col("sector_return")
    samples = with_release_count(sector_returns, major_movies).select(
        SECTOR,
        when(is_release_day, sector_return).alias("on_release"),
        when(~is_release_day, sector_return).alias("on_other"),
    )
    return samples.groupBy(SECTOR).agg(
        F.count("on_release").alias("release_days"),
        F.count("on_other").alias("other_days"),
        avg("on_release").alias("release_mean"),
        avg("on_other").alias("other_mean"),
        welch_t("on_release", "on_other").alias("t_statistic"),
    )


def compute_lag_correlation(
    movies: DataFrame, sector_returns: DataFrame, max_lag: int = EVENT_WINDOW
) -> DataFrame:
    """Correlate daily log popularity with sector returns 0 to ``max_lag`` trading days later."""
    lead_returns = [
        lead("sector_return", lag).over(date_ordered_window(SECTOR))
        for lag in range(max_lag + 1)
    ]
    daily = with_popularity_measures(sector_returns, movies).withColumn(
        "later", array(*lead_returns)
    )
    pairs = daily.select(
        SECTOR, "buzz", posexplode("later").alias("lag_days", "later_return")
    )
    return (
        pairs.filter(isnotnull("later_return"))
        .groupBy(SECTOR, "lag_days")
        .agg(
            F.count("*").alias("pair_count"),
            correlation("buzz", "later_return").alias("correlation"),
        )
    )


def compute_abnormal_volume(
    major_movies: DataFrame,
    sector_volumes: DataFrame,
    baseline_days: int = BASELINE_VOLUME_DAYS,
) -> DataFrame:
    """Compare each sector's day 0 volume with its trailing average over ``baseline_days``."""
    baseline = aggregate_over_full_window(avg("volume"), SECTOR, -baseline_days, -1)
    day_zero_volumes = expand_by_release_date(
        sector_volumes.withColumn("usual_volume", baseline)
    )
    return day_zero_volumes.join(major_movies, "release_date").select(
        "row_id",
        "title",
        SECTOR,
        "trade_date",
        "volume",
        "usual_volume",
        try_divide("volume", "usual_volume").alias("volume_ratio"),
    )


def summarize_symbol_excess_returns(
    major_movies: DataFrame, returns: DataFrame
) -> DataFrame:
    """Summarize each symbol's excess return over the market on market-wide day 0 dates."""
    day_zero_returns = (
        _expand_day_zero_candidates(major_movies)
        .join(compute_market_returns(returns), "trade_date")
        .groupBy("release_date")
        .agg(
            F.min("trade_date").alias("trade_date"),
            min_by("market_return", "trade_date").alias("market_return"),
        )
    )
    event_days = day_zero_returns.select("trade_date", "market_return").distinct()
    excess = col("daily_return") - col("market_return")
    return (
        returns.join(event_days, "trade_date")
        .groupBy("symbol")
        .agg(
            F.count("*").alias("event_days"),
            avg(excess).alias("mean_excess"),
            stddev_samp(excess).alias("excess_stddev"),
        )
    )


def run_placebo_test(major_movies: DataFrame, sector_returns: DataFrame) -> DataFrame:
    """Test each sector's mean day 0 return against placebo schedules shifted by whole weeks.

    Shifts are circular over the sector's date range, so every placebo preserves the schedule's
    weekdays and spacing. The two-sided ``p_value`` makes no assumption about the tails of the
    return distribution.
    """
    window = Window.partitionBy(SECTOR)
    start = F.min("trade_date").over(window)
    end = F.max("trade_date").over(window)
    period_columns = {
        "day": datediff("trade_date", start),
        "weeks": floor(datediff(end, start) / 7) + 1,
    }
    daily = materialize(
        with_release_count(sector_returns, major_movies).withColumns(period_columns)
    )
    shift = explode(sequence(lit(1), "weeks")).alias("shift")
    placebos = (
        daily.filter(col("releases") > 0)
        .select(SECTOR, "day", "weeks", shift)
        .filter(col("shift") < col("weeks"))
        .withColumn("day", (col("day") + 7 * col("shift")) % (7 * col("weeks")))
        .join(daily.select(SECTOR, "day", "sector_return"), [SECTOR, "day"])
        .groupBy(SECTOR, "shift")
        .agg(avg("sector_return").alias("placebo"))
    )
    release_return = when(col("releases") > 0, col("sector_return"))
    observed = daily.groupBy(SECTOR).agg(
        F.count(release_return).alias("release_days"),
        avg(release_return).alias("release_mean"),
    )
    diff = col("placebo") - col("release_mean")
    count = F.count("placebo")
    tail_count = least(
        count_if(diff >= -TIE_TOLERANCE), count_if(diff <= TIE_TOLERANCE)
    )
    return (
        observed.join(placebos, SECTOR, "left")
        .groupBy(*observed.columns)
        .agg(
            count.alias("placebo_count"),
            avg("placebo").alias("placebo_mean"),
            when(count > 0, least(2 * (tail_count + 1) / (count + 1), lit(1.0))).alias(
                "p_value"
            ),
        )
    )
