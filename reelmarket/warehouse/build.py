"""Build the three staging tables and the five star schema tables derived from them."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from reelmarket.functions.genres import MAIN_GENRES
from reelmarket.plans import staging, star
from reelmarket.plans.genre_flags import decode_genre_flags
from reelmarket.warehouse.store import Warehouse

STAGED_TABLES = ("movies", "stocks", "symbols")
STAR_TABLES = (
    "dim_movie",
    "dim_company_sector",
    "fact_sector_performance",
    "fact_movie_impact",
    "dim_time",
)
ALL_TABLES = STAGED_TABLES + STAR_TABLES

Builders = dict[str, Callable[[], DataFrame]]


@dataclass(frozen=True)
class RawData:
    """The raw tables from which a warehouse is built."""

    catalogue: DataFrame
    price_lines: DataFrame
    directory: DataFrame
    sector_map: DataFrame
    watch_list: DataFrame


def resume_build(warehouse: Warehouse, raw: RawData) -> dict[str, str]:
    """Replace the staging tables, then create any missing star schema tables sequentially.

    Rerunning an interrupted build on the same input skips the completed star schema tables.
    Returns the action taken for each table: ``replaced``, ``kept`` or ``created``.
    """
    warehouse.replace_together(_staged_builders(raw))
    actions = dict.fromkeys(STAGED_TABLES, "replaced")
    read_companies = partial(warehouse.read, "dim_company_sector")
    for name, build in _star_builders(
        warehouse.read, raw.watch_list, read_companies
    ).items():
        actions[name] = "kept" if warehouse.exists(name) else "created"
        warehouse.create_if_absent(name, build)
    return actions


def rebuild(warehouse: Warehouse, raw: RawData) -> None:
    """Run a full refresh of all eight tables. Required whenever the input changes."""
    warehouse.replace_together(_staged_builders(raw))
    rebuild_star_schema(warehouse, raw.watch_list)


def build_if_empty(warehouse: Warehouse, raw: RawData) -> None:
    """Build the warehouse only if none of its tables exist."""
    if not any(map(warehouse.exists, ALL_TABLES)):
        rebuild(warehouse, raw)


def rebuild_star_schema(warehouse: Warehouse, watch_list_df: DataFrame) -> None:
    """Rebuild the star schema tables from the staging tables.

    New input changes the surrogate keys, so no table is published until all five are written.
    """
    warehouse.replace_together(star_builders(warehouse.read, watch_list_df))


def star_builders(
    read_staged: Callable[[str], DataFrame], watch_list_df: DataFrame
) -> Builders:
    """Return independent star schema table builders that get their inputs from ``read_staged``."""
    sectors_df = star.with_sector_id(
        staging.deduplicate_sector_map(read_staged("symbols"))
    )
    return _star_builders(read_staged, watch_list_df, lambda: sectors_df)


def _staged_builders(raw: RawData) -> Builders:
    return {
        "movies": lambda: staging.movies_table(raw.catalogue),
        "stocks": lambda: staging.stage_stocks(raw.price_lines, raw.sector_map),
        "symbols": lambda: staging.symbols_table(
            raw.directory, staging.validate_sector_map(raw.sector_map)
        ),
    }


def _star_builders(
    read_staged: Callable[[str], DataFrame],
    watch_list_df: DataFrame,
    get_sector_ids: Callable[[], DataFrame],
) -> Builders:
    movies_df = decode_genre_flags(read_staged("movies"), MAIN_GENRES)
    stocks_df = read_staged("stocks")
    return {
        "dim_movie": lambda: star.dim_movie(movies_df),
        "dim_company_sector": lambda: star.build_dim_company_sector(
            read_staged("symbols")
        ),
        "fact_sector_performance": lambda: star.build_fact_sector_performance(
            stocks_df, get_sector_ids()
        ),
        "fact_movie_impact": lambda: star.build_fact_movie_impact(
            movies_df, get_sector_ids(), watch_list_df
        ),
        "dim_time": lambda: star.dim_time(movies_df, stocks_df),
    }
