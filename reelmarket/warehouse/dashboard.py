"""Build and publish the five dashboard reports from a warehouse."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmarket.functions.genres import STANDARD_GENRES, flag_name
from reelmarket.plans import reports, star
from reelmarket.warehouse.audit import first_existing_column, summarize_tables
from reelmarket.warehouse.store import MissingTableError, Warehouse

TABLES = ("dim_movie", "dim_company_sector", "fact_sector_performance")
_MOVIES, _COMPANIES, _FACT = TABLES

# Genre flag columns that the dashboard expects in the movie dimension.
REQUIRED_COLUMNS = {
    "dim_movie": [flag_name(genre) for genre in STANDARD_GENRES if genre != "Action"]
}

# Maps each report name to its builder function and input tables.
REPORTS = {
    "top_companies": (reports.top_companies, _FACT, _COMPANIES),
    "companies_by_sector": (reports.companies_by_sector, _FACT, _COMPANIES),
    "latest_movies": (reports.latest_movies, _MOVIES),
    "movies_by_tag": (reports.movies_newest_first, _MOVIES),
    "sector_impact_by_movie": (reports.sector_impact_by_movie, _MOVIES, _FACT),
}


def report(warehouse: Warehouse, name: str) -> DataFrame:
    """Build one sorted report from only the tables it needs, without publishing it."""
    if name not in REPORTS:
        raise ValueError(f"No report {name!r}; there are {', '.join(REPORTS)}.")

    def read_table(table_name: str) -> DataFrame:
        df = warehouse.read(table_name)
        return (
            star.with_sector_name(df, read_table(_COMPANIES))
            if table_name == _FACT
            else df
        )

    build_report, *input_tables = REPORTS[name]
    return build_report(*map(read_table, input_tables))


def refresh(warehouse: Warehouse) -> DataFrame:
    """Publish all reports to the ``reports`` area and return a summary of each stored report.

    No report is published until all are written. If one fails, its error propagates and the
    previous results are kept. The warehouse tables stay registered by name for ad hoc SQL.
    """
    if missing_tables := [name for name in TABLES if not warehouse.exists(name)]:
        raise MissingTableError(f"No {', '.join(missing_tables)} in {warehouse.root}")
    warehouse.register_tables()
    builders = {name: partial(report, warehouse, name) for name in REPORTS}
    reports_area = warehouse.area("reports")
    reports_area.replace_together(builders)
    summary_df = summarize_tables(reports_area, builders, _summary_metrics)
    return summary_df.withColumnRenamed("table_name", "report_name")


def _summary_metrics(name: str, report: DataFrame) -> list[Column]:
    value_col = first_existing_column(
        report, ["max_close_price", "average_impact"], "double"
    )
    release_date_col = first_existing_column(report, ["release_date"], "date")
    return [
        F.max(value_col).alias("top_value"),
        F.max(release_date_col).alias("newest_release"),
    ]
