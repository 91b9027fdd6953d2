"""Plain Python reference implementation that computes expected results for the file ingestion jobs."""

import csv
import io
import math
import re
import zipfile
from collections.abc import Iterable, Iterator
from datetime import date
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq

csv.field_size_limit(2**31 - 1)

DIRECTORY = "symbols_valid_meta.csv"

Files = Iterable[tuple[str, str]]


def table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()


def read_sector_map(data_dir: str) -> dict[str, str]:
    return {row["symbol"]: row["sector_name"] for row in table(data_dir, "sector_map")}


def read_csv_files(data_dir: str, name: str) -> list[tuple[str, str]]:
    files = ((row["file_path"], row["content"]) for row in table(data_dir, name))
    return sorted(file for file in files if file[0].endswith(".csv"))


def extract_archives(data_dir: str) -> dict[str, dict[str, bytes] | None]:
    """Map each archive name to its CSV members, or to None if the archive is corrupt."""
    archives = {}
    for row in sorted(
        table(data_dir, "download_zips"), key=lambda row: row["zip_name"]
    ):
        try:
            with zipfile.ZipFile(io.BytesIO(row["content"])) as archive:
                members = {
                    path: archive.read(path) for path in sorted(archive.namelist())
                }
            archives[row["zip_name"]] = {
                path: data for path, data in members.items() if path.endswith(".csv")
            }
        except zipfile.BadZipFile:
            archives[row["zip_name"]] = None
    return archives


def read_archive_members(data_dir: str) -> list[tuple[str, str]]:
    valid_archives = filter(None, extract_archives(data_dir).values())
    return [
        (path, data.decode())
        for archive in valid_archives
        for path, data in archive.items()
    ]


def split(text: str) -> tuple[list[str], list[list[str]]]:
    """Split CSV text into its header and data rows."""
    records = [record for record in csv.reader(io.StringIO(text, newline="")) if record]
    return (records[0] if records else []), records[1:]


def parse_csv_records(text: str) -> Iterator[dict[str, str]]:
    header, records = split(text)
    for record in records:
        if len(record) <= len(header):
            yield {column: value for column, value in zip(header, record) if value}


def day(text: str | None) -> date | None:
    try:
        return (
            date.fromisoformat(text)
            if re.fullmatch(r"\d{4}-\d\d-\d\d", text or "")
            else None
        )
    except ValueError:
        return None


def parse_float(text: str | None) -> float | None:
    try:
        value = float(text or "nan")
    except ValueError:
        return None
    return value if math.isfinite(value) else None


def parse_int(text: str | None) -> int | None:
    return None if parse_float(text) is None else int(Decimal(text))


def movies(files: Files) -> list[dict]:
    valid_movies = [
        {
            "file_path": path,
            "release_date": day(record["Release_Date"]),
            "title": record.get("Title"),
            "overview": record.get("Overview"),
            "popularity": parse_float(record.get("Popularity")),
            "vote_count": parse_int(record.get("Vote_Count")),
            "vote_average": parse_float(record.get("Vote_Average")),
            "original_language": record.get("Original_Language"),
            "genre": record.get("Genre"),
            "poster_url": record.get("Poster_Url"),
        }
        for path, text in files
        if "Genre" in split(text)[0]
        for record in parse_csv_records(text)
        if day(record.get("Release_Date"))
    ]
    return [
        {"movie_id": movie_id, **movie}
        for movie_id, movie in enumerate(valid_movies, start=1)
    ]


def prices(files: Files, allowed_symbols: Iterable[str]) -> list[dict]:
    symbol_by_path_suffix = {
        ("stocks", f"{symbol}.csv"): symbol for symbol in allowed_symbols
    }
    return [
        {
            "symbol": symbol_by_path_suffix[path_suffix],
            "trade_date": day(record.get("Date")),
            "open": parse_float(record.get("Open")),
            "high": parse_float(record.get("High")),
            "low": parse_float(record.get("Low")),
            "close": parse_float(record.get("Close")),
            "adj_close": parse_float(record.get("Adj Close")),
            "volume": parse_int(record.get("Volume")),
        }
        for path, text in files
        if (path_suffix := tuple(path.split("/")[-2:])) in symbol_by_path_suffix
        for record in parse_csv_records(text)
    ]


def parse_listings(files: Files, sector_by_symbol: dict[str, str]) -> list[dict]:
    """Return the distinct allow-listed symbol directory records as dicts keyed by CSV column name."""
    records = {
        frozenset(record.items())
        for path, text in files
        if path.split("/")[-1] == DIRECTORY
        for record in parse_csv_records(text)
        if record.get("Symbol") in sector_by_symbol
    }
    return list(map(dict, records))
