"""Small test datasets. All content is synthetic, including malformed text and corrupt archives."""

import csv
import io
import math
import random
import zipfile
from collections.abc import Mapping
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from reelmarket.sources.tables import SCHEMAS

Tables = dict[str, list[dict]]

ARROW_TYPES = {
    "bigint": pa.int64(),
    "binary": pa.binary(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}
NOON = datetime(2021, 1, 4, 12, tzinfo=timezone.utc)

INVALID_DATES = [
    None,
    "",
    "Date",
    "2021-02-30",
    "2021-3-4",
    "2021-03-4 ",
    "2021/03/04",
    " 2021-03-04",
    "2021-03-04\n",
    "2021-03-04 00:00:00",
    "0000-00-00",
    "0000-01-01",
    "２０２１-03-04",
]
INVALID_NUMBERS = [None, math.nan, math.inf, -math.inf, 0.0, -0.5, -3.0]
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "NA",
    "null",
    "Dune",
    "dune",
    " Dune ",
    "\tDune",
    "ÉTÉ",
    "été",
    'Say "Hi", twice',
    '"',
    '""',
    "back\\",
    '\\"',
    "two\nlines",
    "two\r\nlines",
    "lone\rreturn",
    "ends in return\r",
    "\n\nblank lines\n\n",
    "#comment",
    "🎬",
    "～",
]
EDGE_CASE_GENRES = [
    None,
    "",
    ", ",
    "Action",
    "Action, Action",
    "Action,Drama",
    "Adventure, Comedy, Drama",
    "Drama, Science Fiction",
    "Drama,  Comedy",
    "comedy",
    "Comedy, ",
    "Récit, 恐怖",
    "a.b`c",
    "(none)",
    "(all), Horror",
]
SECTORS = {
    "AAA": "Tech",
    "X.B": "Tech",
    "Z#": "Tech",
    "HOT": "Tech",
    "A+": "Média",
    "007": "Média",
    "_U": "media",
    "1%2E": "media",
    "é:$": "Toys",
    "FLAT": "Still",
    "ONCE": "Brief",
    "NOP": "Unpriced",
    "GONE": "Unlisted",
}
UNMAPPED = ["aaa", " AAA", "FREE", ""]


def write(data_dir: Path, tables: Tables) -> str:
    """Write all raw tables as Parquet. Omitted tables are empty and omitted columns are null."""
    for name, ddl in SCHEMAS.items():
        columns = (column.split() for column in ddl.split(", "))
        schema = pa.schema({column: ARROW_TYPES[dtype] for column, dtype in columns})
        table = pa.Table.from_pylist(tables.get(name, []), schema)
        pq.write_table(table, data_dir / f"{name}.parquet", row_group_size=500)
    return str(data_dir)


def make_zip_archive(
    members: Mapping[str, str], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for path, text in members.items():
            archive.writestr(path, text)
    return buffer.getvalue()


def to_csv_text(records: list[list], line_terminator: str = "\n") -> str:
    lines = []
    for record in records:
        buffer = io.StringIO()
        csv.writer(buffer).writerow(record)
        lines.append(buffer.getvalue().removesuffix("\r\n") + line_terminator)
    return "".join(lines)


def make_worked_example() -> Tables:
    """Build a dataset of six movies and five tickers, small enough to verify results by hand."""
    movie_fields = (
        "release_date title popularity vote_average original_language genre".split()
    )
    movies = [
        ("2020-01-03", "Red, Again", 50.0, 7.0, "en", "Action, Drama"),
        ("2020-01-04", "Weekend", 40.0, 6.0, "en", "Comedy"),
        (" - not a date", "Junk", 1.0, 1.0, "en", "Western"),
        ("2020-01-06", "Dark", 30.0, 5.0, "ja", "Horror"),
        ("2019-12-31", "Untagged", 20.0, 4.0, "fr", None),
        ("2020-01-06", "Trek", 10.0, 8.0, "en", "Adventure, Science Fiction"),
    ]
    closes_and_volumes = {
        "AAA": {2: (10, 100), 3: (12, 100), 6: (11, 100), 7: (20, 100)},
        "AAB": {2: (20, 50), 3: (22, 50), 6: (21, 50), 7: (None, None)},
        "X.B": {2: (5, 10), 6: (8, 10)},
        "ZZZ": {2: (999, 1)},
    }
    prices = [
        {
            "symbol": symbol,
            "trade_date": f"2020-01-0{day}",
            "close": close,
            "volume": volume,
        }
        for symbol, days in closes_and_volumes.items()
        for day, (close, volume) in days.items()
    ]
    names = {
        "AAA": "Alpha",
        "AAB": "Alpha",
        "NOP": "No Prices",
        "X.B": "Xeno",
        "ZZZ": "Zed",
    }
    sectors = {"AAA": "Tech", "AAB": "Tech", "NOP": "Media", "X.B": "Media"}
    return {
        "movie_rows": [
            dict(zip(movie_fields, m), row_id=10 * n) for n, m in enumerate(movies)
        ],
        "price_rows": [
            dict(row, line_id=n, received_at=NOON) for n, row in enumerate(prices)
        ],
        "symbol_meta": [
            {"symbol": s, "security_name": name} for s, name in names.items()
        ],
        "sector_map": [
            {"symbol": s, "sector_name": name} for s, name in sectors.items()
        ],
        "watch_list": [{"symbol": symbol} for symbol in names],
    }


def make_edge_case_tables() -> Tables:
    """Build all raw tables with edge-case values, a skewed key and heavily duplicated rows."""
    rng = random.Random(7)
    prices = _make_price_lines(rng, date(2020, 3, 2), 420)
    hot_key_rows = [
        dict(row, close=rng.uniform(9, 11)) for row in prices if row["symbol"] == "HOT"
    ]
    prices = _assign_ids(rng, prices + hot_key_rows, "line_id", first=2**40)
    prices += rng.sample(prices, 50) + [prices[0]] * (len(prices) // 2)
    rng.shuffle(prices)
    price_updates = _assign_ids(
        rng, _make_price_lines(rng, date(2021, 4, 19), 20) * 2, "update_id"
    )

    movies = _assign_ids(
        rng, [_make_movie(rng, 480) for _ in range(300)], "row_id", first=-40
    )
    revised = [dict(movie, popularity=rng.choice([None, 1.5])) for movie in movies[:40]]
    movie_updates = _assign_ids(
        rng, revised * 2 + [_make_movie(rng, 40) for _ in range(60)], "update_id"
    )

    listed_symbols = [symbol for symbol in [*SECTORS, "FREE"] if symbol != "GONE"]
    names = [
        "Alpha",
        "Alpha",
        "alpha",
        " Alpha",
        None,
        None,
        "",
        "🎬",
        "～",
        'A "B", C',
    ]
    symbol_meta = [
        {
            "symbol": symbol,
            "security_name": names[i % len(names)],
            "market_category": rng.choice(["Q", " ", "", None]),
            "round_lot_size": rng.choice([100.0, None, math.nan]),
            "exchange_symbol": rng.choice([symbol, symbol, "AAA", None]),
        }
        for i, symbol in enumerate(listed_symbols)
    ]
    aliases = {f"C{i}": f"C{i + 1}" for i in range(20)} | {
        "AAA": "X.B",
        "X.B": "AAA",
        "TAIL": "AAA",
        "Z#": "Z#",
        "OLD": "Z#",
        "A+": "C0",
        "FREE": "HOT",
        "aaa": "HOT",
    }
    price_files = _make_price_files(rng)
    movie_files = _make_movie_files(rng)
    return {
        "price_rows": prices,
        "price_updates": price_updates + price_updates[:9],
        "movie_rows": movies,
        "movie_updates": movie_updates + movie_updates[:5] * 12,
        "symbol_meta": symbol_meta + symbol_meta[:3] + [{"traded": "end of file"}] * 2,
        "sector_map": [
            {"symbol": s, "sector_name": SECTORS[s]} for s in [*SECTORS, "AAA", "HOT"]
        ],
        "watch_list": [
            {"symbol": s} for s in [*list(SECTORS)[1:], "X.B", "FREE", "WHO", ""]
        ],
        "symbol_aliases": [
            {"old_symbol": old, "new_symbol": new} for old, new in aliases.items()
        ],
        "price_files": _make_file_rows(price_files),
        "movie_files": _make_file_rows(movie_files),
        "download_zips": _make_downloads(price_files, movie_files),
    }


def _assign_ids(
    rng: random.Random, rows: list[dict], id_col: str, first: int = 1
) -> list[dict]:
    ids = rng.sample(range(first, first + 3 * len(rows)), len(rows))
    return [{**row, id_col: row_id} for row, row_id in zip(rows, ids)]


def _maybe_replace(
    rng: random.Random, value: object, replacements: list, rate: float = 0.04
) -> object:
    return rng.choice(replacements) if rng.random() < rate else value


def _make_price_lines(rng: random.Random, start: date, n_days: int) -> list[dict]:
    calendar = [start + timedelta(offset) for offset in range(n_days)]
    weekdays = [day for day in calendar if day.weekday() < 5]
    rows = []
    for symbol in [*(symbol for symbol in SECTORS if symbol != "NOP"), *UNMAPPED]:
        days_with_gap = weekdays[:40] + weekdays[55:]
        price = rng.uniform(5, 50)
        for day in {"ONCE": weekdays[:1], "é:$": days_with_gap}.get(symbol, weekdays):
            price *= (
                1
                if symbol == "FLAT"
                else _maybe_replace(rng, rng.gauss(1, 0.02), [0.5, 2], 0.01)
            )
            ohlc = {"open": price, "high": price + 1, "low": price, "close": price}
            lag_hours = rng.choice([0, 23.99, 24, 900, -5])
            rows.append(
                {
                    "symbol": symbol,
                    "trade_date": _maybe_replace(rng, day.isoformat(), INVALID_DATES),
                    **{
                        name: _maybe_replace(rng, value, INVALID_NUMBERS)
                        for name, value in ohlc.items()
                    },
                    "adj_close": _maybe_replace(rng, price / 2, INVALID_NUMBERS),
                    "volume": _maybe_replace(
                        rng, rng.uniform(0, 5e9), [*INVALID_NUMBERS, 2.0**63, 1e30]
                    ),
                    "received_at": datetime(*day.timetuple()[:3], tzinfo=timezone.utc)
                    + timedelta(hours=lag_hours),
                }
            )
    return rows


def _make_movie(rng: random.Random, lookback_days: int) -> dict:
    day = date(2021, 5, 20) - timedelta(rng.randrange(lookback_days))
    skewed_dates = ["2020-10-31", "2020-11-01", "2021-04-23", "1969-12-31"]
    return {
        "release_date": _maybe_replace(
            rng, day.isoformat(), INVALID_DATES + skewed_dates * 9, 0.4
        ),
        "title": rng.choice(EDGE_CASE_TEXTS),
        "overview": _maybe_replace(
            rng, rng.choice(EDGE_CASE_TEXTS), ['long, "very"\n' * 20_000], 0.01
        ),
        "popularity": _maybe_replace(
            rng, float(rng.randrange(1, 30)), INVALID_NUMBERS, 0.2
        ),
        "vote_count": rng.choice([None, 0, 5, 2**53 + 1]),
        "vote_average": _maybe_replace(
            rng, rng.randrange(100) / 10, INVALID_NUMBERS, 0.2
        ),
        "original_language": rng.choice(["en", "en", "EN", "", "(all)", None]),
        "genre": rng.choice(EDGE_CASE_GENRES),
        "poster_url": rng.choice(EDGE_CASE_TEXTS),
        "received_at": NOON,
    }


def _make_price_files(rng: random.Random) -> dict[str, str]:
    header = ["Date", "Open", "High", "Low", "Close", "Adj Close", "Volume"]
    edge_cases = [
        "",
        "NaN",
        "null",
        "n/a",
        "-",
        "inf",
        "1,204.5",
        "12d",
        "0x1p3",
        "1e3",
        "-.5",
        "1e999",
    ]

    def make_number() -> object:
        return _maybe_replace(rng, rng.randrange(99) / 2, edge_cases, 0.3)

    def make_records(columns: list[str]) -> list[list]:
        days = [f"2021-04-{day}" for day in range(10, 31)] + [
            "2021-02-30",
            "",
            "2021-4-1",
        ]
        return [
            columns,
            *([day if c == "Date" else make_number() for c in columns] for day in days),
        ]

    meta_records = [
        ["Symbol", "Security Name", "Market Category", "ETF", "Round Lot Size"]
    ] + [
        [
            symbol,
            rng.choice(EDGE_CASE_TEXTS),
            " ",
            "N",
            rng.choice(["100.0", "", "NaN"]),
        ]
        for symbol in [*SECTORS, "AAA", "FREE", ""]
        if symbol != "Z#"
    ]
    return {
        "a/stocks/AAA.csv": to_csv_text(make_records(header)),
        "b/stocks/AAA.csv": to_csv_text(
            make_records(header[::-1]), "\r\n"
        ).removesuffix("\r\n"),
        "stocks/X.B.csv": "\n\r\n"
        + to_csv_text(make_records(["Volume", "Date", "Extra"]), "\n\n"),
        "a/stocks/Z#.csv": 'Date,Close,Volume\n2021-04-23,1,2,\n2021-04-23,3\n,,\n \n""\n1,2,3,4\n',
        "a/stocks/A+.csv": '"Date","Close",Volume\n"2021-04-23","7.5",8\n,,9007199254740993',
        "a/stocks/007.csv": "Date,Close,Volume\n",
        "a/stocks/FLAT.csv": "",
        "a/stocks/ONCE.csv": "\n\n",
        "a/stocks/_U.csv": to_csv_text(make_records(header)),
        "a/stocks/1%2E.csv": to_csv_text(make_records(header)),
        "x=1 y/stocks/é:$.csv": to_csv_text(make_records(header)),
        "/../stocks/HOT.csv": "Close\n4\n+5\n",
        "a/stocks/aaa.csv": to_csv_text(make_records(header)),
        "a/stocks/HOT.CSV": to_csv_text(make_records(header)),
        "a/stocks/HOT.csv.bak": to_csv_text(make_records(header)),
        "a/stocks/old/HOT.csv": to_csv_text(make_records(header)),
        "a/penny_stocks/HOT.csv": to_csv_text(make_records(header)),
        "a/stocks/notes.txt": "daily bars\n",
        "a/stocks/symbols_valid_meta.csv": to_csv_text(meta_records[:8]),
        "symbols_valid_meta.csv": to_csv_text(meta_records, "\r\n"),
    }


def _make_movie_files(rng: random.Random) -> dict[str, str]:
    header = [
        "Release_Date",
        "Title",
        "Overview",
        "Popularity",
        "Vote_Count",
        "Vote_Average",
    ]
    header += ["Original_Language", "Genre", "Poster_Url"]

    def make_records(columns: list[str]) -> list[list]:
        movies = [_make_movie(rng, 45) for _ in range(40)]
        rows = [[movie[column.lower()] for column in columns] for movie in movies]
        return [
            columns,
            *rows,
            rows[0][:-2],
            [*rows[1], ""],
            [*rows[2], "more"],
            rows[3],
        ]

    return {
        "movies/b.csv": to_csv_text(make_records(header)),
        "movies/B.csv": to_csv_text(make_records(header[::-1]), "\r\n"),
        "movies/b 1.csv": to_csv_text(
            make_records(["Genre", "Release_Date", "Title"]), "\n\n"
        ),
        "movies/🎬.csv": to_csv_text(make_records(header)),
        "movies/～.csv": to_csv_text(make_records(header)),
        "movies/no_genre.csv": to_csv_text(make_records(header[:-2])),
        "movies/no_date.csv": to_csv_text(make_records(header[1:])),
        "movies/header_only.csv": ",".join(header),
        "movies/empty.csv": "",
        "movies/catalog.txt": to_csv_text(make_records(header)),
    }


def _make_file_rows(
    files: Mapping[str, str | bytes], name_col: str = "file_path"
) -> list[dict]:
    return [
        {name_col: name, "content": data, "received_at": NOON}
        for name, data in files.items()
    ]


def _make_downloads(
    price_files: Mapping[str, str], movie_files: Mapping[str, str]
) -> list[dict]:
    market_zip = make_zip_archive({"stocks/": "", **price_files})
    uncompressed_zip = make_zip_archive(
        {**price_files, "notes.txt": "checksummed"}, zipfile.ZIP_STORED
    )
    archives = {
        "market_1.zip": market_zip,
        "market_cut_off.zip": market_zip[: len(market_zip) // 2],
        "market_bad_checksum.zip": uncompressed_zip.replace(
            b"checksummed", b"checksumbad"
        ),
        "market_no_bytes.zip": b"",
        "market_no_members.zip": make_zip_archive({}),
        "movies.zip": make_zip_archive(movie_files),
        "movies.zip (1).zip": make_zip_archive(
            {"movies/a.csv": movie_files["movies/b.csv"]}
        ),
    }
    return _make_file_rows(archives, "zip_name")
