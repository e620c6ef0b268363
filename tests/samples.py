"""Raw test tables. All IDs, names and data quality issues are synthetic."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from shelfcast.sources.tables import TABLE_COLUMNS

NAN = float("nan")
FIRST_MONDAY = date(2018, 1, 1)

_ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def week(week_index: int) -> date:
    return FIRST_MONDAY + timedelta(weeks=week_index)


def write_table(path: Path, name: str, rows: Sequence[tuple]) -> None:
    schema = pa.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in TABLE_COLUMNS[name].items()}
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(output_dir: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    """Write all raw tables as Parquet. Any table missing from ``tables`` is written empty."""
    for name in TABLE_COLUMNS:
        write_table(output_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(output_dir)


def calendar_days(start_date: date, weeks: int) -> list[tuple]:
    days = (start_date + timedelta(days=offset) for offset in range(7 * weeks))
    return [(day.strftime("%m-%d-%y"), day.weekday()) for day in days]


# Four weeks spanning New Year 2021, small enough to compute expected results by hand.
SMALL_DATASET = {
    "calendar_days": calendar_days(date(2020, 12, 14), 6),
    "stores": [("10", "High St", None, 1, 1, "XQ"), ("20", "Low St", None, 1, 2, "XQ")],
    "products": [("1", 1, 1, 1, 2.0), ("2", 1, 1, 1, 3.0), ("3", 2, 1, 1, 4.0)],
    "customers": [("1", "10"), ("2", "20")],
    "item_holidays": [("1", "['12/25/2020', '12/26/2020', '1/1/2021']")],
    "transaction_lines": [
        ("1", "0", "1", "nan", NAN, "10"),
        ("1", "0", "1", "nan", NAN, "10"),
        ("2", "2", "1", "0", 0.5, "10"),
        ("2", "3", "2", "nan", None, "10"),
        ("3", "1", "3", "", NAN, "20"),
        ("3", "9", "1", "nan", NAN, "10"),
    ],
    "transaction_feed": [
        (1, datetime(2021, 1, 12), "1", "4", "1", "nan", NAN, "10"),
        (2, datetime(2021, 1, 12), "1", "1", "1", "2", 0.1, "10"),
        (2, datetime(2021, 1, 12), "1", "1", "1", "2", 0.1, "10"),
        (3, datetime(2021, 1, 13), "2", "4", "2", "nan", NAN, "20"),
    ],
}

# Deliberately corrupted CSV lines covering every known type of malformed input.
MALFORMED_LINES = [
    "1,0,1,nan,nan,10",
    "1,0,1,nan,nan,10",
    '"2","1","K-1","0","0.5","10"',
    '3,1,2,1,"0,3",10',
    '4,1,"a,b",,2.00e-01,07',
    "5, 1,2,None,15%,10 ",
    "6,1,2,NaN,NaN,10",
    "7,1,2,1,1.5,10",
    "8,1,2,1,-.1,10",
    "9,1,2,1,1d,10",
    "10,nan,2,nan,nan,10",
    '11,1,"",nan,nan,10',
    "12,1,2",
    "13,1,2,nan,nan,10,till 4",
    "customer_id,week_index,sku,promo_cat,discount,store_id",
    ",,,,,",
    "   ",
    "",
    None,
    ",".join(["14,1,2,nan,nan,10"] * 5000),
]


def generate_dirty_dataset(weeks: int, seed: int = 5) -> dict[str, list[tuple]]:
    """Generate a small retail dataset with learnable demand and data quality issues in every table."""
    rng = np.random.default_rng(seed)
    sku_rates = {
        "1": 2.5,
        "2": 0.1,
        "3": 0.6,
        "07": 0.3,
        "450": 1.2,
        "K-1": 0.2,
        "k-1": 0.05,
    }
    sku_rates |= {"Ü9": 0.4, " 12 ": 0.3, "88": 0.5, "unlisted": 0.2, "nan": 0.05}
    store_factors = {"10": 1.6, "11": 0.5, "9": 1.0, "010": 0.7, "12": 1.1, "13": 0.8}
    store_factors |= {"unlisted": 0.3, None: 0.1}

    def generate_sales(week_no: int, stocked_fraction: float) -> list[tuple]:
        lines = []
        for pair_index, (sku, store) in enumerate(
            (a, b) for a in sku_rates for b in store_factors
        ):
            before_launch = sku == "k-1" and week_no < 110
            if (pair_index * 0.618) % 1 > stocked_fraction or before_launch:
                continue
            is_promoted = sku != "88" and rng.random() < 0.08
            discount_depth = float(rng.choice([0.1, 0.25, 0.5]))
            rate = (
                sku_rates[sku]
                * store_factors[store]
                * (1 + 5 * discount_depth * is_promoted)
            )
            for _ in range(rng.poisson(rate)):
                category, discount = (
                    (str(rng.integers(3)), discount_depth)
                    if is_promoted
                    else ("nan", NAN)
                )
                if sku != "88" and rng.random() < 0.02:
                    category = rng.choice(["None", "NaN", "2 ", "", None])
                    discount = rng.choice([0.0, 1.0, -0.1, 1.5, None])
                customer = rng.choice(["1", "2", "3", "4", "99999999999", "nan", None])
                lines.append((customer, str(week_no), sku, category, discount, store))
        return lines

    lines = [line for week_no in range(weeks) for line in generate_sales(week_no, 0.7)]
    lines += [
        ("1", week_index, "1", "nan", NAN, "10")
        for week_index in ("07", "12.0", " 3", "999", None)
    ]
    # Week 3 starts on a Thursday, so this series has no sales aligned with the weekly grid.
    lines += [("1", "3", "5", "1", 0.2, "10")]

    feed_start = datetime(2021, 2, 1, 23, 30)
    feed_weeks = (2, 3, 50, weeks - 1, weeks, weeks + 2)
    feed_lines = [line for week_no in feed_weeks for line in generate_sales(week_no, 1)]
    feed = [
        (i, feed_start + timedelta(hours=i), *line) for i, line in enumerate(feed_lines)
    ]

    calendar = [
        day for day in calendar_days(FIRST_MONDAY, weeks + 8) if day[0] != "03-05-18"
    ]
    calendar += [
        ("01-18-18", 0),
        ("01-01-18", 0),
        ("02-30-19", 0),
        ("3-4-19", 0),
        (None, 0),
    ]
    calendar += [("calendar_day", None), ("01-02-18\n", 0), ("01-03-2018", 0)]

    regions = [
        ("10", 1),
        ("11", 1),
        ("11", 2),
        ("9", 2),
        ("010", None),
        ("12", 3),
        ("13", 2),
    ]
    regions += [("closed", 4), (None, 1), ("", 1), ("store_id", None)]
    products = [
        ("1", 1, 1, 1, 2.5),
        ("1", 1, 1, 1, 2.75),
        ("2", 1, 1, 1, NAN),
        ("3", 2, 1, 2, 1.0),
    ]
    products += [("3", 1, 1, 1, 1.0), ("07", 2, 1, 2, None), ("450", 3, 2, 3, 9.0)]
    products += [
        ("K-1", 3, 2, None, 4.0),
        ("k-1", 3, 2, 3, 4.0),
        ("Ü9", None, 2, 2, 3.0),
    ]
    products += [(" 12 ", 2, 1, 2, 1.0), ("88", 4, 2, 3, 5.0), ("5", 5, 3, 3, 1.0)]
    products += [(None, 1, 1, 1, 1.0), ("prod_id", None, None, None, None)]
    customers = [
        ("1", "10"),
        ("1", "10"),
        ("2", "10"),
        ("2", "9"),
        ("3", None),
        ("3", ""),
    ]
    customers += [("99999999999", "77"), (None, "10"), ("customer_id", "store_pref")]
    shard_names = ["transactions_1.csv", "transactions_.csv"]
    shard_names += ["TRANSACTIONS_2.CSV", "transactions_3.csv.tmp"]
    sku_store_pairs = [(sku, store) for sku in sku_rates for store in store_factors]
    stock = [
        (*pair, week_index, rng.choice([None, -1, 0, 2, 3, 5, 9999]))
        for pair in sku_store_pairs
        for week_index in (*map(str, range(weeks + 2)), "07", None)
        for _ in range(rng.choice([0, 1, 1, 2]))
    ]
    return {
        "weekly_stock": stock,
        "transaction_lines": lines,
        "transaction_feed": feed + feed[::7],
        "transaction_shards": [
            (name, line_no, text)
            for name in shard_names
            for line_no, text in enumerate(MALFORMED_LINES, 1)
        ],
        "calendar_days": calendar,
        "stores": [
            (store, "shop", None, 1, region, "XQ") for store, region in regions * 2
        ],
        "products": products * 2,
        "customers": customers,
        "item_holidays": [
            (
                "1",
                "['3/9/2018', '03/09/2018', '3/11/2018', '2/30/2019', '2019-05-23', '5/5/19']",
            ),
            ("K-1", "['12/30/2019', ' 1/1/2020']"),
            ("2", "[]"),
            ("3", None),
        ],
    }
