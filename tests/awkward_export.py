"""Generate a small synthetic export that covers the edge cases the input rules allow.

It has duplicate keys and ties on load date, and any field may be null, padded or unparseable.
"""

import csv
import io
import random
from datetime import date, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tillhouse.entities import CUSTOMERS, ORDERS, SALES, STATUSES, Entity

PRODUCTS = [
    (7, "Phone", "Phone"),
    (3, 'Monitor 27"', "Monitor"),
    (11, "Laptop, Renewed", "Laptop"),
    (2, "Tablet", "Tablet"),
    (5, "Old Phone", "Phone"),
    (9, "Never Sold", "Headphones"),
]

# Dates on both sides of every cutoff, the DST transitions, and the one- and two-week interval boundaries.
_LOAD_DAYS = {
    1: [1],
    3: [5, 12],
    6: [23, 30],
    7: [1, 7, 8, 14, 15],
    10: [30],
    11: [6, 30],
    12: [1, 17, 31],
}
_LOAD_DATES = [
    date(2024, month, day) for month, days in _LOAD_DAYS.items() for day in days
]
_NAMES = [
    *(
        "Ann Lee",
        "ann lee",
        " ANN LEE ",
        "Anne Lee",
        "Ann Le",
        "Ann Lea",
        "An Lee",
        "Nna Lee",
        "Ann  Lee",
    ),
    *(
        "Weiß",
        "WEISS",
        "Weis",
        "Zoë",
        "Zoe",
        "Z😀e",
        "A",
        "B",
        "AB",
        "",
        " ",
        'Di "DJ", Roy',
        "back\\slash",
        "#1",
    ),
    *("x" * 300 + "a", "x" * 300, "x" * 150 + "y" + "x" * 149, "y" + "x" * 299 + "b"),
]
_BAD_DATES = [
    *(None, "", "2024-02-30", "2024-3-1", "0000-01-01"),
    *("1970-01-01", "2042-06-11", "2023-12-31", "2024-05-05\t"),
]
_BAD_MONEY = [
    None,
    "",
    "NaN",
    "1e3",
    "+5",
    ".5",
    "5.",
    "-0.005",
    "-250",
    " 150.005 ",
    "0",
    "19999.994",
    "9" * 17,
]


def write(export_dir: Path, seed: int = 1) -> str:
    rng = random.Random(seed)
    customers, orders, sales = _generate_rows(rng)
    for entity, rows in ((CUSTOMERS, customers), (ORDERS, orders), (SALES, sales)):
        records = [
            (*row, day, f"raw/{entity.name}/{day}/{rng.choice('ab')}.csv")
            for *row, day in rows
        ]
        _write_table(export_dir, f"raw_{entity.name}", _raw_schema(entity), records)
    lines = list(_generate_landing_lines(rng, customers, orders, sales))
    rng.shuffle(lines)
    _write_static_tables(export_dir, lines)
    _write_offers_and_reports(export_dir, *_generate_offers_and_reports(rng, orders))
    return str(export_dir)


def write_empty_export(export_dir: Path) -> str:
    """Write an export with empty raw tables and header-only landing files."""
    lines = []
    for entity in (CUSTOMERS, ORDERS, SALES):
        _write_table(export_dir, f"raw_{entity.name}", _raw_schema(entity), [])
        lines += [
            (f"raw/{entity.name}/2024-12-{day}/a.csv", 1, ",".join(entity.columns))
            for day in (30, 31)
        ]
    _write_static_tables(export_dir, lines)
    _write_offers_and_reports(export_dir, [], [])
    return str(export_dir)


def _generate_rows(rng: random.Random) -> tuple[list, list, list]:
    def maybe_corrupt(value, edge_cases: list):
        return rng.choice(edge_cases) if rng.random() < 0.2 else value

    def random_date_near(load_date: date) -> str | None:
        day = load_date - timedelta(
            days=rng.choice([0, 0, 1, 7, 7, 8, 14, 21, 28, 35, -1])
        )
        return maybe_corrupt(str(day), [*_BAD_DATES, f" {day} "])

    def random_amount() -> str | None:
        return maybe_corrupt(
            rng.choice(
                ["100", "2000.00", "423.90000000000003", "250.5", "999.995", "500"]
            ),
            _BAD_MONEY,
        )

    customer_ids = [None, -4, 2**62, *range(1, 60)]
    order_ids = [None, "", "O1", "o1 ", *(f"o{i}" for i in range(200))]
    customers, orders, sales = [], [], []
    for _ in range(110):
        load_date = rng.choice(_LOAD_DATES)
        email = maybe_corrupt(
            f"m{rng.randrange(70)}@shop.example", [None, "n/a", "", " M1@SHOP.example"]
        )
        country = maybe_corrupt("Peru", [None, " peru", "", "Korea, Republic of"])
        customer_id = rng.choice(customer_ids)
        name = maybe_corrupt(rng.choice(_NAMES), [None])
        customers.append(
            (customer_id, name, email, country, random_date_near(load_date), load_date)
        )
    for _ in range(420):
        load_date = rng.choice(_LOAD_DATES)
        orders.append(
            (
                maybe_corrupt(rng.choice(order_ids), ["o7"]),
                1 if rng.random() < 0.3 else rng.choice([*customer_ids, 404]),
                random_date_near(load_date),
                maybe_corrupt(
                    rng.choice(PRODUCTS[:-1])[1], [None, "phone", "Phone ", "", "Gift"]
                ),
                maybe_corrupt(
                    str(rng.randint(1, 5)),
                    [None, "0", "-1", "3.0", " 2 ", "two", "6", str(2**31)],
                ),
                random_amount(),
                maybe_corrupt(
                    rng.choice(STATUSES), [None, "cancelled ", "shipped", "HELD"]
                ),
                load_date,
            )
        )
    for _ in range(330):
        load_date = rng.choice(_LOAD_DATES)
        sale_id = maybe_corrupt(f"s{rng.randrange(260)}", [None, "s1", "S1"])
        order_id = maybe_corrupt(rng.choice(order_ids), ["o9", "o9", None, "lost"])
        discount = maybe_corrupt(
            rng.choice(["0", "5", "25", "99.99", "100.01"]), _BAD_MONEY
        )
        sales.append(
            (
                sale_id,
                order_id,
                random_date_near(load_date),
                random_amount(),
                discount,
                random_amount(),
                random_amount(),
                load_date,
            )
        )
    return tuple(rows + rng.sample(rows, 12) for rows in (customers, orders, sales))


def _generate_landing_lines(
    rng: random.Random, customers: list, orders: list, sales: list
):
    def to_csv_lines(path: str, header: list[str], rows: list, preamble: tuple = ()):
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator="\n").writerows([header, *rows])
        lines = [*preamble, *buffer.getvalue().splitlines()]
        return [(path, 2 * i + 1, line) for i, line in enumerate(lines)]

    def sample_with_bad_rows(rows: list, count: int) -> list:
        sampled = [list(row[:-1]) for row in rng.sample(rows, count)]
        return [
            *sampled,
            sampled[0][:2],
            [*sampled[1], "surplus"],
            [],
            [None] * len(sampled[0]),
        ]

    for day in ("2024-12-28", "2024-12-29", "2024-12-31"):
        yield from to_csv_lines(
            f"raw/customers/{day}/a.csv",
            CUSTOMERS.columns,
            sample_with_bad_rows(customers, 70),
            preamble=("", " "),
        )
        yield from to_csv_lines(
            f"raw/orders/{day}/a.csv", ORDERS.columns, sample_with_bad_rows(orders, 150)
        )
    yield from to_csv_lines(
        "raw/orders/2024-12-29/swapped.csv",
        ORDERS.columns[::-1],
        [row[-2::-1] for row in orders[:5]],
    )
    yield from to_csv_lines(
        "raw/sales/2024-12-29/a.csv", SALES.columns, sample_with_bad_rows(sales, 20)
    )

    yield from to_csv_lines(
        "raw/customers/2024-12-30/a.csv",
        ["customer_id", "name", "email"],
        [row[:3] for row in customers],
    )
    for entity, rows, channel in ((ORDERS, orders, "web"), (SALES, sales, None)):
        rows_with_channel = [(*row[:-1], channel) for row in rows[:90]]
        yield from to_csv_lines(
            f"raw/{entity.name}/2024-12-30/a.csv",
            [*entity.columns, "channel"],
            rows_with_channel,
        )

    yield from to_csv_lines(
        "raw/customers/2024-12-31/padded.csv",
        CUSTOMERS.columns,
        [(" 7 ", "Pad"), ("7.0", "Unreadable")],
    )
    for name in ("_hidden.csv", "two words+[1]%20ü.csv", "12:30.csv", "piece-1~a.csv"):
        yield from to_csv_lines(
            f"raw/orders/2024-12-31/{name}",
            ORDERS.columns,
            sample_with_bad_rows(orders, 5),
        )
    yield from to_csv_lines(
        "raw/sales/2024-12-31/a.csv", SALES.columns, sample_with_bad_rows(sales, 200)
    )
    yield from to_csv_lines("raw/sales/2024-12-31/header_only.csv", SALES.columns, [])
    yield "raw/sales/2024-12-31/quoted.csv", 1, ",".join(
        f'"{name}"' for name in SALES.columns
    )
    yield "raw/sales/2024-12-31/quoted.csv", 2, '"s1","o9","","100","5",,'
    yield "raw/orders/2024-12-31/blank.csv", 1, ""
    invalid_paths = [
        f"raw/orders/2024-12-31/{name}"
        for name in ("a.csv.tmp", "A.CSV", "old.csv/a.csv")
    ]
    invalid_paths += [
        "raw/orders/2024-02-30/a.csv",
        "raw/orders/../../../a.csv",
        "raw/Orders/2024-12-31/a.csv",
        "a.csv",
    ]
    for path in invalid_paths:
        yield from to_csv_lines(path, ORDERS.columns, sample_with_bad_rows(orders, 3))


def _generate_offers_and_reports(rng: random.Random, orders: list) -> tuple[list, list]:
    choices = (
        [7, 3, 11, 404, None],
        ["spring", "autumn", None],
        ["100", *_BAD_MONEY],
        [0, 10, 20, None],
        [0, 2, None],
    )
    offers = [(offer_id, *map(rng.choice, choices)) for offer_id in range(300)]
    return offers + offers[:9], [
        (report_id, rng.choice(orders)[0]) for report_id in range(20)
    ]


def _write_offers_and_reports(export_dir: Path, offers: list, reports: list) -> None:
    string = pa.string()
    int64 = pa.int64()
    int32 = pa.int32()
    offer_fields = {
        "offer_id": int64,
        "product_id": int64,
        "campaign": string,
        "list_price": string,
    }
    _write_table(
        export_dir,
        "discount_offers",
        pa.schema(offer_fields | {"discount_pct": int32, "units": int32}),
        offers,
    )
    _write_table(
        export_dir,
        "fraud_reports",
        pa.schema({"report_id": int64, "order_id": string}),
        reports,
    )


def _raw_schema(entity: Entity) -> pa.Schema:
    fields = [
        (name, pa.int64() if name == "customer_id" else pa.string())
        for name in entity.columns
    ]
    return pa.schema(
        [*fields, ("load_date", pa.date32()), ("source_file", pa.string())]
    )


def _write_static_tables(export_dir: Path, lines: list) -> None:
    string, int64 = pa.string(), pa.int64()
    _write_table(
        export_dir,
        "landing_lines",
        pa.schema({"file_path": string, "line_no": int64, "line_text": string}),
        lines,
    )
    _write_table(
        export_dir,
        "product_list",
        pa.schema({"product_id": int64, "product": string, "category": string}),
        PRODUCTS,
    )


def _write_table(export_dir: Path, name: str, schema: pa.Schema, rows: list) -> None:
    """Write the table as three Parquet files so that Spark reads it in multiple tasks."""
    (export_dir / f"{name}.parquet").mkdir()
    for part in range(3):
        records = [dict(zip(schema.names, row)) for row in rows[part::3]]
        pq.write_table(
            pa.Table.from_pylist(records, schema),
            export_dir / f"{name}.parquet" / f"{part}.parquet",
        )
