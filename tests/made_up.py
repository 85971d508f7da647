"""Landing tables for tests. All names, addresses and values are synthetic."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tierhouse.sources.landing import RAW_CUSTOMERS, RAW_ORDERS, STATUS_LIST, Landing
from tierhouse.sources.literals import literal_table

STATUSES = [
    ("SAISI", "Entered", False, 10),
    ("VALIDE", 'Paid, or "cleared"', False, 30),
    ("EN_ROUTE", "Left the dépôt", False, 30),
    ("LIVRE", "Delivered", True, 50),
    ("ANNULE", "Cancelled", True, 60),
]

ID = pa.int64()
TEXT = pa.string()
DAY = pa.date32()
TIME = pa.timestamp("us")
COLUMNS = {
    "raw_orders": {
        "order_id": ID,
        "customer_id": ID,
        "order_date": DAY,
        "amount": TEXT,
        "status": TEXT,
        "updated_at": TIME,
        "landed_at": TIME,
    },
    "raw_customers": {
        "customer_id": ID,
        "name": TEXT,
        "email": TEXT,
        "country": TEXT,
        "updated_at": TIME,
        "landed_at": TIME,
    },
    "order_statuses": {
        "status_code": TEXT,
        "status_label": TEXT,
        "is_terminal": pa.bool_(),
        "step": pa.int32(),
    },
    "baseline_orders": {"order_id": ID, "date_partition": DAY},
    "baseline_customers": {"customer_id": ID, "date_partition": DAY},
    "baseline_sales": {"date_ref": DAY, "revenue": pa.decimal128(18, 2)},
    "baseline_loads": {
        "load_id": ID,
        "source_table": TEXT,
        "loaded_at": TIME,
        "row_count": ID,
    },
    "events": {
        "event_id": ID,
        "ts": TIME,
        "user_id": ID,
        "event_type": TEXT,
        "value": pa.float64(),
        "props": TEXT,
    },
}


def at(text):
    """Parse text such as `03-07 08:00` as a timestamp in 2024."""
    return text and datetime.fromisoformat(f"2024-{text}")


def on(text):
    """Parse text such as `03-07` as a date in 2024."""
    return text and at(text).date()


def make_order(
    order_id,
    updated,
    dated="01-15",
    amount="10",
    status="VALIDE",
    customer=1,
    landed=None,
):
    landed_at = at(landed or updated or "01-01")
    return order_id, customer, on(dated), amount, status, at(updated), landed_at


def make_customer(
    customer_id, updated, name="Ann", email="ann@example.com", country="fr"
):
    return customer_id, name, email, country, at(updated), at(updated or "01-01")


def make_orders_df(spark, rows):
    return literal_table(spark, rows, RAW_ORDERS.columns)


def make_statuses_df(spark):
    return literal_table(spark, STATUSES, STATUS_LIST.columns)


def landing(spark, orders=(), customers=()):
    rows_by_source = {
        RAW_ORDERS: list(orders),
        RAW_CUSTOMERS: list(customers),
        STATUS_LIST: STATUSES,
    }
    return Landing(
        lambda source: literal_table(spark, rows_by_source[source], source.columns)
    )


def write_file(path: Path, table_name: str, rows) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(COLUMNS[table_name], row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, pa.schema(COLUMNS[table_name])), path)


def write_tables(folder: Path, tables) -> str:
    """Write every landing table as Parquet. Omitted tables are empty, except the status lookup."""
    tables = {"order_statuses": STATUSES, **tables}
    for name in COLUMNS:
        write_file(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def generate_edge_case_tables(seed=7):
    """Generate small tables with many nulls, ties, duplicates, date changes, late rows and hot keys."""
    rng = random.Random(seed)

    def pick(*values):
        return rng.choice(values)

    def skewed_key(upper_bound):
        return pick(
            1, pick(None, *range(2, upper_bound)), rng.randrange(2, upper_bound)
        )

    def random_timestamps():
        # Cover the DST gap: clocks in Paris skip from 02:00 to 03:00 on 31 March 2024.
        day = pick(
            "01-15", "03-31", "06-21", "06-25", "06-27", "06-28", "06-29", "06-30"
        )
        updated_at = at(
            f"{day} {pick('00:00', '02:10', '02:20', '02:30', '02:40', '23:59:59.5')}"
        )
        landed_at = updated_at + timedelta(hours=pick(-5, 0, 1, 1, 30, 100, 200))
        return (None if rng.random() < 0.05 else updated_at), landed_at

    dates = [None, date(2021, 7, 1), date(2023, 6, 30), date(2023, 7, 1)]
    dates += map(on, ["02-29", "04-01", "05-30", "05-31", "06-03", "06-28", "06-30"])
    amounts = [
        None,
        "",
        "tbd",
        "NaN",
        "12,50",
        "9" * 22,
        "0",
        "-7.005",
        " +0012.5 ",
        "1977E-2",
    ]
    amounts += [
        "8.125",
        "0.01",
        "33.33",
        "70.",
        ".5",
        "123456789012.34",
        "-999999999999.99",
    ]
    statuses = [
        None,
        "",
        " litige",
        "Litige ",
        "LIVRE\t",
        "validé",
        " valide ",
        "VALIDE",
    ]
    statuses += ["saisi", "En_Route", "livre", "LIVRE", "annule", "ANNULE "]
    emails = [
        None,
        "",
        "@",
        "a@",
        "@b",
        "nobody",
        "a@b@example.net",
        " None@Example.com ",
    ]
    emails += [f"user{i}@example.org" for i in range(60)]

    orders = [
        (
            skewed_key(200),
            skewed_key(45),
            pick(*dates),
            pick(*amounts),
            pick(*statuses),
            *random_timestamps(),
        )
        for _ in range(600)
    ]
    customers = [
        (
            skewed_key(40),
            pick(None, "", " chloé ", "Chloé", "O'Neil\t", "Борис"),
            pick(pick(*emails[:8]), pick(*emails)),
            pick(None, "", "fr", " FR ", "fr", "België"),
            *random_timestamps(),
        )
        for _ in range(120)
    ]
    events = [
        (
            rng.randrange(40),
            at(
                pick(
                    None,
                    "01-10",
                    "01-16 23:00",
                    "01-17",
                    "01-20 12:00",
                    "01-21",
                    "01-25",
                )
            ),
            skewed_key(5),
            pick(None, "view", "View", "view "),
            pick(None, float("nan"), -1.5, 2.0),
            pick(None, "", "{}"),
        )
        for _ in range(100)
    ]
    partition_dates = [None, *map(on, ["06-27", "06-28", "06-30"])]
    revenues = [None, *map(Decimal, ["0", "-40.10", "12.50", "33.33", "0.03"])]
    return {
        "raw_orders": orders + orders[:40],
        "raw_customers": customers + customers[:10],
        "events": events + events[:10],
        "baseline_orders": [
            (skewed_key(220), pick(*partition_dates)) for _ in range(200)
        ],
        "baseline_customers": [
            (skewed_key(42), pick(*partition_dates)) for _ in range(80)
        ],
        "baseline_sales": [
            (pick(on("03-05"), *dates[:-1]), pick(*revenues)) for _ in range(25)
        ],
        "baseline_loads": [
            (1, "raw_orders", at("06-30"), 640),
            (2, "raw_customers", at("06-30"), 9),
        ],
    }
