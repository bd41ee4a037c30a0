"""Sample data and helpers for building small test inputs."""

from datetime import date
from pathlib import Path
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

from tillhouse.entities import Entity
from tillhouse.runtime import create_literal_df
from tillhouse.sources.landing import LandingZone

# Covers a duplicate id, a null id, a null name, a quoted comma and escaped quotes.
CUSTOMERS_CSV = """customer_id,name,email,country,signup_date
1001,Ana Silva,ana@example.com,Portugal,2024-01-02
1002,Bo Chen,bo@example.com,"Korea, Republic of",2024-01-05
1002,Cy Diaz,cy@example.com,Chile,2024-02-01
,No Key,nokey@example.com,Peru,2024-01-07
1003,,anon@example.com,Kenya,2024-01-09
1004,"Di ""DJ"" Roy",di@example.com,India,2024-01-11
"""

# o2 is cancelled, o3 fans out in the customer join, o4 has an unknown customer, o6 has no sale, o7 has no customer.
ORDERS_CSV = """order_id,customer_id,order_date,product,quantity,price,order_status
o1,1001,2024-03-01,Laptop,2,1000.0,DELIVERED
o2,1001,2024-03-11,Phone,1,500.5,CANCELLED
o3,1002,2024-03-01,Phone,3,200.0,SHIPPED
o4,9999,2024-03-11,Tablet,1,300.0,PLACED
o5,1003,2024-03-05,Laptop,1,100.25,PLACED
o6,1004,2024-03-05,Monitor,1,150.0,PLACED
o7,,2024-03-05,Headphones,1,120.0,PLACED
"""

# s2 has a null discount, s6 has a duplicate order_id, s8 has no matching order.
SALES_CSV = """sale_id,order_id,sale_date,total_amount,discount,tax,final_amount
s1,o1,2024-03-01,2000.0,200.0,180.0,1980.0
s2,o2,2024-03-11,500.5,,50.05,550.55
s3,o3,2024-03-01,600.0,60.0,54.0,594.0
s4,o4,2024-03-11,300.0,0.0,30.0,330.0
s5,o5,2024-03-05,100.25,10.0,9.03,99.28
s6,o1,2024-03-01,2000.0,100.0,190.0,2090.0
s7,o7,2024-03-05,120.0,12.0,10.8,118.8
s8,o404,2024-03-20,50.0,5.0,4.5,49.5
"""


def local(uri: str) -> Path:
    return Path(urlparse(uri).path)


def write_landing_file(
    zone: LandingZone, table: str, load_date: date | str, text: str, name: str = "a.csv"
) -> None:
    path = local(zone.folder(table, load_date)) / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text, encoding="utf-8")


def write_daily_files(
    zone: LandingZone, load_date: date, **overrides: str | None
) -> None:
    """Write the three sample CSVs to the landing zone. An override replaces a table's content; None skips it."""
    for table, text in (
        {"customers": CUSTOMERS_CSV, "orders": ORDERS_CSV, "sales": SALES_CSV}
        | overrides
    ).items():
        if text is not None:
            write_landing_file(zone, table, load_date, text)


def make_raw_df(spark: SparkSession, entity: Entity, *rows: dict) -> DataFrame:
    """Build a DataFrame with the entity's raw schema from dicts. Omitted entity columns are null."""
    columns = [*entity.columns, "load_date", "source_file"]
    records = (
        {"load_date": date(2024, 1, 1), "source_file": "a.csv"} | row for row in rows
    )
    return create_literal_df(
        spark,
        [tuple(row.get(name) for name in columns) for row in records],
        entity.raw_schema,
    )
