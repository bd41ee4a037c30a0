from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.builders import make_raw_df
from tillhouse.entities import ORDERS
from tillhouse.functions.arrays import array_median
from tillhouse.functions.csv_text import field_count, split_fields
from tillhouse.functions.parsing import MONEY_TYPE, parse
from tillhouse.plans.billing import bill_orders
from tillhouse.runtime import create_literal_df

PARSE_CASES = {
    "date": {
        " 2024-02-29 ": date(2024, 2, 29),
        "0001-01-01": date.min,
        **dict.fromkeys(
            [
                "2023-02-29",
                "2024-2-1",
                "2024/02/01",
                "2024-02-01T",
                "2024-02-01\n",
                "0000-01-01",
                "",
            ]
        ),
    },
    "int": {
        " -07 ": -7,
        "2147483647": 2**31 - 1,
        **dict.fromkeys(["2147483648", "3.0", "+3", "\t3", "٣", "-", None]),
    },
    MONEY_TYPE: {
        "423.90000000000003": Decimal("423.90"),
        "0.005": Decimal("0.01"),
        " -0.005 ": Decimal("-0.01"),
        "1.004" + "9" * 60: Decimal("1.00"),
        "9999999999999999.994": Decimal("9999999999999999.99"),
        **dict.fromkeys(
            ["9999999999999999.995", "1e3", ".5", "5.", "NaN", "1,5", "$4"]
        ),
    },
}


@pytest.mark.parametrize("data_type", PARSE_CASES)
def test_parses_only_well_formed_values(spark, data_type):
    text_df = create_literal_df(
        spark, [(text,) for text in PARSE_CASES[data_type]], "text string"
    )
    assert (
        dict(text_df.select("text", parse("text", data_type)).collect())
        == PARSE_CASES[data_type]
    )


def test_casting_adds_missing_columns_and_preserves_unknown_columns(spark):
    row = ORDERS.typed(
        create_literal_df(spark, [("9.5", "web")], "price string, channel string")
    ).first()
    assert (row.price, row.channel, row.quantity) == (Decimal("9.50"), "web", None)


def test_csv_lines_split_only_outside_quotes(spark):
    long_field = "x" * 50_000
    expected = {
        "a,b,": ["a", "b", ""],
        '"a,b","say ""hi"", ok",c': ["a,b", 'say "hi", ok', "c"],
        '27",x,32"': ['27"', "x", '32"'],
        f'"{long_field},",""': [f"{long_field},", ""],
    }
    lines_df = create_literal_df(spark, [(text,) for text in expected], "line string")
    split_df = lines_df.select(
        "line", split_fields(lines_df.line), field_count(lines_df.line)
    )
    assert {text: (fields, count) for text, fields, count in split_df.collect()} == {
        text: (fields, len(fields)) for text, fields in expected.items()
    }


def test_median_of_odd_and_even_length_arrays(spark):
    arrays_df = create_literal_df(
        spark, [([4],), ([9, 1, 2],), ([8, 1, 2, 5],)], "values array<int>"
    )
    assert [
        row[0] for row in arrays_df.select(array_median(F.col("values"))).collect()
    ] == [4, 2, 3.5]


def test_billing_rounds_half_cents_away_from_zero_and_assigns_unique_ids_to_duplicates(
    spark,
):
    order = {"quantity": "1", "price": "100.04"}
    refund = {"quantity": "-1", "price": "100.04"}
    sales = bill_orders(
        make_raw_df(spark, ORDERS, order, order, refund, {"price": "5"}), "0.125"
    ).collect()
    amounts = tuple(map(Decimal, ("100.04", "12.51", "8.75", "96.28")))
    assert [tuple(sale[3:]) for sale in sales] == [
        amounts,
        amounts,
        tuple(-amount for amount in amounts),
        (None,) * 4,
    ]
    assert len({sale.sale_id for sale in sales}) == 4


@pytest.mark.parametrize("rate", ["-0.01", "0.21", "0.1234567"])
def test_billing_rejects_invalid_discount_rate(spark, rate):
    with pytest.raises(ValueError, match="discount rate"):
        bill_orders(make_raw_df(spark, ORDERS), rate)
