"""Tests comparing account matching with brute force on synthetic names and email addresses."""

import random

import pytest

from tests.builders import make_raw_df
from tillhouse.entities import CUSTOMERS
from tillhouse.reports import identity


def one_edit_apart(left: str, right: str) -> bool:
    while left and right and left[0] == right[0]:
        left, right = left[1:], right[1:]
    return left[1:] == right[1:] or left[1:] == right or left == right[1:]


@pytest.mark.parametrize("block", [1, 3, 64])
def test_near_duplicates_are_counted_exactly_once_across_block_boundaries(
    spark, monkeypatch, block
):
    monkeypatch.setattr(identity, "_BLOCK", block)
    rng = random.Random(block)
    names = ["".join(rng.choices("AAB😀", k=rng.randint(1, 7))) for _ in range(150)]
    long_name = "".join(rng.choices("AAB", k=128))
    for position in (0, 62, 63, 64, 65, 127, 128):
        names += [
            long_name[:position] + typo + long_name[position + skip :]
            for typo, skip in (("A", 0), ("C", 1), ("", 1))
        ]

    customers = (
        {"customer_id": customer_id, "name": name, "country": "Peru"}
        for customer_id, name in enumerate(names)
    )
    expected = {}
    for customer_id, name in enumerate(names):
        if matches := [
            other_id
            for other_id, other_name in enumerate(names)
            if other_id != customer_id and one_edit_apart(name, other_name)
        ]:
            expected[customer_id] = [len(matches), names.count(name) - 1, min(matches)]
    actual = identity.find_near_duplicates(
        make_raw_df(spark, CUSTOMERS, *customers)
    ).collect()
    assert {customer_id: counts for customer_id, *counts in actual} == expected


def test_shared_emails_link_accounts_transitively(spark, as_if_large):
    linked_customers = [
        {"customer_id": n, "email": f"{n + offset}@shop.example"}
        for n in range(5, 105)
        for offset in (0, 1)
    ]
    invalid_email_customers = [{"customer_id": n, "email": "n/a"} for n in (1, 2)]
    groups = identity.resolve_identity_groups(
        make_raw_df(spark, CUSTOMERS, *linked_customers, *invalid_email_customers)
    ).collect()
    assert sorted(map(tuple, groups)) == [
        (1, 1, 1),
        (2, 2, 1),
        *((n, 5, 100) for n in range(5, 105)),
    ]
