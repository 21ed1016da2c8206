"""Accounts of one person among many, on made-up people."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from gatelog.operators import linkage
from gatelog.schema import ACCOUNTS


def _accounts(spark, people):
    """Account rows with the given (user_id, first, last, phone, address, postal code, city, country)."""
    schema = "user_id long, first_name string, last_name string, phone_number string, address string, " \
             "postal_code string, city string, country string"
    rows = spark.createDataFrame(people, schema)
    return rows.select(*[F.col(f.name) if f.name in rows.columns else F.lit(None).cast(f.dataType).alias(f.name)
                         for f in ACCOUNTS])


@pytest.fixture(scope="module")
def people():
    rng = random.Random(8)
    word = lambda: "".join(rng.choices("abdeiklmnorstu", k=7)).title()
    firsts, lasts, cities = ([word() for _ in range(n)] for n in (40, 200, 5))
    return [(i, rng.choice(firsts), rng.choice(lasts), f"+99 {rng.randrange(10**8)}", f"{word()} {i}",
             f"{rng.randrange(10**5):05d}", rng.choice(cities), "Norway") for i in range(600)]


def test_finds_the_same_person_and_nobody_else(spark, people):
    i, first, last, phone, address, code, city, country = people[7]
    more = [(1000, last.upper(), f" {first}", phone, None, None, None, country),
            (1001, first, last[1:], None, address.lower(), f"{code[:3]} {code[3:]}", city, None),
            # Another person at the same address, and one without anything to compare.
            (1002, "Zyx", "Wvut", "+99 1", address, code, city, country), (1003, *[None] * 7)]
    found = linkage.probable_same_person(_accounts(spark, people + more)).collect()
    assert {(r.user_a, r.user_b) for r in found} == {(7, 1000), (7, 1001)}
    assert all(0.5 <= r.match_probability <= 1 for r in found)


def test_values_shared_by_a_crowd_are_no_sign(spark, people):
    # A third of all accounts carry one phone number; two of them have one name as well.
    crowd = [(2000 + i, f"First{i // 2 if i < 2 else i}", "Same" if i < 2 else f"Last{i}", "+99 0", None, None, None, "Norway")
             for i in range(300)]
    accounts = _accounts(spark, people + crowd)
    pairs = linkage.candidate_pairs(linkage._folded(accounts), crowd=20)
    assert pairs.where("a >= 2000").collect() == [(2000, 2001)]


def test_no_accounts(spark):
    assert linkage.probable_same_person(_accounts(spark, [(1, *["x"] * 7)]).limit(0)).count() == 0
