"""Tests for duplicate vendor detection by fuzzy name matching and shared identifiers."""

import random
import string
from itertools import combinations

import duckdb
from pyspark.sql import functions as F

from dockhand.definitions import read_definition
from dockhand.operators.similarity import generate_deletion_keys
from dockhand.quality.duplicates import (
    VENDORS_PER_BLOCK,
    MAX_VENDORS_PER_IDENTIFIER,
    duplicate_vendor_groups,
    similar_vendor_names,
)
from tests.support import assert_same_table, to_sorted_rows


def add_typos(name: str, rng: random.Random) -> str:
    for _ in range(rng.randrange(4)):
        position = rng.choice([0, len(name) - 1, len(name), rng.randrange(len(name))])
        inserted = rng.choice(["", rng.choice(string.ascii_lowercase + string.digits)])
        name = name[:position] + inserted + name[position + rng.randrange(2) :]
    return name


def test_finds_all_similar_pairs_across_name_lengths(spark, table):
    rng = random.Random(5)
    names = [None, "", "Short Co", "short co"]
    for length in (10, 11, 19, 20, 21, 30, 47, 48, 50, 70, 1500):
        for alphabet in ("ab", string.ascii_letters + string.digits):
            name = "".join(rng.choices(alphabet, k=length))
            names += [name, f" {name.swapcase()}."] + [
                add_typos(name, rng) for _ in range(8)
            ]
    rng.shuffle(names)
    vendors_df = table("vendor_id bigint, name string", *enumerate(names))
    with duckdb.connect() as connection:
        connection.register("vendor_master", vendors_df.toArrow())
        expected = connection.sql(
            read_definition("similar_vendor_names")
        ).to_arrow_table()
    assert set(expected["distance"].to_pylist()) == {0, 1, 2}
    assert_same_table(
        similar_vendor_names(spark, {"vendor_master": vendors_df}).toArrow(), expected
    )


def test_long_common_prefix_produces_few_keys_and_candidate_pairs(table):
    rng = random.Random(1)
    suffixes = {"".join(rng.choices(string.ascii_lowercase, k=7)) for _ in range(8000)}
    rows = ((n, "kelvarpapermill" * 4 + suffix, 2) for n, suffix in enumerate(suffixes))
    key_counts_df = (
        generate_deletion_keys(table("id bigint, text string, edits int", *rows))
        .groupBy("key")
        .count()
    )
    num_keys, num_candidates = key_counts_df.agg(
        F.sum("count"), F.sum(F.expr("count * (count - 1) / 2"))
    ).first()
    assert num_keys < 30 * 8000 and num_candidates < 8000


def test_frequent_name_yields_each_pair_exactly_once(spark, table):
    vendors_per_name = 2 * VENDORS_PER_BLOCK + 1
    names = ["Kelvar Paper Mill"] * vendors_per_name + [
        "Kelvar Paper Mills"
    ] * vendors_per_name
    vendors_df = table("vendor_id bigint, name string", *enumerate(names))
    expected = [
        (a, b, int(names[a] != names[b])) for a, b in combinations(range(len(names)), 2)
    ]
    assert (
        to_sorted_rows(similar_vendor_names(spark, {"vendor_master": vendors_df}))
        == expected
    )


def test_ignores_identifier_shared_by_too_many_vendors(spark, table):
    # The identifiers are fake. Equal digits in different identifier types must not match either.
    shared_tax_id_rows = [
        (n, "1234567", None, None) for n in range(MAX_VENDORS_PER_IDENTIFIER)
    ]
    shared_phone_rows = [
        (100 + n, None, "000-0000", None) for n in range(MAX_VENDORS_PER_IDENTIFIER + 1)
    ]
    cross_type_row = (999, None, "123 4567", None)
    schema = "vendor_id bigint, taxidnum string, phone string, email string"
    vendors_df = table(schema, *shared_tax_id_rows, *shared_phone_rows, cross_type_row)
    groups_df = duplicate_vendor_groups(spark, {"vendor_master": vendors_df})
    singletons = [(row[0], row[0], 1) for row in [*shared_phone_rows, cross_type_row]]
    assert (
        to_sorted_rows(groups_df)
        == [(row[0], 0, MAX_VENDORS_PER_IDENTIFIER) for row in shared_tax_id_rows]
        + singletons
    )
