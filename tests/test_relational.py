"""Projections, filters, joins and user SQL."""

from datetime import date

import pytest
from pyspark.errors import ParseException

from dockhand.operators import joins, projection
from dockhand.operators.filters import MIN_TIMESTAMP, equal_to, is_root, modified_since
from dockhand.operators.projection import ConstantColumn, ColumnRole, RolesByType
from dockhand.operators.sql import query
from dockhand.operators.versions import get_earliest_records, get_latest_records
from tests.support import parse_timestamp, to_sorted_rows


def test_normalize_applies_roles_by_type_to_wide_table(table):
    note_columns = [f"note_{i}" for i in range(200)]
    schema = (
        "vendor_id double, customer_id string, method_id bigint, due date, rate double"
    )
    df = table(
        schema + "".join(f", {name} string" for name in note_columns),
        (7.0, "a\nb", 3, date(2024, 5, 1), 1.5, *["x\r\ny"] * 200),
    )
    normalized_df = projection.normalize(
        df, RolesByType(ColumnRole.UNBROKEN, {"method_id": ColumnRole.AS_IS})
    )
    assert normalized_df.columns == df.columns
    assert to_sorted_rows(normalized_df) == [
        ("7", "ab", 3, "2024-05-01 00:00:00", 1.5, *["xy"] * 200)
    ]


def test_run_id_replaces_existing_column_and_comes_first(table):
    df = table("a int, `b.c` int, run_id int", (1, 2, 3))
    assert projection.with_run_id(df, 9).first().asDict() == {
        "run_id": 9,
        "a": 1,
        "b.c": 2,
    }
    reordered_df = projection.with_run_id(projection.move_first_column_to_end(df), 9)
    assert reordered_df.columns == ["run_id", "b.c", "a"]


def test_constants_are_inserted_at_given_positions(table):
    df = table("a int, b int", (1, 2))
    constants = [
        ConstantColumn("z", "end"),
        ConstantColumn("x", 0, 0),
        ConstantColumn("y", True, 2),
    ]
    assert to_sorted_rows(projection.insert_constants(df, constants)) == [
        (0, 1, True, 2, "end")
    ]
    with pytest.raises(ValueError, match="no position 3"):
        projection.insert_constants(df, [ConstantColumn("x", 0, 3)])


def test_conform_to_schema_fills_missing_and_rejects_unknown_columns(table):
    df = table("b int", (1,))
    conformed_df = projection.conform_to_schema(df, "a string, b bigint")
    assert conformed_df.dtypes == [("a", "string"), ("b", "bigint")]
    assert to_sorted_rows(conformed_df) == [(None, 1)]
    with pytest.raises(ValueError, match="no columns named"):
        projection.conform_to_schema(df, "a string")


def test_union_all_keeps_duplicates_and_fills_missing_columns_with_nulls(table):
    left_df = table("a int", (1,))
    right_df = table("b int, a int", (2, 1))
    assert to_sorted_rows(projection.union_all([left_df, left_df, right_df])) == [
        (1, None),
        (1, None),
        (1, 2),
    ]


def test_modified_since_drops_nulls_and_supports_exclusive_bound(table):
    timestamps = [
        None,
        parse_timestamp("1899-12-31"),
        MIN_TIMESTAMP,
        parse_timestamp("1900-01-01 00:00:00.000001"),
    ]
    df = table("id int, date_last_modified timestamp_ntz", *enumerate(timestamps))
    assert to_sorted_rows(df.where(modified_since()), "id") == [(2,), (3,)]
    assert to_sorted_rows(df.where(modified_since(inclusive=False)), "id") == [(3,)]


def test_zero_parent_marks_root_only_when_enabled(table):
    df = table("id int, parent int", (1, None), (2, 0), (3, 1))
    assert to_sorted_rows(df.where(is_root("parent")), "id") == [(1,)]
    assert to_sorted_rows(df.where(is_root("parent", zero_is_root=True)), "id") == [
        (1,),
        (2,),
    ]


def test_null_and_unmatched_keys_for_each_join_type(table):
    df = table("id int, key int", (1, 10), (2, 99), (3, None))
    lookup_df = table("key int, name string", (10, "ten"), (None, "nobody"))
    columns = {"label": "name"}
    left_joined_df = joins.lookup(df, "key", lookup_df, "key", columns)
    assert to_sorted_rows(left_joined_df) == [
        (1, 10, "ten"),
        (2, 99, None),
        (3, None, None),
    ]
    assert to_sorted_rows(
        joins.lookup(df, "key", lookup_df, "key", columns, required=True)
    ) == [(1, 10, "ten")]
    assert to_sorted_rows(joins.anti_join(df, "key", lookup_df, "key")) == [
        (2, 99),
        (3, None),
    ]
    assert to_sorted_rows(
        joins.semi_join(df, "key", lookup_df.union(lookup_df), "key")
    ) == [(1, 10)]


def test_self_join_lookup_with_multiple_roles(table):
    people_df = table(
        "id int, boss int, peer int, name string", (1, None, 2, "a"), (2, 1, 9, "b")
    )
    roles = {"boss_name": "boss", "peer_name": "peer"}
    joined_df = joins.lookup_roles(people_df, roles, people_df, "id", "name")
    assert to_sorted_rows(joined_df, "id", *roles) == [(1, None, "b"), (2, "a", None)]
    with_parent_df = joins.with_parent(people_df, "id", "boss", {"boss_name": "name"})
    assert to_sorted_rows(with_parent_df, "id", "boss_name") == [(1, None), (2, "a")]


def test_duplicate_mapping_rows_fan_out_owner_join(table):
    items_df = table("item int", (1,), (2,), (3,))
    mapping_df = table("item int, owner int", (1, 7), (1, 7), (2, 8), (3, None))
    owners_df = table("owner int, name string", (7, "South"), (8, "SOUTH"))
    joined_df = joins.join_to_selected_owners(
        items_df, "item", mapping_df, owners_df, "owner", equal_to(name="South")
    )
    assert to_sorted_rows(joined_df) == [(1,), (1,)]


def test_deduplication_preserves_nulls_in_selected_record(table):
    df = table(
        "seen int, id int, value string", (1, 7, "old"), (2, 7, None), (2, 7, None)
    )
    assert to_sorted_rows(get_latest_records(df, ["id"], "seen")) == [(2, 7, None)]
    assert to_sorted_rows(get_earliest_records(df, ["id"], "seen")) == [(1, 7, "old")]


def test_user_sql_binds_tables_and_parameters_without_leaking_temp_views(spark, table):
    since = parse_timestamp("2024-01-01")
    df = table(
        "code string, seen timestamp_ntz",
        ("12", since),
        ("1", since),
        ("34", MIN_TIMESTAMP),
    )
    sql = """
        WITH recent AS (SELECT * FROM codes WHERE seen >= :since)
        SELECT code, :label FROM recent WHERE code RLIKE '^[0-9]{2}$' -- two digits
        ;
    """
    result = query(spark, sql, {"codes": df}, since=since, label="it's")
    assert result.collect() == [("12", "it's")]
    assert not spark.catalog.tableExists("codes")


def test_user_sql_rejects_non_query_statements(spark):
    with pytest.raises(ParseException):
        query(spark, "DROP TABLE IF EXISTS vendors", {})
