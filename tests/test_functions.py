"""Edge-case tests for column expressions."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from dockhand.exchange.cleaning import decrypt_column
from dockhand.functions import numbers, secrets, text, times
from tests.support import parse_timestamp, to_sorted_rows

# Dummy key used only in tests.
KEY = "fedcba9876543210"


@pytest.fixture
def apply(table):
    """Return a helper that applies a column expression to a list of values, preserving order."""

    def evaluate(column_fn, values, data_type="string"):
        df = table(f"value {data_type}", *((value,) for value in values))
        return [row[0] for row in df.select(column_fn("value")).collect()]

    return evaluate


def test_newlines_are_replaced_deleted_or_kept(apply):
    values = ["a\r\nb", " a\n", "", None]
    assert apply(text.newlines_to_space, values) == ["a  b", " a ", "", None]
    assert apply(text.newlines_delete, values) == ["ab", " a", "", None]
    assert apply(text.newlines_keep, values) == values
    assert apply(lambda value: text.newlines_keep(value, "\\"), values[:1]) == [
        "a\\\r\\\nb"
    ]


def test_only_exact_null_token_becomes_null(apply):
    unchanged = ["NULL", " null", "nullable", ""]
    assert apply(text.without_null_token, ["null", *unchanged]) == [None, *unchanged]


def test_each_maximal_invalid_utf8_sequence_becomes_one_replacement_character(apply):
    # Intentionally malformed: an invalid byte, a truncated character, a surrogate and an overlong form.
    values = [b"a\xffb", b"\xe2\x82", b"\xed\xa0\x80", b"\xc0\xaf", "é📦".encode()]
    expected = [value.decode(errors="replace") for value in values]
    assert apply(text.repair_utf8, values, "binary") == expected


def test_code_label_and_person_name_handle_nulls(table):
    df = table("a string, b string", ("07", "Rent"), ("07", None), (None, None))
    assert df.select(
        text.code_label("a", "b"),
        text.code_label("a", "b", null_as_empty=True),
        text.person_name("a", "b"),
        text.person_name("a", "b", ""),
    ).collect() == [
        ("07 Rent", "07 Rent", "07 Rent", "07Rent"),
        (None, "07 ", "07", "07"),
        (None, " ", "", ""),
    ]


def test_ascii_case_conversion_preserves_non_ascii_letters(apply):
    assert apply(text.ascii_upper, ["loadſtart é"]) == ["LOADſTART é"]
    assert apply(text.ascii_lower, ["ERROR É"]) == ["error É"]


def test_float_ids_are_formatted_as_integers(apply):
    assert apply(numbers.id_to_text, [1.0, 12345678.0, None], "double") == [
        "1",
        "12345678",
        None,
    ]


def test_float_formatted_ids_are_parsed_without_precision_loss(apply):
    valid_ids = {
        "4.0": 4,
        "1.0000012E7": 10000012,
        "9.007199254740993E15": 9007199254740993,
        "400e-2": 4,
        "0.0": 0,
        "12": 12,
    }
    assert apply(numbers.float_text_to_id, list(valid_ids)) == list(valid_ids.values())
    invalid_ids = [
        "4.5",
        "4." + "0" * 40 + "1",
        "1E-1",
        "1E19",
        "1E99999999999",
        "",
        ".",
        "NaN",
        "4.0 ",
    ]
    assert apply(numbers.float_text_to_id, invalid_ids) == [None] * len(invalid_ids)


def test_numbers_are_parsed_strictly(apply):
    integers = ["007", "-1", " 1", "1\n", "1.0", "", "9" * 19, "٣"]
    assert apply(numbers.digits_to_integer, integers) == [7] + [None] * 7
    doubles = ["-1.5e3", ".5", "1.", "1d", "NaN", "Infinity", "1e999", "0x1p3", "1,5"]
    assert apply(numbers.text_to_double, doubles) == [-1500.0, 0.5, 1.0] + [None] * 6


def test_money_rounds_half_away_from_zero(apply):
    assert apply(numbers.money, [0.125, -0.125], "double") == [
        Decimal("0.13"),
        Decimal("-0.13"),
    ]


def test_parses_only_valid_timestamps_in_exact_format(apply):
    invalid = [
        "2023-02-29 00:00:00",
        "2024-01-01 24:00:00",
        "2024-01-01 00:00:60",
        "2024-01-01",
    ]
    invalid += ["2024-01-01 00:00:00.5", "2024-01-01T00:00:00", "0000-01-01 00:00:00"]
    leap_day = "2024-02-29 23:59:59"
    assert (
        apply(times.text_to_timestamp, [leap_day, *invalid])
        == [parse_timestamp(leap_day)] + [None] * 7
    )


def test_timestamp_functions_ignore_session_time_zone(apply, configure):
    configure({"spark.sql.session.timeZone": "America/New_York"})
    dst_gap_values = [parse_timestamp("2024-03-10 02:30:02.9")]
    start = times.timestamp_ntz_literal(parse_timestamp("2024-03-10 01:30:02"))

    def evaluate_in_dst_gap(column_fn):
        return apply(column_fn, dst_gap_values, "timestamp_ntz")[0]

    assert evaluate_in_dst_gap(times.timestamp_to_text) == "2024-03-10 02:30:02"
    assert evaluate_in_dst_gap(times.whole_seconds) == parse_timestamp(
        "2024-03-10 02:30:02"
    )
    assert evaluate_in_dst_gap(times.month_of) == date(2024, 3, 1)
    assert evaluate_in_dst_gap(lambda end: times.seconds_between(start, end)) == 3600


def test_fractional_seconds_are_truncated_in_any_year(apply):
    timestamps = ["1500-03-01 00:00:00", "1969-12-31 23:59:59", "9999-12-31 23:59:59"]
    fractions = ["", ".000001", ".999999"]
    values = [
        parse_timestamp(ts + fraction) for ts in timestamps for fraction in fractions
    ]
    expected = [parse_timestamp(ts) for ts in timestamps for _ in fractions]
    assert apply(times.whole_seconds, [*values, None], "timestamp_ntz") == [
        *expected,
        None,
    ]


def test_masking_hides_only_access_keys_and_is_idempotent(apply):
    # The keys are fake.
    statement = "'aws_access_key_id=FAKE1;secret_access_key=f/2+x' access_key_id= ACCESS_KEY_ID=a"
    masked = (
        "'aws_access_key_id=***;secret_access_key=***' access_key_id= ACCESS_KEY_ID=a"
    )
    assert apply(secrets.mask_access_keys, [statement, masked]) == [masked, masked]
    assert secrets.redact_credentials(statement) == masked


def test_redact_credentials_masks_connection_passwords():
    # The URL and passwords are fake.
    message = "jdbc:x://ann:hunter2@db.test/erp?Password=hunter2&ssl=true refused"
    expected = "jdbc:x://ann:***@db.test/erp?Password=***&ssl=true refused"
    assert secrets.redact_credentials(message) == expected


def test_decryption_restores_plaintext_and_flags_invalid_values(spark, table, apply):
    def encrypt_values(plaintexts, padding="PKCS"):
        key = F.lit(KEY.encode())

        def encrypt(value):
            with_iv = F.hex(
                F.aes_encrypt(value, key, F.lit("CBC"), F.lit(padding), key)
            )
            return F.substr(with_iv, F.lit(33))

        return apply(encrypt, plaintexts, "binary")

    short, empty, long, non_utf8 = encrypt_values(
        [b"0071", b"", "倉庫".encode() * 40, b"\xff"]
    )
    # Intentionally corrupted: truncated, not hex, or missing the padding block.
    invalid = [non_utf8, short[:-2], short[1:], "zz" * 16, "", short + "\n", long[:-32]]
    values = [short.lower(), empty, long, None, *invalid]
    vendors_df = table("vendor_id bigint, accountnumber_enc string", *enumerate(values))
    result_df = decrypt_column(spark, {"vendor_master": vendors_df}, KEY)
    assert [row[1:] for row in to_sorted_rows(result_df)] == [
        ("0071", "ok"),
        ("", "ok"),
        ("倉庫" * 40, "ok"),
        (None, "missing"),
        *[(None, "invalid")] * len(invalid),
    ]


def test_known_ciphertext_decrypts_with_sample_key(spark, table):
    ciphertext = "30E7CBB71CD9D18812E3EE5C3F294563"
    vendors_df = table("vendor_id bigint, accountnumber_enc string", (1, ciphertext))
    assert to_sorted_rows(decrypt_column(spark, {"vendor_master": vendors_df})) == [
        (1, "hello", "ok")
    ]


def test_key_is_not_exposed_in_query_plans(spark, sample, capsys):
    decrypt_column(spark, sample, KEY).explain(extended=True)
    plans = capsys.readouterr().out
    assert "aesDecrypt" in plans
    assert KEY not in plans and KEY.encode().hex() not in plans.lower()


def test_rejects_invalid_key_length_without_exposing_key(spark):
    with pytest.raises(ValueError) as exc_info:
        secrets.secret_key(spark, "made-up")
    assert "made-up" not in str(exc_info.value)
