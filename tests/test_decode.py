"""Tests for decoding records and CDC events. All messages, even corrupt ones, are synthetic."""

from datetime import datetime

import pytest

from millrace.operators.changelog import (
    to_changelog,
    compute_final_state,
    extract_keyed_effects,
)
from millrace.operators.conform import conform_to_schema
from millrace.operators.decode import (
    decode_changes,
    decode_records,
    find_rejected_changes,
    find_malformed_messages,
)
from millrace.schemas import (
    MEMBER_SCHEMA,
    MESSAGE_SCHEMA,
    MESSAGE_POSITION_SCHEMA,
    USER_SCHEMA,
)
from millrace.sinks.files import FileSink
from tests.support import (
    ParquetTestSource,
    change,
    make_df,
    make_message,
    make_messages_df,
    collect_sorted,
)

VALID_PAYLOADS = {
    '{"id":1,"username":"a"}': (1, "a"),
    ' \n{"username":" a\\n\\u00e9","extra":{"id":3},"id":2}\t': (2, " a\né"),
    "{}": (None, None),
    '{"ID":7,"Username":"a"}': (None, None),
    '{"id":"x","username":"b"}': (None, "b"),
    '{"id":" +5 ","username":7}': (5, "7"),
    '{"id":true,"username":false}': (None, "false"),
    '{"id":"","username":""}': (None, ""),
    '{"id":9007199254740993,"username":null}': (9007199254740993, None),
    '{"id":9223372036854775808}': (None, None),
    '{"id":1,"id":2}': (2, None),
}
INVALID_PAYLOADS = {
    None: "null_value",
    b'{"note":"v\xe9lk"}': "not_utf8",
    "": "blank",
    " \t\r\n": "blank",
    "junk": "not_object",
    "null": "not_object",
    '[{"id":10}]': "not_object",
    "﻿{}": "not_object",
    '{"id":8,': "malformed",
    " {'id':9}": "malformed",
    '{"id":1,}': "malformed",
    '{"id":01}': "malformed",
    '{"extra":NaN}': "malformed",
    '{"extra":"raw\ttab"}': "malformed",
    '{"extra":["\\x"]}': "malformed",
}
CHANGES = [
    change("r", after=(1, "ann", "a@mail.example")),
    change("c", after=(2, "bob")),
    change("u", (1, "ann", "a@mail.example"), (1, "anne")),
    change("d", (2, "bob")),
    None,
    change("c", after=(2, "bo")),
    change("c", after=(3, "cy")),
    change("u", (3, "cy"), (4, "cy")),
    change("u", after=(1, "lost")),
    change("t"),
    '{"op":',
    change("d", (9, "x")),
    change("c", after={"id": 5, "username": "eve"}),
    change("c", after={"id": 5, "username": "eve"}),
    change("c", after=(None, "nobody")),
    {"payload": change("c", after=(6, "wrapped"))},
]


def test_decodes_each_record_field_independently(spark):
    decoded = decode_records(
        make_messages_df(spark, [*VALID_PAYLOADS, *INVALID_PAYLOADS]), USER_SCHEMA
    )
    expected_rows = [
        (offset, *fields) for offset, fields in enumerate(VALID_PAYLOADS.values())
    ]
    assert collect_sorted(decoded, "msg_offset", "id", "username") == expected_rows


def test_malformed_messages_have_rejection_reason(spark):
    malformed = find_malformed_messages(
        make_messages_df(spark, [*INVALID_PAYLOADS, *VALID_PAYLOADS])
    )
    assert collect_sorted(malformed, "msg_offset", "reason") == list(
        enumerate(INVALID_PAYLOADS.values())
    )


def test_timestamps_accept_only_sql_format(spark):
    cases = {
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
        "2024-01-01 00:00:00.123999999": datetime(2024, 1, 1, 0, 0, 0, 123000),
        "2024-01-01 00:00:00.1234567890": None,
        "2024-01-01 00:00:00\n": None,
        "2024-01-01T00:00:00": None,
        "2024-01-01": None,
        "2023-02-29 00:00:00": None,
        "2024-01-01 24:00:00": None,
        1704067200000: None,
    }
    decoded = decode_records(
        make_messages_df(spark, [{"created_at": text} for text in cases]), USER_SCHEMA
    )
    assert collect_sorted(decoded, "msg_offset", "created_at") == list(
        enumerate(cases.values())
    )


def test_double_boolean_and_nested_types_are_parsed_leniently(spark):
    schema = "price double, paid boolean, tags array<string>, buyer struct<id: int>"
    values = [
        {"price": "1.5", "paid": True, "tags": ["a"], "buyer": {"id": "2"}},
        {"price": "much", "paid": False, "tags": 3, "buyer": "me"},
    ]
    decoded = decode_records(make_messages_df(spark, values), schema).orderBy(
        "msg_offset"
    )
    actual_rows = [
        tuple(row)
        for row in decoded.select("price", "paid", "tags", "buyer.id").collect()
    ]
    assert actual_rows == [(1.5, True, ["a"], 2), (None, False, None, None)]


def test_streaming_decode_matches_batch(spark, run, tmp_path):
    rows = [
        make_message(offset, value)
        for offset, value in enumerate([*VALID_PAYLOADS, *INVALID_PAYLOADS])
    ]
    source = ParquetTestSource(spark, tmp_path)
    source.deliver(rows)
    sink = FileSink(spark, run.path("out"), f"{MESSAGE_POSITION_SCHEMA}, {USER_SCHEMA}")
    sink.start(decode_records(source.stream(), USER_SCHEMA), run).awaitTermination()
    batch_df = decode_records(make_df(spark, rows, MESSAGE_SCHEMA), USER_SCHEMA)
    assert collect_sorted(sink.read(), *batch_df.columns) == collect_sorted(batch_df)


def test_changelog_expands_changes_into_row_images(spark):
    changelog = to_changelog(
        decode_changes(make_messages_df(spark, CHANGES), MEMBER_SCHEMA)
    )
    assert collect_sorted(changelog, "msg_offset", "image_no", "row_kind", "id") == [
        (0, 0, "+I", 1),
        (1, 0, "+I", 2),
        (2, 0, "-U", 1),
        (2, 1, "+U", 1),
        (3, 0, "-D", 2),
        (5, 0, "+I", 2),
        (6, 0, "+I", 3),
        (7, 0, "-U", 3),
        (7, 1, "+U", 4),
        (11, 0, "-D", 9),
        (12, 0, "+I", 5),
        (13, 0, "+I", 5),
        (14, 0, "+I", None),
    ]


def test_final_state_uses_latest_row_image_per_key(spark):
    state = compute_final_state(
        extract_keyed_effects(
            decode_changes(make_messages_df(spark, CHANGES), MEMBER_SCHEMA)
        )
    )
    expected_rows = [
        (1, "anne", None),
        (2, "bo", None),
        (4, "cy", None),
        (5, None, None),
    ]
    assert collect_sorted(state, "id", "name", "email") == expected_rows


def test_final_state_supports_composite_keys(spark):
    values = [change("c", after=(1, "a")), change("c", after=(1, "b"))]
    values.append(change("u", (1, "a"), (1, "c")))
    keys = ["id", "name"]
    effects = extract_keyed_effects(
        decode_changes(make_messages_df(spark, values), MEMBER_SCHEMA), keys
    )
    assert collect_sorted(compute_final_state(effects, keys), *keys) == [
        (1, "b"),
        (1, "c"),
    ]


def test_invalid_changes_have_rejection_reason(spark):
    rejected = find_rejected_changes(make_messages_df(spark, CHANGES), MEMBER_SCHEMA)
    assert collect_sorted(rejected, "msg_offset", "reason") == [
        (4, "tombstone"),
        (8, "missing_image"),
        (9, "unknown_op"),
        (10, "unreadable"),
        (14, "null_key"),
        (15, "unknown_op"),
    ]


def test_malformed_optional_fields_do_not_reject_change(spark):
    value = change("c", "oops", (1, "ann"), source=["shop"], ts_ms="12")
    decoded = decode_changes(make_messages_df(spark, [value]), MEMBER_SCHEMA)
    assert collect_sorted(decoded, "after.name", "source_db", "ts_ms") == [
        ("ann", None, 12)
    ]


def test_rejects_row_fields_that_collide_with_changelog_columns(spark):
    with pytest.raises(ValueError, match="row_kind"):
        to_changelog(
            decode_changes(make_messages_df(spark, []), "id bigint, row_kind string")
        )


def test_conform_maps_columns_by_position_and_casts(spark):
    rows = [
        ("1", "2024-01-02"),
        ("x", "2024-01-02T03:04:05.678999Z"),
        ("3", "2024-01-02 soon"),
    ]
    conformed = conform_to_schema(
        make_df(spark, rows, "at string, id string"), "id bigint, at timestamp_ntz"
    )
    assert collect_sorted(conformed) == [
        (None, datetime(2024, 1, 2, 3, 4, 5, 678000)),
        (1, datetime(2024, 1, 2)),
        (3, None),
    ]


def test_conform_rejects_column_count_mismatch(spark):
    with pytest.raises(ValueError, match="1 columns"):
        conform_to_schema(spark.range(1), USER_SCHEMA)
