"""Decoding, merging and auditing the change feed. Broken messages are made up for the tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.shops import (
    at,
    delete,
    make_df,
    upsert_message,
    message,
    collect_sorted_rows,
)
from tillmart.cdc.audits import audit_offsets
from tillmart.cdc.history import build_order_history, orders_as_of
from tillmart.cdc.messages import ORDERS_TOPIC, parse_changes, decode
from tillmart.sources.schemas import ORDER_CHANGES, ORDERS

MESSAGE_KEY = '{"id":7}'
ORDER_TIME = "2024-01-20 12:00"


def make_message_value(extra_fields: str = "", time: object = 0) -> str:
    return f'{{"id":7,"user_id":3,"order_timestamp":{time}{extra_fields}}}'


def make_feed_df(spark, rows):
    return make_df(spark, ORDER_CHANGES, rows)


def test_invalid_messages_get_first_matching_rejection_reason(spark):
    cases = [
        (MESSAGE_KEY, None, None),
        (MESSAGE_KEY, make_message_value(), None),
        (MESSAGE_KEY, make_message_value(time=2**63 - 1), None),
        (MESSAGE_KEY, make_message_value(time=-(2**63)), None),
        (None, None, "bad_key"),
        ('{"id":"7"}', "cut off", "bad_key"),
        (MESSAGE_KEY, "", "bad_json"),
        (MESSAGE_KEY, "null", "bad_json"),
        (MESSAGE_KEY, make_message_value()[:-1], "bad_json"),
        (MESSAGE_KEY, make_message_value() + " tail", "bad_json"),
        (MESSAGE_KEY, f"[{make_message_value()}]", "bad_json"),
        (MESSAGE_KEY, "{}", "bad_field"),
        (MESSAGE_KEY, f'{{"after":{make_message_value()}}}', "bad_field"),
        (MESSAGE_KEY, make_message_value(time='"1706000000000000"'), "bad_field"),
        (MESSAGE_KEY, make_message_value(time=1.5), "bad_field"),
        (MESSAGE_KEY, make_message_value(time=2**63), "bad_field"),
        ('{"id":8}', make_message_value(time="null"), "bad_field"),
        ('{"id":8}', make_message_value(), "id_mismatch"),
    ]
    decoded_df = decode(
        make_feed_df(spark, [message(n, *case[:2]) for n, case in enumerate(cases)])
    )
    actual = collect_sorted_rows(
        decoded_df, "msg_offset", "reason", F.col("order_timestamp").cast("string")
    )
    assert [reason for _, reason, _ in actual] == [reason for *_, reason in cases]


def test_city_is_decoded_without_normalization(spark):
    cities = {r'" Ё\"x "': ' Ё"x ', '""': "", "null": None, r'"1\u002e50"': "1.50"}
    non_string_values = (
        "12",
        "1.50",
        "-1e3",
        "1E400",
        "true",
        r'{"a": [1, "\"]},"], "delivery_city": 2}',
    )
    cities |= {f" {text} ": text for text in non_string_values} | {
        r'1,"delivery\u005fcity":2.0': "2.0"
    }
    rows = [
        message(n, MESSAGE_KEY, make_message_value(f',"delivery_city":{city}'))
        for n, city in enumerate(cities)
    ]
    actual = collect_sorted_rows(
        parse_changes(make_feed_df(spark, rows)), "msg_offset", "delivery_city"
    )
    assert actual == list(enumerate(cities.values()))


def test_parse_changes_filters_by_given_topic(spark):
    feed_df = make_feed_df(
        spark, [delete(1, 7), (2, 0, "shop.orders", at(ORDER_TIME), MESSAGE_KEY, None)]
    )
    assert collect_sorted_rows(parse_changes(feed_df, "shop.orders"), "msg_offset") == [
        (2,)
    ]


def test_history_skips_noop_updates_and_starts_new_version_on_reinsert(spark):
    days = [f"2024-01-{day}" for day in range(21, 27)]
    rows = [
        upsert_message(1, 7, 3, ORDER_TIME, time=days[0]),
        upsert_message(2, 7, 3, ORDER_TIME, time=days[1]),
        upsert_message(3, 7, 3, ORDER_TIME, "Westford", time=days[2]),
        delete(4, 7, time=days[3]),
        delete(5, 7, time=days[4]),
        upsert_message(6, 7, 3, ORDER_TIME, "Westford", time=days[5]),
    ]
    history_df = build_order_history(parse_changes(make_feed_df(spark, rows + rows)))
    assert collect_sorted_rows(
        history_df, "version_no", "valid_from", "valid_to", "ended_by"
    ) == [
        (1, at(days[0]), at(days[2]), "update"),
        (2, at(days[2]), at(days[3]), "delete"),
        (3, at(days[5]), None, None),
    ]
    assert collect_sorted_rows(orders_as_of(history_df, at(days[2])), "version_no") == [
        (2,)
    ]
    assert collect_sorted_rows(orders_as_of(history_df, at(days[4]))) == []


def test_offset_audit_detects_gaps_and_out_of_order_timestamps_across_blocks(spark):
    time_by_offset = {
        2**16 - 1: "10:00",
        2**16: "09:00",
        2**32 + 5: "09:00",
        2**50: "08:00",
    }
    rows = [
        delete(offset, 7, time=f"2024-01-25 {time}")
        for offset, time in time_by_offset.items()
    ]
    offset_span = 2**50 - (2**16 - 1) + 1
    max_gap = 2**50 - (2**32 + 5) - 1
    assert collect_sorted_rows(audit_offsets(make_feed_df(spark, rows + rows[:1]))) == [
        (ORDERS_TOPIC, 0, 5, 4, 2**16 - 1, 2**50, 2, offset_span - 4, max_gap, 2)
    ]
