"""Tests for message validation, parsing and formatting. All corrupted payloads are synthetic."""

from __future__ import annotations

import json
import math

import pyarrow as pa
import pyarrow.compute as pc
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from probewatch import schemas
from probewatch.functions import strict_json
from probewatch.functions.formats import (
    prediction_label,
    format_timestamp,
    format_z_score,
)
from probewatch.operators.messages import (
    READING_JSON_TYPES,
    decode_alerts,
    encode_alerts,
    build_notifications,
    parse_readings,
    validate_messages,
)
from probewatch.operators.payload_audit import profile_payload_fields
from probewatch.plans.alerting import encode_alert_messages, notification_outbox
from probewatch.plans.inputs import read_stored_alerts
from tests.builders import T0, make_df, make_messages
from tests.comparison import as_tuples, assert_rows

VALID_PAYLOAD = (
    b'{"sensor_id":"s","temperature":21.5,"humidity":40,"timestamp":1741046400.9}'
)
ALERT_TEMPLATE = (
    b'{"sensor_id":"s","temperature":24,"z_score":1.1,"severity":"HIGH","time":"TIME"}'
)

VALIDATION_CASES = [
    (VALID_PAYLOAD, None),
    (b" \n" + VALID_PAYLOAD.replace(b",", b" ,\r\n\t") + b"\n", None),
    (VALID_PAYLOAD.replace(b'"s"', b'""'), None),
    (
        VALID_PAYLOAD.replace(b"{", b'{"board":{"temperature":"x","deep":[[[{}]]]},'),
        None,
    ),
    (VALID_PAYLOAD.replace(b"humidity", b"humi\\u0064ity"), None),
    (VALID_PAYLOAD.replace(b"{", b'{"humidity":"first",'), None),
    *(
        (VALID_PAYLOAD.replace(b"21.5", n), None)
        for n in (b"true", b"NaN", b"-Infinity", b"1e999", b"9" * 5000)
    ),
    (VALID_PAYLOAD.replace(b"}", b',"humidity":"last"}'), "type:humidity"),
    (VALID_PAYLOAD.replace(b'"s"', b"7"), "type:sensor_id"),
    *(
        (VALID_PAYLOAD.replace(b"21.5", v), "type:temperature")
        for v in (b'"21.5"', b'"NaN"', b"null", b"[1]")
    ),
    (VALID_PAYLOAD.replace(b"humidity", b"Humidity"), "missing:humidity"),
    (b'{"sensor_id":7,"temperature":1,"humidity":1}', "missing:timestamp"),
    *(
        (payload, "missing:sensor_id")
        for payload in (
            b"{}",
            b"[]",
            b"null",
            b"7",
            b'"s"',
            b"[" + VALID_PAYLOAD + b"]",
        )
    ),
    *(
        (payload, "malformed")
        for payload in (
            None,
            b"",
            b"oops",
            VALID_PAYLOAD[:-1],
            VALID_PAYLOAD + VALID_PAYLOAD,
            VALID_PAYLOAD + b" x",
        )
    ),
    *(
        (VALID_PAYLOAD.replace(b"21.5", n), "malformed")
        for n in (b"021", b"+1", b"1.", b"nan", b"+Infinity")
    ),
    *(
        (VALID_PAYLOAD.replace(b'"s"', s), "malformed")
        for s in (b"'s'", b'"\xb0"', b'"\t"', b'"\xed\xa0\x80"')
    ),
    (VALID_PAYLOAD.replace(b"}", b",}"), "malformed"),
    (b"\xef\xbb\xbf" + VALID_PAYLOAD, "malformed"),
    (b"[" * 200_000, "malformed"),
]


def test_reject_reasons(spark):
    validated = validate_messages(
        make_messages(spark, [payload for payload, _ in VALIDATION_CASES])
    )
    assert_rows(
        validated.select("message_id", "reject_reason"),
        enumerate(r for _, r in VALIDATION_CASES),
    )


def test_duplicate_key_replacing_required_key_rejects_only_that_message(spark):
    batch = make_messages(
        spark,
        [
            VALID_PAYLOAD,
            VALID_PAYLOAD.replace(b"timestamp", b"humidity"),
            VALID_PAYLOAD,
        ],
    ).coalesce(1)
    reasons = validate_messages(batch).select("message_id", "reject_reason")
    assert_rows(reasons, enumerate([None, "missing:timestamp", None]))


def test_invalid_field_affects_only_its_own_column(spark):
    cases = [
        (VALID_PAYLOAD, (T0, "s", 21.5, 40.0)),
        (VALID_PAYLOAD.replace(b"21.5", b"false"), (T0, "s", None, 40.0)),
        (VALID_PAYLOAD.replace(b"21.5", b'"NaN"'), (T0, "s", None, 40.0)),
        (VALID_PAYLOAD.replace(b"21.5", b"NaN"), (T0, "s", math.nan, 40.0)),
        (VALID_PAYLOAD.replace(b'"s"', b"7"), (T0, "7", 21.5, 40.0)),
        (
            VALID_PAYLOAD.replace(b'"s"', b'" \\"\\u00fc\\ud83c\\udf21"'),
            (T0, ' "ü🌡', 21.5, 40.0),
        ),
        (VALID_PAYLOAD.replace(b'"s"', b'"\\ud83c"'), (T0, "?", 21.5, 40.0)),
        (
            VALID_PAYLOAD.replace(b"1741046400.9", b"253402300799.9"),
            (253402300799.0, "s", 21.5, 40.0),
        ),
        (
            VALID_PAYLOAD.replace(b"1741046400.9", b"253402300800"),
            (None, "s", 21.5, 40.0),
        ),
        (VALID_PAYLOAD.replace(b"1741046400.9", b"-1"), (None, "s", 21.5, 40.0)),
        (VALID_PAYLOAD.replace(b"1741046400.9", b"NaN"), (None, "s", 21.5, 40.0)),
        (VALID_PAYLOAD + VALID_PAYLOAD, (None, None, None, None)),
    ]
    parsed = parse_readings(make_messages(spark, [payload for payload, _ in cases]))
    expected = [(message_id, *reading) for message_id, (_, reading) in enumerate(cases)]
    assert_rows(parsed.select("message_id", *schemas.READING_FIELDS), expected)


NUMBERS = st.floats() | st.integers()
JSON_VALUES = st.recursive(
    st.none() | st.booleans() | NUMBERS | st.text("ab{,:", max_size=3),
    lambda children: st.lists(children, max_size=2)
    | st.dictionaries(
        st.sampled_from([*READING_JSON_TYPES, "x"]), children, max_size=2
    ),
    max_leaves=4,
)


@st.composite
def near_valid_payloads(draw):
    members = [
        (k, draw(st.text() if k == "sensor_id" else NUMBERS))
        for k in READING_JSON_TYPES
    ]
    extra_keys = st.sampled_from(["", "t", "time", "timestamps", "humidity", "battery"])
    members += draw(st.lists(st.tuples(extra_keys, JSON_VALUES), max_size=2))
    whitespace = draw(st.sampled_from(["", " ", "\n"]))
    ensure_ascii = draw(st.booleans())
    serialized = [
        f'"{k}":{whitespace}{json.dumps(v, ensure_ascii=ensure_ascii)}'
        for k, v in members
    ]
    payload = bytearray(
        f"{{{f',{whitespace}'.join(draw(st.permutations(serialized)))}}}{whitespace}".encode()
    )
    if draw(st.booleans()):
        payload[draw(st.integers(0, len(payload) - 1))] = draw(st.integers(0, 255))
    return bytes(payload)


@settings(max_examples=150, deadline=None, derandomize=True, database=None)
@given(st.lists(near_valid_payloads(), min_size=1, max_size=6))
def test_vectorized_parsing_matches_row_by_row_parsing(payloads):
    column = pa.array([VALID_PAYLOAD, *payloads])
    fast_path_payloads = column.filter(
        pc.match_substring_regex(
            column, strict_json._build_fast_path_pattern(READING_JSON_TYPES)
        )
    )
    vectorized = strict_json._parse_vectorized(fast_path_payloads, READING_JSON_TYPES)
    assert (
        vectorized.to_pylist()
        == strict_json._parse_row_by_row(
            fast_path_payloads, READING_JSON_TYPES
        ).to_pylist()
    )


def test_field_profile_counts_last_value_of_duplicate_key(spark):
    profile = profile_payload_fields(
        make_messages(spark, [b'{"a":1,"\\u0061":[],"humidity":NaN}', b"[1]", None])
    )
    assert_rows(
        profile.drop("first_at", "last_at"),
        [("a", "array", False, 1), ("humidity", "number", True, 1)],
    )


def test_alert_timestamps_require_iso_8601_with_timezone(spark):
    times = {
        "2025-03-04T00:00:20.250Z": T0 + 20.25,
        "2025-03-04T05:30:20+05:30": T0 + 20,
        "2025-03-03T23:00:20-0100": T0 + 20,
        "2025-03-04T02:01+02": T0 + 60,
        "20250304T000020,5Z": T0 + 20.5,
        "2025-03-04T00:00:20": None,
        "2025-03-04": None,
        "2025-02-30T00:00:20Z": None,
        "2025-03-04T00:00:20Z\\n": None,
        "2025-03-04T00:00:20+99:00": None,
        "now": None,
    }
    decoded = decode_alerts(
        make_messages(
            spark, [ALERT_TEMPLATE.replace(b"TIME", t.encode()) for t in times]
        )
    )
    expected = [(n, time is not None, time) for n, time in enumerate(times.values())]
    assert_rows(decoded.select("message_id", "well_formed", "event_time"), expected)


def test_malformed_alert_decodes_to_null_fields(spark):
    valid_alert = ALERT_TEMPLATE.replace(b"TIME", b"2025-03-04T00:00:00Z")
    corruptions = [
        (b"HIGH", b"high"),
        (b"1.1", b"NaN"),
        (b":24", b':"24"'),
        (b":24", b":true"),
        (b'"s"', b"7"),
    ]
    decoded = decode_alerts(
        make_messages(
            spark,
            [
                valid_alert,
                *(valid_alert.replace(*corruption) for corruption in corruptions),
            ],
        )
    )
    assert_rows(
        decoded.select("well_formed", *schemas.ALERT_FIELDS, "severity_rank"),
        [(True, "s", 24.0, 1.1, "HIGH", T0, 3)]
        + [(False, *[None] * 6)] * len(corruptions),
    )


def test_encodes_alerts_as_json(spark):
    alerts = make_df(
        spark,
        [
            (1, 'ü"\\\n🌡', 24.0, 1.0, "MEDIUM", 20.0019),
            (2, None, math.inf, math.nan, None, None),
        ],
        schemas.ALERT_SCHEMA,
    )
    complete_json = (
        '{"sensor_id":"ü\\"\\\\\\n🌡","temperature":24.0,"z_score":1.0,"severity":"MEDIUM",'
        '"time":"2025-03-04T00:00:20.001Z"}'
    )
    assert_rows(
        encode_alerts(alerts),
        [
            (1, 'ü"\\\n🌡', complete_json),
            (2, None, '{"temperature":"Infinity","z_score":"NaN"}'),
        ],
    )


def test_stored_alerts_round_trip_through_json(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    decoded = decode_alerts(encode_alert_messages(spark, data_dir)).filter(
        "well_formed"
    )
    has_valid_severity = F.col("severity").isin("LOW", "MEDIUM", "HIGH", "CRITICAL")
    complete_alerts = (
        read_stored_alerts(spark, data_dir).dropna().filter(has_valid_severity)
    )
    assert sorted(as_tuples(decoded.select(*complete_alerts.columns))) == sorted(
        as_tuples(complete_alerts)
    )


def test_notifications_require_chat_id_and_complete_alert(spark):
    rows = [(1, "50%s", 24.0, -0.5671, "low ", None), (2, "a", 1.0, math.nan, "LOW", 0)]
    alerts = make_df(
        spark, [*rows, (3, None, 1.0, 1.0, "LOW", 0)], schemas.ALERT_SCHEMA
    )
    expected_text = (
        "\n🚨 ALERT [low ]\n\nSensor: 50%s\nTemperature: 24.0\nZ-score: -0.57\n"
    )
    assert_rows(build_notifications(alerts, "room"), [(1, "room", expected_text)])
    assert_rows(build_notifications(alerts, None), [])


def test_notification_outbox_on_sample_data(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    outbox = {
        row[0]: row[1:] for row in as_tuples(notification_outbox(spark, data_dir))
    }
    complete_alerts = as_tuples(
        read_stored_alerts(spark, data_dir).drop("event_time").dropna()
    )
    assert len(outbox) == len(complete_alerts)
    for alert_id, sensor, temperature, z, severity in complete_alerts:
        prefix = f"\n🚨 ALERT [{severity}]\n\nSensor: {sensor}\nTemperature: {temperature}\nZ-score: "
        rounding_variants = [
            ("ops-room", f"{prefix}{round(z + epsilon, 2)}\n")
            for epsilon in (-1e-12, 1e-12)
        ]
        assert outbox[alert_id] in rounding_variants


def test_display_formatting(spark):
    # The last timestamp falls in the session time zone's DST gap.
    rows = [
        (-1.5, 0.9, True),
        (math.nan, None, None),
        (1234.567, 5 * 86_400 + 9_000, False),
    ]
    df = make_df(spark, rows, "z double, time timestamp, anomaly boolean")
    assert_rows(
        df.select(
            format_z_score("z"), format_timestamp("time"), prediction_label("anomaly")
        ),
        [
            ("-1.50", "2025-03-04 00:00:00", "Anomaly Detected"),
            (None, "None", "Normal"),
            ("1234.57", "2025-03-09 02:30:00", "Normal"),
        ],
    )
