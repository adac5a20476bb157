"""Synthetic edge-case dataset, including deliberately malformed payloads.

The data is skewed: one sensor has about half the rows. Timestamps are coarse-grained, so ties and
exact window, lateness and cooldown boundaries are common. IDs are independent of arrival order.
"""

from __future__ import annotations

import math
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from probewatch import schemas
from probewatch.functions.severity import SEVERITIES
from probewatch.models.trees import build_trees
from probewatch.sources.datasets import table_path
from tests.builders import T0, alert_payload, make_arrow_table, reading_payload

SENSOR_IDS = ["hot"] * 5 + ["HOT", "hot ", "", 'rack "B" \\ é', "温室🌡"]
MALFORMED_PAYLOADS = [
    None,
    b"",
    b"{}",
    b"[]",
    b"7",
    b"{'a':1}",
    b'{"sensor_id":"hot"',
    b'{"sensor_id":7}',
    b"\xff",
]
# Three bursts of activity: before midnight, across it, and more than an hour later.
BURST_OFFSETS = (-1200, -150, 3600)


def write_edge_case_tables(data_dir: Path, seed: int = 0, size: int = 600) -> str:
    """Write all input tables to ``data_dir``, with about ``size`` rows in each large table."""
    rng = random.Random(seed)

    def random_time() -> float:
        return rng.choice(BURST_OFFSETS) + 5 * rng.randrange(60)

    def maybe_corrupt(value: object, *edge_cases: object) -> object:
        return rng.choice(edge_cases) if rng.random() < 0.06 else value

    def random_reading() -> tuple:
        sensor = rng.choice(SENSOR_IDS)
        temperature = (
            19.1 if sensor == "HOT" else rng.choice([20.0, 20.1, 20.2, 20.4, 23.7])
        )
        event_time = maybe_corrupt(random_time(), -T0 + 30, 3e8)
        humidity = maybe_corrupt(40.0 + rng.randrange(3), None, math.nan, 255.0)
        return (
            sensor,
            event_time,
            maybe_corrupt(temperature, None, math.nan, math.inf, -127.0, 85.0),
            humidity,
        )

    def make_topic_rows(events: list[tuple[float, bytes]]) -> list[tuple]:
        events += rng.sample(events, len(events) // 8)
        ids = rng.sample(range(-50, 10 * size + 50), len(events))
        delays = [0, 0, 0.001, 5, 30, 60, 60.000001, 85, 600, 3600, 3605]
        return [
            (
                message_id,
                (event_time if abs(event_time) < 1e6 else random_time())
                + rng.choice(delays),
                None,
                maybe_corrupt(payload, *MALFORMED_PAYLOADS),
            )
            for message_id, (event_time, payload) in zip(ids, events)
        ]

    def random_z_score() -> float:
        return rng.choice([-1.51, -0.9, 0.6, 1.25, 2.84])

    live_readings = [random_reading() for _ in range(size)]
    stored_readings = live_readings[: size // 3] + [
        random_reading() for _ in range(size)
    ]
    rows_by_table = {
        "device_messages": make_topic_rows(
            [(r[1], reading_payload(*r)) for r in stored_readings[-size:]]
        ),
        "reading_messages": make_topic_rows(
            [(r[1], reading_payload(*r)) for r in live_readings]
        ),
        "alert_messages": make_topic_rows(
            [
                (
                    t,
                    alert_payload(
                        s, t, rng.choice(SEVERITIES), value, random_z_score()
                    ),
                )
                for s, t, value, _ in live_readings
            ]
        ),
        "sensor_readings": [
            (
                maybe_corrupt(t, None, t + 0.5, -T0 - 45),
                maybe_corrupt(s, None),
                value,
                humidity,
            )
            for s, t, value, humidity in stored_readings + stored_readings[: size // 6]
        ],
        "sensor_alerts": [
            (
                n,
                maybe_corrupt(s, None),
                value,
                maybe_corrupt(random_z_score(), None, math.nan),
                maybe_corrupt(rng.choice(SEVERITIES), None, "", "null", "low", "ALL"),
                maybe_corrupt(min(t, 0), None),
            )
            for n, (s, t, value, _) in zip(
                rng.sample(range(10 * size), size), stored_readings
            )
        ],
        "alert_requests": [
            (
                n,
                random_time(),
                rng.choice([None, "", "CRITICAL", "LOW", "low", "%"]),
                rng.choice([None, None, "", "hot", "HOT", "nobody"]),
                rng.choice([None, -1, 0, 1, 3, 32, 33, 64, 2**31 - 1]),
            )
            for n in range(size // 6)
        ],
        "logged_readings": [
            (
                2000 + 7 * (n // 2) + 60 * (n > 800),
                "hot",
                20.0 + n // 2 % 2 + 0.4 * (n > 200),
                40.0,
            )
            for n in range(900)
        ],
        "predict_requests": [
            (n, random_time(), r[2], maybe_corrupt(random_z_score(), None))
            for n, r in enumerate(live_readings)
        ],
    }
    for name, rows in rows_by_table.items():
        pq.write_table(
            make_arrow_table(rows, schemas.TABLE_SCHEMAS[name]),
            table_path(str(data_dir), name),
        )

    points = np.random.default_rng(seed).normal([20.5, 0.0], [1.5, 1.2], (200, 2))
    nodes = build_trees(points, range(10), 64, seed)
    forest = nodes.append_column("score_cutoff", pa.repeat(0.5, len(nodes)))
    pq.write_table(forest, table_path(str(data_dir), "forest_nodes"))
    return str(data_dir)
