"""Tests for idle period detection on synthetic polls: parity with a brute-force reference, and shuffle volume."""

import random
from collections import defaultdict
from datetime import timedelta
from itertools import groupby

import pytest

from lakeworks.operators.telemetry import find_idle_periods
from tests.support import assert_rows, at, collect_rows

SCHEMA = (
    "poll_id long, host string, polled_at timestamp, exit_code int, raw_text string"
)
IDLE = "0, 1, 2"
BUSY = "90, 1, 2"
UNREADABLE = "[N/A], 1, 2"


def brute_force_idle_periods(polls):
    readings_by_device = defaultdict(list)
    for poll_id, host, polled_at, exit_code, text in sorted(
        set(polls), key=lambda poll: (poll[2], poll[0])
    ):
        for device, line in enumerate(
            text.split("\n") if text and exit_code == 0 else []
        ):
            readings_by_device[host, device].append((poll_id, polled_at, line == IDLE))
    for key, readings in readings_by_device.items():
        idle_runs = [
            list(run)
            for is_idle, run in groupby(readings, lambda reading: reading[2])
            if is_idle
        ]
        yield from (
            (*key, *run[0][:2], run[-1][1], len(run), run[-1] == readings[-1])
            for run in idle_runs
        )


@pytest.mark.parametrize("chance_of_change", [0.02, 0.6])
def test_idle_periods_span_partitions_duplicates_and_missing_readings(
    spark, chance_of_change
):
    rng, lines, polls = random.Random(1), [IDLE] * 4, []
    for poll_id in range(600):
        lines = [
            (
                rng.choice([IDLE, BUSY, UNREADABLE])
                if rng.random() < chance_of_change
                else line
            )
            for line in lines
        ]
        text = rng.choice(
            [
                None,
                *("\n".join(lines[:num_devices]) for num_devices in (0, 1, 3, 4, 4, 4)),
            ]
        )
        host = rng.choice(["hot"] * 5 + ["a", "b"])
        exit_code = rng.choice([0] * 9 + [1, None])
        polls += [
            (poll_id, host, at(1) + timedelta(minutes=poll_id // 3), exit_code, text)
        ] * rng.choice([1, 1, 2, 3])
    rng.shuffle(polls)
    assert_rows(
        find_idle_periods(spark.createDataFrame(polls, SCHEMA)),
        list(brute_force_idle_periods(polls)),
    )


def test_null_keys_and_reused_ids(spark):
    polls = [
        (poll_id, None, at(poll_id), 0, text)
        for poll_id, text in enumerate([IDLE, IDLE, BUSY, IDLE], 1)
    ]
    polls += [
        (5, "a", None, 0, IDLE),
        (6, "a", at(1), 0, IDLE),
        (6, "a", at(2), 0, IDLE),
    ]
    polls += [(None, "b", at(1), 0, IDLE), (6, "b", at(1), 0, BUSY)]
    polls += [(7, "c", at(1), 0, IDLE), (7, "c", at(1), 0, f"{IDLE}\n{BUSY}")]
    expected = [
        (None, 0, 1, at(1), at(2), 2, False),
        (None, 0, 4, at(4), at(4), 1, True),
        ("a", 0, 5, None, at(2), 3, True),
        ("b", 0, None, at(1), at(1), 1, False),
        ("c", 0, 7, at(1), at(1), 2, True),
    ]
    assert_rows(find_idle_periods(spark.createDataFrame(polls * 2, SCHEMA)), expected)


def test_empty_input_returns_no_idle_periods(spark):
    assert_rows(find_idle_periods(spark.createDataFrame([], SCHEMA)), [])


def test_shuffles_polls_instead_of_exploded_readings(spark, shuffled_rows):
    polls = [
        (poll_id, "h", at(1), 0, "\n".join([IDLE if poll_id % 5 else BUSY] * 8))
        for poll_id in range(4000)
    ]
    assert (
        len(
            collect_rows(
                find_idle_periods(spark.createDataFrame(polls, SCHEMA)).checkpoint()
            )
        )
        == 800 * 8
    )
    assert len(polls) <= sum(shuffled_rows) < 3 * len(polls)
