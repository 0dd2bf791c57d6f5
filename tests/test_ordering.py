"""Test the window and history operators against brute-force reference implementations."""

import random
from itertools import groupby

from pyspark.sql import functions as F

from tenantlens.operators.history import as_of_join, build_scd2_history
from tenantlens.operators.ordering import KeyOrder, lead_value, key_total, running_total
from tests.support import assert_same_rows, at, collect_dicts

KEYS = ["hot"] * 6 + [None] * 3 + ["warm", "cold"]


def test_lead_value_running_total_and_key_total(spark):
    rng = random.Random(2)
    positions = [None, *rng.sample(range(900), 299)]

    def make_row(position):
        key, amount = rng.choice(KEYS), rng.randint(-3, 3)
        return key, position, amount, rng.choice([position, *[None] * 9])

    rows = list(map(make_row, positions))
    expected = []
    sorted_rows = sorted(
        rows, key=lambda row: (str(row[0]), row[1] is not None, row[1])
    )
    for _, key_rows in groupby(sorted_rows, lambda row: row[0]):
        key_rows = list(key_rows)
        amounts = [row[2] for row in key_rows]
        notes = [*[row[3] for row in key_rows], None]
        for row_number, row in enumerate(key_rows, start=1):
            expected.append(
                (*row, notes[row_number], sum(amounts[:row_number]), sum(amounts))
            )

    df = spark.createDataFrame(rows, "key string, place int, amount int, note int")
    annotated_df = KeyOrder(["key"], ["place"], F.floor(F.col("place") / 25)).annotate(
        df,
        after=lead_value("note"),
        so_far=running_total("amount"),
        total=key_total("amount"),
    )
    assert_same_rows(collect_dicts(annotated_df), expected)


def test_as_of_join(spark):
    rng = random.Random(3)

    def sample_key_and_time():
        return rng.choice(KEYS), at(hours=3 * rng.randrange(90))

    events = [
        *[(event_id, *sample_key_and_time()) for event_id in range(300)],
        (-1, "hot", at(days=100_000)),
    ]
    states = {sample_key_and_time(): rng.choice([None, 1, 2, 3]) for _ in range(40)}
    expected = [(-2, "hot", None, None)]
    for event_id, key, time in events:
        prior_times = [
            valid_from
            for state_key, valid_from in states
            if key and state_key == key and valid_from <= time
        ]
        expected.append(
            (
                event_id,
                key,
                time,
                states[key, max(prior_times)] if prior_times else None,
            )
        )

    events_df = spark.createDataFrame(
        [*events, (-2, "hot", None)], "n int, key string, time timestamp"
    )
    states_df = spark.createDataFrame(
        [(*key_and_time, value) for key_and_time, value in states.items()],
        "key string, time timestamp, value int",
    )
    joined_df = as_of_join(
        events_df,
        build_scd2_history(states_df, "key", "time", ["value"]),
        "key",
        "time",
    )
    assert_same_rows(collect_dicts(joined_df), expected)


def test_build_scd2_history(spark):
    rng = random.Random(4)
    times = [at(seconds=7 * step) for step in range(300)]
    rows = [(rng.choice(KEYS), time, rng.choice([None, 1, 1, 1])) for time in times]
    expected = []
    for key in set(KEYS):
        key_rows = [row for row in rows if row[0] == key]
        runs = [list(run) for _, run in groupby(key_rows, lambda row: row[2])]
        end_times = [run[0][1] for run in runs[1:]] + [None]
        for version, (run, valid_to) in enumerate(zip(runs, end_times), start=1):
            _, valid_from, value = run[0]
            expected.append((key, version, value, valid_from, valid_to, len(run)))

    df = spark.createDataFrame(rows, "key string, time timestamp, value int")
    assert_same_rows(
        collect_dicts(build_scd2_history(df, "key", "time", ["value"])), expected
    )
