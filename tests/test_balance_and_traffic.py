"""Station balance and web traffic against plain Python, on rows made up for the tests."""

import datetime as dt
import random
from collections import Counter, defaultdict

from spokeflow.operators.balance import station_balance

UTC = dt.timezone.utc


def test_bikes_needed_equal_a_walk_through_the_day(spark):
    rng = random.Random(4)
    moments = [dt.datetime(2025, 6, 1, tzinfo=UTC) + dt.timedelta(minutes=rng.randrange(2880)) for _ in range(40)] + [None]
    rows = [(rng.choice(["7", "8", " 7", None]), rng.choice(moments), rng.choice(["7", "8", None]), rng.choice(moments)) for _ in range(600)]
    events = defaultdict(Counter)
    sides = defaultdict(lambda: [0, 0])
    for start, left, end, arrived in rows:
        for side, (station, moment) in enumerate(((start, left), (end, arrived))):
            if station is not None and moment is not None:
                events[moment.date(), station][moment] += 1 - 2 * side
                sides[moment.date(), station][side] += 1
    expected = set()
    for key, changes in events.items():
        lead = most = 0
        for moment in sorted(changes):
            lead += changes[moment]
            most = max(most, lead)
        expected.add((*key, *sides[key], most))
    schema = "start_station_id string, start_date timestamp, end_station_id string, end_date timestamp"
    assert {tuple(row) for row in station_balance(spark.createDataFrame(rows, schema)).collect()} == expected
