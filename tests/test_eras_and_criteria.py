"""Observation eras and cohorts with criteria in time, against brute force on made-up histories."""

import datetime
import random

from cdmaudit.operators import cohorts as K
from cdmaudit.operators.intervals import observation_eras

D0 = datetime.date(2015, 1, 1)


def day(n):
    return None if n is None else D0 + datetime.timedelta(days=n)


def brute_eras(periods):
    """Era (first and last day) and period ids, from the set of observed days."""
    valid = {(i, s, e) for i, s, e in periods if e is not None and e >= s}
    days = sorted({d for _, s, e in valid for d in range(s, e + 1)})
    starts = [d for d in days if d - 1 not in days]
    found = []
    for start in starts:
        end = start
        while end + 1 in days:
            end += 1
        found.append((start, end, len({i for i, s, _ in valid if start <= s <= end})))
    return found


def histories(rng, persons=60):
    periods = {}
    for person in range(persons):
        own = []
        for i in range(rng.randrange(5)):
            start = rng.randrange(900)
            own.append((10 * person + i, start, rng.choice([None, start - 3, start, start + rng.randrange(500)])))
            if rng.random() < 0.3:
                own.append(own[-1])  # a repeated row
            if own[-1][2] is not None and rng.random() < 0.4:  # the next day, or one later
                own.append((10 * person + i + 5, own[-1][2] + rng.randrange(1, 3), own[-1][2] + 40))
        periods[person] = own
    return periods


def period_table(spark, periods):
    rows = [("r1", i, p, day(s), day(e)) for p, own in periods.items() for i, s, e in own]
    columns = "db STRING, observation_period_id BIGINT, person_id BIGINT, observation_period_start_date DATE, observation_period_end_date DATE"
    return spark.createDataFrame(rows, columns).repartition(3)


def test_eras_equal_brute_force(spark):
    periods = histories(random.Random(1))
    expected = {("r1", p, day(s), day(e), n) for p, own in periods.items() for s, e, n in brute_eras(own)}
    found = observation_eras(period_table(spark, periods)).collect()
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)


def test_criteria_equal_brute_force(spark):
    rng = random.Random(2)
    periods = histories(rng, 150)
    entries = [(1, 10, 100), (2, 11, 0), (3, 10, 0)]
    requirements = [(1, "diagnosis", 10, 2, 0, 90), (3, "visit", 5, 1, -300, 300), (3, "diagnosis", 11, 1, -200, 400)]
    events = []
    for person in periods:
        for _ in range(rng.randrange(12)):
            domain, concept = rng.choice([("diagnosis", 10), ("diagnosis", 11), ("visit", 5), ("visit", 6)])
            events += [(person, domain, concept, rng.choice([None, *[rng.randrange(1000)] * 9]))] * rng.randrange(1, 3)
    expected = set()
    for person, own in periods.items():
        dates = {(d, c, t) for p, d, c, t in events if p == person and t is not None}
        for cohort, concept, observed in entries:
            for t in sorted(t for d, c, t in dates if (d, c) == ("diagnosis", concept)):
                era = next((e for s, e, _ in brute_eras(own) if s + observed <= t <= e), None)
                met = all(
                    sum((d, c) == (domain, other) and low <= u - t <= high for d, c, u in dates) >= n
                    for number, domain, other, n, low, high in requirements
                    if number == cohort
                )
                if era is not None and met:
                    expected.add(("r1", cohort, person, day(t), day(era)))
                    break
    table = spark.createDataFrame(
        [("r1", p, d, c, day(t)) for p, d, c, t in events], "db STRING, person_id BIGINT, domain STRING, concept_id BIGINT, event_date DATE"
    )
    found = K.criteria_cohorts(
        K.entry_criteria(spark, entries), K.further_criteria(spark, requirements), table, observation_eras(period_table(spark, periods))
    ).collect()
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)
    assert {r.cohort_definition_id for r in found} == {1, 2, 3}
