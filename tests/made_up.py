"""Synthetic test data. All readings, files, providers and people are fictional."""

import math
import random
from datetime import datetime, timedelta

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
YEAR = timedelta(days=364)
EDGE_CASE_VALUES = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    0.0,
    -0.0,
    -9999.0,
    18999.5,
    19000.0,
    19000.5,
    88000.0,
]

# Start times of periods that span the cutoff, the spring DST gap, month ends, a leap day, a fold
# boundary and an inspected week.
_PERIOD_STARTS = [
    datetime(2014, 12, 31, 3),
    datetime(2016, 3, 12, 20),
    datetime(2016, 2, 28, 12),
    datetime(2016, 3, 30, 12),
    datetime(2017, 8, 1, 20),
    datetime(2018, 3, 31, 22),
]
SKEWED_TIMESTAMP = datetime(2015, 12, 30, 5)


def make_leaf(value):
    return {"leaf_value": float(value)}


def split(feature, threshold, left, right, missing_left=False, gain=1.0):
    return {
        "feature": feature,
        "threshold": float(threshold),
        "left_child": left,
        "right_child": right,
        "missing_left": missing_left,
        "gain": gain,
    }


def make_seasonal_load(zone, start, n_readings, step=HOUR, first_id=0, level=30000.0):
    """Yield readings with daily, weekly and yearly seasonality plus a small amount of noise."""
    rng = random.Random(zone)
    for index in range(n_readings):
        ts = start + index * step
        mw = (
            level
            + 6000 * math.sin(2 * math.pi * ts.hour / 24)
            + 2000 * math.cos(2 * math.pi * ts.timetuple().tm_yday / 365)
            - 1000 * (ts.weekday() >= 5)
            + rng.uniform(-200, 200)
        )
        yield first_id + index, zone, ts, mw, ts + DAY


def make_seasonal_tables():
    """Build forecastable load for 2009-2018, with edge-case values, duplicates and zones unsuitable for modelling."""
    rng = random.Random(11)
    starts = [
        datetime(2009, month, 5) + year * YEAR for year in range(10) for month in (1, 7)
    ]
    starts_by_zone = {1: starts, 2: starts[6:], 3: starts[:4], 4: starts[-2:]}
    rows = [
        (zone, ts, mw + rng.gauss(0, 600))
        for zone, zone_starts in starts_by_zone.items()
        for start in zone_starts
        for _, _, ts, mw, _ in make_seasonal_load(
            zone, start, 60, level=29000 + 1000 * zone
        )
    ]
    files = [
        (
            zone,
            zone,
            "load.csv",
            "Datetime,A_MW\n"
            + "".join(f"{ts},{mw:.1f}\n" for z, ts, mw in rows if z == zone),
        )
        for zone in (2, 4)
    ]
    rows += [(*rng.choice(rows)[:2], value) for value in EDGE_CASE_VALUES] + rng.sample(
        rows, 30
    )
    rows.sort(key=lambda row: row[1])
    rows += [
        (1, None, 30000.0),
        (5, starts[-1], 25000.0),
        (6, starts[0], 900.0),
        (7, starts[0], None),
    ]
    return {
        "load_readings": [
            (2 * index, *row, starts[-1]) for index, row in enumerate(rows)
        ],
        "load_files": files * 2,
        "saved_trees": [
            (1, 1, [split("hour", 12, 1, 2), make_leaf(34000), make_leaf(26000)])
        ],
    }


def make_edge_case_tables():
    """Build small versions of all input tables, populated with edge cases."""
    rng = random.Random(7)
    readings = _make_readings(rng)
    reading_keys = [(zone, ts) for _, zone, ts, _, _ in readings]
    reading_keys += [(99, datetime(2016, 1, 1)), (1, datetime(2019, 3, 30, 23))]
    return {
        "load_readings": readings,
        "load_files": _make_files(),
        "load_revisions": _make_revisions(rng, reading_keys),
        "outside_forecasts": _make_forecasts(rng, reading_keys),
        "range_requests": _make_requests(),
        "saved_trees": _make_trees(rng),
        "staff": _make_staff(rng),
    }


def _random_value(rng, edge_case_rate=0.04):
    return (
        rng.choice(EDGE_CASE_VALUES)
        if rng.random() < edge_case_rate
        else rng.randrange(80_000, 160_000) / 4
    )


def _make_readings(rng):
    rows = []
    for start in _PERIOD_STARTS:
        for lag_years in range(4):
            timestamps = [
                start - lag_years * YEAR + hour * HOUR
                for hour in range(30)
                if rng.random() > 0.05
            ]
            rows += [
                (1, ts, _random_value(rng))
                for ts in timestamps + rng.sample(timestamps, 2)
            ]
    # Simulate key skew: one timestamp accounts for about a third of all rows.
    rows += [
        (1, SKEWED_TIMESTAMP, rng.choice([30000.0, _random_value(rng)]))
        for _ in range(750)
    ]
    rows += [
        (zone, None, _random_value(rng, 0.5)) for zone in (1, 2, 8) for _ in range(12)
    ]
    dense_ts = [
        datetime(2015, 3, 7, 18)
        + timedelta(microseconds=rng.randrange(40 * 3600 * 10**6))
        for _ in range(150)
    ]
    rows += [
        (2, ts - lag, _random_value(rng))
        for ts in dense_ts
        for lag in (timedelta(0), 6 * HOUR, YEAR)
    ]
    rows += [
        (3, datetime(2014, 12, 30) + step * HOUR / 2, 30000.1) for step in range(120)
    ]
    near_epoch_ts = [datetime(1969, 12, 31, 20, 30) + hour * HOUR for hour in range(9)]
    rows += [
        (-4, ts - lag_years * YEAR, _random_value(rng))
        for ts in near_epoch_ts
        for lag_years in (0, 1)
    ]
    low_load_minutes = (0, 60, 121, 150, 150, 210, 600)
    rows += [
        (5, datetime(2016, 5, 1) + minutes * HOUR / 60, 900.0 + minutes)
        for minutes in low_load_minutes
    ]
    rows += [(6, datetime(2018, 8, 3), 25000.0), (7, datetime(2018, 8, 3), None)]
    rng.shuffle(rows)
    return [
        (3 * index - 50, *row, datetime(2017, 1, 1) + index * HOUR)
        for index, row in enumerate(rows)
    ]


def _with_duplicates(rng, rows):
    rows = rows + rng.sample(rows, len(rows) // 10) + [rows[0]] * 40
    rng.shuffle(rows)
    return rows


def _make_revisions(rng, reading_keys):
    revised_keys = rng.sample(reading_keys, 200) + reading_keys[-2:]
    rows = [
        (
            revision_id,
            *key,
            _random_value(rng, 0.2),
            rng.choice([True, False, False, None]),
        )
        for revision_id, key in enumerate(revised_keys + revised_keys[::3])
    ]
    return _with_duplicates(rng, rows)


def _make_forecasts(rng, reading_keys):
    lead_times = [
        None,
        timedelta(0),
        -HOUR,
        HOUR,
        DAY,
        DAY,
        *(days * DAY for days in (89, 90, 91, 92, 730, 731, 732)),
    ]
    rows = []
    for forecast_id in range(700):
        (zone, ts), lead_time = rng.choice(reading_keys), rng.choice(lead_times)
        issued_at = (
            None if lead_time is None else (ts or datetime(2015, 1, 1)) - lead_time
        )
        provider = rng.choice(["north", "North", "north ", "süd"])
        rows.append(
            (forecast_id, provider, zone, ts, issued_at, _random_value(rng, 0.1))
        )
    return _with_duplicates(rng, rows)


def _make_files():
    # The malformed lines are intentional.
    lines = [
        "2016-03-13 02:00:00,31207.5",
        "2016-03-13 02:00:00,31207.5",
        "2016-03-13 03:00:00,-12",
        "2016-03-13 04:00:00,NaN",
        "2016-03-13 05:00:00,",
        "",
        "2016-03-13 03:00:00,20000",
        "Datetime,A_MW",
        "2015-02-29 00:00:00,1",
        "2016-02-29 24:00:00,1",
        "2016-02-29 23:59:60,1",
        "0000-01-01 00:00:00,1",
        "2016-2-29 1:00:00,1",
        "2016-02-29T01:00:00,x",
        "\uff12016-02-29 01:00:00,1",
        " 2016-02-29 01:00:00,1",
        "2016-02-29 01:00:00,1 ",
        "2016-02-29 01:00:00,1.",
        "2016-02-29 01:00:00,1e3",
        "2016-02-29 01:00:00,nan",
        '2016-02-29 01:00:00,"1"',
        "2016-02-29 01:00:00,1\r2",
        "2016-02-29 01:00:00,1\u2028",
        "2016-02-29 01:00:00,1,2",
        "2016-02-29 01:00:00",
        ",",
        " ",
        "2016-02-29 01:00:00," + "7" * 5000 + "x",
    ]
    valid_lines = [
        f"{ts},{mw:.1f}"
        for _, _, ts, mw, _ in make_seasonal_load(
            2, datetime(2015, 1, 1), 600, 26 * HOUR
        )
    ]
    contents = [
        (1, "Datetime,A_MW\n" + "\n".join(lines) + "\n"),
        (1, "\ufeffDatetime,A_MW\r\n" + "\r\n".join(lines[2:])),
        (1, "2016-03-13 09:00:00,5\n2016-03-13 10:00:00,6\n2016-03-13 11:00:00,7\r"),
        (1, "\n2016-03-13 02:00:00,\n"),
        (
            2,
            "Datetime,B_MW\n"
            + "\n".join([*valid_lines[:498], "cut", "cut", *valid_lines[498:], "cut"]),
        ),
        (-3, "Datetime,_MW\n2016-03-13 02:00:00,25000\n2016-03-13 03:00:00,-7"),
        (4, "Datetime,A,B_MW\n"),
        (4, "Datetime,A_MW\r"),
        (4, "Datetime,A_MW"),
        (4, ""),
        (4, None),
    ]
    rows = [
        (10 * index - 10, zone, "même nom.csv", content)
        for index, (zone, content) in enumerate(contents)
    ]
    return rows + rows[:2] + rows[-1:]


def _make_requests():
    date_ranges = [
        ("12-30-2015", "2015-12-31"),
        ("12-30-2015", "2015-12-31"),
        (" 31-dec-2014  ", "02-JAN-2015"),
        ("2016-02-01", "04-01-2016"),
        ("01-31-2016", "29-Feb-2016"),
        ("03-08-2015", "03-08-2015"),
        ("03-07-2015", "03-10-2015"),
        ("1969-12-31", "1970-01-02"),
        ("2019-03-30", "2019-04-01"),
        ("2016-03-02", "2016-03-01"),
        ("2016-03-01", "2016-02-01"),
        ("13-01-2015", "2015-02-01"),
        ("02-29-2015", "1-Mar-2015"),
        ("01-Foo-2015", "01-June-2015"),
        ("\t2015-01-01", "2015-01-02\n"),
        ("\uff12015-01-01", "0000-01-01"),
        ("2015-01-01 00:00:00", "2015-1-2"),
        ("", None),
        ("x" * 5000, "2015-01-01"),
    ]
    steps = ["hour", "day", "month", "Hour", None]
    requests = [
        (zone, *date_range, step)
        for zone in (1, 2, -4, 99)
        for date_range in date_ranges
        for step in steps
    ]
    return [(request_id, *request) for request_id, request in enumerate(requests)]


def _make_trees(rng):
    thresholds = {
        "dayofyear": 70,
        "hour": 5,
        "dayofweek": 2,
        "quarter": 2,
        "month": 3,
        "year": 2015,
        "lag1": 30000,
        "lag2": 30000.1,
        "lag3": 25000,
    }

    def make_tree(depth, base_value):
        nodes = []
        for level in range(depth):
            feature = rng.choice(list(thresholds))
            children = rng.sample([2 * level + 1, 2 * level + 2], 2)
            nodes.append(
                split(
                    feature,
                    thresholds[feature],
                    *children,
                    rng.random() < 0.5,
                    rng.randint(1, 3),
                )
            )
            nodes.append(make_leaf(base_value + rng.randint(-40, 40)))
        return [*nodes, make_leaf(base_value)]

    models = {
        1: [
            make_tree(rng.randint(0, 5), 700 if index < 43 else 30)
            for index in range(103)
        ],
        2: [make_tree(2, 15000), make_tree(3, 15000)],
        3: [[make_leaf(29000)], *[[make_leaf(0)]] * 50, [make_leaf(1000)]],
        5: [make_tree(1, 1000)],
        99: [make_tree(2, 1000)],
    }
    trees = [(zone, nodes) for zone, model in models.items() for nodes in model]
    rows = [(7 * index, *tree) for index, tree in enumerate(trees)]
    rng.shuffle(rows)
    return rows


def _make_staff(rng):
    jobs = ["DRAFTER", "CLERK", "clerk", " CLERK", "PLANNER", "ANALYST", "", None]
    # A combining accent, a precomposed accent and a Cyrillic homoglyph.
    jobs += ["A\u0301GENT", "\u00c1GENT", "\u0410GENT"]
    people = [
        (
            rng.choice([" KIM  ", "LEE", "", None]),
            rng.choice([25, 39, 39, 40, -1, None]),
            rng.choice([99_999, 100_000, 100_001, None]),
            rng.choice(jobs),
        )
        for _ in range(300)
    ]
    return [
        (staff_id, *person)
        for staff_id, person in zip(
            rng.sample(range(-50, 5000), 300), people, strict=True
        )
    ]
