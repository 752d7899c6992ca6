"""Synthetic tables with a high density of edge cases.

Values come from short lists of boundary values, nulls, NaN and infinities, so that keys collide
and rules interact. The data is skewed: duplicates of one record are about a third of `raw_trips`.
"""

import random
from datetime import date, datetime, timedelta

from tests import builders
from tests.builders import (
    INF,
    NAN,
    make_raw_record,
    make_stored_trip,
    write_table,
    make_zone_rows,
)

_TABLE_SCHEMAS = {
    "raw_trips": builders.RAW_SCHEMA,
    "raw_trips_resent": builders.RAW_SCHEMA,
    "raw_trips_legacy": builders.LEGACY_SCHEMA,
    "stored_trips": builders.STORED_TRIPS_SCHEMA,
    "stored_zone_hour": builders.STORED_ZONE_HOUR_SCHEMA,
    "stored_daily": builders.STORED_DAILY_SCHEMA,
    "landed_objects": builders.LISTING_SCHEMA,
    "zone_lookup": builders.ZONES_SCHEMA,
}

_ZONES = make_zone_rows(
    {1: "West", 4: "Centre", 7: "centre", 132: "Éast", 138: "Unknown", 264: None}
)

# Cover a pre-epoch time, both quarter boundaries, and five Sundays ending at the spring DST gap.
_SUNDAYS = [datetime(2024, 3, 10, 1, 50) - timedelta(weeks=weeks) for weeks in range(5)]
_BASE_PICKUP_TIMES = [
    datetime(1969, 12, 31, 23, 20),
    datetime(2023, 12, 31, 23, 45),
    datetime(2024, 3, 31, 23, 40),
    *_SUNDAYS,
]
_SOURCE_FILES = [
    "cab_tripdata_2024-03.parquet",
    "Cab [é] *_x_2024-13.v2.parquet",
    "_spare 100%",
]

_RAW_EDGE_VALUES = {
    "vendorid": [None, 6, 2**40],
    "tpep_pickup_datetime": [None],
    "tpep_dropoff_datetime": [None, datetime(2037, 6, 5)],
    "passenger_count": [None, NAN, INF, 0.0, 0.9, 6.9, 7.0, -1.5],
    "trip_distance": [None, NAN, INF, -1.0, 0.0, -0.0, 500.0, 500.01],
    "ratecodeid": [None, NAN, 99.0],
    "store_and_fwd_flag": [None, "", "Y", " y ", "\tY", "Ｙ"],
    "pulocationid": [None, 0, 266, -3, 2**32 + 132],
    "dolocationid": [None, 0, 999],
    "payment_type": [None, 0, 2, 9],
    "fare_amount": [None, NAN, -20.0, 0.0, 0.285, 1000.0, 1000.01],
    "extra": [None, NAN, 2e6, -0.125],
    "tip_amount": [None, NAN, INF, -2.0],
    "tolls_amount": [None, NAN],
    "total_amount": [None, NAN, INF, -1.0, 0.0],
    "airport_fee": [None, -0.0],
}
_STORED_EDGE_VALUES = {
    **{name: [None] for name in builders.STORED_TRIPS_SCHEMA},
    "dropoff_datetime": [None, datetime(2023, 12, 18, 9)],
    "passenger_count": [None, 0, 7],
    "trip_distance": [None, NAN, -1.0, 0.0],
    "pu_location_id": [None, 0, 132, 2**40],
    "fare_amount": [None, NAN, -5.0, 0.0],
    "total_amount": [None, NAN, INF, 1.0],
    "trip_duration_minutes": [None, NAN, 0.0, 30.0000001, 30.00001],
    "speed_mph": [None, NAN, 200.0, 201.0],
    "tip_pct": [None, NAN, -1.0],
    "is_airport_trip": [None, True],
    "pickup_date": [None, date(2003, 1, 1)],
}
_OBJECT_NAMES = [
    "",
    "///",
    "trips/2023/12/18/a.parquet",
    "trips//2023/12/19//b.parquet",
    "/trips/2023/12/20/c.parquet",
    "trips/2023/12/21",
    "trips/2023/12/22/",
    "trips/2023/12/23\n/d.parquet",
    "trips/2023/02/29/e.parquet",
    "trips/2024/02/29/f.parquet",
    "trips/0000/01/01/g.parquet",
    "trips/0001/01/01/h.parquet",
    "trips/2023/1/5/i.parquet",
    "trips/２０２３/12/18/j.parquet",
    "trips/ 2023/12/18/k.parquet",
    "Trips/2023/12/18/l.PARQUET",
    "trips/2023/12/m.parquet",
    "trips/n.parquet",
]


def _inject_edge_values(rng, row, edge_values, probability):
    overrides = {
        name: rng.choice(values)
        for name, values in edge_values.items()
        if rng.random() < probability
    }
    return {**row, **overrides}


def _generate_raw_records(rng, count, base_times):
    rows = []
    for _ in range(count):
        offset = timedelta(
            seconds=30 * rng.randrange(60),
            microseconds=rng.choice([0, 0, 0, 1, 999_999]),
        )
        row = make_raw_record(
            rng.choice(base_times) + offset,
            minutes=rng.choice([-1, 0, 0.005, 1, 5, 5.5, 6, 6.5, 15, 180, 181, 20_000]),
            pu=rng.choice([132, 132, 132, 1, 4, 7, 264]),
            do=rng.choice([4, 4, 4, 7, 132, 138]),
            vendorid=rng.choice([1, 1, 1, 2]),
            trip_distance=rng.choice([1.0, 1.0, 1.0, 2.0, 19.99]),
            fare_amount=rng.choice([20.0, 20.0, 20.0, 21.0, 23.01]),
            tip_amount=rng.choice([0.0, 4.0, 5.0]),
            source_file=rng.choice(_SOURCE_FILES),
        )
        rows.append(_inject_edge_values(rng, row, _RAW_EDGE_VALUES, 0.03))
    return rows


def _generate_raw_tables(rng):
    raw = _generate_raw_records(rng, 1500, _BASE_PICKUP_TIMES)
    raw += [
        {**row, "source_file": rng.choice(_SOURCE_FILES)}
        for row in rng.sample(raw, 300)
    ]
    raw += [{**row, "fare_amount": -20.0} for row in rng.choices(raw, k=40)]
    raw += [
        make_raw_record(_SUNDAYS[0] + timedelta(seconds=second), pu=9)
        for second in range(8)
    ]
    raw += [
        make_raw_record(_SUNDAYS[1], source_file=rng.choice(_SOURCE_FILES))
        for _ in range(900)
    ]
    rng.shuffle(raw)
    restated = [
        row for row in raw if str(row["tpep_pickup_datetime"]).startswith("2024-03-10")
    ]
    resent = [
        _inject_edge_values(rng, row, {"tip_amount": [9.0]}, 0.2)
        for row in restated[20:]
    ]
    resent += _generate_raw_records(rng, 30, [_SUNDAYS[1], datetime(2024, 4, 2)])
    resent.append(make_raw_record(_SUNDAYS[2], fare_amount=-1.0))
    legacy_edge_values = {
        "vendorid": [NAN, 1.5, None],
        "pulocationid": [138.7, INF, 2147483647.5, 2147483648.0],
        "meter_note": ["", "door\nopen", "領収書"],
    }
    legacy = [
        _inject_edge_values(
            rng, make_raw_record(_SUNDAYS[0], ratecodeid=1), legacy_edge_values, 0.4
        )
        for _ in range(60)
    ]
    return {"raw_trips": raw, "raw_trips_resent": resent, "raw_trips_legacy": legacy}


def _generate_stored_tables(rng):
    days = [date(2023, 12, 18), date(2023, 12, 19), date(2024, 2, 29), None]
    pickups = [datetime(2023, 12, day, hour) for day in (18, 20) for hour in range(24)]
    revenues = [28.0, 28.0, 0.0, -1.0, None, NAN, INF]
    return {
        "stored_trips": [
            _inject_edge_values(
                rng, make_stored_trip(rng.choice(pickups)), _STORED_EDGE_VALUES, 0.08
            )
            for _ in range(600)
        ],
        "stored_zone_hour": [
            {
                "pickup_date": rng.choice(days),
                "pu_location_id": rng.choice([161, 161, None]),
                "pickup_hour": rng.choice([None, *range(12)]),
                "trip_count": rng.choice([1] * 30 + [0, -1]),
                "total_revenue": rng.choice(revenues),
                "report_date": rng.choice(["2023-12-18", "2023-12-18 ", "soon"]),
            }
            for _ in range(150)
        ],
        "stored_daily": [
            {
                "pickup_date": day,
                "total_trips": 3,
                "total_revenue": revenue,
                "metric_date": "x",
            }
            for day, revenue in zip([days[0]] * 2 + days[2:] * 3, revenues)
        ],
    }


def _generate_object_listing():
    return [
        {
            "object_name": name,
            "container_name": container,
            "size_bytes": i % 7,
            "modified_at": datetime(2024, 3, 10, 2, i),
        }
        for i, name in enumerate(_OBJECT_NAMES)
        for container in ("raw", "Raw")
    ]


def _write(data_dir, tables):
    for name, column_types in _TABLE_SCHEMAS.items():
        write_table(data_dir / f"{name}.parquet", tables.get(name, []), column_types)


def write_edge_case_tables(data_dir, seed=7):
    """Generate all edge-case tables and write them to `data_dir`."""
    rng = random.Random(seed)
    static_tables = {
        "landed_objects": _generate_object_listing(),
        "zone_lookup": _ZONES,
    }
    _write(
        data_dir,
        {**_generate_raw_tables(rng), **_generate_stored_tables(rng), **static_tables},
    )


def write_empty_tables(data_dir):
    """Write all tables to `data_dir`, leaving them empty except for the zone lookup."""
    _write(data_dir, {"zone_lookup": _ZONES})
