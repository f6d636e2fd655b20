"""Builders for small, made-up trip rows used by the tests."""

import datetime as dt

from farebox.sources.tables import TRIP_SCHEMA

BASE = {
    "VendorID": 1, "tpep_pickup_datetime": dt.datetime(2024, 1, 10, 10, 0, 0),
    "tpep_dropoff_datetime": dt.datetime(2024, 1, 10, 10, 20, 0), "passenger_count": 1,
    "trip_distance": 3.5, "RatecodeID": 1, "store_and_fwd_flag": "N", "PULocationID": 10,
    "DOLocationID": 20, "payment_type": 1, "fare_amount": 17.0, "extra": 1.0, "mta_tax": 0.5,
    "tip_amount": 2.0, "tolls_amount": 0.0, "improvement_surcharge": 1.0, "total_amount": 21.5,
    "congestion_surcharge": 2.5, "Airport_fee": 0.0, "cbd_congestion_fee": None, "vehicle_id": 7,
    "source_file": "incoming/trips/2024-01/made_up.parquet", "landed_at": dt.datetime(2024, 2, 1),
}


def trip(**changes):
    row = {**BASE, **changes}
    return tuple(row[f.name] for f in TRIP_SCHEMA.fields)


def frame(spark, rows):
    return spark.createDataFrame(rows, TRIP_SCHEMA)
