"""Readers for the raw inputs, each under a fixed, explicit schema."""

from farebox.sources.tables import (
    BOROUGH_GRANTS_SCHEMA, INGEST_LOG_SCHEMA, LOAD_CONTROL_SCHEMA, TRIP_SCHEMA,
    VEHICLE_EVENTS_SCHEMA, WEATHER_SCHEMA, ZONE_SCHEMA, ZONE_UPDATES_SCHEMA,
    read_borough_grants, read_ingest_log, read_load_control, read_table, read_trips,
    read_vehicle_events, read_weather, read_zone_csv, read_zone_lookup, read_zone_updates, register_view,
    table_path,
)
