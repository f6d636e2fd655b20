"""Explicit schemas and readers for every raw input table.

Types are fixed here rather than inferred, so a file that does not match fails
the read instead of yielding NULLs, and a column that older files lack reads as
NULL (the schema is the widest one, a superset of every file's columns).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Raw trip records as landed, source spelling kept. cbd_congestion_fee exists
# only in newer files; the lineage columns say which file a row came from.
TRIP_SCHEMA = T.StructType([
    T.StructField("VendorID", T.IntegerType()),
    T.StructField("tpep_pickup_datetime", T.TimestampNTZType()),
    T.StructField("tpep_dropoff_datetime", T.TimestampNTZType()),
    T.StructField("passenger_count", T.LongType()),
    T.StructField("trip_distance", T.DoubleType()),
    T.StructField("RatecodeID", T.LongType()),
    T.StructField("store_and_fwd_flag", T.StringType()),
    T.StructField("PULocationID", T.IntegerType()),
    T.StructField("DOLocationID", T.IntegerType()),
    T.StructField("payment_type", T.LongType()),
    T.StructField("fare_amount", T.DoubleType()),
    T.StructField("extra", T.DoubleType()),
    T.StructField("mta_tax", T.DoubleType()),
    T.StructField("tip_amount", T.DoubleType()),
    T.StructField("tolls_amount", T.DoubleType()),
    T.StructField("improvement_surcharge", T.DoubleType()),
    T.StructField("total_amount", T.DoubleType()),
    T.StructField("congestion_surcharge", T.DoubleType()),
    T.StructField("Airport_fee", T.DoubleType()),
    T.StructField("cbd_congestion_fee", T.DoubleType()),
    T.StructField("vehicle_id", T.LongType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("landed_at", T.TimestampNTZType()),
])

ZONE_SCHEMA = T.StructType([
    T.StructField("LocationID", T.IntegerType()),
    T.StructField("Borough", T.StringType()),
    T.StructField("Zone", T.StringType()),
    T.StructField("service_zone", T.StringType()),
])

ZONE_UPDATES_SCHEMA = T.StructType([
    T.StructField("load_id", T.LongType()),
    T.StructField("load_date", T.DateType()),
    T.StructField("LocationID", T.IntegerType()),
    T.StructField("Borough", T.StringType()),
    T.StructField("Zone", T.StringType()),
    T.StructField("service_zone", T.StringType()),
])

VEHICLE_EVENTS_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("vehicle_id", T.LongType()),
    T.StructField("event_ts", T.TimestampNTZType()),
    T.StructField("location_id", T.IntegerType()),
    T.StructField("state", T.StringType()),
    T.StructField("ingest_ts", T.TimestampNTZType()),
])

WEATHER_SCHEMA = T.StructType([
    T.StructField("hour_ts", T.TimestampNTZType()),
    T.StructField("temperature_c", T.DoubleType()),
    T.StructField("precipitation_mm", T.DoubleType()),
])

BOROUGH_GRANTS_SCHEMA = T.StructType([
    T.StructField("user_name", T.StringType()),
    T.StructField("borough", T.StringType()),
])

INGEST_LOG_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("logged_at", T.TimestampNTZType()),
])

LOAD_CONTROL_SCHEMA = T.StructType([
    T.StructField("source_name", T.StringType()),
    T.StructField("high_water_mark", T.TimestampNTZType()),
    T.StructField("updated_at", T.TimestampNTZType()),
])


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read Parquet at ``path`` under ``schema``; columns a file lacks read as NULL."""
    return spark.read.schema(schema).parquet(path)


def read_trips(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, TRIP_SCHEMA)


def read_zone_lookup(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, ZONE_SCHEMA)


def read_zone_csv(spark: SparkSession, path: str) -> DataFrame:
    """The zone lookup as delivered in CSV form (header row), under the same fixed schema."""
    return (spark.read.schema(ZONE_SCHEMA).option("header", True).option("mode", "FAILFAST")
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


def register_view(df: DataFrame, name: str) -> DataFrame:
    """Name a stage for later SQL; returns the frame unchanged."""
    df.createOrReplaceTempView(name)
    return df


def read_zone_updates(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, ZONE_UPDATES_SCHEMA)


def read_vehicle_events(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, VEHICLE_EVENTS_SCHEMA)


def read_weather(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, WEATHER_SCHEMA)


def read_borough_grants(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, BOROUGH_GRANTS_SCHEMA)


def read_ingest_log(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, INGEST_LOG_SCHEMA)


def read_load_control(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, LOAD_CONTROL_SCHEMA)


def declared_schema(spark: SparkSession, path: str) -> T.StructType:
    """Stored columns with the nullability that the files declare; Spark itself reads every column as nullable."""
    stored, jvm = spark.read.parquet(path), spark.sparkContext._jvm
    files = stored.inputFiles()
    if not files:
        return stored.schema
    source = jvm.org.apache.parquet.hadoop.util.HadoopInputFile.fromPath(
        jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(files[0])), spark.sparkContext._jsc.hadoopConfiguration())
    reader = jvm.org.apache.parquet.hadoop.ParquetFileReader.open(source)
    try:
        columns = reader.getFileMetaData().getSchema().getFields()
        required = {c.getName() for c in columns if c.getRepetition().toString() == "REQUIRED"}
    finally:
        reader.close()
    return T.StructType([T.StructField(f.name, f.dataType, f.name not in required) for f in stored.schema.fields])
