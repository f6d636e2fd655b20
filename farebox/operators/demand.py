"""Zone-hour demand and its forecasts.

The grid is zones x hours of the trip period, both fixed, so its size does not
grow with the trip data; trip counts are reduced to grid cells by a partial
aggregate before they meet the grid. Lags are windows over one zone's hours
(a few thousand rows), which the dense grid makes exact.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.functions import hour_start, wall_clock
from farebox.operators.weather import PERIOD_END, PERIOD_START
from farebox.session import checkpoint_root

WEEK = 168  # hours


def zone_hourly_demand(clean: DataFrame, zones: DataFrame, start: dt.datetime = PERIOD_START,
                       end: dt.datetime = PERIOD_END) -> DataFrame:
    s = wall_clock(start)
    e = wall_clock(end)
    grid = zones.select(F.col("LocationID").alias("location_id"),
                        F.explode(F.sequence(s, e - F.expr("INTERVAL 1 HOUR"), F.expr("INTERVAL 1 HOUR")))
                        .alias("hour_ts"))
    counts = (clean.filter((F.col("pickup_ts") >= s) & (F.col("pickup_ts") < e))
              .groupBy(F.col("pu_location_id").alias("location_id"),
                       hour_start(F.col("pickup_ts")).alias("hour_ts"))
              .agg(F.count(F.lit(1)).alias("_n")))
    return (grid.join(counts, ["location_id", "hour_ts"], "left")
            .select("location_id", "hour_ts", F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias("pickups")))


def with_lags(demand: DataFrame, lags: tuple[int, ...]) -> DataFrame:
    w = Window.partitionBy("location_id").orderBy("hour_ts")
    return demand.withColumns({f"lag_{k}": F.lag("pickups", k).over(w) for k in lags})


FORECAST_FROM = dt.datetime(2024, 1, 29)


def trailing_forecast(demand: DataFrame, first_hour: dt.datetime = FORECAST_FROM, weeks: int = 4) -> DataFrame:
    """Demand from ``first_hour`` on with ``forecast``, the mean of the same hour in the ``weeks`` before, and last week's ``naive``."""
    lags = tuple(WEEK * (i + 1) for i in range(weeks))
    return (with_lags(demand, lags).filter(F.col("hour_ts") >= wall_clock(first_hour))
            .select("location_id", "hour_ts", "pickups", (sum(F.col(f"lag_{k}") for k in lags) / float(weeks)).alias("forecast"),
                    F.col(f"lag_{WEEK}").alias("naive")))


def demand_forecast_mape(demand: DataFrame, scored_from: dt.datetime = FORECAST_FROM, weeks: int = 4) -> DataFrame:
    """Trailing same-hour-of-week mean against seasonal naive, scored by MAPE."""
    c, forecast, naive = F.col("pickups"), F.col("forecast"), F.col("naive")
    scored = trailing_forecast(demand, scored_from, weeks).filter(c > 0)
    out = scored.groupBy("location_id").agg(
        F.count(F.lit(1)).alias("scored_hours"),
        F.avg(F.abs(c - forecast) / c).alias("mape_model"),
        F.avg(F.abs(c - naive) / c).alias("mape_naive"))
    return out.withColumn("beats_naive", F.col("mape_model") < F.col("mape_naive"))


def holiday_demand_shift(clean: DataFrame, zones: DataFrame, calendar: DataFrame, start: dt.datetime = PERIOD_START,
                         end: dt.datetime = PERIOD_END) -> DataFrame:
    """Each zone's pickups on each holiday against its mean on the period's other days of that weekday.

    Days without pickups count as 0, since a zone's trips are divided by the number of
    such days in the calendar. Trips outside the period or the zone lookup count nowhere.
    """
    days = calendar.where((F.col("date") >= F.lit(start.date())) & (F.col("date") < F.lit(end.date()))).select("date", "day_of_week", "is_us_holiday")
    # A few rows: the holidays with the number of plain days of their weekday.
    usual_days = days.where(~F.col("is_us_holiday")).groupBy("day_of_week").agg(F.count("*").alias("days"))
    holidays = days.where("is_us_holiday").join(usual_days, "day_of_week", "left").agg(
        F.collect_list(F.struct("date", "day_of_week", "days"))).scalar()
    grid = zones.select(F.col("LocationID").alias("location_id"), F.explode(holidays).alias("h")).select("location_id", "h.*")

    daily = clean.groupBy(F.col("pu_location_id").alias("location_id"), F.col("partition_date").alias("date")).agg(F.count("*").alias("trips")).join(days, "date")
    plain = daily.where(~F.col("is_us_holiday")).groupBy("location_id", "day_of_week").agg(F.sum("trips").alias("usual_trips"))
    on_holiday = daily.where("is_us_holiday").select("location_id", "date", "trips")
    usual = F.coalesce(F.col("usual_trips"), F.lit(0)) / F.col("days")
    return (grid.join(plain, ["location_id", "day_of_week"], "left").join(on_holiday, ["location_id", "date"], "left")
            .select("location_id", F.col("date").alias("holiday_date"), F.coalesce("trips", F.lit(0)).alias("holiday_pickups"), usual.alias("usual_pickups"))
            .withColumn("shift_pct", F.when(F.col("usual_pickups") > 0, 100 * (F.col("holiday_pickups") - F.col("usual_pickups")) / F.col("usual_pickups"))))


def forecast_features(demand: DataFrame) -> tuple[DataFrame, list[str]]:
    """Per zone-hour features built only from hours strictly before it."""
    w = Window.partitionBy("location_id").orderBy("hour_ts")
    lags = (1, 2, 24, WEEK, 2 * WEEK, 3 * WEEK, 4 * WEEK)
    feats = demand.withColumns({f"lag_{k}": F.lag("pickups", k).over(w) for k in lags})
    feats = feats.withColumns({
        "mean_24h": F.avg("pickups").over(w.rowsBetween(-24, -1)),
        "mean_4w": F.avg("pickups").over(w.rowsBetween(-4 * WEEK, -1)),
        "same_hour_4w": sum(F.col(f"lag_{WEEK * i}") for i in (1, 2, 3, 4)) / 4.0,
    })
    names = [f"lag_{k}" for k in lags] + ["mean_24h", "mean_4w", "same_hour_4w"]
    return feats, names


def demand_forecast_model(demand: DataFrame, test_from: dt.datetime = dt.datetime(2024, 3, 1)) -> DataFrame:
    """Next-hour demand per zone from a linear model on lag and trailing-mean features.

    Trained on hours before ``test_from`` with non-zero demand, weighted by
    1 / demand^2 so the fit minimises relative error (the quantity MAPE
    scores). Every test hour is forecast from features of earlier hours only.
    Fitting is a distributed pyspark.ml job over the zone-hour table, which is
    checkpointed, since fitting and forecasting both read it.
    """
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression

    checkpoint_root(demand.sparkSession)
    feats, names = forecast_features(demand.checkpoint())
    split = wall_clock(test_from)
    usable = feats.filter(F.col(f"lag_{4 * WEEK}").isNotNull())
    assembler = VectorAssembler(inputCols=names, outputCol="features")
    train = assembler.transform(
        usable.filter((F.col("hour_ts") < split) & (F.col("pickups") > 0))
        .withColumn("w", 1.0 / (F.col("pickups").cast("double") ** 2)))
    model = LinearRegression(featuresCol="features", labelCol="pickups", weightCol="w",
                             regParam=0.01, elasticNetParam=0.0, maxIter=50).fit(train)
    test = assembler.transform(usable.filter(F.col("hour_ts") >= split))
    scored = model.transform(test)
    return scored.select("location_id", "hour_ts",
                         F.greatest(F.col("prediction"), F.lit(0.0)).alias("forecast"),
                         F.col("pickups").alias("actual"))


def forecast_mape(forecasts: DataFrame, demand: DataFrame) -> DataFrame:
    """MAPE of the model and of seasonal naive over test rows with non-zero demand."""
    naive = with_lags(demand, (WEEK,)).select("location_id", "hour_ts", F.col(f"lag_{WEEK}").alias("naive"))
    rows = forecasts.join(naive, ["location_id", "hour_ts"]).filter(F.col("actual") > 0)
    a = F.col("actual")
    return rows.agg(F.avg(F.abs(a - F.col("forecast")) / a).alias("mape_model"),
                    F.avg(F.abs(a - F.col("naive")) / a).alias("mape_naive"))


# Cross-check SQL (DuckDB dialect) over the input views.
ZONE_HOURLY_DEMAND_SQL = f"""
WITH g AS (SELECT z.LocationID AS location_id, h AS hour_ts FROM taxi_zones z,
           range(TIMESTAMP '2024-01-01 00:00:00', TIMESTAMP '2024-04-01 00:00:00', INTERVAL 1 HOUR) t(h)),
c AS (SELECT pu_location_id AS location_id, date_trunc('hour', pickup_ts) AS hour_ts, count(*) AS n
      FROM clean_trips WHERE pickup_ts >= TIMESTAMP '2024-01-01' AND pickup_ts < TIMESTAMP '2024-04-01'
      GROUP BY ALL)
SELECT g.location_id, g.hour_ts, CAST(coalesce(c.n, 0) AS BIGINT) AS pickups
FROM g LEFT JOIN c USING (location_id, hour_ts)
"""

DEMAND_FORECAST_MAPE_SQL = f"""
WITH d AS ({ZONE_HOURLY_DEMAND_SQL}),
x AS (SELECT a.location_id, a.hour_ts, a.pickups AS c,
             (SELECT avg(b.pickups) FROM d b WHERE b.location_id = a.location_id
                AND b.hour_ts IN (a.hour_ts - INTERVAL 168 HOUR, a.hour_ts - INTERVAL 336 HOUR,
                                  a.hour_ts - INTERVAL 504 HOUR, a.hour_ts - INTERVAL 672 HOUR)) AS f,
             (SELECT b.pickups FROM d b WHERE b.location_id = a.location_id
                AND b.hour_ts = a.hour_ts - INTERVAL 168 HOUR) AS n
      FROM d a WHERE a.hour_ts >= TIMESTAMP '2024-01-29 00:00:00' AND a.pickups > 0)
SELECT location_id, count(*) AS scored_hours, avg(abs(c - f) / c) AS mape_model, avg(abs(c - n) / c) AS mape_naive,
       avg(abs(c - f) / c) < avg(abs(c - n) / c) AS beats_naive
FROM x GROUP BY location_id
"""

HOLIDAY_DEMAND_SHIFT_SQL = """
WITH d AS (SELECT CAST(t AS DATE) AS day, day IN (DATE '2024-01-01', DATE '2024-01-15', DATE '2024-02-19') AS holiday
           FROM range(DATE '2024-01-01', DATE '2024-04-01', INTERVAL 1 DAY) r(t)),
g AS (SELECT LocationID AS z, day, holiday, (SELECT count(*) FROM clean_trips WHERE pu_location_id = LocationID AND partition_date = day) AS n FROM taxi_zones, d),
u AS (SELECT z, dayofweek(day) AS w, avg(n) AS usual FROM g WHERE NOT holiday GROUP BY ALL)
SELECT z AS location_id, day AS holiday_date, n AS holiday_pickups, usual AS usual_pickups,
       CASE WHEN usual > 0 THEN 100 * (n - usual) / usual END AS shift_pct
FROM g JOIN u USING (z) WHERE holiday AND w = dayofweek(day)
"""
