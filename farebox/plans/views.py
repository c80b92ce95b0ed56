"""The fourteen analytical views over clean trips.

Each view is a function ``(clean trips[, zones]) -> DataFrame``.  They are
grouped aggregates, planned by Catalyst as a partial aggregate before the
shuffle and a final one after it, so a skewed zone or hour only makes a
map-side partial row larger, never one reducer's input.

Calendar parts that are functions of the pickup date (year, month, week,
weekday, season) are derived *after* aggregating by date: the shuffle then
carries one date instead of five keys.  Money is aggregated in whole cents
(see ``farebox.functions.money``).  Zone names come from a broadcast join
on zone id; names group as stored, so ids sharing a name merge.

A single view groups the trips once, by its own keys, and computes only the
measures it uses (Catalyst prunes the other aggregates and, with them, their
scan columns).  Where all views are wanted, twelve of them are derived from
three shared aggregations of "measures" (counts and exact sums), see
:data:`GRAINS`:

* :func:`trip_cube`, per pickup date, hour, payment code and rider category;
* :func:`hourly_borough_measures`, per date, pickup hour and borough pair;
* :func:`zone_pair_measures`, per date and zone pair.

Roll-ups from a grain only add measures, so they are exact.
``peak_hours_by_zone`` and ``rate_code_analysis`` always aggregate on their
own: a shared grain fine enough for both would shuffle far more partial rows
than the scan it saves.  All fourteen views thus take five trip scans.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.functions import calendar as cal
from farebox.functions import codes
from farebox.functions.money import cents, round_half_away_ratio, rounded_mean, rounded_percentage
from farebox.operators.cleaning import card_trips
from farebox.operators.zones import airport_trips, join_both_zones, join_pickup_zone
from farebox.session import ensure_checkpoint_dir

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"


def _date_parts(*parts: str) -> list:
    """Calendar columns computed from ``trip_date``."""
    d = F.col("trip_date")
    make = {
        "year": lambda: cal.year_of(d),
        "month": lambda: cal.month_of(d),
        "day": lambda: cal.day_of_month(d),
        "week": lambda: cal.sunday_week(d),
        "weekday": lambda: cal.weekday_sunday1(d),
        "season": lambda: cal.season(cal.month_of(d)),
    }
    return [make[p]().alias(p) for p in parts]


def _sum_units(col, name: str, scale: int = 100):
    return F.sum(cents(col, scale)).alias(f"_s_{name}")


def _count_of(col, name: str):
    return F.count(col).alias(f"_n_{name}")


def _mean_r2(name: str, scale: int = 100):
    return rounded_mean(F.col(f"_s_{name}"), F.col(f"_n_{name}"), scale).alias(name)


def _dollars(col: str, scale: int = 100):
    return F.col(col).cast("double") / F.lit(float(scale))


# ------------------------------------------------------------ per pickup date

REVENUE_COLUMNS = {
    "total_revenue": "total_amount",
    "fare_revenue": "fare_amount",
    "tip_revenue": "tip_amount",
    "tolls_revenue": "tolls_amount",
    "congestion_revenue": "congestion_surcharge",
}


CUBE_KEYS = ["trip_date", "pickup_hour", "payment_type", "passenger_category"]


def trip_measures(trips: DataFrame, keys: list[str], scale: int = 100, also: tuple[str, ...] = ()) -> DataFrame:
    """Counts and exact sums per ``keys``, some of :data:`CUBE_KEYS`, and per columns of the trips named in ``also``.

    The combined charge (tax + congestion + airport fee) is added per row, so
    a NULL in any of the three removes that row from the combined sum;
    durations are whole minutes, truncated toward zero.
    """
    combined = cents("mta_tax", scale) + cents("congestion_surcharge", scale) + cents("airport_fee", scale)
    minutes = cal.whole_minutes(PICKUP, DROPOFF)
    columns = {
        "trip_date": cal.trip_date(PICKUP),
        "pickup_hour": cal.hour_of(PICKUP),
        "payment_type": F.col("payment_type"),
        "passenger_category": codes.passenger_category("passenger_count"),
    }
    return trips.groupBy(*[columns[k].alias(k) for k in keys], *also).agg(
        F.count(F.lit(1)).alias("total_trips"),
        *[_sum_units(src, out, scale) for out, src in REVENUE_COLUMNS.items()],
        _sum_units("mta_tax", "mta", scale),
        _sum_units("airport_fee", "air", scale),
        F.sum(combined).alias("_s_comb"),
        F.count(combined).alias("_n_comb"),
        F.sum(minutes).alias("_s_min"),
        F.count(minutes).alias("_n_min"),
    )


def trip_cube(trips: DataFrame, scale: int = 100, also: tuple[str, ...] = ()) -> DataFrame:
    """The measures by all four keys: at most a few hundred rows per date, whatever the trip count."""
    return trip_measures(trips, CUBE_KEYS, scale, also)


def roll_up(m: DataFrame, keys: list, measures: list[str]) -> DataFrame:
    """Sum ``measures`` of a grain over ``keys``: exact, since the measures are counts and sums."""
    return m.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in measures])


def _demand(daily: DataFrame, scale: int) -> DataFrame:
    return daily.select("trip_date", *_date_parts("year", "month", "week", "weekday"), "total_trips")


def _revenue(daily: DataFrame, scale: int) -> DataFrame:
    return daily.select(
        "trip_date",
        *_date_parts("year", "month", "week", "weekday"),
        *[_dollars(f"_s_{out}", scale).alias(out) for out in REVENUE_COLUMNS],
    )


def _charges(daily: DataFrame, scale: int) -> DataFrame:
    return daily.select(
        "trip_date",
        *_date_parts("year", "month"),
        "total_trips",
        _dollars("_s_mta", scale).alias("total_MTA_tax"),
        _dollars("_s_congestion_revenue", scale).alias("total_congestion_surcharge"),
        _dollars("_s_air", scale).alias("total_airport_fees"),
        _dollars("_s_comb", scale).alias("total_additional_revenue"),
        rounded_mean(F.col("_s_comb"), F.col("_n_comb"), scale).alias("avg_additional_charge_per_trip"),
    )


def _passengers(m: DataFrame, scale: int) -> DataFrame:
    return m.select("trip_date", *_date_parts("year", "month", "season"), "passenger_category", "total_trips")


def _payments(m: DataFrame, scale: int) -> DataFrame:
    with_daily = m.withColumn("daily_total_trips", F.sum("total_trips").over(Window.partitionBy("trip_date")))
    return with_daily.select(
        "trip_date",
        *_date_parts("year", "month", "week"),
        codes.payment_method("payment_type").alias("payment_method"),
        "total_trips",
        "daily_total_trips",
        rounded_percentage(F.col("total_trips"), F.col("daily_total_trips")).alias("payment_percentage"),
    )


def _durations(m: DataFrame, scale: int) -> DataFrame:
    mean = round_half_away_ratio(F.col("_s_min") * F.lit(100), F.col("_n_min")).cast("double") / F.lit(100.0)
    return m.select(
        *_date_parts("year", "month", "day"),
        F.col("pickup_hour").alias("hour"),
        mean.alias("avg_trip_duration_min"),
        "total_trips",
    )


# View name -> (its keys, its columns from measures by these keys)
CUBE_VIEWS = {
    "demand_over_time": (["trip_date"], _demand),
    "passenger_trends_by_season": (["trip_date", "passenger_category"], _passengers),
    "total_fare_revenue_over_time": (["trip_date"], _revenue),
    "payment_type_trends": (["trip_date", "payment_type"], _payments),
    "additional_charges_revenue": (["trip_date"], _charges),
    "trip_duration_analysis": (["trip_date", "pickup_hour"], _durations),
}


def _cube_view(name: str, trips: DataFrame, scale: int = 100) -> DataFrame:
    """One view on its own: trips grouped once, by the view's keys."""
    keys, columns = CUBE_VIEWS[name]
    return columns(trip_measures(trips, keys, scale), scale)


def view_from_cube(name: str, cube: DataFrame, scale: int = 100) -> DataFrame:
    """The same view from a trip cube that is there already."""
    keys, columns = CUBE_VIEWS[name]
    return columns(roll_up(cube, keys, [c for c in cube.columns if c not in CUBE_KEYS]), scale)


def demand_over_time(trips: DataFrame) -> DataFrame:
    """Trips per pickup date with year, month, Sunday-based week and weekday."""
    return _cube_view("demand_over_time", trips)


def total_fare_revenue_over_time(trips: DataFrame, scale: int = 100) -> DataFrame:
    """Unrounded (exact to the cent) revenue sums per pickup date; NULL when all inputs are NULL."""
    return _cube_view("total_fare_revenue_over_time", trips, scale)


def additional_charges_revenue(trips: DataFrame, scale: int = 100) -> DataFrame:
    """Daily tax, congestion and airport charge revenue, and their per-row combination."""
    return _cube_view("additional_charges_revenue", trips, scale)


def passenger_trends_by_season(trips: DataFrame) -> DataFrame:
    """Single versus multiple passenger trips per date, with the season."""
    return _cube_view("passenger_trends_by_season", trips)


def payment_type_trends(trips: DataFrame) -> DataFrame:
    """Daily trips per payment code and each code's share of the day.

    Grouped by the code, labelled afterwards: codes without a label keep a
    row each with a NULL ``payment_method``.  The daily total is a window
    over the small aggregated rows (a few codes per date), not over trips.
    """
    return _cube_view("payment_type_trends", trips)


def trip_duration_analysis(trips: DataFrame) -> DataFrame:
    """Mean whole-minute duration per pickup year, month, day and hour."""
    return _cube_view("trip_duration_analysis", trips)


# ------------------------------------- per date, pickup hour and borough pair

FARE_MEASURES = {
    "avg_fare_per_trip": "fare_amount",
    "avg_total_amount_per_trip": "total_amount",
    "avg_trip_distance": "trip_distance",
}
TIP_MEASURES = {"avg_tip_amount": "tip_amount", "avg_total_fare": "total_amount", "avg_fare": "fare_amount"}
TIP_RATIO_UNITS = 100_000_000


def hourly_borough_measures(trips: DataFrame, zones: DataFrame, scale: int = 100, also: tuple[str, ...] = ()) -> DataFrame:
    """Counts and cent sums per date, pickup hour and borough pair.

    Measures over all trips feed the distance and fare views; conditional
    aggregates over card trips (the only ones with recorded tips) feed the
    tipping view.  Each card trip's tip share is held in units of 1e-8, so
    its mean is an exact integer ratio.
    """
    zoned = join_both_zones(trips, zones)
    card = F.col("payment_type") == 1
    ratio = F.round(
        F.try_divide(F.col("tip_amount"), F.col("total_amount")) * F.lit(float(TIP_RATIO_UNITS))
    ).cast("long")
    tip_parts = []
    for out, src in TIP_MEASURES.items():
        on_card = F.when(card, cents(src, scale))
        tip_parts += [F.sum(on_card).alias(f"_s_{out}"), F.count(on_card).alias(f"_n_{out}")]
    card_ratio = F.when(card, ratio)
    return zoned.groupBy(
        cal.trip_date(PICKUP).alias("trip_date"),
        cal.hour_of(PICKUP).alias("pickup_hour"),
        "pickup_borough",
        "dropoff_borough",
        *also,
    ).agg(
        F.count(F.lit(1)).alias("total_trips"),
        *[x for out, src in FARE_MEASURES.items() for x in (_sum_units(src, out, scale), _count_of(src, out))],
        F.count_if(card).alias("_card_trips"),
        F.count_if(card & (F.col("tip_amount") > 0)).alias("_card_tipped"),
        *tip_parts,
        F.sum(card_ratio).alias("_s_ratio"),
        F.count(card_ratio).alias("_n_ratio"),
    )


_HOURLY_KEYS = ["pickup_hour", "pickup_borough", "dropoff_borough"]


def distance_from_hourly(m: DataFrame, scale: int = 100) -> DataFrame:
    n = F.col("_n_avg_trip_distance")
    mean = F.col("_s_avg_trip_distance").cast("double") / (n * F.lit(scale)).cast("double")
    return m.select(
        "trip_date",
        *_date_parts("year", "month", "season"),
        *_HOURLY_KEYS,
        F.when(n > 0, mean).alias("avg_trip_distance"),
    )


def fares_from_hourly(m: DataFrame, scale: int = 100) -> DataFrame:
    return m.select(
        "trip_date",
        *_date_parts("year", "month"),
        *_HOURLY_KEYS,
        *[_mean_r2(out, scale) for out in FARE_MEASURES],
        "total_trips",
    )


def tips_from_hourly(m: DataFrame, scale: int = 100) -> DataFrame:
    cards = m.where(F.col("_card_trips") > 0)
    # mean tip share in units of 1e-4, rounded half away; as a percentage that is units / 100
    share_4dp = round_half_away_ratio(F.col("_s_ratio"), F.col("_n_ratio") * F.lit(TIP_RATIO_UNITS // 10_000))
    return cards.select(
        "trip_date",
        *_date_parts("year", "month"),
        *_HOURLY_KEYS,
        F.col("_card_trips").alias("total_trips"),
        F.col("_card_tipped").alias("tipped_trips"),
        rounded_percentage(F.col("_card_tipped"), F.col("_card_trips")).alias("tip_frequency_percentage"),
        *[_mean_r2(out, scale) for out in TIP_MEASURES],
        (share_4dp.cast("double") / F.lit(100.0)).alias("avg_tip_percentage"),
    )


def avg_trip_distance_analysis(trips: DataFrame, zones: DataFrame, scale: int = 100) -> DataFrame:
    """Unrounded mean distance per date, pickup hour and borough pair, with the season."""
    return distance_from_hourly(hourly_borough_measures(trips, zones, scale), scale)


def avg_fare_analysis(trips: DataFrame, zones: DataFrame, scale: int = 100) -> DataFrame:
    """Rounded mean fare, total and distance per date, pickup hour and borough pair."""
    return fares_from_hourly(hourly_borough_measures(trips, zones, scale), scale)


def tipping_behavior_analysis(trips: DataFrame, zones: DataFrame, scale: int = 100) -> DataFrame:
    """Tip frequency and size of card trips per date, pickup hour and borough pair.

    ``avg_tip_percentage`` is the mean of tip / total (NULL where the total
    is 0) rounded half away to four decimals, then times 100.
    """
    return tips_from_hourly(hourly_borough_measures(card_trips(trips), zones, scale), scale)


# --------------------------------------------------- per date and zone pair

ZONE_NAMES = ["pickup_borough", "pickup_zone", "dropoff_borough", "dropoff_zone"]


def zone_pair_measures(trips: DataFrame, zones: DataFrame, scale: int = 100, also: tuple[str, ...] = ()) -> DataFrame:
    """Trips and exact total and distance sums per pickup date and
    pickup-to-drop-off borough and zone names."""
    return _fares_and_distances(join_both_zones(trips, zones), [*ZONE_NAMES, *also], scale)


def _fares_and_distances(zoned: DataFrame, keys: list, scale: int) -> DataFrame:
    return zoned.groupBy(cal.trip_date(PICKUP).alias("trip_date"), *keys).agg(
        F.count(F.lit(1)).alias("total_trips"),
        _sum_units("total_amount", "avg_fare", scale),
        _count_of("total_amount", "avg_fare"),
        _sum_units("trip_distance", "avg_distance", scale),
        _count_of("trip_distance", "avg_distance"),
    )


def pairs_from_zone_pairs(m: DataFrame, scale: int = 100) -> DataFrame:
    return m.select("trip_date", *_date_parts("year", "month", "week", "weekday"), *ZONE_NAMES, "total_trips")


def volume_from_zone_pairs(m: DataFrame, scale: int = 100) -> DataFrame:
    return m.select(
        "trip_date", *_date_parts("year", "month"),
        "pickup_borough", "dropoff_borough", "pickup_zone", "dropoff_zone", "total_trips",
    )


def popular_pickup_dropoff(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips per pickup date and pickup-to-drop-off borough and zone names."""
    return pairs_from_zone_pairs(zone_pair_measures(trips, zones))


def trip_volume_by_borough(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips per date and pickup-to-drop-off borough and zone names (no week parts)."""
    return volume_from_zone_pairs(zone_pair_measures(trips, zones))


def zone_pair_counts(trips: DataFrame, zones: DataFrame, keys: list[str]) -> DataFrame:
    """Trips joined to zones at both ends, counted per ``keys`` as ``total_trips``.

    The zone-pair views at a coarser grain: a report that only sums their
    counts over some of their keys gets the same totals straight from the
    trips, without first building one row per date and zone pair.
    """
    zoned = join_both_zones(trips, zones)
    calendar = {
        "trip_date": cal.trip_date(PICKUP),
        "year": cal.year_of(PICKUP),
        "month": cal.month_of(PICKUP),
        "week": cal.sunday_week(PICKUP),
        "weekday": cal.weekday_sunday1(PICKUP),
    }
    cols = [calendar[k].alias(k) if k in calendar else F.col(k) for k in keys]
    return zoned.groupBy(*cols).agg(F.count(F.lit(1)).alias("total_trips"))


# ------------------------------------------------------------- other views

def peak_hours_by_zone(trips: DataFrame, zones: DataFrame, also: tuple[str, ...] = ()) -> DataFrame:
    """Trips per pickup hour and pickup borough and zone name (pickup end only).

    Aggregated directly at its own grain: a finer shared grain (by date and
    rate code too) would shuffle far more partial rows than it saves.
    """
    zoned = join_pickup_zone(trips, zones)
    return zoned.groupBy(
        cal.hour_of(PICKUP).alias("pickup_hour"),
        F.col("pickup_borough").alias("Borough"),
        F.col("pickup_zone").alias("Zone"),
        *also,
    ).agg(F.count(F.lit(1)).alias("total_trips"))


def rate_code_measures(trips: DataFrame, zones: DataFrame, scale: int = 100, also: tuple[str, ...] = ()) -> DataFrame:
    """Trips and exact total sums per pickup month, pickup borough and rate code."""
    return join_pickup_zone(trips, zones).groupBy(
        cal.year_of(PICKUP).alias("year"),
        cal.month_of(PICKUP).alias("month"),
        "pickup_borough",
        F.col("RatecodeID").alias("RateCodeID"),
        *also,
    ).agg(
        F.count(F.lit(1)).alias("total_trips"),
        _sum_units("total_amount", "avg_fare", scale),
        _count_of("total_amount", "avg_fare"),
    )


def rate_codes_from_measures(m: DataFrame, scale: int = 100) -> DataFrame:
    return m.select(
        "year",
        "month",
        "pickup_borough",
        "RateCodeID",
        codes.rate_code_description("RateCodeID").alias("rate_code_description"),
        "total_trips",
        _mean_r2("avg_fare", scale),
    )


def rate_code_analysis(trips: DataFrame, zones: DataFrame, scale: int = 100) -> DataFrame:
    """Monthly trips and rounded mean total per pickup borough and rate code (pickup end only)."""
    return rate_codes_from_measures(rate_code_measures(trips, zones, scale), scale)


def _airport_days(m: DataFrame, scale: int) -> DataFrame:
    return m.select(
        "trip_date",
        *_date_parts("year", "month"),
        "airport",
        "total_trips",
        _mean_r2("avg_fare", scale),
        _mean_r2("avg_distance", scale),
    )


def airports_from_zone_pairs(m: DataFrame, scale: int = 100, airports=codes.AIRPORT_ZONES) -> DataFrame:
    agg = roll_up(
        airport_trips(m, airports),
        ["trip_date", codes.airport_of("pickup_zone", "dropoff_zone", airports).alias("airport")],
        ["total_trips", "_s_avg_fare", "_n_avg_fare", "_s_avg_distance", "_n_avg_distance"],
    )
    return _airport_days(agg, scale)


def airport_trips_analysis(trips: DataFrame, zones: DataFrame, scale: int = 100,
                           airports=codes.AIRPORT_ZONES) -> DataFrame:
    """Daily trips per airport (first of JFK, LaGuardia, Newark at either end)
    with rounded mean total and distance."""
    zoned = airport_trips(join_both_zones(trips, zones), airports)
    airport = codes.airport_of("pickup_zone", "dropoff_zone", airports).alias("airport")
    return _airport_days(_fares_and_distances(zoned, [airport], scale), scale)


# View name -> (function, needs zones)
VIEWS = {
    "demand_over_time": (demand_over_time, False),
    "peak_hours_by_zone": (peak_hours_by_zone, True),
    "popular_pickup_dropoff": (popular_pickup_dropoff, True),
    "avg_trip_distance_analysis": (avg_trip_distance_analysis, True),
    "passenger_trends_by_season": (passenger_trends_by_season, False),
    "total_fare_revenue_over_time": (total_fare_revenue_over_time, False),
    "avg_fare_analysis": (avg_fare_analysis, True),
    "payment_type_trends": (payment_type_trends, False),
    "tipping_behavior_analysis": (tipping_behavior_analysis, True),
    "additional_charges_revenue": (additional_charges_revenue, False),
    "trip_volume_by_borough": (trip_volume_by_borough, True),
    "airport_trips_analysis": (airport_trips_analysis, True),
    "rate_code_analysis": (rate_code_analysis, True),
    "trip_duration_analysis": (trip_duration_analysis, False),
}

# Grains: name -> (measures function, needs zones, {view: projection of the measures})
GRAINS = {
    "trip_cube": (trip_cube, False, {name: partial(view_from_cube, name) for name in CUBE_VIEWS}),
    "hourly_borough": (hourly_borough_measures, True, {
        "avg_trip_distance_analysis": distance_from_hourly,
        "avg_fare_analysis": fares_from_hourly,
        "tipping_behavior_analysis": tips_from_hourly,
    }),
    "zone_pair": (zone_pair_measures, True, {
        "popular_pickup_dropoff": pairs_from_zone_pairs,
        "trip_volume_by_borough": volume_from_zone_pairs,
        "airport_trips_analysis": airports_from_zone_pairs,
    }),
}

# The two views that share their measures with no other, in the same form
SINGLE_GRAINS = {
    "peak_hours": (peak_hours_by_zone, True, {"peak_hours_by_zone": lambda hours: hours}),
    "rate_codes": (rate_code_measures, True, {"rate_code_analysis": rate_codes_from_measures}),
}

# The order each view is presented in; applied only at the outermost step,
# never under a report that aggregates the view again.
# Entries are (column, ascending).
VIEW_ORDER = {
    "demand_over_time": [("trip_date", True)],
    "peak_hours_by_zone": [("total_trips", False)],
    "avg_trip_distance_analysis": [("trip_date", True), ("pickup_hour", True)],
    "passenger_trends_by_season": [("trip_date", True)],
}


def build_view(name: str, clean_trips: DataFrame, zones: DataFrame | None = None) -> DataFrame:
    fn, needs_zones = VIEWS[name]
    return fn(clean_trips, zones) if needs_zones else fn(clean_trips)


def views_of_grain(grain: str, clean_trips: DataFrame, zones: DataFrame) -> dict[str, DataFrame]:
    """The views that share a grain, from one aggregation that is written to the checkpoint folder."""
    measures_fn, needs_zones, projections = GRAINS[grain]
    ensure_checkpoint_dir(clean_trips.sparkSession)
    measures = (measures_fn(clean_trips, zones) if needs_zones else measures_fn(clean_trips)).checkpoint()
    return {name: project(measures) for name, project in projections.items()}


def publish_views(clean_trips: DataFrame, zones: DataFrame) -> dict[str, DataFrame]:
    """Register each view as a temporary view under its name, readable from SQL.

    Views that share a grain show the trips as they were when published, so
    reading them never scans the trips again.
    """
    out = {}
    with ThreadPoolExecutor(len(GRAINS)) as pool:  # Spark runs the aggregations side by side
        for views in pool.map(lambda grain: views_of_grain(grain, clean_trips, zones), GRAINS):
            out.update(views)
    out.update({name: build_view(name, clean_trips, zones) for name in VIEWS if name not in out})
    for name, view in out.items():
        view.createOrReplaceTempView(name)
    return out
