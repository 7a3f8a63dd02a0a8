"""What is known about a flight when it departs, beyond its own schedule and delay.

* the leg that brought its aircraft to the airport, and how late that was,
* how late other flights have just been leaving the same airport,
* how late flights of its carrier, airports and route usually are.

Nothing here looks at what happens after the departure, and no flight's own
arrival delay enters the values that a model is trained on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from delaycast.functions import route_key
from delaycast.layout import CATEGORY_COLUMNS, FEATURES, KEYS, LABEL, NUM_FOLDS
from delaycast.operators import cleaning, encoding
from delaycast.operators.joins import lookup_join
from delaycast.plans import modeling
from delaycast.plans.store import ArtifactStore, new_run_dir, write_table
from delaycast.session import dataset_dir, table_path
from delaycast.sources.history import read_history

DAY = 1440
# Texts that stand for a missing aircraft registration.
NO_AIRCRAFT = ["0", "000000", "UNKNOW"]
RECENT_HOURS = 3
# Length of the time spans that recent departures are summed up in, as a multiple of those hours.
SPAN_WINDOWS = 8
# Flights with the overall mean delay that every category is given on top of its own.
PRIOR_FLIGHTS = 20

CODES = [f"{c}_code" for c in CATEGORY_COLUMNS]
CONTEXT_TERMS = [*FEATURES, "inbound_delay", "ground_minutes", "no_inbound", "mean_dep_delay", "no_recent", *CODES]


def clock_minutes(hhmm: Column) -> Column:
    """Minutes since midnight of a clock value such as 1430."""
    return F.floor(hhmm / 100) * 60 + hhmm % 100


def departure_minute() -> Column:
    """When a flight left, in minutes of local time since 1970; NULL if its date doesn't exist."""
    zero = F.lit(0)
    midnight = F.try_make_timestamp_ntz(F.col("Year"), F.col("Month"), F.col("DayofMonth"), zero, zero, zero)
    return F.unix_date(midnight.cast("date")).cast("long") * DAY + clock_minutes(F.col("CRSDepTime")) + F.col("DepDelay")


def landing_minute() -> Column:
    """When a flight landed: as its arrival clock says, nearest to departure plus elapsed time, the earlier of two."""
    expected = departure_minute() + F.col("ActualElapsedTime")
    ahead = F.pmod(clock_minutes(F.col("ArrTime")) - expected, F.lit(DAY))
    return expected + F.when(ahead < DAY // 2, ahead).otherwise(ahead - DAY)


def departing_flights(history: DataFrame) -> DataFrame:
    """Cleaned flights with their aircraft (NULL if unknown) and minute of departure."""
    aircraft = F.when(~F.col("TailNum").isin(NO_AIRCRAFT), F.col("TailNum"))
    return cleaning.clean_flights(history.withColumns({"aircraft": aircraft, "departure": departure_minute()}))


def with_inbound_leg(flights: DataFrame, history: DataFrame) -> DataFrame:
    """Add the leg that brought each flight's aircraft: its file line, its arrival delay and the minutes on the ground.

    That is the aircraft's last landing at the flight's origin up to the
    departure.  Legs and departures are sorted together, by aircraft and
    airport, so each departure sees the leg before it; a flight that starts
    and ends at one airport could meet itself, so legs know their forerunner.
    Copies of a leg lie side by side in that order, and all but one are dropped.
    """
    leg = F.struct("source_file", "line_no", F.col(LABEL).alias("delay"), "landing")
    legs = (
        history.where((F.col("Cancelled") == 0) & (F.col("Diverted") == 0) & F.col(LABEL).isNotNull())
        .where(~F.col("TailNum").isin(NO_AIRCRAFT))
        .select(F.col("TailNum").alias("aircraft"), F.col("Dest").alias("airport"), *KEYS, LABEL, landing_minute().alias("landing"))
        .dropna()
        .select("aircraft", "airport", F.col("landing").alias("at"), leg.alias("leg"))
    )
    known = F.col("aircraft").isNotNull() & F.col("departure").isNotNull()
    # The aircraft, airport and minute are carried once.
    rest = [c for c in flights.columns if c not in ("aircraft", "Origin", "departure")]
    departures = flights.where(known).select(
        "aircraft", F.col("Origin").alias("airport"), F.col("departure").alias("at"), F.struct(*rest).alias("flight")
    )
    order = Window.partitionBy("aircraft", "airport").orderBy(
        "at", F.col("flight").isNotNull(), F.desc("leg.source_file"), F.desc("leg.line_no")
    )
    both = legs.unionByName(departures, allowMissingColumns=True).withColumn("copied", F.lag("leg").over(order) == F.col("leg"))
    before = F.last("leg", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, -1))
    both = both.where("copied IS NULL OR NOT copied").drop("copied").withColumn("forerunner", before)
    latest = F.last(F.when(F.col("leg").isNotNull(), F.struct("leg", "forerunner")), ignorenulls=True)
    found = both.withColumn("latest", latest.over(order.rowsBetween(Window.unboundedPreceding, 0))).where("flight IS NOT NULL")
    itself = (F.col("latest.leg.source_file") == F.col("flight.source_file")) & (F.col("latest.leg.line_no") == F.col("flight.line_no"))
    found = found.select("flight.*", "aircraft", F.col("airport").alias("Origin"), F.col("at").alias("departure"), F.when(itself, F.col("latest.forerunner")).otherwise(F.col("latest.leg")).alias("inbound"))
    found = found.unionByName(flights.where(~known), allowMissingColumns=True)
    return found.withColumns(
        {
            "inbound_file": F.col("inbound.source_file"),
            "inbound_line": F.col("inbound.line_no"),
            "inbound_delay": F.col("inbound.delay"),
            "ground_minutes": (F.col("departure") - F.col("inbound.landing")).cast("int"),
        }
    ).drop("inbound")


def with_recent_delays(flights: DataFrame, history: DataFrame, hours: int = RECENT_HOURS) -> DataFrame:
    """Add how many flights left the same airport in the hours before, and their mean departure delay.

    ``flights`` are all cleaned flights of ``history``, with their ``DepDelay``.
    They are departures themselves, so only those that cleaning dropped are
    added to them, and one shuffle serves all steps.  Time is cut into spans of
    several windows, so even the busiest airport is spread over many tasks;
    departures in a span's last window also count in the span after it.
    """
    window = 60 * hours
    operated = (F.col("Cancelled") == 0) & F.col("DepDelay").isNotNull() & F.col("Origin").isNotNull()
    others = history.where(operated & ~cleaning.complete_condition(history))
    others = others.select(*KEYS, "Origin", "DepDelay", departure_minute().alias("departure")).where("departure IS NOT NULL")
    both = flights.withColumn("asked", F.lit(True)).unionByName(others, allowMissingColumns=True)

    length = SPAN_WINDOWS * window
    span = F.floor(F.col("departure") / length)
    both = both.withColumn("span", F.explode_outer(F.sequence(span, F.floor((F.col("departure") + window) / length))))
    both = both.withColumn("asked", F.col("asked") & F.col("span").eqNullSafe(span))

    # Copies of a line tie in this order, and only the first of them has its row number as rank.
    lines = Window.partitionBy("Origin", "span").orderBy("departure", *KEYS, "DepDelay")
    counts = F.col("departure").isNotNull() & (F.rank().over(lines) == F.row_number().over(lines))
    both = both.withColumn("counted_delay", F.when(counts, F.col("DepDelay")))
    # Differences of running sums: their cost doesn't grow with the flights in a window.
    minutes = Window.partitionBy("Origin", "span").orderBy("departure")
    before = minutes.rangeBetween(Window.unboundedPreceding, -1)
    too_early = minutes.rangeBetween(Window.unboundedPreceding, -window - 1)
    number, delay = F.count("counted_delay"), F.sum("counted_delay")
    found = both.withColumns(
        {
            "recent_flights": number.over(before) - number.over(too_early),
            "recent_delay": delay.over(before) - F.coalesce(delay.over(too_early), F.lit(0)),
        }
    ).where("asked")
    mean = F.try_divide("recent_delay", "recent_flights")
    return found.withColumn("mean_dep_delay", mean).drop("asked", "span", "counted_delay", "recent_delay")


def delay_codes(flights: DataFrame, prior: float = PRIOR_FLIGHTS) -> DataFrame:
    """Mean arrival delays by category: ``column``, ``value`` and ``codes``.

    ``codes`` has one mean for each fold, which leaves that fold's flights out,
    and last the mean over all training flights.  Each is drawn towards the
    overall mean of the same flights as if ``prior`` flights more had had it;
    a category without flights gets just that mean.
    """
    each = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in CATEGORY_COLUMNS]))
    inside = [~F.col("is_test") & (F.col("fold") != k) for k in range(NUM_FOLDS)] + [~F.col("is_test")]
    sums = [F.count_if(x).alias(f"n{k}") for k, x in enumerate(inside)]
    sums += [F.sum(F.when(x, F.col(LABEL)).otherwise(0)).alias(f"s{k}") for k, x in enumerate(inside)]
    overall = flights.agg(*sums).first()
    codes = []
    for k in range(len(inside)):
        mean = overall[f"s{k}"] / overall[f"n{k}"] if overall[f"n{k}"] else None
        base = F.lit(mean).cast("double")
        codes.append(F.coalesce(F.try_divide(F.col(f"s{k}") + prior * base, F.col(f"n{k}") + F.lit(float(prior))), base))
    grouped = flights.select("is_test", "fold", LABEL, each.alias("of")).groupBy("of.column", "of.value").agg(*sums)
    return grouped.select("column", "value", F.array(*codes).alias("codes"))


def with_delay_codes(flights: DataFrame, codes: DataFrame) -> DataFrame:
    """Add each category's code: the one without the flight's own fold, or that of all training flights for test flights."""
    place = F.when(F.col("is_test"), NUM_FOLDS).otherwise(F.col("fold"))
    for column, code in zip(CATEGORY_COLUMNS, CODES):
        table = codes.where(F.col("column") == column).select(F.col("value").alias(column), F.col("codes").alias(code))
        flights = lookup_join(flights, table, column).withColumn(code, F.col(code)[place])
    return flights


def _history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_history(spark, table_path(data_dir, "ontime_rows"))


def inbound_aircraft_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each cleaned flight, the leg that brought its aircraft and how late that leg was."""
    history = _history(spark, data_dir)
    flights = departing_flights(history).select(*KEYS, "aircraft", "Origin", "departure")
    found = with_inbound_leg(flights, history)
    return found.select(*KEYS, "inbound_file", "inbound_line", "inbound_delay", "ground_minutes")


def recent_origin_delay(spark: SparkSession, data_dir: str, hours: int = RECENT_HOURS) -> DataFrame:
    """For each cleaned flight, how late others left its airport in the hours before."""
    history = _history(spark, data_dir)
    flights = departing_flights(history).select(*KEYS, "Origin", "departure", "DepDelay")
    return with_recent_delays(flights, history, hours).select(*KEYS, "recent_flights", "mean_dep_delay")


def category_delay_codes(spark: SparkSession, data_dir: str, prior: float = PRIOR_FLIGHTS) -> DataFrame:
    """For each cleaned flight, the mean delays of its carrier, airports and route, found without the flight itself.

    The means over all training flights are saved, to code new flights with.
    """
    flights = modeling.with_split(cleaning.clean_flights(_history(spark, data_dir)))
    path = ArtifactStore(spark, dataset_dir(spark, data_dir, "models")).save(
        "delay_codes", lambda p: delay_codes(flights, prior).write.parquet(p)
    )
    coded = with_delay_codes(flights.select(*KEYS, "is_test", "fold", *CATEGORY_COLUMNS), spark.read.parquet(path))
    return coded.select(*KEYS, "is_test", F.when(~F.col("is_test"), F.col("fold")).alias("fold"), *CODES)


def context_vector() -> Column:
    """The model features and all context as numbers; what is missing is 0 and flagged."""
    columns = {c: F.col(c) for c in CONTEXT_TERMS if not c.startswith("no_")}
    columns |= {"no_inbound": F.col("inbound_delay").isNull(), "no_recent": F.col("mean_dep_delay").isNull()}
    optional = ("inbound_delay", "ground_minutes", "mean_dep_delay")
    values = [columns[c].cast("double") for c in CONTEXT_TERMS]
    return F.array(*[F.coalesce(v, F.lit(0.0)) if c in optional else v for c, v in zip(CONTEXT_TERMS, values)])


def train_with_departure_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions of the tuned linear model with and without what is known at departure.

    The context model is saved with the delay codes it needs; the errors of both
    models on the test flights are written beside it.
    """
    history = _history(spark, data_dir)
    out = new_run_dir(spark, data_dir, "departure_context")
    store = ArtifactStore(spark, dataset_dir(spark, data_dir, "models"))
    flights = modeling.with_split(departing_flights(history)).withColumn("DepTimePeriod", encoding.departure_period("CRSDepTime"))
    codes = write_table(delay_codes(flights), f"{out}/delay_codes")
    # What follows from other columns is left out of the shuffles and found again after them.
    derived = ("DepTimePeriod", "Route")
    needed = flights.select(*KEYS, LABEL, "aircraft", "departure", "DepDelay", *[c for c in (*FEATURES, *CATEGORY_COLUMNS) if c not in derived])
    known = modeling.with_split(with_recent_delays(with_inbound_leg(needed, history), history))
    known = known.withColumns({"DepTimePeriod": encoding.departure_period("CRSDepTime"), "Route": route_key("Origin", "Dest")})
    known = with_delay_codes(known, codes)
    context = context_vector().alias("context_features")
    table = write_table(known.select(*KEYS, "is_test", "fold", LABEL, context), f"{out}/flights")

    entries = [F.col("context_features")[k] for k in range(len(CONTEXT_TERMS))]
    # Scaling leaves this model's predictions as they are, so the plain features will do.
    base = modeling.linear_search(table, entries[: len(FEATURES)], FEATURES)
    search = modeling.linear_search(table, entries, CONTEXT_TERMS)

    def save(path: str) -> None:
        search.model.save(spark, f"{path}/model")
        codes.write.parquet(f"{path}/delay_codes")

    store.save("context_model", save)
    rows = [("without context", *base.holdout), ("with context", *search.holdout)]
    write_table(spark.createDataFrame(rows, "model string, r2 double, rmse double"), f"{out}/holdout_quality")
    return table.select(
        *KEYS,
        "is_test",
        LABEL,
        base.model.predict(entries[: len(FEATURES)]).alias("base_prediction"),
        "context_features",
        search.model.predict(entries).alias("context_prediction"),
        F.lit(search.model.params["reg_param"]).cast("double").alias("reg_param"),
        F.lit(search.model.params["elastic_net"]).cast("double").alias("elastic_net"),
    )
