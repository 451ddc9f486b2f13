"""Analyses of the county-by-day outage table: rankings, rates, distributions and seasonality.

All take the dense outage table (or the feature table built on it) and count its rows as
they are, repeated rows included. Each is one or two aggregations; rankings are global
top-k (`TakeOrderedAndProject`), so only k rows per task reach the final step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stormgrid import config
from stormgrid.operators.outages import add_impact_ratio, flag_significant_outage
from stormgrid.operators.lookup import single_rows
from stormgrid.operators.stats import approx_quantiles, box_stats, histogram, ranked_medians
from stormgrid.session import materialize

SIG = "significant"


def with_significant(df: DataFrame, threshold: float = config.SIGNIFICANT_THRESHOLD) -> DataFrame:
    return df if SIG in df.columns else flag_significant_outage(df, threshold, SIG)


def _ranked(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """First k rows in `order` with their 1-based position; the window runs over k rows only."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def _pct(c: Column) -> Column:
    return F.lit(100.0) * c


def rint2(c: Column) -> Column:
    """Round to 2 decimals half to even on the scaled double."""
    return F.rint(c * 100.0) / 100.0


def select_cohort(
    df: DataFrame,
    since_year: int | None = None,
    outage: bool = False,
    covered: bool = False,
    significant: bool = False,
) -> DataFrame:
    """The row subsets the analyses use: from a year on, outage days, covered years, significant days."""
    if since_year is not None:
        df = df.where(F.col("year") >= since_year)
    if outage:
        df = df.where(F.col("outage_flag") == 1)
    if covered:
        df = df.where(F.col("coverage_available") == 1)
    if significant:
        df = with_significant(df).where(F.col(SIG) == 1)
    return df


def sorted_preview(df: DataFrame, by=("fips_code", "date"), n: int | None = None) -> DataFrame:
    """Rows in ascending order of `by`, or their first `n` (a top-n, not a full sort)."""
    out = df.orderBy(*by)
    return out.limit(n) if n is not None else out


# ---------------------------------------------------------------------------------------
# Rankings
# ---------------------------------------------------------------------------------------


def top_counties_by_rate(df: DataFrame, k: int = 30) -> DataFrame:
    """County names with the highest share of significant days; ties by name."""
    g = with_significant(df).groupBy("county").agg(F.avg(F.col(SIG).cast("double")).alias("significant_rate"))
    return _ranked(g, [F.desc("significant_rate"), F.asc("county")], k).select("county", "significant_rate", "rank")


def county_year_heatmap(df: DataFrame, top: DataFrame, years=config.YEARS) -> DataFrame:
    """Percentage of significant days per year for the county names of `top`; 0 for years without rows."""
    d = with_significant(df).join(F.broadcast(top.select("county")), "county", "left_semi")  # top holds k rows
    aggs = [
        F.coalesce(_pct(F.avg(F.when(F.col("year") == y, F.col(SIG).cast("double")))), F.lit(0.0)).alias(f"y{y}")
        for y in years
    ]
    return d.groupBy("county").agg(*aggs)


def top_counties_by_frequency(df: DataFrame, k: int = 20, since_year: int | None = None) -> DataFrame:
    """Counties (code and name) with the highest percentage of significant days."""
    d = with_significant(select_cohort(df, since_year=since_year))
    g = d.groupBy("fips_code", "county").agg(
        F.sum(SIG).cast("long").alias("significant_days"),
        F.count(F.lit(1)).alias("total_days"),
        F.coalesce(
            F.avg(F.when(F.col("max_customers_out") > 0, F.col("max_customers_out").cast("double"))), F.lit(0.0)
        ).alias("avg_max_customers"),
    )
    g = g.withColumn("significant_pct", rint2(F.lit(100.0) * F.col("significant_days") / F.col("total_days")))
    order = [F.desc("significant_pct"), F.asc("fips_code"), F.asc("county")]
    return _ranked(g, order, k).select(
        "fips_code", "county", "significant_days", "total_days", "avg_max_customers", "significant_pct", "rank"
    )


def top_counties_by_burden(df: DataFrame, k: int = 5) -> DataFrame:
    """Counties with the largest total of daily summed customers out."""
    g = df.groupBy("fips_code", "county").agg(F.sum("sum_customers_out").cast("long").alias("total_customers_out"))
    order = [F.desc("total_customers_out"), F.asc("fips_code"), F.asc("county")]
    return _ranked(g, order, k).select("fips_code", "county", "total_customers_out", "rank")


def largest_daily_peaks(df: DataFrame, k: int = 10) -> DataFrame:
    """County-days with the most customers out at one time."""
    order = [F.desc("max_customers_out"), F.asc("fips_code"), F.asc("date"), F.asc("county")]
    top = df.select("fips_code", "county", "date", "max_customers_out")
    return _ranked(top, order, k).select("rank", "fips_code", "county", "date", "max_customers_out")


def sample_outage_days(df: DataFrame, n: int = 10_000, seed: int = 42) -> DataFrame:
    """A repeatable sample of exactly min(n, outage days) rows without replacement.

    Rows are ranked by a seeded 64-bit hash of their content, which depends neither on
    partitioning nor on row order, and the n smallest are kept. The hash is uniform, so a
    threshold at about 2n / N of its range keeps the n smallest with a margin; only those
    few rows reach the final top-n, never N rows or n rows per task. If the threshold
    admits fewer than n rows it is doubled, so the answer stays exact.
    """
    cols = ["fips_code", "county", "date", "max_customers_out", "sum_customers_out"]
    pop = df.where(F.col("outage_flag") == 1).select(*cols)
    pop = materialize(pop.withColumn("_h", F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])), "outage_sample")
    total = pop.count()
    frac = 2.0 * n / total if total else 1.0
    while frac < 1.0:
        # keep hashes below lowest + frac x range; the hash range is [-2^63, 2^63)
        cut = int(-(2**63) + frac * 2.0**64)
        kept = pop.where(F.col("_h") < F.lit(cut))
        if kept.count() >= n:
            pop = kept
            break
        frac *= 2.0
    return pop.orderBy("_h", *cols).limit(n).select(*cols)


# ---------------------------------------------------------------------------------------
# Rates and class balance
# ---------------------------------------------------------------------------------------


def monthly_frequency(df: DataFrame, flag: str = SIG, name: str = "significant_pct") -> DataFrame:
    """Percentage of flagged county-days per calendar month, years pooled."""
    d = with_significant(df) if flag == SIG else df
    return d.groupBy("month").agg(_pct(F.avg(F.col(flag).cast("double"))).alias(name))


def monthly_outage_severity(df: DataFrame) -> DataFrame:
    """Median daily peak per month on significant days, with the number of such days."""
    d = with_significant(df).where(F.col(SIG) == 1)
    return d.groupBy("month").agg(
        F.count(F.lit(1)).alias("significant_days"),
        F.percentile(F.col("max_customers_out").cast("double"), F.lit(0.5)).alias("median_peak"),
    )


def monthly_severity_approx(df: DataFrame, rank_error: float = 0.01) -> DataFrame:
    """Approximate median daily peak per month on significant days, within `rank_error` x n ranks."""
    d = with_significant(df).where(F.col(SIG) == 1)
    g = d.groupBy("month").agg(
        F.count(F.lit(1)).alias("significant_days"),
        approx_quantiles("max_customers_out", [0.5], rank_error).alias("_q"),
    )
    return g.select("month", "significant_days", F.col("_q")[0].alias("median_peak"))


def class_balance(df: DataFrame, flag: str) -> DataFrame:
    """Count and percentage of rows for flag values 0 and 1, both always present."""
    d = with_significant(df) if flag == SIG else df
    totals = d.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col(flag) == 0).alias("c0"),
        F.count_if(F.col(flag) == 1).alias("c1"),
    )

    def pct(c: str) -> Column:
        return F.when(F.col("n") > 0, F.lit(100.0) * F.col(c) / F.col("n"))

    return totals.select(
        F.inline(
            F.array(
                F.struct(F.lit(0).alias("flag"), F.col("c0").cast("long").alias("count"), pct("c0").alias("pct")),
                F.struct(F.lit(1).alias("flag"), F.col("c1").cast("long").alias("count"), pct("c1").alias("pct")),
            )
        )
    )


def covered_outage_rate(df: DataFrame) -> DataFrame:
    """County-days, outage county-days and their percentage over the years with coverage figures."""
    d = select_cohort(df, covered=True)
    return d.agg(
        F.count(F.lit(1)).alias("county_days"),
        F.count_if(F.col("outage_flag") == 1).alias("outage_county_days"),
    ).withColumn(
        "outage_pct",
        F.when(F.col("county_days") > 0, F.lit(100.0) * F.col("outage_county_days") / F.col("county_days")),
    )


def covered_yearly_summary(df: DataFrame) -> DataFrame:
    """Per covered year: share of outage days, size of outages (% of customers) and coverage bounds."""
    d = select_cohort(df, covered=True)
    pos = F.when(F.col("outage_pct") > 0, F.col("outage_pct"))
    years = d.groupBy("year").agg(
        _pct(F.avg(F.col("outage_flag").cast("double"))).alias("outage_day_pct"),
        F.coalesce(_pct(F.avg(pos)), F.lit(0.0)).alias("mean_outage_pct"),
        _pct(F.max("outage_pct")).alias("max_outage_pct"),
        _pct(F.max("coverage_min")).alias("coverage_min_pct"),
        _pct(F.max("coverage_max")).alias("coverage_max_pct"),
    )
    median = F.coalesce(_pct(F.col("median")), F.lit(0.0)).alias("median_outage_pct")
    return years.join(ranked_medians(d, {"median": pos}, ("year",)), "year", "left").select(
        "year", "outage_day_pct", "mean_outage_pct", median, "max_outage_pct", "coverage_min_pct", "coverage_max_pct"
    )


def period_outage_summary(df: DataFrame, start_date: str, end_date: str) -> DataFrame:
    """Outages per county over the days from `start_date` to `end_date` inclusive."""
    d = with_significant(df).where(F.col("date").between(F.lit(start_date).cast("date"), F.lit(end_date).cast("date")))
    g = d.groupBy("fips_code", "county").agg(
        F.count(F.lit(1)).alias("days"),
        F.sum("outage_flag").cast("long").alias("outage_days"),
        F.sum(SIG).cast("long").alias("significant_days"),
        F.max("max_customers_out").alias("peak_customers_out"),
        F.min_by("date", F.struct(F.negative("max_customers_out"), F.col("date"))).alias("peak_date"),
        (F.lit(config.INTERVAL_HOURS) * F.sum("sum_customers_out")).alias("customer_hours"),
        F.max("outage_pct").alias("max_outage_pct"),
    )
    return g.select(
        "fips_code",
        "county",
        "days",
        "outage_days",
        "significant_days",
        "peak_customers_out",
        "peak_date",
        "customer_hours",
        "max_outage_pct",
    )


# ---------------------------------------------------------------------------------------
# Distributions of outage days
# ---------------------------------------------------------------------------------------


def outage_days(df: DataFrame) -> DataFrame:
    return select_cohort(df, outage=True)


def outage_days_per_county_year(df: DataFrame) -> DataFrame:
    """Median and mean number of outage days over county-years (names) that have any."""
    counts = outage_days(df).groupBy("county", "year").agg(F.count(F.lit(1)).alias("n"))
    return counts.agg(
        F.count(F.lit(1)).alias("county_years"),
        F.percentile(F.col("n").cast("double"), F.lit(0.5)).alias("median_days"),
        F.avg("n").alias("mean_days"),
    )


def outage_duration_stats(df: DataFrame) -> DataFrame:
    """Median, mean, 75th and 90th percentile and maximum of outage hours on outage days."""
    h = F.col("outage_hours")
    return outage_days(df).agg(
        F.count(h).alias("outage_days"),
        F.percentile(h, F.lit(0.5)).alias("median_hours"),
        F.avg(h).alias("mean_hours"),
        F.percentile(h, F.lit(0.75)).alias("p75_hours"),
        F.percentile(h, F.lit(0.9)).alias("p90_hours"),
        F.max(h).alias("max_hours"),
    )


def outage_duration_quantiles_approx(df: DataFrame, rank_error: float = 0.01) -> DataFrame:
    """Approximate 50th, 75th and 90th percentile of outage hours, within `rank_error` x n ranks."""
    g = outage_days(df).agg(
        F.count(F.col("outage_hours")).alias("n"),
        approx_quantiles("outage_hours", [0.5, 0.75, 0.9], rank_error).alias("_q"),
    )
    return g.select("n", *[F.col("_q")[i].alias(f"p{p}") for i, p in enumerate((50, 75, 90))])


def outage_duration_histogram(df: DataFrame, bins: int = 50) -> DataFrame:
    return histogram(outage_days(df), "outage_hours", bins)


def outage_impact_ratio(df: DataFrame) -> DataFrame:
    """Each outage day with its impact ratio, summed customers out over the daily peak."""
    return add_impact_ratio(outage_days(df)).select(
        "fips_code", "county", "date", "max_customers_out", "sum_customers_out", "outage_hours", "impact_ratio"
    )


def impact_ratio_histogram(df: DataFrame, bins: int = 50, clip_upper: float = 96.0) -> DataFrame:
    ratios = add_impact_ratio(outage_days(df)).select(F.least(F.col("impact_ratio"), F.lit(clip_upper)).alias("r"))
    return histogram(ratios, "r", bins)


def impact_ratio_stats(df: DataFrame) -> DataFrame:
    r = F.col("impact_ratio")
    d = add_impact_ratio(outage_days(df))
    rest = d.agg(F.avg(r).alias("mean_ratio"), F.min(r).alias("min_ratio"), F.max(r).alias("max_ratio"))
    return single_rows(ranked_medians(d, {"median_ratio": r}), rest)


def duration_box_stats(df: DataFrame) -> DataFrame:
    return box_stats(outage_days(df), "outage_hours", "year")


def outage_day_summary(df: DataFrame) -> DataFrame:
    """Median and mean of the daily peak, outage hours and share of customers out on outage days."""
    d = outage_days(df).select(
        F.col("max_customers_out").cast("double").alias("p"),
        F.col("outage_hours").alias("h"),
        (F.lit(100.0) * F.col("outage_pct")).alias("s"),
    )
    medians = ranked_medians(d, {"median_peak": F.col("p"), "median_hours": F.col("h"), "median_outage_pct": F.col("s")})
    means = d.agg(F.avg("p").alias("mean_peak"), F.avg("h").alias("mean_hours"), F.avg("s").alias("mean_outage_pct"))
    return single_rows(medians, means).select("median_peak", "mean_peak", "median_hours", "mean_hours", "median_outage_pct", "mean_outage_pct")


# ---------------------------------------------------------------------------------------
# Over the aligned feature table
# ---------------------------------------------------------------------------------------


def county_year_summary(features: DataFrame) -> DataFrame:
    """Outage, storm and weather totals per county code, name and year."""
    d = with_significant(features)
    return d.groupBy("fips_code", "county", "year").agg(
        F.sum("outage_flag").cast("long").alias("outage_days"),
        F.sum(SIG).cast("long").alias("significant_days"),
        (F.lit(config.INTERVAL_HOURS) * F.sum("sum_customers_out")).alias("customer_hours"),
        F.max("max_customers_out").alias("peak_customers_out"),
        F.sum("any_storm").cast("long").alias("storm_days"),
        F.sum("total_damage").alias("storm_damage"),
        F.count("station_count").alias("weather_days"),
    )


def outage_rate_by_tmin_band(features: DataFrame, width: float = 5.0) -> DataFrame:
    """Outage and significant-outage rates by band of county mean minimum temperature."""
    d = with_significant(features).where(F.col("tmin").isNotNull())
    d = d.withColumn("band_low", F.floor(F.col("tmin") / width).cast("double") * F.lit(width))
    return d.groupBy("band_low").agg(
        F.count(F.lit(1)).alias("county_days"),
        _pct(F.avg(F.col("outage_flag").cast("double"))).alias("outage_day_pct"),
        _pct(F.avg(F.col(SIG).cast("double"))).alias("significant_pct"),
    )


def storm_outage_cooccurrence(features: DataFrame) -> DataFrame:
    """Outage rates on county-days flagged with each storm category, and on days with none.

    One pass: each row is exploded into the categories it is flagged with (at most
    eleven), then one aggregation by category.
    """
    cats = list(config.STORM_CATEGORIES) + [config.OTHER_CATEGORY]
    d = with_significant(features)
    none = F.when(F.greatest(*[F.col(c) for c in cats]) == 0, F.lit("none"))
    tags = F.filter(F.array(*[F.when(F.col(c) == 1, F.lit(c)) for c in cats], none), lambda x: x.isNotNull())
    e = d.select(F.explode(tags).alias("category"), "outage_flag", SIG)
    g = e.groupBy("category").agg(
        F.count(F.lit(1)).alias("county_days"),
        _pct(F.avg(F.col("outage_flag").cast("double"))).alias("outage_day_pct"),
        _pct(F.avg(F.col(SIG).cast("double"))).alias("significant_pct"),
    )
    frame = d.sparkSession.createDataFrame([(c,) for c in cats + ["none"]], "category string")
    return frame.join(F.broadcast(g), "category", "left").select(
        "category",
        F.coalesce(F.col("county_days"), F.lit(0)).cast("long").alias("county_days"),
        "outage_day_pct",
        "significant_pct",
    )


# ---------------------------------------------------------------------------------------
# Episodes and reliability
# ---------------------------------------------------------------------------------------


def outage_episodes(df: DataFrame, interval_hours: float = config.INTERVAL_HOURS) -> DataFrame:
    """Runs of consecutive outage days per code and county name.

    Outage rows are first reduced to one row per code, name and day (a code read under
    several names repeats rows); the day minus its position in the county's ordered days
    is constant along a run, so one window per county (at most one row per day of the
    period) and one aggregation label and summarise the runs.
    """
    days = outage_days(df).groupBy("fips_code", "county", "date").agg(
        F.max("max_customers_out").alias("peak"), F.sum("sum_customers_out").alias("total")
    )
    w = Window.partitionBy("fips_code", "county").orderBy("date")
    runs = days.withColumn("run", F.date_sub(F.col("date"), F.row_number().over(w)))
    g = runs.groupBy("fips_code", "county", "run").agg(
        F.min("date").alias("start_date"),
        F.max("date").alias("end_date"),
        F.count(F.lit(1)).alias("days"),
        F.max("peak").alias("peak_customers_out"),
        (F.lit(interval_hours) * F.sum("total")).alias("customer_hours"),
    )
    return g.select("fips_code", "county", "start_date", "end_date", "days", "peak_customers_out", "customer_hours")


def county_reliability(df: DataFrame, interval_hours: float = config.INTERVAL_HOURS) -> DataFrame:
    """Per code, name and year: customer-hours out, the adjusted customer base, customer-hours
    per customer (an interruption-duration index; null without a customer base) and outage days."""
    g = df.groupBy("fips_code", "county", "year").agg(
        F.max("total_customers_adj").alias("customers"),
        (F.lit(interval_hours) * F.sum("sum_customers_out")).alias("customer_hours"),
        F.sum("outage_flag").cast("long").alias("outage_days"),
    )
    per = F.when(F.col("customers") > 0, F.col("customer_hours") / F.col("customers"))
    return g.select("fips_code", "county", "year", "customers", "customer_hours", per.alias("hours_per_customer"), "outage_days")


def storm_outage_lag(features: DataFrame, max_lag: int = 3) -> DataFrame:
    """Outage rates on the days after a storm: for each storm category and each lag 0 to
    `max_lag`, the county-days `lag` days after a county-day flagged with that category,
    and the share of them with an outage and with a significant outage.

    Storm county-days (unique per code and day) are spread to their following days by a
    short explode and joined to the feature table on code and day, so the work is one
    join of the small spread table with the dense one, not a window over the dense table.
    """
    cats = list(config.STORM_CATEGORIES) + [config.OTHER_CATEGORY]
    d = with_significant(features)
    storms = d.where(F.greatest(*cats) == 1).select("fips_code", "date", *cats).dropDuplicates(["fips_code", "date"])
    tags = F.filter(F.array(*[F.when(F.col(c) == 1, F.lit(c)) for c in cats]), lambda x: x.isNotNull())
    spread = (
        storms.select("fips_code", "date", F.explode(tags).alias("category"))
        .withColumn("lag", F.explode(F.sequence(F.lit(0), F.lit(max_lag))))
        .select("fips_code", F.date_add("date", F.col("lag")).alias("date"), "category", "lag")
    )
    j = spread.join(d.select("fips_code", "date", "outage_flag", SIG), ["fips_code", "date"], "inner")
    return j.groupBy("category", "lag").agg(
        F.count(F.lit(1)).alias("county_days"),
        _pct(F.avg(F.col("outage_flag").cast("double"))).alias("outage_day_pct"),
        _pct(F.avg(F.col(SIG).cast("double"))).alias("significant_pct"),
    ).select("category", F.col("lag").cast("int").alias("lag"), "county_days", "outage_day_pct", "significant_pct")


def statewide_daily_outage(df: DataFrame) -> DataFrame:
    """Per day, the sum of the counties' peaks and the number of counties with a significant
    outage; a county code read under several names counts once."""
    counties = with_significant(df).groupBy("date", "fips_code").agg(F.max("max_customers_out").alias("peak"), F.max(SIG).alias(SIG))
    return counties.groupBy("date").agg(
        F.sum("peak").cast("long").alias("peak_customers_out"), F.sum(SIG).cast("long").alias("significant_counties")
    )


def major_event_days(df: DataFrame, first_year: int, history: int = 5, betas: float = 2.5, interval_hours: float = config.INTERVAL_HOURS) -> DataFrame:
    """Average minutes without power per customer and day, and whether that makes the day a major event.

    The limit of a year is exp(mean + `betas` x standard deviation) of the logarithm of the daily
    minutes over the `history` years before it. Every name of a county code has the readings
    of all its names, so one of them stands for the county.
    """
    known = df.where(F.col("total_customers_adj") > 0)
    names = known.groupBy("date", "fips_code", "county").agg(F.sum("sum_customers_out").alias("total"), F.max("total_customers_adj").alias("customers"))
    counties = names.groupBy("date", "fips_code").agg(F.max("total").alias("total"), F.max("customers").alias("customers"))
    days = counties.groupBy("date").agg((60.0 * interval_hours * F.sum("total") / F.sum("customers")).alias("saidi_minutes"))
    later = F.explode(F.sequence(F.year("date") + 1, F.year("date") + history)).alias("year")
    log = F.log("saidi_minutes")
    limit = F.when(F.count(log) >= 2, F.exp(F.avg(log) + betas * F.stddev_samp(log)))
    limits = days.where("saidi_minutes > 0").select(later, "saidi_minutes").groupBy("year").agg(limit.alias("threshold"))
    days = days.withColumn("year", F.year("date")).where(F.col("year") >= first_year)
    major = F.coalesce((F.col("saidi_minutes") > F.col("threshold")).cast("int"), F.lit(0))
    # One limit for each year.
    return days.join(F.broadcast(limits), "year", "left").select("date", "saidi_minutes", "threshold", major.alias("major_event"))
