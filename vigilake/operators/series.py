"""Time-series reports: cumulative, year-over-year, rolling, gap-filled, seasonal, alerts.

Each report first aggregates gold to one row per series point, so every window partition
(a disease and municipality, or a disease, state and month) holds at most one row per
calendar period, however many source rows a hot municipality has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigilake import spec
from vigilake.functions.geo import uf_of
from vigilake.functions.text import is_calendar_month, is_four_digit_year


def _by_series(gold: DataFrame, keys) -> DataFrame:
    """Hash-partition gold rows by the series keys once.

    The per-period re-aggregation and the per-series window that follow both accept this
    partitioning, so neither shuffles again. Gold holds one row per period and name, so a
    hot municipality's series is small; raw rows are never partitioned this way.
    """
    return gold.repartition(*keys) if spec.CODE in keys else gold


def _yearly(gold_municipality_year: DataFrame, keys) -> DataFrame:
    valid = gold_municipality_year.where(is_four_digit_year(F.col(spec.YEAR)))
    return _by_series(valid, keys).groupBy(*keys, spec.YEAR).agg(F.sum("casos_ano").cast("long").alias("casos"))


def _monthly_points(gold_monthly: DataFrame, keys) -> DataFrame:
    """Sum over names per keys, year and month; valid calendar points only, with a month index."""
    valid = gold_monthly.where(is_four_digit_year(F.col(spec.YEAR)) & is_calendar_month(F.col(spec.MONTH)))
    g = _by_series(valid, keys).groupBy(*keys, spec.YEAR, spec.MONTH).agg(
        F.sum("casos_mes").cast("long").alias("casos_mes"))
    return g.withColumn("_idx", F.col(spec.YEAR).cast("int") * 12 + F.col(spec.MONTH).cast("int") - 1)


def cumulative_cases_by_year(gold_municipality_year: DataFrame) -> DataFrame:
    y = _yearly(gold_municipality_year, [spec.DISEASE_COL])
    w = (Window.partitionBy(spec.DISEASE_COL).orderBy(F.col(spec.YEAR).cast("int"))
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return y.withColumn("acumulado", F.sum("casos").over(w).cast("long"))


def year_over_year_change(gold_municipality_year: DataFrame) -> DataFrame:
    """Each year's cases against the same series' previous calendar year (NULL if absent)."""
    y = _yearly(gold_municipality_year, [spec.DISEASE_COL, spec.CODE]).withColumn("_y", F.col(spec.YEAR).cast("int"))
    w = Window.partitionBy(spec.DISEASE_COL, spec.CODE).orderBy("_y")
    prev = F.when(F.lag("_y").over(w) == F.col("_y") - 1, F.lag("casos").over(w))
    return (y.withColumn("casos_anterior", prev.cast("long"))
            .withColumn("variacao", (F.col("casos") - F.col("casos_anterior")).cast("long"))
            .select(spec.DISEASE_COL, spec.CODE, spec.YEAR, "casos", "casos_anterior", "variacao"))


def first_last_year_with_cases(gold_municipality_year: DataFrame) -> DataFrame:
    y = _yearly(gold_municipality_year, [spec.DISEASE_COL, spec.CODE]).where(F.col("casos") > 0)
    return y.groupBy(spec.DISEASE_COL, spec.CODE).agg(
        F.min(spec.YEAR).alias("primeiro_ano"), F.max(spec.YEAR).alias("ultimo_ano"),
        F.count(F.lit(1)).alias("anos"))


def rolling_12_month_cases(gold_monthly: DataFrame) -> DataFrame:
    """Trailing twelve calendar months (absent months count 0) at every reported month."""
    m = _monthly_points(gold_monthly, [spec.DISEASE_COL, spec.CODE])
    w = Window.partitionBy(spec.DISEASE_COL, spec.CODE).orderBy("_idx").rangeBetween(-11, 0)
    return m.withColumn("casos_12m", F.sum("casos_mes").over(w).cast("long")).select(
        spec.DISEASE_COL, spec.CODE, spec.YEAR, spec.MONTH, "casos_mes", "casos_12m")


def _densify(points: DataFrame, keys, index: str, value: str, lo=None, hi=None) -> DataFrame:
    """Fill the gaps of each series (``keys``, ordered by the integer ``index``) with 0.

    Every reported point emits itself and the missing indices up to the next point, found
    with ``lead`` over the series; the first point also reaches back to ``lo`` and the last
    forward to ``hi`` when given. Runs inside the series partitioning: no union, no
    aggregation, no join.
    """
    w = Window.partitionBy(*keys).orderBy(index)
    linked = points.withColumn("_nxt", F.lead(index).over(w)).withColumn("_prv", F.lag(index).over(w))
    nxt, prv = F.col("_nxt"), F.col("_prv")
    start = F.col(index) if lo is None else F.when(prv.isNull(), F.least(F.col(index), F.lit(lo))).otherwise(F.col(index))
    last = F.col(index) if hi is None else F.greatest(F.col(index), F.lit(hi))
    end = F.when(nxt.isNull(), last).otherwise(nxt - 1)
    spans = linked.select(*keys, F.col(index).alias("_at"), F.col(value).alias("_v"),
                          F.posexplode(F.sequence(start, end)).alias("_pos", index))
    return spans.select(*keys, index, F.when(F.col(index) == F.col("_at"), F.col("_v"))
                        .otherwise(F.lit(0).cast("long")).alias(value))


def monthly_series_gap_fill(gold_monthly: DataFrame) -> DataFrame:
    """Every month from each series' first to last report, 0 where nothing was reported."""
    keys = [spec.DISEASE_COL, spec.CODE]
    m = _monthly_points(gold_monthly, keys).select(*keys, "_idx", "casos_mes")
    g = _densify(m, keys, "_idx", "casos_mes")
    year = F.floor(F.col("_idx") / 12).cast("int")
    month = F.col("_idx") - year * 12 + 1
    return g.select(*keys, F.lpad(year.cast("string"), 4, "0").alias(spec.YEAR),
                    F.lpad(month.cast("string"), 2, "0").alias(spec.MONTH), "casos_mes")


def monthly_seasonality_by_disease(gold_monthly: DataFrame) -> DataFrame:
    m = (gold_monthly.where(is_four_digit_year(F.col(spec.YEAR)) & is_calendar_month(F.col(spec.MONTH)))
         .groupBy(spec.DISEASE_COL, spec.MONTH).agg(F.sum("casos_mes").cast("long").alias("casos")))
    total = F.sum("casos").over(Window.partitionBy(spec.DISEASE_COL))
    return m.withColumn("_t", total).select(
        spec.DISEASE_COL, spec.MONTH, "casos",
        F.when(F.col("_t") != 0, F.col("casos") / F.col("_t")).alias("parcela"))


def endemic_channel_alerts(gold_monthly: DataFrame, first_year: int = 2012, last_year: int = 2025,
                           history: int = 5) -> DataFrame:
    """State-months above the mean plus two sample standard deviations of the same month
    in the ``history`` previous years (absent years count 0).

    Points are summed per (disease, state, year, month) inside a (disease, state)
    partitioning; each (disease, state, month) series is then made dense over the years
    ``first_year - history`` to ``last_year``, and a range window over the year gives the
    history sums. Series of a month with no report anywhere cannot raise an alert (their
    count and limit are both 0) and are not generated.
    """
    valid = gold_monthly.where(is_four_digit_year(F.col(spec.YEAR)) & is_calendar_month(F.col(spec.MONTH)))
    pts = (valid.withColumn("uf", uf_of(F.col(spec.CODE))).where(F.col("uf").isNotNull())
           .select(spec.DISEASE_COL, "uf", F.col(spec.YEAR).cast("int").alias("_y"),
                   F.col(spec.MONTH).cast("int").alias("_m"), F.col("casos_mes").cast("long").alias("c"))
           .where(F.col("_y").between(first_year - history, last_year)))
    keys = [spec.DISEASE_COL, "uf"]
    cells = pts.repartition(*keys).groupBy(*keys, "_m", "_y").agg(F.sum("c").cast("long").alias("c"))
    dense = _densify(cells, keys + ["_m"], "_y", "c", lo=first_year - history, hi=last_year)
    w = Window.partitionBy(*keys, "_m").orderBy("_y").rangeBetween(-history, -1)
    s1 = F.coalesce(F.sum(F.col("c").cast("double")).over(w), F.lit(0.0))
    s2 = F.coalesce(F.sum(F.col("c").cast("double") * F.col("c").cast("double")).over(w), F.lit(0.0))
    n = float(history)
    stats = dense.withColumn("_s1", s1).withColumn("_s2", s2)
    media = F.col("_s1") / n
    var = F.greatest((F.col("_s2") * n - F.col("_s1") * F.col("_s1")) / (n * (n - 1)), F.lit(0.0))
    out = (stats.where(F.col("_y").between(first_year, last_year))
           .withColumn("media", media).withColumn("limite", media + 2 * F.sqrt(var))
           .where(F.col("c") > F.col("limite")))
    return out.select(spec.DISEASE_COL, "uf", F.col("_y").cast("string").alias(spec.YEAR),
                      F.lpad(F.col("_m").cast("string"), 2, "0").alias(spec.MONTH),
                      F.col("c").alias("casos"), "media", "limite")


def outbreak_episodes(alerts: DataFrame) -> DataFrame:
    """Runs of consecutive alert months per disease and state, with their size and peak.

    Within a run the month index and the row number rise together, so their difference names it.
    """
    keys = [spec.DISEASE_COL, "uf"]
    index = F.col(spec.YEAR).cast("int") * 12 + F.col(spec.MONTH).cast("int")
    runs = (alerts.withColumn("_idx", index).withColumn("_month", F.concat_ws("-", spec.YEAR, spec.MONTH))
            .withColumn("_run", F.col("_idx") - F.row_number().over(Window.partitionBy(*keys).orderBy("_idx"))))
    return runs.groupBy(*keys, "_run").agg(
        F.min("_month").alias("inicio"), F.max("_month").alias("fim"), F.count("*").cast("int").alias("meses"),
        F.sum("casos").alias("casos"), F.sum(F.col("casos") - F.col("media")).alias("excesso"),
        F.min_by("_month", F.struct(-F.col("casos"), F.col("_month"))).alias("pico"), F.max("casos").alias("casos_pico")).drop("_run")
