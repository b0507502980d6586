"""Approximate and sampling operators: distinct counts, quantiles, heavy hitters, samples.

All of them are mergeable sketches computed per partition and combined after the shuffle,
so no group is ever materialised in one task.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigilake import spec
from vigilake.operators.gold import residents


def approx_distinct_municipalities(bronze_monthly: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct codes with positive resident cases."""
    rows = residents(bronze_monthly).where(F.col("casos_mes") > 0)
    return rows.groupBy(spec.DISEASE_COL, spec.YEAR).agg(
        F.approx_count_distinct(spec.CODE, rsd).cast("long").alias("municipios"))


def approx_median_monthly_cases(bronze_monthly: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Greenwald-Khanna quantile sketch: median and 90th percentile of resident counts."""
    q = F.percentile_approx("casos_mes", [0.5, 0.9], accuracy)
    g = residents(bronze_monthly).groupBy(spec.DISEASE_COL).agg(q.alias("_q"))
    return g.select(spec.DISEASE_COL, F.col("_q")[0].cast("long").alias("mediana"),
                    F.col("_q")[1].cast("long").alias("p90"))


def weighted_quantiles(df: DataFrame, keys, value: str, weight: str, probs: dict[str, float]) -> DataFrame:
    """Exact lower quantiles of ``value`` weighted by ``weight``, per ``keys``.

    Expects ``df`` already reduced to one row per (keys, value); each window partition then
    holds one row per distinct value, bounded by the value domain, not by the row count.
    """
    w_cum = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    w_all = Window.partitionBy(*keys)
    d = df.withColumn("_cum", F.sum(weight).over(w_cum)).withColumn("_n", F.sum(weight).over(w_all))
    aggs = [F.min(F.when(F.col("_cum") >= F.greatest(F.ceil(F.col("_n") * F.lit(p)), F.lit(1)), F.col(value)))
            .cast("long").alias(name) for name, p in probs.items()]
    return d.groupBy(*keys).agg(*aggs)


def _delays(batches: DataFrame, monthly_source: DataFrame, key: str) -> DataFrame:
    """(key, delay in days, rows) for monthly rows with a valid year and month.

    Rows are counted per (disease, batch, year, month) before meeting the batch table, so
    the join sees batch-sized inputs; the delay is whole UTC days from the first day of
    the month after the reported one to the batch's load time.
    """
    from vigilake.functions.text import is_calendar_month, is_four_digit_year, utc_date

    valid = monthly_source.where(is_four_digit_year(F.col(spec.YEAR)) & is_calendar_month(F.col(spec.MONTH)))
    pts = valid.groupBy(spec.DISEASE_COL, spec.BATCH, spec.YEAR, spec.MONTH).agg(F.count(F.lit(1)).alias("_n"))
    j = pts.join(batches.select(spec.BATCH, "carregado_em", "origem"), spec.BATCH)
    month_start = F.make_date(F.col(spec.YEAR).cast("int"), F.col(spec.MONTH).cast("int"), F.lit(1))
    delay = F.datediff(utc_date(F.col("carregado_em")), F.add_months(month_start, 1))
    # Summed per delay before any shuffle by the key alone, so a hot disease moves one row per
    # delay and task, however many batches it has.
    return j.groupBy(F.col(key), delay.alias("_d")).agg(F.sum("_n").alias("_w"))


def reporting_delay_quantiles(batches: DataFrame, monthly_source: DataFrame) -> DataFrame:
    """Median and p90 of the days from the end of the reported month to the batch load,
    per disease; exact quantiles over per-delay row counts."""
    return weighted_quantiles(_delays(batches, monthly_source, spec.DISEASE_COL), [spec.DISEASE_COL], "_d", "_w",
                              {"mediana_dias": 0.5, "p90_dias": 0.9})


def reporting_delay_by_channel(batches: DataFrame, monthly_source: DataFrame) -> DataFrame:
    """The same delay quantiles per extract channel (origem), to show which channel lags."""
    return weighted_quantiles(_delays(batches, monthly_source, "origem"), ["origem"], "_d", "_w",
                              {"mediana_dias": 0.5, "p90_dias": 0.9})


def _heavy_hitter_summary(capacity: int, key: str, item: str, value: str):
    """Per-partition summary for heavy hitters, as rows (kind, key, item, value).

    kind 'mg': Misra-Gries counters over positive values (at most ``capacity`` per key);
    kind 'neg': exact per-item sums of negative values (corrections);
    kind 'total' / 'pos': the partition's total and positive total per key.
    The closure captures only plain values, so executors need nothing but pandas.
    """
    def prune(acc, limit):
        """Reduce every key to ``capacity`` counters once it holds more than ``limit``.

        Subtracting the (capacity+1)-th largest counter from all of a key's counters removes
        that amount from at least capacity+1 counters, so the Misra-Gries bound holds however
        late the reduction happens.
        """
        sizes = acc.groupby(level=0, sort=False).size()
        if not (sizes > limit).any():
            return acc
        parts = []
        for _, grp in acc.groupby(level=0, sort=False):
            if len(grp) > capacity:
                grp = grp.sort_values(ascending=False)
                cut = grp.iloc[capacity]
                grp = grp.iloc[:capacity] - cut
                grp = grp[grp > 0]
            parts.append(grp)
        return pd.concat(parts)

    def summarise(batches):
        acc = neg = totals = positives = None
        buffered, size = [], 0

        def fold(pdf):
            nonlocal acc, neg, totals, positives
            pos_rows = pdf[pdf[value] > 0]
            neg_rows = pdf[pdf[value] < 0]
            part = pos_rows.groupby([key, item], sort=False)[value].sum()
            acc = part if acc is None else acc.add(part, fill_value=0)
            acc = prune(acc, 2 * capacity)
            n = neg_rows.groupby([key, item], sort=False)[value].sum()
            neg = n if neg is None else neg.add(n, fill_value=0)
            t = pdf.groupby(key, sort=False)[value].sum()
            totals = t if totals is None else totals.add(t, fill_value=0)
            p = pos_rows.groupby(key, sort=False)[value].sum()
            positives = p if positives is None else positives.add(p, fill_value=0)

        for pdf in batches:
            if pdf.empty:
                continue
            buffered.append(pdf)
            size += len(pdf)
            if size >= 250_000:
                fold(pd.concat(buffered))
                buffered, size = [], 0
        if buffered:
            fold(pd.concat(buffered))
        if acc is not None:
            acc = prune(acc, capacity)
        out = []
        for kind, series in (("mg", acc), ("neg", neg)):
            if series is not None and len(series):
                out.append(series.astype("int64").rename(value).reset_index().assign(kind=kind))
        for kind, series in (("total", totals), ("pos", positives)):
            if series is not None and len(series):
                out.append(series.astype("int64").rename(value).reset_index().assign(kind=kind, **{item: None}))
        if out:
            yield pd.concat(out)[["kind", key, item, value]]
    return summarise


def approx_top_municipalities(bronze_monthly: DataFrame, share: float = 0.01, capacity: int = 5000) -> DataFrame:
    """Codes holding at least ``share`` of a disease's resident monthly cases.

    One pass over the rows: each partition keeps a Misra-Gries heavy-hitter summary of
    ``capacity`` counters per disease over its positive counts (each under-estimated by at
    most 1/(capacity+1) of the positive cases), exact sums of the rare negative corrections,
    and its disease totals. Summaries are merged by summing counters. Reported: codes whose
    estimate reaches ``share`` of the disease total less the summary's error bound. Only the
    summaries shuffle.
    """
    rows = residents(bronze_monthly).select(spec.DISEASE_COL, spec.CODE, "casos_mes")
    schema = f"kind string, {spec.DISEASE_COL} string, {spec.CODE} string, casos_mes long"
    summaries = rows.mapInPandas(_heavy_hitter_summary(capacity, spec.DISEASE_COL, spec.CODE, "casos_mes"), schema)
    v, kind = F.col("casos_mes"), F.col("kind")
    # Totals ride on rows with a NULL code (bronze codes are never NULL); one aggregation
    # merges counters and totals, and a window over the merged summary (one row per
    # candidate code) spreads each disease's totals to its candidates.
    merged = summaries.groupBy(spec.DISEASE_COL, spec.CODE).agg(
        F.sum(F.when(kind.isin("mg", "neg"), v)).alias("casos"),
        F.sum(F.when(kind == "total", v)).alias("_total"),
        F.sum(F.when(kind == "pos", v)).alias("_pos"))
    per_disease = Window.partitionBy(spec.DISEASE_COL)
    spread = merged.withColumn("_t", F.max("_total").over(per_disease)).withColumn(
        "_p", F.coalesce(F.max("_pos").over(per_disease), F.lit(0)))
    slack = 1.0 / (capacity + 1)
    return (spread.where(F.col("casos").isNotNull()
                         & (F.col("casos") >= F.col("_t") * F.lit(share) - F.col("_p") * F.lit(slack)))
            .select(spec.DISEASE_COL, spec.CODE, F.col("casos").cast("long").alias("casos")))


def stratified_row_sample(monthly_source: DataFrame, fraction: float = 0.01, seed: int = 20070101) -> DataFrame:
    """Each row of a file table kept independently with probability ``fraction``.

    The choice depends on the seed and the row's place in its file only, so a rerun gives the
    same rows however the files are split over tasks.
    """
    place = F.xxhash64(F.col("_metadata.file_name"), F.col("_metadata.row_index"), F.lit(seed))
    return monthly_source.where(F.pmod(place, F.lit(1_000_000)) < F.lit(round(fraction * 1_000_000)))
