"""The bronze rule and the dimension rule, as projections over whole tables.

Bronze rule, applied to every fact source:

1. keep rows whose year, compared as text, lies in [FIRST_YEAR, LAST_YEAR] (NULL dropped);
   the predicate sits on the raw source column so it is pushed into the scan;
2. NULL or NaN measures become 0 and NULL text keys become '0';
3. the municipality code loses surrounding Unicode white space; other text stays byte for byte;
4. measures are truncated toward zero to bigint. With ANSI mode on (the default), a value
   that cannot be read as a number fails the job instead of turning into NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigilake import spec
from vigilake.functions.text import strip_space, title_case


def year_in_range(col: Column, first: str = spec.FIRST_YEAR, last: str = spec.LAST_YEAR) -> Column:
    """Inclusive text range on the year; NULL never passes."""
    return col.between(F.lit(first), F.lit(last))


def measure_to_bigint(col: Column, dtype: T.DataType) -> Column:
    """NULL/NaN → 0, then truncate toward zero. Non-numeric text raises under ANSI casts."""
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        filled = F.coalesce(F.nanvl(col, F.lit(None).cast(dtype)), F.lit(0.0))
        return filled.cast("long")
    if isinstance(dtype, T.StringType):
        as_double = col.cast("double")
        # Under ANSI casts the cast itself fails; without them, fail explicitly.
        checked = F.when(col.isNotNull() & as_double.isNull(),
                         F.raise_error(F.concat(F.lit("measure is not a number: "), col))).otherwise(as_double)
        return F.coalesce(F.nanvl(checked, F.lit(None).cast("double")), F.lit(0.0)).cast("long")
    return F.coalesce(col.cast("long"), F.lit(0).cast("long"))


def key_text(col: Column, dtype: T.DataType) -> Column:
    """A key column as text, NULL → '0'. Integral numbers print without a '.0' suffix."""
    if isinstance(dtype, (T.FloatType, T.DoubleType, T.DecimalType)):
        col = col.cast("long")
    return F.coalesce(col.cast("string"), F.lit("0"))


def bronze_rule(df: DataFrame, grain: str, tag: Sequence[str] = (spec.DISEASE_COL,),
                required: Sequence[str] | None = None) -> DataFrame:
    """Apply the bronze rule to a raw fact frame of ``grain`` ('anual' or 'mensal').

    Keeps every source column in source order: keys as cleaned text, the disease tag as is,
    everything else as bigint. A missing column of ``required`` (by default all keys and the
    cases) fails here, before anything is written.
    """
    keys = spec.KEYS[grain]
    missing = [k for k in required or keys + (spec.CASES[grain],) if k not in df.columns]
    if missing:
        raise ValueError(f"source lacks required column(s) {missing}")
    types = {f.name: f.dataType for f in df.schema.fields}
    if isinstance(types[spec.YEAR], T.NumericType):
        # a numeric year column (as some databases store it) is filtered with numeric bounds
        kept = df.where(F.col(spec.YEAR).between(int(spec.FIRST_YEAR), int(spec.LAST_YEAR)))
    else:
        kept = df.where(year_in_range(F.col(spec.YEAR)))
    cols = []
    for name in df.columns:
        c = F.col(name)
        if name == spec.CODE:
            cols.append(strip_space(key_text(c, types[name])).alias(name))
        elif name in keys:
            cols.append(key_text(c, types[name]).alias(name))
        elif name in tag:
            cols.append(c.cast("string").alias(name))
        else:
            cols.append(measure_to_bigint(c, types[name]).alias(name))
    return kept.select(*cols)


def clean_dimension(df: DataFrame) -> DataFrame:
    """Dimension rule: strip code and name, title-case the name; NULL stays NULL."""
    return df.select(
        strip_space(F.col(spec.CODE)).alias(spec.CODE),
        title_case(strip_space(F.col(spec.NAME))).alias(spec.NAME),
    )
