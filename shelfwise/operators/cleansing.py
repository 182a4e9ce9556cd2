"""Cleansing of staged rows: category standardisation and negative repair."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions import dates as D
from shelfwise.functions import text as T


def standardize_by_synonym(
    df: DataFrame,
    column: str = "category",
    run_date: date | str | None = None,
    load_column: str = "load_date",
    synonyms: dict[str, list[str]] | None = None,
) -> DataFrame:
    """Map known spellings (lower-cased, trailing spaces removed) to standard names.

    With ``run_date`` only rows whose ``load_column`` falls on that calendar
    day are touched; other rows keep their value exactly.
    """
    mapped = T.synonym_category(F.col(column), synonyms)
    if run_date is not None:
        on_day = F.to_date(F.col(load_column)) == D.date_literal(run_date)
        mapped = F.when(on_day, mapped).otherwise(F.col(column))
    return df.withColumn(column, mapped)


def standardize_by_pattern(
    df: DataFrame, column: str = "category", rules: list[tuple[str, str]] | None = None
) -> DataFrame:
    """First matching suffix rule on the lower-cased value wins; nothing is trimmed."""
    return df.withColumn(column, T.pattern_category(F.col(column), rules))


def standardize_by_rules(df: DataFrame, rules: DataFrame, column: str = "category") -> DataFrame:
    """Standard names from a table of ``rules``, however many: ``spelling``, ``is_suffix``, ``standard``.

    A whole spelling (compared lower-cased, without trailing spaces) wins over a
    suffix, and a longer suffix over a shorter one.  Values without a rule stay.
    Rules meet each distinct value once, by equality with one of its endings.
    """
    values = df.select(F.col(column).alias("value")).where("value IS NOT NULL").distinct()
    name = F.lower(F.rtrim("value"))
    starts = F.sequence(F.lit(1), F.greatest(F.char_length(name), F.lit(1)))
    endings = values.select("value", F.posexplode(F.transform(starts, lambda i: F.substr(name, i))).alias("skipped", "spelling"))
    fits = endings.join(rules.where("spelling IS NOT NULL"), "spelling").where(F.col("is_suffix") | (F.col("skipped") == 0))
    best = fits.groupBy("value").agg(
        F.min(F.struct("is_suffix", "skipped", "standard"))["standard"].alias("standard"))
    return df.join(best, F.col(column) == F.col("value"), "left").withColumn(column, F.coalesce("standard", column)).select(df.columns)


def cleanse_categories(df: DataFrame, column: str = "category") -> DataFrame:
    """Synonyms, then suffix patterns on the result: the cleansing before versioning."""
    return df.withColumn(column, T.cleansed_category(F.col(column)))


def repair_negatives(df: DataFrame, columns: tuple[str, ...] = ("quantity", "price")) -> DataFrame:
    """Absolute values of the given measures; zero and NULL stay; idempotent."""
    return df.withColumns({c: F.abs(F.col(c)) for c in columns})
