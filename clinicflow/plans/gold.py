"""Gold marts over completed silver appointments: doctor leaderboard, department summary
and daily trend. Money is accumulated as exact decimal and rounded half away from zero."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicflow.functions.money import exact_count, exact_sum, mean_of, rounded, rounded_sum
from clinicflow.operators.ranking import rank_desc, tier
from clinicflow.operators.trends import add_trend
from clinicflow.settings import APPOINTMENTS, PipelineSettings


def sums(completed: DataFrame, key: str, settings: PipelineSettings = APPOINTMENTS) -> DataFrame:
    """Per value of ``key``: records, and the exact sums and counts that gold tables are made of.
    Such rows can be added up and subtracted from each other."""
    s = settings
    return completed.groupBy(key).agg(
        F.count(F.lit(1)).alias("records"),
        exact_sum(s.measure).alias("amount"),
        exact_count(s.measure).alias("amounts"),
        exact_sum(s.rating).alias("rating"),
        exact_count(s.rating).alias("ratings"),
    )


def entity_kpis(completed: DataFrame, settings: PipelineSettings = APPOINTMENTS) -> DataFrame:
    """Per entity: records, revenue (2 places), mean amount and mean rating (imputed
    ratings included), a revenue rank with gaps, and a tier by rank."""
    return entity_ranking(sums(completed, settings.entity, settings), settings)


def entity_ranking(entity_sums: DataFrame, settings: PipelineSettings = APPOINTMENTS) -> DataFrame:
    s = settings
    per_entity = entity_sums.select(
        s.entity,
        F.col("records").alias("total_records"),
        rounded(F.col("amount"), 2).alias("total_revenue"),
        mean_of(F.col("amount"), F.col("amounts"), 2).alias("avg_amount"),
        mean_of(F.col("rating"), F.col("ratings"), 2).alias("avg_rating"),
    )
    ranked = rank_desc(per_entity, "total_revenue", "rank")
    return ranked.select(*per_entity.columns, "rank", tier("rank", s.tiers, s.bottom_tier).alias("tier"))


def category_kpis(completed: DataFrame, settings: PipelineSettings = APPOINTMENTS) -> DataFrame:
    """Per category (NULL its own row): records, revenue rounded to whole units (kept as
    double) and mean amount. Read it by ``total_revenue`` descending."""
    return category_summary(sums(completed, settings.category, settings), settings)


def category_summary(category_sums: DataFrame, settings: PipelineSettings = APPOINTMENTS) -> DataFrame:
    summary = category_sums.select(
        settings.category,
        F.col("records").alias("total_records"),
        rounded(F.col("amount"), 0).alias("total_revenue"),
        mean_of(F.col("amount"), F.col("amounts"), 2).alias("avg_amount"),
    )
    # Sorted for readers; ties by category. This sorts aggregated rows only.
    return summary.orderBy(F.col("total_revenue").desc(), F.col(settings.category).asc_nulls_first())


def daily_totals(completed: DataFrame, settings: PipelineSettings = APPOINTMENTS, within: tuple[str, ...] = ()) -> DataFrame:
    s = settings
    return completed.groupBy(*within, "event_date").agg(
        F.count(F.lit(1)).alias("daily_records"),
        rounded_sum(s.measure, 2).alias("daily_revenue"),
    )


def daily_trends(completed: DataFrame, settings: PipelineSettings = APPOINTMENTS) -> DataFrame:
    """One row per observed date (NULL first): records, revenue, running total, previous
    observed day's revenue, and Up/Down/Same. Days are few, so the ordered window over
    them runs in one task over aggregated rows only."""
    return daily_series(sums(completed, "event_date", settings))


def daily_series(daily_sums: DataFrame) -> DataFrame:
    daily = daily_sums.select("event_date", F.col("records").alias("daily_records"), rounded(F.col("amount"), 2).alias("daily_revenue"))
    out = add_trend(daily, "event_date", "daily_revenue")
    # The window already leaves one partition ordered by date, so this sort is free.
    return out.select("event_date", "daily_records", "daily_revenue", "running_total", "prev", "trend").orderBy(
        F.col("event_date").asc_nulls_first()
    )
