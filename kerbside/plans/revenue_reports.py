"""Reports on revenue and demand over time and by promotion.

`rides` is the fact table. To report directly from staging, use `star.filter_accepted_rides`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lag, lead, trunc, when

from kerbside.functions.aggregates import mean_as_double, decimal_sum
from kerbside.functions.columns import alias_expressions
from kerbside.functions.dates import iso_week
from kerbside.functions.measures import rounded_discount
from kerbside.operators.columns import rename_columns, summarise
from kerbside.operators.joins import with_group_totals
from kerbside.rules import NO_PROMO, PROMO_RULES, PromoRules

WEEKDAY_COUNTS = ("n_mon", "n_tue", "n_wed", "n_thu", "n_fri", "n_sat", "n_sun")


def compute_daily_revenue_trend(rides: DataFrame) -> DataFrame:
    """Compute each city's daily revenue from its first ride to its last, filling gaps with zeros.

    Includes the seven-day rolling mean, month-to-date total and revenue seven days earlier. The
    windows run over daily totals, so each partition has at most one row per date.
    """
    city_window = Window.partitionBy("ride_city").orderBy("date")
    month_window = Window.partitionBy("ride_city", trunc("date", "month")).orderBy(
        "date"
    )
    daily_totals = summarise(
        _rename_city_column(rides),
        ["ride_city", "date"],
        n_rides="count(*)",
        fare=decimal_sum("fare"),
    ).withColumn("next_busy", lead("date").over(city_window))
    gap_filled = daily_totals.selectExpr(
        "*",
        "explode(sequence(0, coalesce(datediff(next_busy, date) - 1, 0))) AS days_later",
    ).selectExpr(
        "ride_city",
        "date_add(date, days_later) AS date",
        "if(days_later = 0, n_rides, 0) AS n_rides",
        "if(days_later = 0, coalesce(fare, 0), 0) AS total_fare",
    )
    rolling_window = city_window.rowsBetween(-6, Window.currentRow)
    rolling_total = F.sum("total_fare").over(rolling_window).cast("double")
    return gap_filled.withColumns(
        {
            "revenue_7d_mean": rolling_total / count("*").over(rolling_window),
            "month_to_date": F.sum("total_fare").over(month_window),
            "fare_week_before": lag("total_fare", 7).over(city_window),
        }
    )


def build_weekly_demand_matrix(rides: DataFrame) -> DataFrame:
    """Count rides by city and week, pivoted to one column per weekday.

    Weeks are keyed by their Monday, so a week that spans a year boundary is not split.
    """
    with_week_start = _rename_city_column(rides).withColumn(
        "week_start", expr("date_sub(date, weekday(date))")
    )
    counts = {
        name: f"count_if(weekday(date) = {day})"
        for day, name in enumerate(WEEKDAY_COUNTS)
    }
    return summarise(
        with_week_start, ["ride_city", "week_start"], **counts, n_rides="count(*)"
    ).select(
        "ride_city",
        "week_start",
        *alias_expressions(week_number=iso_week("week_start").cast("smallint")),
        *WEEKDAY_COUNTS,
        "n_rides",
        *alias_expressions(weekend_share="(n_sat + n_sun) / n_rides"),
    )


def compare_promos_to_baseline(
    rides: DataFrame, rules: PromoRules = PROMO_RULES
) -> DataFrame:
    """Compare each promo code's rides with the no-promo baseline in the same city.

    Fares are compared before discount, to show whether a code attracts higher-priced rides.
    """
    gross_fare = col("fare") + rounded_discount("fare", "promo_code", rules)
    promo_metrics = summarise(
        _rename_city_column(rides).withColumn("gross_fare", gross_fare),
        ["ride_city", "promo_code"],
        n_rides="count(*)",
        avg_gross_fare=mean_as_double("gross_fare"),
        avg_rating=mean_as_double("rating"),
    )
    is_baseline = col("promo_code") == NO_PROMO
    with_baseline = with_group_totals(
        promo_metrics,
        ["ride_city"],
        city_rides="sum(n_rides)",
        base_avg_fare=F.max(when(is_baseline, col("avg_gross_fare"))),
        base_avg_rating=F.max(when(is_baseline, col("avg_rating"))),
    )
    return with_baseline.filter(~is_baseline).selectExpr(
        "ride_city",
        "promo_code",
        "n_rides",
        "n_rides / city_rides AS code_share",
        "avg_gross_fare",
        "base_avg_fare",
        "avg_rating",
        "base_avg_rating",
    )


def _rename_city_column(rides: DataFrame) -> DataFrame:
    return rename_columns(rides, {"city": "ride_city"})
