"""Monthly sales forecasts per store location, from several simple models of which the best one so far is used.

Sales of a single store jump from month to month, and a few orders are far too large, so what a store usually sells is
a median. Season and trend are shared by all stores. Which model fits is decided by forecasting years that are known.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.operators import sales

_MONTHS = range(1, 13)
# Years that a forecast looks back, and years that the models are tried on.
_HISTORY, _TRIALS = 3, 2


def location_months(headers: DataFrame, lines: DataFrame, calendar: DataFrame) -> DataFrame:
    """Sales amount per locationid and month (``years``, year * 100 + month); null if all amounts are null."""
    facts = sales.dated_order_totals(headers, lines, calendar, header_columns=("locationid",), calendar_columns=("years",))
    return facts.groupBy("locationid", "years").agg(F.sum("amount_sum").cast("double").alias("amount"))


def _amounts(first_year: int, years: int = 1) -> Column:
    """A location's amounts in all months of ``years`` years from ``first_year`` on, 0 where it sold nothing."""
    months = F.array(*[F.lit(y * 100 + m) for y in range(first_year, first_year + years) for m in _MONTHS])
    return F.transform(months, lambda m: F.coalesce(F.element_at("amounts", m), F.lit(0.0)))


def _look_back(year: int, first_year: int) -> tuple[int, int]:
    """The first year that a forecast for ``year`` looks at, and how many."""
    start = max(first_year, year - _HISTORY)
    return start, year - start


def _usual(year: int, first_year: int) -> Column:
    """A location's median month in the years before ``year``."""
    start, years = _look_back(year, first_year)
    middle = years * 6
    return F.transform(F.array(F.sort_array(_amounts(start, years))), lambda a: (a[middle - 1] + a[middle]) / 2)[0]


def _shared_factors(series: DataFrame, year: int, first_year: int) -> list[tuple[float, float]]:
    """Season, and season with growth up to ``year``, by month and over all locations.

    A location's amounts count up to four times its usual month, so a few extreme orders don't make a season.
    """
    start, years = _look_back(year, first_year)
    known = series.select(_usual(year, first_year).alias("usual"), F.posexplode(_amounts(start, years)).alias("month", "amount"))
    totals = known.filter("usual > 0").groupBy("month").agg(F.sum(F.least("amount", 4 * F.col("usual"))).alias("total"))
    total = {r.month: r.total for r in totals.collect()}
    by_year = [sum(total.get(12 * y + m, 0.0) for m in range(12)) for y in range(years)]
    mean = sum(by_year) / years / 12
    if mean <= 0:
        return [(1.0, 1.0)] * 12
    # From the middle of the years looked at to the year ahead, at the yearly pace from the first to the last.
    steps = (years + 1) / 2 / max(1, years - 1)
    growth = (by_year[-1] / by_year[0]) ** steps if min(by_year[0], by_year[-1]) > 0 else 1.0
    season = [sum(total.get(12 * y + m, 0.0) for y in range(years)) / years / mean for m in range(12)]
    return [(factor, factor * growth) for factor in season]


def _models(series: DataFrame, year: int, first_year: int) -> dict[str, Column]:
    """Forecasts for the twelve months of ``year``, by model, from sales before it."""
    factors = _shared_factors(series, year, first_year)

    def times_usual(factors: list[float]) -> Column:
        usual = F.array(_usual(year, first_year))
        return F.transform(usual, lambda u: F.transform(F.array(*[F.lit(f) for f in factors]), lambda f: u * f))[0]

    return {
        "usual": times_usual([1.0] * 12),
        "season": times_usual([season for season, _ in factors]),
        "season and trend": times_usual([both for _, both in factors]),
        "same month": _amounts(year - 1),
    }


def forecast_locations(months: DataFrame, year: int) -> DataFrame:
    """Forecast and actual sales of each location and month of ``year``, for locations with earlier sales.

    ``months`` comes from ``location_months`` and should be stored, since it is read several times. Only sales before
    ``year`` enter a forecast. The model with the smallest total error over the two years before is used for all
    locations. Returns locationid, years, forecast_amount and actual_amount.
    """
    first_year = months.agg(F.min("years")).first()[0]
    first_year = year - 1 if first_year is None else min(first_year // 100, year - 1)
    series = months.groupBy("locationid").agg(F.map_from_entries(F.collect_list(F.struct("years", F.coalesce("amount", F.lit(0.0))))).alias("amounts"))
    series = series.filter(F.exists(F.map_keys("amounts"), lambda m: m < year * 100))

    errors: dict[str, float] = {}
    for past in range(max(first_year + 1, year - _TRIALS), year):
        models = _models(series, past, first_year)
        missed = {name: F.aggregate(F.zip_with(found, _amounts(past), lambda f, a: F.abs(f - a)), F.lit(0.0), lambda x, y: x + y) for name, found in models.items()}
        row = series.agg(*[F.sum(error).alias(name) for name, error in missed.items()]).first()
        errors = {name: errors.get(name, 0.0) + (row[name] or 0.0) for name in missed}
    best = min(errors, key=errors.get) if errors else "same month"
    months = F.array(*[F.lit(year * 100 + m) for m in _MONTHS])
    rows = F.arrays_zip(months.alias("years"), _models(series, year, first_year)[best].alias("forecast_amount"), _amounts(year).alias("actual_amount"))
    return series.select("locationid", F.explode(rows).alias("row")).select("locationid", "row.*")
