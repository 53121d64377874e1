"""The denormalized serving view of the star schema, and its query filters."""

import re
from dataclasses import dataclass, replace
from datetime import date

from pyspark.errors import IllegalArgumentException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asc, col, desc

from idlewatt.errors import InvalidRequestError
from idlewatt.functions.dates import date_literal
from idlewatt.functions.text import name_matches
from idlewatt.operators.joins import lookup_join
from idlewatt.schemas import VIEW_COLUMNS
from idlewatt.sources.star import START_YEAR, StarSchema


def build_joined_view(star: StarSchema) -> DataFrame:
    """Join the fact table to both dimensions, returning exactly one row per event.

    Unmatched events have null dimension columns. View columns missing from all tables are omitted.
    """
    with_plants = lookup_join(star.fact_outage, star.dim_plant, ["plant_key"])
    joined = lookup_join(with_plants, star.dim_date, ["date_key"])
    return joined.select(*[name for name in VIEW_COLUMNS if name in joined.columns])


def get_serving_order() -> list[Column]:
    """Return the sort order: newest first, with keys as tiebreakers for stable pagination."""
    return [desc("outage_start"), asc("plant_key"), asc("outage_key")]


def parse_date_bound(name: str, bound: date | str | None) -> date | None:
    """Parse a date filter. None or empty means unset; other strings must be valid ``YYYY-MM-DD``."""
    if not bound:
        return None
    if isinstance(bound, date):
        return date(bound.year, bound.month, bound.day)
    try:
        if re.fullmatch(r"\d{4}-\d\d-\d\d", bound):
            return date.fromisoformat(bound)
    except ValueError:
        pass
    raise InvalidRequestError(
        f"{name} must be a date written YYYY-MM-DD, not {bound!r}"
    )


def _validate_regex(spark: SparkSession, pattern: str) -> None:
    """Validate a Java regex on the driver, so a malformed pattern doesn't fail in every task."""
    try:
        spark._jvm.java.util.regex.Pattern.compile(pattern)
    except IllegalArgumentException:
        raise InvalidRequestError(
            f"plant_name is not a regular expression: {pattern!r}"
        ) from None


@dataclass(frozen=True)
class OutageFilter:
    """Filters on outage events, combined with AND. None or an empty string disables a filter.

    Attributes:
        facility_id: The exact facility id.
        generator: The exact generator id.
        plant_key: The unit's surrogate key in the current snapshot.
        plant_name: A case-insensitive substring of the plant name.
        start_date: The inclusive lower bound on an event's start date.
        end_date: The inclusive upper bound on an event's *start* date; it may end later.
        name_is_regex: Whether ``plant_name`` is a regular expression rather than literal text.
    """

    facility_id: str | None = None
    generator: str | None = None
    plant_key: int | None = None
    plant_name: str | None = None
    start_date: date | str | None = None
    end_date: date | str | None = None
    name_is_regex: bool = False

    def __post_init__(self) -> None:
        if self.plant_key is not None and self.plant_key < 1:
            raise InvalidRequestError("plant_key must be 1 or more")
        self._date_bounds()

    def apply(self, view: DataFrame) -> DataFrame:
        """Return the events that match every active filter. Null values never match."""
        for name in ("facility_id", "generator"):
            if getattr(self, name) not in (None, ""):
                view = view.where(col(name) == str(getattr(self, name)))
        if self.plant_key is not None:
            view = view.where(col("plant_key") == self.plant_key)
        if self.plant_name:
            if self.name_is_regex:
                _validate_regex(view.sparkSession, self.plant_name)
            matches = name_matches(
                col("plant_name"), self.plant_name, regex=self.name_is_regex
            )
            view = view.where(matches)
        min_date, max_date = self._date_bounds()
        start_day = col("outage_start").cast("date")
        if min_date:
            view = view.where(start_day >= date_literal(min_date))
        if max_date:
            view = view.where(start_day <= date_literal(max_date))
        return view

    def prune(self, star: StarSchema) -> StarSchema:
        """Prune a published fact table to the start years that overlap the date range."""
        if START_YEAR not in star.fact_outage.columns:
            return star
        min_date, max_date = self._date_bounds()
        fact = star.fact_outage
        if min_date:
            fact = fact.where(col(START_YEAR) >= min_date.year)
        if max_date:
            fact = fact.where(col(START_YEAR) <= max_date.year)
        return replace(star, fact_outage=fact)

    def _date_bounds(self) -> tuple[date | None, date | None]:
        min_date = parse_date_bound("start_date", self.start_date)
        return min_date, parse_date_bound("end_date", self.end_date)
