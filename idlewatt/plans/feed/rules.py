"""Parsing, validation and deduplication rules for feed records."""

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from idlewatt.errors import ConfigurationError
from idlewatt.functions.feed_json import get_record_field
from idlewatt.schemas import FEED_FIELDS, REPORT_KEY
from idlewatt.sources.raw_table import is_valid, filter_valid_reports

_FIELD_TO_COLUMN = {field: column for column, field in FEED_FIELDS.items()}


def _get_field(name: str) -> Column:
    """Look up a field by its source name, from its mapped column or else from ``extra_fields``."""
    return (
        col(_FIELD_TO_COLUMN[name])
        if name in _FIELD_TO_COLUMN
        else get_record_field(col("extra_fields"), name)
    )


@dataclass(frozen=True)
class RecordRules:
    """Configures how records are parsed, validated and deduplicated.

    Attributes:
        period_formats: Date patterns, such as ``MM/dd/yyyy``, for periods that aren't in ISO 8601.
        required_fields: Fields that must be non-null, or the record is dropped. The period,
            facility and generator are always required.
        key_fields: The deduplication key for new records in an incremental load. Whether a record
            is new is always determined by its period, facility and generator.
    """

    period_formats: tuple[str, ...] = ()
    required_fields: tuple[str, ...] = REPORT_KEY
    key_fields: tuple[str, ...] = REPORT_KEY

    def __post_init__(self) -> None:
        if not self.key_fields:
            raise ConfigurationError("at least one key field is needed")

    def is_complete(self) -> Column:
        """Check whether a normalized record has all required fields."""
        non_key_fields = [
            name for name in self.required_fields if name not in REPORT_KEY
        ]
        return reduce(
            and_, (_get_field(name).isNotNull() for name in non_key_fields), is_valid()
        )

    def complete(self, records: DataFrame) -> DataFrame:
        """Drop normalized records that are missing a required field."""
        return filter_valid_reports(records).where(self.is_complete())

    def key(self) -> dict[str, Column]:
        """Return the deduplication key columns by name, using ``_key_<index>`` for unmapped fields."""
        indexed_fields = enumerate(self.key_fields)
        return {
            _FIELD_TO_COLUMN.get(name, f"_key_{index}"): _get_field(name)
            for index, name in indexed_fields
        }


DEFAULT_RULES = RecordRules()
