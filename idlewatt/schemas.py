"""Column lists and declared schemas of the tables that the jobs read and write."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
TEXT = StringType()
TIMESTAMP = TimestampNTZType()


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# A unit is one generator at one facility. A report records a unit's outage on a given day.
UNIT_KEY = ("facility", "generator")
REPORT_KEY = ("period", *UNIT_KEY)
REPORT_COLUMNS = ("period", "facility", "facility_name", "generator")

# Maps each report column to its field name in the feed.
FEED_FIELDS = {
    "period": "period",
    "facility": "facility",
    "facility_name": "facilityName",
    "generator": "generator",
}

REPORT_SCHEMA = build_schema(
    period=DATE, facility=TEXT, facility_name=TEXT, generator=TEXT
)

ARRIVAL_SCHEMA = build_schema(
    record_id=LONG,
    batch_id=LONG,
    arrived_at=TIMESTAMP,
    period=TIMESTAMP,
    facility=TEXT,
    facility_name=TEXT,
    generator=TEXT,
    capacity_mw=DOUBLE,
    remark=TEXT,
)

RUN_SCHEMA = build_schema(
    run_id=LONG,
    started_at=TIMESTAMP,
    max_limit=INT,
    max_records=LONG,
    max_retries=INT,
    retry_delay=INT,
    early_stop=BOOLEAN,
)

RESPONSE_SCHEMA = build_schema(
    fetch_id=LONG,
    run_id=LONG,
    page_offset=LONG,
    fetched_at=TIMESTAMP,
    status=INT,
    body=TEXT,
)

DIM_PLANT_SCHEMA = build_schema(
    plant_key=LONG, facility_id=TEXT, plant_name=TEXT, unit_name=TEXT, generator=TEXT
)

DIM_DATE_SCHEMA = build_schema(
    date_key=LONG,
    calendar_date=DATE,
    year=LONG,
    month=LONG,
    day_of_week=TEXT,
    is_weekend=BOOLEAN,
)

FACT_OUTAGE_SCHEMA = build_schema(
    outage_key=LONG,
    plant_key=LONG,
    date_key=LONG,
    outage_start=TIMESTAMP,
    outage_end=TIMESTAMP,
    duration_hours=DOUBLE,
    outage_id=TEXT,
)

# Outage events identified by natural keys, which unlike surrogate keys are stable across builds.
UNIT_EVENT_SCHEMA = build_schema(
    facility=TEXT,
    generator=TEXT,
    outage_start=TIMESTAMP,
    outage_end=TIMESTAMP,
    duration_hours=DOUBLE,
    outage_id=TEXT,
)

REQUEST_SCHEMA = build_schema(
    request_id=LONG,
    page=INT,
    page_limit=INT,
    start_date=TEXT,
    end_date=TEXT,
    facility_id=TEXT,
    generator=TEXT,
    plant_key=LONG,
    plant_name=TEXT,
)

VIEW_COLUMNS = (
    "outage_key",
    "outage_id",
    "plant_key",
    "facility_id",
    "plant_name",
    "generator",
    "unit_name",
    "date_key",
    "calendar_date",
    "outage_start",
    "outage_end",
    "duration_hours",
)

# Maps each star schema column to the warehouse-style name used by existing tables and clients.
WAREHOUSE_NAMES = {
    "outage_key": "OutageKey",
    "outage_id": "EIA_OutageID",
    "plant_key": "PlantKey",
    "facility_id": "EIA_FacilityID",
    "plant_name": "PlantName",
    "generator": "Generator",
    "unit_name": "UnitName",
    "date_key": "DateKey",
    "calendar_date": "Date",
    "year": "Year",
    "month": "Month",
    "day_of_week": "DayOfWeek",
    "is_weekend": "IsWeekend",
    "outage_start": "OutageStartTimestamp",
    "outage_end": "OutageEndTimestamp",
    "duration_hours": "OutageDurationHours",
}
