"""Explicit schemas for the raw feed. Train data is never read with schema inference."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
STRING = StringType()
DATE = DateType()
TIMESTAMP = TimestampType()


def struct(*bases: StructType, **fields: DataType) -> StructType:
    """Build a schema from the fields of ``bases`` followed by ``fields``, all nullable."""
    inherited = {field.name: field.dataType for base in bases for field in base}
    return StructType(
        [StructField(name, dtype) for name, dtype in (inherited | fields).items()]
    )


# Row lineage: sequence number in delivery order (higher is newer) and source landing file.
LINEAGE = struct(row_id=LONG, file_path=STRING)

# Flattened timetable row in a landing file, with the feed's column names in landing order.
LANDING = struct(
    departureDate=STRING,
    trainNumber=LONG,
    trainCategory=STRING,
    trainType=STRING,
    commuterLineID=STRING,
    stationShortCode=STRING,
    type=STRING,
    trainStopping=BOOLEAN,
    commercialStop=BOOLEAN,
    scheduledTime=STRING,
    actualTime=STRING,
    differenceInMinutes=LONG,
    operatorUICCode=LONG,
    operatorShortCode=STRING,
    cancelled=BOOLEAN,
)

BRONZE = struct(LINEAGE, LANDING)

TIMETABLE_ROW = struct(
    stationShortCode=STRING,
    type=STRING,
    trainStopping=BOOLEAN,
    commercialStop=BOOLEAN,
    cancelled=BOOLEAN,
    scheduledTime=STRING,
    actualTime=STRING,
    differenceInMinutes=LONG,
    stationUICCode=LONG,
    countryCode=STRING,
    commercialTrack=STRING,
    stopSector=STRING,
    liveEstimateTime=STRING,
    estimateSource=STRING,
    unknownDelay=BOOLEAN,
    unknownTrack=BOOLEAN,
    trainReady=struct(source=STRING, accepted=BOOLEAN, timestamp=STRING),
    causes=ArrayType(struct(categoryCode=STRING, detailedCategoryCode=STRING)),
)

TRAIN_DOCUMENT = struct(
    trainNumber=LONG,
    departureDate=STRING,
    operatorUICCode=LONG,
    operatorShortCode=STRING,
    trainType=STRING,
    trainCategory=STRING,
    commuterLineID=STRING,
    runningCurrently=BOOLEAN,
    cancelled=BOOLEAN,
    version=LONG,
    timetableType=STRING,
    timetableAcceptanceDate=STRING,
    timeTableRows=ArrayType(TIMETABLE_ROW),
)

RESPONSE = struct(
    response_id=LONG, request_date=DATE, fetched_at=TIMESTAMP, body=STRING
)

STATION_LOOKUP = struct(stationName=STRING, stationShortCode=STRING)

LANDING_LISTING = struct(
    file_path=STRING, modified_at=TIMESTAMP, column_names=ArrayType(STRING)
)

BRONZE_LOG = struct(file_path=STRING, processed_at=TIMESTAMP, new_rows=LONG)

SILVER_LOG = struct(processed_at=TIMESTAMP, latest_data_date=DATE, row_count=LONG)

RUN_PARAMETERS = struct(param_name=STRING, param_value=INT)

# Star schema written by previous loads, with no key constraints enforced.
STORED_FACT = struct(
    fact_id=LONG,
    event_nk=STRING,
    cancelled=BOOLEAN,
    event_type=STRING,
    train_stopping=BOOLEAN,
    commercial_stop=BOOLEAN,
    scheduled_date=DATE,
    scheduled_time=TIMESTAMP,
    actual_time=TIMESTAMP,
    difference_in_minutes=INT,
    actual_hour=INT,
    station_id=LONG,
    operator_id=LONG,
    train_id=LONG,
    date_id=LONG,
)

STORED_DIMENSIONS = {
    "station": struct(
        station_id=LONG,
        station_short_code=STRING,
        stationName=STRING,
        updated_at=TIMESTAMP,
    ),
    "operator": struct(
        operator_id=LONG, operator_short_code=STRING, updated_at=TIMESTAMP
    ),
    "train": struct(
        train_id=LONG,
        train_number=LONG,
        train_category=STRING,
        train_type=STRING,
        commuter_line_id=STRING,
        updated_at=TIMESTAMP,
    ),
    "date": struct(date_id=LONG, date=DATE, updated_at=TIMESTAMP),
}
