"""Schemas and column groups for the results table and the ingestion metadata tables."""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# One row per specimen and load. timestamp_start comes from the rig's clock and has no time zone.
SPECIMEN_RESULTS_SCHEMA = _schema(
    sample=LongType(),
    youngs_modulus_mpa=DoubleType(),
    offset_yield_mpa=DoubleType(),
    max_load_n=DoubleType(),
    max_stress_mpa=DoubleType(),
    break_pct=DoubleType(),
    toughness_mpa=DoubleType(),
    timestamp_start=TimestampNTZType(),
    pellet_id=StringType(),
    extrusion_id=StringType(),
    test_direction=StringType(),
    sample_number=StringType(),
    sample_thickness_mm=DoubleType(),
    relative_humidity_pct=DoubleType(),
    notes=StringType(),
    user_initials=StringType(),
    source_file=StringType(),
    processed_at=TimestampType(),
)

# A snapshot of the bucket, one row per object. content is null if the object cannot be read.
BUCKET_OBJECTS_SCHEMA = _schema(
    name=StringType(), updated_at=TimestampType(), content=BinaryType()
)

# One row per delivery of a storage event. Redeliveries have the same event_id.
ARRIVAL_EVENTS_SCHEMA = _schema(
    event_id=LongType(),
    bucket=StringType(),
    name=StringType(),
    event_time=TimestampType(),
    delivered_at=TimestampType(),
)

# One row per historical ingestion log record. Rows with the same log_id are duplicates.
INGEST_LOG_SCHEMA = _schema(
    log_id=LongType(),
    logged_at=TimestampType(),
    run_id=LongType(),
    entry_point=StringType(),
    kind=StringType(),
    source_file=StringType(),
    rows_inserted=LongType(),
    moved_to=StringType(),
    error_text=StringType(),
)

# Identifies a load: the rows from one file that were appended together.
LOAD_KEY = ("source_file", "processed_at")

REPORT_COLUMNS = tuple(
    name for name in SPECIMEN_RESULTS_SCHEMA.names if name not in LOAD_KEY
)

# Identifies a specimen across loads that may have parsed its test timestamp differently.
NON_TIMESTAMP_COLUMNS = tuple(
    name for name in REPORT_COLUMNS if name != "timestamp_start"
)

# Properties measured by the rig. The other two measurements are entered by the operator.
PROPERTY_COLUMNS = (
    "youngs_modulus_mpa",
    "offset_yield_mpa",
    "max_load_n",
    "max_stress_mpa",
    "break_pct",
    "toughness_mpa",
)
MEASUREMENT_COLUMNS = (
    *PROPERTY_COLUMNS,
    "sample_thickness_mm",
    "relative_humidity_pct",
)

TEXT_COLUMNS = (
    "pellet_id",
    "extrusion_id",
    "test_direction",
    "sample_number",
    "notes",
    "user_initials",
)
