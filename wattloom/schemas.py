"""Explicit schemas for all job inputs."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
INSTANT = TimestampType()


def nullable_struct(**fields: DataType) -> StructType:
    """Build a struct of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


CATALOGUE_ENTRY = nullable_struct(
    code=TEXT,
    facility_code=TEXT,
    name=TEXT,
    network_id=TEXT,
    network_region=TEXT,
    description=TEXT,
    location=nullable_struct(
        lat=DOUBLE, latitude=DOUBLE, lng=DOUBLE, longitude=DOUBLE, lon=DOUBLE
    ),
    units=ArrayType(
        nullable_struct(
            code=TEXT,
            fueltech_id=TEXT,
            status_id=TEXT,
            capacity_registered=DOUBLE,
            dispatch_type=TEXT,
            emissions_factor_co2=DOUBLE,
        )
    ),
)
CATALOGUE = StructType([StructField("entry_no", LONG), *CATALOGUE_ENTRY])
CATALOGUE_DOCUMENT = nullable_struct(data=ArrayType(CATALOGUE_ENTRY))

RESPONSE_FILE = nullable_struct(file_name=TEXT, body=TEXT)
# Each data point is [time, value]. Both are read as strings so that a malformed value does not affect the rest.
RESPONSE_SERIES = nullable_struct(
    name=TEXT,
    metric=TEXT,
    columns=nullable_struct(
        unit_code=TEXT, unit=TEXT, network_region=TEXT, region=TEXT
    ),
    data=ArrayType(ArrayType(TEXT)),
)
RESPONSE_BODY = nullable_struct(
    data=ArrayType(
        nullable_struct(metric=TEXT, unit=TEXT, results=ArrayType(RESPONSE_SERIES))
    )
)

OBSERVATION = nullable_struct(
    interval_ts=TEXT,
    facility_code=TEXT,
    unit_code=TEXT,
    metric=TEXT,
    value=TEXT,
    value_unit=TEXT,
)

WIDE = nullable_struct(
    interval_ts=INSTANT,
    facility_code=TEXT,
    facility_name=TEXT,
    network_region=TEXT,
    fueltech_id=TEXT,
    capacity_registered_mw=DOUBLE,
    lat=DOUBLE,
    lon=DOUBLE,
    power_mw=DOUBLE,
    emissions_tco2e=DOUBLE,
)
WIDE_KEY = ["interval_ts", "facility_code"]
READING = StructType([StructField("line_no", LONG), *WIDE])

MARKET = nullable_struct(
    line_no=LONG, interval_ts=INSTANT, network_region=TEXT, price=DOUBLE, demand=DOUBLE
)

DELIVERY = nullable_struct(arrival_no=LONG, received_at=INSTANT, payload=TEXT)
MESSAGE = nullable_struct(
    event_time=TEXT,
    facility_code=TEXT,
    facility_name=TEXT,
    network_id=TEXT,
    network_region=TEXT,
    fueltech_id=TEXT,
    capacity_registered_mw=DOUBLE,
    lat=DOUBLE,
    lon=DOUBLE,
    power_mw=DOUBLE,
    emissions_tco2e=DOUBLE,
    interval=TEXT,
    published_at=TEXT,
)

STATION = nullable_struct(
    station_id=LONG, station_name=TEXT, state=TEXT, lat=DOUBLE, lon=DOUBLE
)
ANNUAL_REPORT = nullable_struct(
    report_id=LONG,
    station_name=TEXT,
    reporting_entity=TEXT,
    primary_fuel=TEXT,
    grid=TEXT,
    reporting_year=TEXT,
    fy_start=INT,
    electricity_prod_mwh=DOUBLE,
    scope1_emissions_tco2e=DOUBLE,
    scope2_emissions_tco2e=DOUBLE,
    total_emissions_tco2e=DOUBLE,
)
CENSUS = StructType(
    [
        *STATION,
        *nullable_struct(
            report_id=LONG,
            primary_fuel=TEXT,
            grid=TEXT,
            reporting_year=TEXT,
            production_mwh=DOUBLE,
            emissions_tco2e=DOUBLE,
            intensity_tco2e_mwh=DOUBLE,
        ),
    ]
)
