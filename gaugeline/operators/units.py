"""Convert readings to one standard unit per quantity.

Cleaning strips the unit from the metric name, which would otherwise leave psi and hPa values under the same name.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    create_map,
    lit,
    lower,
    nullif,
    regexp_extract,
    struct,
    try_element_at,
    when,
)

from gaugeline.functions.readings import SENSOR_FAULT_VALUES, clean_metric_name

# Lowercase source unit -> (standard unit, factor, offset), applied as value * factor + offset.
UNIT_CONVERSIONS = {
    "c": ("C", 1.0, 0.0),
    "f": ("C", 5 / 9, -160 / 9),
    "k": ("C", 1.0, -273.15),
    "hpa": ("hPa", 1.0, 0.0),
    "kpa": ("hPa", 10.0, 0.0),
    "bar": ("hPa", 1000.0, 0.0),
    "psi": ("hPa", 68.94757293168, 0.0),
    "hz": ("Hz", 1.0, 0.0),
    "mm/s": ("mm/s", 1.0, 0.0),
    "w": ("kW", 0.001, 0.0),
    "kw": ("kW", 1.0, 0.0),
    "%": ("%", 1.0, 0.0),
}
# Captures the first word inside a metric name's first parentheses, excluding any degree sign.
SOURCE_UNIT_PATTERN = r"\(°?([^,() ]*)"


def convert_to_standard_units(readings: DataFrame) -> DataFrame:
    """Return readings with a cleaned metric name, their source unit and, for known units, the converted value.

    Sensor fault codes are not measurements, so their standard value is null.
    """
    valid_value = when(
        ~col("metric_value").isin(*SENSOR_FAULT_VALUES), col("metric_value")
    )
    map_entries = (
        (
            lit(from_unit),
            struct(
                lit(to_unit).alias("unit"),
                lit(factor).alias("factor"),
                lit(offset).alias("offset"),
            ),
        )
        for from_unit, (to_unit, factor, offset) in UNIT_CONVERSIONS.items()
    )
    source_unit = nullif(regexp_extract("metric_name", SOURCE_UNIT_PATTERN, 1), lit(""))
    conversion = try_element_at(
        create_map(*(item for entry in map_entries for item in entry)),
        lower("sent_unit"),
    )
    return (
        readings.withColumn("sent_unit", source_unit)
        .withColumn("rule", conversion)
        .select(
            "sensor_id",
            clean_metric_name().alias("metric_name"),
            "ingestion_timestamp",
            col("metric_value").alias("sent_value"),
            "sent_unit",
            (valid_value * col("rule.factor") + col("rule.offset")).alias(
                "standard_value"
            ),
            col("rule.unit").alias("standard_unit"),
        )
    )
