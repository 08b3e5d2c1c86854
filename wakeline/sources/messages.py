"""Parse fuel reports from the JSON payloads of a message log."""

import secrets

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.schema import SOURCE_FIELD_NAMES, SOURCE_TYPES

READABLE = "readable"
UNREADABLE = "unreadable"
WITHDRAWAL = "withdrawal"

_PAYLOAD_FIELDS = ", ".join(
    f"{SOURCE_FIELD_NAMES[name]}: {data_type}"
    for name, data_type in SOURCE_TYPES.items()
)
# Key of the sentinel object placed before and after each payload. It is random so that senders can't forge it.
_SENTINEL_FIELD = f"seal_{secrets.token_hex(16)}"
_ENVELOPE_SCHEMA = f"reports array<struct<{_PAYLOAD_FIELDS}, {_SENTINEL_FIELD}: boolean>>, damage string"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}


def parse_messages(deliveries_df: DataFrame) -> DataFrame:
    """Add each delivery's ``status`` and, for readable payloads, the ten source columns.

    A payload is readable if it is a single complete JSON object whose measures are numeric, null or
    absent. A null payload is a tombstone that withdraws its report. Supports streaming and batch input.
    """
    # from_json stops after the first value, so wrap the payload in an envelope to detect trailing content.
    sentinel = f'{{"{_SENTINEL_FIELD}":true}}'
    envelope_json = F.concat(
        F.lit(f'{{"reports":[{sentinel},'), "payload", F.lit(f",{sentinel}]}}")
    )
    parsed_df = deliveries_df.withColumn(
        "envelope", F.from_json(envelope_json, _ENVELOPE_SCHEMA, _STRICT_JSON_OPTIONS)
    )
    leading, report, trailing = (F.get("envelope.reports", index) for index in range(3))
    is_envelope_intact = (
        leading[_SENTINEL_FIELD]
        & trailing[_SENTINEL_FIELD]
        & (F.size("envelope.reports") == 3)
    )
    is_readable = F.isnull("envelope.damage") & is_envelope_intact & report.isNotNull()
    status = (
        F.when(F.isnull("payload"), WITHDRAWAL)
        .when(is_readable, READABLE)
        .otherwise(UNREADABLE)
    )
    return parsed_df.select(
        *deliveries_df.columns,
        status.alias("status"),
        *[
            F.when(is_readable, report[source_name]).alias(name)
            for name, source_name in SOURCE_FIELD_NAMES.items()
        ],
    )
