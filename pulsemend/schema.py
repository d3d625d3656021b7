"""Field names and schemas. A reading has five measures and three labels for one subject-hour."""

# The eleven fields, in the order in which they are sent and stored.
FIELDS = (
    "id",
    "temperature",
    "date",
    "hour",
    "calories",
    "distance",
    "bpm",
    "steps",
    "age",
    "gender",
    "bmi",
)
KEY_FIELDS = ("id", "date", "hour")
MEASURES = ("temperature", "calories", "distance", "bpm", "steps")
LABELS = ("age", "gender", "bmi")
NUMBER_FIELDS = ("hour", *MEASURES)
TEXT_FIELDS = ("id", "date", *LABELS)
TIMED_FIELDS = (*FIELDS, "time")

# Strings that producers use for missing values. An unquoted JSON NaN decodes to the last one.
MISSING_MARKERS = ("", "NaN", '"NaN"')

WIRE_RECORD_SCHEMA = ", ".join(f"{name} string" for name in FIELDS)

_READING_SCHEMA_TEMPLATE = (
    "id string, temperature double, date date, hour double, calories double, distance double, "
    "bpm double, steps {steps}, age string, gender string, bmi string, time timestamp_ntz"
)
TYPED_READING_SCHEMA = _READING_SCHEMA_TEMPLATE.format(steps="int")
# Capping and mean imputation can produce fractional step counts.
CLEAN_READING_SCHEMA = _READING_SCHEMA_TEMPLATE.format(steps="double")

MESSAGE_SCHEMA = (
    "message_id bigint, topic string, partition_no bigint, offset_no bigint, "
    "sent_at timestamp_ntz, value binary"
)
# Unique key for messages read from a broker, which have no ``message_id``.
BROKER_KEY = ("topic", "partition_no", "offset_no")
SLOT_MESSAGE_SCHEMA = "slot timestamp_ntz, n_records int, value binary"

# A CSV export stored as a table. ``line_id`` increases within each file.
EXPORT_LINE_SCHEMA = "line_id bigint, file_name string, line string"
# The columns of a wide history export, in file order. The first is unnamed in the header.
EXPORT_COLUMNS = {
    "row_index": "bigint",
    "id": "string",
    "date": "string",
    "hour": "double",
    "temperature": "double",
    "spo2": "double",
    "calories": "double",
    "distance": "double",
    "workout": "string",
    "bpm": "double",
    "ecg": "double",
    "steps": "double",
    "floors": "double",
    "stress": "double",
    "zone_minutes": "double",
    "charging": "boolean",
    "note": "string",
    "age": "string",
    "gender": "string",
    "bmi": "string",
}
