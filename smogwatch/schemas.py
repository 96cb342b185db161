"""Column lists and schemas shared by every job."""

from pyspark.sql import types as T

# The 13 weather measures of a SYNOP reading, in the order the landed files use.
MEASURES = ["pmer", "tend", "cod_tend", "rr6", "pres", "td", "t", "ff", "dd", "u", "vv", "nbas", "hbas"]

# Model features in vector order, and the label column.
FEATURES = ["rr6", "td", "dd", "ff", "valeur", "vv"]
LABEL = "qualificatif"

# Topic names of the two record streams.
HISTORY_TOPIC = "airq.history"
LIVE_TOPIC = "airq.live"

# Index type that marks a measured (not forecast) index; such records go to history.
MEASURED_TYPE = "réelle"
# Index type of a forecast that a measured index replaces later.
FORECAST_TYPE = "prévision"

# Columns of the raw readings that jobs read, by header name.
READING_COLUMNS = ["numer_sta", "date", *MEASURES, "source_file"]

# The 20 fields of an enriched daily record.
RECORD_FIELDS = ["insee", "date", *MEASURES, "valeur", "couleur_html", "qualificatif", "type_valeur", "date_indice"]

RECORD_SCHEMA = T.StructType(
    [T.StructField("insee", T.StringType()), T.StructField("date", T.DateType())]
    + [T.StructField(m, T.DoubleType()) for m in MEASURES]
    + [
        T.StructField("valeur", T.DoubleType()),
        T.StructField("couleur_html", T.StringType()),
        T.StructField("qualificatif", T.IntegerType()),
        T.StructField("type_valeur", T.StringType()),
        T.StructField("date_indice", T.DateType()),
    ]
)

# Archive table columns in table order.
ARCHIVE_COLUMNS = [
    "date_indice", "rr6", "t", "td", "tend", "u", "dd", "ff", "hbas", "insee",
    "nbas", "pmer", "pres", "valeur", "vv", "couleur_html", "qualificatif", "type_valeur",
]
ARCHIVE_STRINGS = {"insee", "couleur_html", "qualificatif", "type_valeur"}


def archive_schema(scale: int = 0) -> T.StructType:
    """Archive table schema; measures are decimal(10, scale)."""
    fields = []
    for name in ARCHIVE_COLUMNS:
        if name == "date_indice":
            dtype = T.DateType()
        elif name in ARCHIVE_STRINGS:
            dtype = T.StringType()
        else:
            dtype = T.DecimalType(10 + scale, scale)
        fields.append(T.StructField(name, dtype))
    return T.StructType(fields)


INDEX_STRUCT = T.StructType(
    [T.StructField(n, T.StringType()) for n in ["date", "valeur", "couleur_html", "qualificatif", "type_valeur"]]
)

RESPONSE_SCHEMA = T.StructType(
    [
        T.StructField("commune", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("indices", INDEX_STRUCT),
    ]
)

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("kafka_offset", T.LongType()),
        T.StructField("msg_ts", T.TimestampNTZType()),
        T.StructField("value", T.StringType()),
    ]
)

FILING_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("kafka_partition", T.LongType()),
        T.StructField("kafka_offset", T.LongType()),
        T.StructField("filed_at", T.TimestampNTZType()),
    ]
)
