"""JSON message codec for daily records, with a declared schema and no inference."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from smogwatch.functions import parsing as P
from smogwatch.schemas import MEASURES, RECORD_FIELDS

# Every record field is captured as text first; JSON numbers keep their literal
# text, so quoted and bare numbers decode alike and a bad field nulls only itself.
TEXT_SCHEMA = T.StructType([T.StructField(f, T.StringType()) for f in RECORD_FIELDS])
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def encode_record(*fields: str) -> Column:
    """UTF-8 JSON object of the given record fields; null fields are omitted, accents kept."""
    return F.to_json(F.struct(*[F.col(f) for f in (fields or RECORD_FIELDS)]))


def parsed_messages(messages: DataFrame, *keep: str) -> DataFrame:
    """The ``keep`` columns and ``j``: the payload's fields as text, or null if it isn't exactly one JSON object.

    The parser stops at the end of the first value it finds. Inside an array it
    has to read on, so text after the object is an error or a second element.

    ``explode`` of one element makes parsing a step of its own. As a plain column,
    Spark would copy the parser into every filter and field that uses it.
    """
    whole = F.when(F.col("value").rlike(r"\}\s*\z"), F.concat(F.lit("["), "value", F.lit("]")))
    found = F.explode(F.array(F.from_json(whole, T.ArrayType(TEXT_SCHEMA), STRICT))).alias("found")
    return messages.select(*keep, found).select(*keep, F.when(F.size("found") == 1, F.get("found", F.lit(0))).alias("j"))


def is_object(parsed: str = "j") -> Column:
    """True when the payload parsed as one JSON object."""
    return F.col(parsed).isNotNull()


def whole_number(text) -> Column:
    x = P.number(text)
    return F.when(x == F.floor(x), x.try_cast("int"))


def typed_fields(parsed: str = "j") -> list[Column]:
    """The 20 record fields, typed, from a parsed text struct."""

    def j(field: str) -> Column:
        return F.col(f"{parsed}.{field}")

    return (
        [j("insee").alias("insee"), P.iso_date(j("date")).alias("date")]
        + [P.number(j(m)).alias(m) for m in MEASURES]
        + [
            P.number(j("valeur")).alias("valeur"),
            j("couleur_html").alias("couleur_html"),
            whole_number(j("qualificatif")).alias("qualificatif"),
            j("type_valeur").alias("type_valeur"),
            P.iso_date(j("date_indice")).alias("date_indice"),
        ]
    )


def decode_records(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Typed records of the payloads that parse as JSON objects; others are dropped."""
    keep = keep if keep is not None else ["topic", "kafka_partition", "kafka_offset"]
    return parsed_messages(messages, *keep).where(is_object("j")).select(*keep, *typed_fields("j"))
