"""Parsing of topic records into typed columns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tailback.functions.documents import decode_utf8, with_json_fields
from tailback.schemas import FLOW_MESSAGE

LINEAGE_COLUMNS = ("topic", "msg_partition", "msg_offset", "msg_time")


def with_message_fields(
    records: DataFrame, schema: StructType = FLOW_MESSAGE
) -> DataFrame:
    """Add the JSON fields of `msg_value` as columns. Missing or mistyped fields are null."""
    return with_json_fields(records, F.col("msg_value").cast("string"), schema)


def parse_messages(records: DataFrame, schema: StructType = FLOW_MESSAGE) -> DataFrame:
    """Return the decoded key, parsed message fields and lineage columns of each record."""
    return with_message_fields(records, schema).select(
        decode_utf8("msg_key").alias("message_key"), *schema.names, *LINEAGE_COLUMNS
    )
