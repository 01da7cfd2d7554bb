"""Data quality checks and schema profiling for producer payloads."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.functions import json_text
from tidelog.operators.codec import OK, decode, has_status, is_canonical_json
from tidelog.sources.inputs import read_input_logs
from tidelog.topics import CUSTOMERS, LOGINS, ORDERS, POSITION, Topic

# The payload field that is expected to match the record key.
ID_COLUMNS = {CUSTOMERS: "customer_id", ORDERS: "order_id", LOGINS: "user_id"}


def key_payload_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find valid records whose key and payload ID don't match: 'no_key', 'no_id' or 'different'."""

    def extract_ids(log: DataFrame, topic: Topic) -> DataFrame:
        valid_records = decode(log, topic).filter(has_status(OK))
        return valid_records.select(
            *POSITION, "record_key", F.col(ID_COLUMNS[topic]).alias("payload_id")
        )

    mismatch_type = (
        F.when(F.isnull("record_key"), "no_key")
        .when(F.isnull("payload_id"), "no_id")
        .when(F.col("record_key") != F.col("payload_id"), "different")
    )
    records = read_input_logs(spark, data_dir, extract_ids)
    return records.withColumn("finding", mismatch_type).dropna(subset="finding")


def payload_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the top-level payload fields of each log by name and JSON type.

    Reports the record count, first-seen timestamp and whether the schema declares the field.
    """
    return read_input_logs(spark, data_dir, _profile_fields)


def _profile_fields(log: DataFrame, topic: Topic) -> DataFrame:
    names = F.col("names")

    def is_last_occurrence(field: Column, index: Column) -> Column:
        remaining_names = F.slice(names, index + 2, F.size(names))
        return ~F.col("has_repeats") | ~F.array_contains(
            remaining_names, field["names"]
        )

    fields = F.filter(F.arrays_zip("names", "types"), is_last_occurrence)
    is_declared = F.col("field_name").isin([field.json_name for field in topic.fields])
    return (
        _count_payload_schemas(log, topic)
        .withColumn("has_repeats", F.size(F.array_distinct(names)) < F.size(names))
        .select(
            "topic",
            "records",
            "first_ts",
            F.inline(fields).alias("field_name", "json_type"),
        )
        .groupBy("topic", "field_name", "json_type")
        .agg(
            is_declared.alias("declared"),
            F.sum("records").alias("records"),
            F.min("first_ts").alias("first_ts"),
        )
    )


def _count_payload_schemas(log: DataFrame, topic: Topic) -> DataFrame:
    """Count a log's JSON object payloads by schema, given as arrays of field `names` and `types`.

    Producers use few distinct schemas, so per-field work runs once per schema, not per record.
    """
    payload = F.col("payload")
    is_canonical = F.col("plain")
    declared_names = F.lit([field.json_name for field in topic.fields])
    declared_types = F.lit(
        ["number" if field.is_integer else "string" for field in topic.fields]
    )
    parsed_names = json_text.parse_entries(payload)["key"]
    marked_values = json_text.parse_entries(json_text.mark_strings(payload))["value"]
    parsed_types = F.transform(marked_values, json_text.json_type)
    return (
        log.filter(json_text.starts_with_object(payload))
        .withColumn("plain", is_canonical_json(payload, topic))
        .groupBy(
            "topic",
            F.when(is_canonical, declared_names).otherwise(parsed_names).alias("names"),
            F.when(is_canonical, declared_types).otherwise(parsed_types).alias("types"),
        )
        .agg(F.count("*").alias("records"), F.min("ts").alias("first_ts"))
    )
