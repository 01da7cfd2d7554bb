"""Find linked customer IDs, such as those of merged accounts."""

from pyspark.sql import DataFrame, SparkSession

from tidelog.operators.codec import decode
from tidelog.operators.components import connected_components
from tidelog.sources.inputs import read_log
from tidelog.topics import CUSTOMERS


def linked_customer_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customer IDs into connected components, linking each record key to its payload ID.

    Links are transitive. Each group is identified by its smallest ID.
    """
    records = decode(read_log(spark, data_dir, CUSTOMERS), CUSTOMERS)
    return connected_components(
        records, "record_key", "customer_id"
    ).withColumnsRenamed(
        {"node": "customer_id", "component": "group_id", "size": "group_size"}
    )
