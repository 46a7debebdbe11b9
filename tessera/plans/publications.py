"""Reports on insurers' successive rate publications, answered from stored tables.

``rate_updates`` holds one whole JSON document per row. They are split and
parsed once, into tables with buckets by provider reference; the reports read
these.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from tessera.operators import publications as ops
from tessera.operators.rates import headers, items, split_documents
from tessera.sources.tables import overwrite_bucketed, overwrite_table, read_table

FILES_TABLE = "tessera_silver.publication_files"
RATES_TABLE = "tessera_silver.publication_rates"
TAX_IDS_TABLE = "tessera_silver.publication_tax_ids"


def store_publications(spark: SparkSession, folder: str) -> None:
    """Stores the dated files, their rates and their providers' tax ids.

    The fragments stay in the executors' disk cache for the three writes, so
    the documents are split a single time.
    """
    fragments = split_documents(read_table(spark, folder, "rate_updates")).persist(StorageLevel.DISK_ONLY)
    try:
        overwrite_table(ops.dated_files(headers(fragments)), FILES_TABLE)
        overwrite_bucketed(ops.reference_rates(items(fragments)), RATES_TABLE, ops.REFERENCE)
        overwrite_bucketed(ops.reference_tax_ids(fragments), TAX_IDS_TABLE, ops.REFERENCE)
    finally:
        fragments.unpersist()


def rate_price_changes(spark: SparkSession, folder: str, reload: bool = True) -> DataFrame:
    """Rates that changed between an insurer's successive publications, old and new; without ``reload`` from the tables as they are stored."""
    if reload:
        store_publications(spark, folder)
    return ops.price_changes(ops.service_rates(spark.table(RATES_TABLE), spark.table(TAX_IDS_TABLE), spark.table(FILES_TABLE)))


def insurer_price_comparison(spark: SparkSession, folder: str, reload: bool = True) -> DataFrame:
    """What each insurer currently pays a provider for a service, beside the lowest rate of any insurer."""
    if reload:
        store_publications(spark, folder)
    files = ops.current_files(spark.table(FILES_TABLE))
    return ops.insurer_comparison(ops.service_rates(spark.table(RATES_TABLE), spark.table(TAX_IDS_TABLE), files))
