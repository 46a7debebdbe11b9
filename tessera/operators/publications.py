"""Successive publications of insurers' rates: what each provider is paid for a service, then and now.

A publication is all files of one insurer with one date. Provider group ids
mean something else in every file, so prices meet tax ids within their file
first. A service is a billing code, class and set of modifiers at one tax id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.joins import lookup_join
from tessera.operators.rates import PROVIDER_REFERENCE_SCHEMA, route

# What prices and tax ids of one provider reference are joined by.
REFERENCE = ["file_name", "reference_id"]
SERVICE = ["tin_type", "tin_value", "billing_code_type", "billing_code", "billing_class", "modifiers"]


def iso_date(text: Column) -> Column:
    """The date that a text of the form ``yyyy-MM-dd`` names, else null."""
    return F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}$"), text.try_cast("date"))


def dated_files(headers: DataFrame) -> DataFrame:
    """Insurer and publication date of each file whose header states both."""
    files = headers.select("file_name", "reporting_entity_name", iso_date(F.col("last_updated_on")).alias("last_updated_on"))
    return files.dropna()


def current_files(files: DataFrame) -> DataFrame:
    """The files of each insurer's latest publication."""
    latest = F.max("last_updated_on").over(Window.partitionBy("reporting_entity_name"))
    return files.withColumn("latest", latest).where(F.col("last_updated_on") == F.col("latest")).drop("latest")


def reference_rates(parsed_items: DataFrame) -> DataFrame:
    """Distinct negotiated fee-for-service rates of every provider reference, by billing code, class and modifiers."""
    rates = parsed_items.where(F.col("item.negotiation_arrangement") == "ffs").select(
        "file_name", "item.billing_code_type", "item.billing_code", F.explode("item.negotiated_rates").alias("rate")
    )
    wanted = lambda p: (p["negotiated_type"] == "negotiated") & p["negotiated_rate"].isNotNull()
    modifiers = F.array_join(F.array_sort(F.array_distinct(F.array_compact("price.billing_code_modifier"))), ",")
    # Repeats of one rate's prices and references go before they are paired.
    priced = rates.select(
        "file_name", "billing_code_type", "billing_code",
        F.array_distinct("rate.provider_references").alias("references"),
        F.explode(F.array_distinct(F.filter("rate.negotiated_prices", wanted))).alias("price"),
    )
    return priced.select(
        "file_name", F.explode("references").alias("reference_id"), "billing_code_type", "billing_code",
        F.col("price.billing_class").alias("billing_class"),
        F.coalesce(modifiers, F.lit("")).alias("modifiers"),
        F.col("price.negotiated_rate").alias("negotiated_rate"),
    ).distinct()


def reference_tax_ids(fragments: DataFrame) -> DataFrame:
    """Distinct tax ids behind every provider reference."""
    parsed = route(fragments, "provider_references").select("file_name", F.from_json("json_payload", PROVIDER_REFERENCE_SCHEMA).alias("r"))
    groups = parsed.select("file_name", F.col("r.provider_group_id").alias("reference_id"), F.explode("r.provider_groups.tin").alias("tin"))
    return groups.select(*REFERENCE, F.col("tin.type").alias("tin_type"), F.col("tin.value").alias("tin_value")).dropna(
        subset=["reference_id", "tin_value"]
    ).distinct()


def service_rates(rates: DataFrame, tax_ids: DataFrame, files: DataFrame) -> DataFrame:
    """Rates of each service per dated file; stored tables with buckets by ``REFERENCE`` meet without a shuffle."""
    return lookup_join(rates.join(tax_ids, REFERENCE), files, "file_name", "inner")


def price_changes(services: DataFrame) -> DataFrame:
    """Services whose set of rates differs from that of the insurer's latest earlier publication with the service.

    ``services`` is the output of :func:`service_rates`. Rates are listed once
    each, in ascending order. The first publication of a service gives no row.
    """
    key = ["reporting_entity_name", *SERVICE]
    published = services.groupBy(*key, "last_updated_on").agg(F.sort_array(F.collect_set("negotiated_rate")).alias("new_rates"))
    earlier = Window.partitionBy(*key).orderBy("last_updated_on")
    compared = published.withColumns({
        "previous_updated_on": F.lag("last_updated_on").over(earlier), "old_rates": F.lag("new_rates").over(earlier)
    })
    return compared.where(F.col("old_rates") != F.col("new_rates")).select(
        *key, "last_updated_on", "previous_updated_on", "old_rates", "new_rates"
    )


def insurer_comparison(services: DataFrame) -> DataFrame:
    """Each insurer's lowest rate for a service beside the lowest of all, where two or more insurers price it."""
    lowest = services.groupBy(*SERVICE, "reporting_entity_name").agg(F.min("negotiated_rate").alias("lowest_rate"))
    all_insurers = Window.partitionBy(*SERVICE)
    compared = lowest.withColumns({
        "best_rate": F.min("lowest_rate").over(all_insurers), "insurers": F.count(F.lit(1)).over(all_insurers)
    })
    return compared.where("insurers > 1").withColumn("excess", F.col("lowest_rate") - F.col("best_rate"))
