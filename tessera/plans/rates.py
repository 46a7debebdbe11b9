"""Rate-document jobs over a folder of tables.

``rate_files`` holds one whole JSON document per row. Each job splits the
documents into fragments, parses the fragments with explicit schemas and
builds its table; jobs that the rate model names as tables also store them.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import rates as ops
from tessera.operators.joins import keep_members, keep_others, lookup_join
from tessera.operators.publications import current_files, dated_files
from tessera.sources.tables import checkpoint_root, overwrite_table, publish_view, read_table, register_parts
from tessera.streaming.fragments import HEADER_KEY
from tessera.streaming.rate_tables import load_arrived, part_folders, rate_table

FRAGMENT_TABLE = "tessera_bronze.rate_fragments"

TABLES = {
    "provider_groups": "tessera_silver.rate_provider_groups",
    "procedure_codes": "tessera_silver.rate_procedure_codes",
    "negotiated_rates": "tessera_silver.rate_negotiated_rates",
    "rate_prices": "tessera_silver.rate_prices",
    "rate_providers": "tessera_silver.rate_providers",
}

# Views of the rows that belong to insurers' current publications, over all stored parts.
PARTS_DATABASE = "tessera_silver_parts"
CURRENT_VIEWS = {name: f"tessera_gold.current_{name}" for name in TABLES}
CURRENT_FILES_TABLE = "tessera_gold.current_rate_files"
ASIDE_TABLE = "tessera_silver.rate_files_aside"


def fragments(spark: SparkSession, folder: str) -> DataFrame:
    return ops.split_documents(read_table(spark, folder, "rate_files"))


def rate_document_split(spark: SparkSession, folder: str) -> DataFrame:
    """Header, provider-reference and in-network fragments of every document."""
    return fragments(spark, folder)


def rate_file_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Reporting entity and document fields per rate file."""
    return ops.headers(fragments(spark, folder))


def provider_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Stores and returns one row per provider group of each provider reference.

    The groups and the file headers they are joined to come from the same
    documents; the header and provider-reference fragments are kept in the
    executors' disk cache for the one write, so the documents are split a
    single time, and released once the table is written.
    """
    frags = ops.route_any(fragments(spark, folder), HEADER_KEY, "provider_references").persist(StorageLevel.DISK_ONLY)
    try:
        return overwrite_table(ops.provider_groups(frags), TABLES["provider_groups"])
    finally:
        frags.unpersist()


def procedure_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Stores and returns one row per in-network item."""
    return overwrite_table(ops.procedure_codes(ops.items(fragments(spark, folder))), TABLES["procedure_codes"])


def negotiated_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Stores and returns one row per negotiated rate."""
    return overwrite_table(ops.negotiated_rates(ops.items(fragments(spark, folder))), TABLES["negotiated_rates"])


def rate_prices(spark: SparkSession, folder: str, price_type: str = "negotiated") -> DataFrame:
    """Stores and returns one row per price of ``price_type``."""
    return overwrite_table(ops.rate_prices(ops.items(fragments(spark, folder)), price_type), TABLES["rate_prices"])


def rate_providers(spark: SparkSession, folder: str) -> DataFrame:
    """Stores and returns the rate -> provider reference bridge."""
    return overwrite_table(ops.rate_providers(ops.items(fragments(spark, folder))), TABLES["rate_providers"])


def code_rate_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Spread of negotiated prices per billing code and class."""
    return ops.code_rate_spread(ops.items(fragments(spark, folder)))


def code_rate_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile negotiated price per billing code."""
    return ops.code_rate_quantiles_approx(ops.items(fragments(spark, folder)))


def dangling_provider_references(spark: SparkSession, folder: str) -> DataFrame:
    """Provider reference ids used but not defined by their own file."""
    return ops.dangling_references(fragments(spark, folder))


def tin_code_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Negotiated price statistics per provider tax id, billing code and billing class.

    The documents are split and parsed once into per-reference summaries,
    which are small next to the prices; they are checkpointed so that the
    price side and the provider-group side of the join read them rather
    than splitting the documents again.
    """
    checkpoint_root(spark)
    summaries = ops.reference_summaries(fragments(spark, folder)).checkpoint()
    return ops.tin_code_prices(summaries)


def busiest_code_and_tin(counts: DataFrame, code: str | None = None) -> tuple[str | None, str | None]:
    """From :func:`tessera.operators.rates.lookup_choice_counts`: the
    fee-for-service billing code on the most items (unless ``code`` is
    given), and the tax id most often linked to that code's rates through
    a listed reference id and one of its provider groups (ties broken by
    text)."""
    if code is None:
        code_row = (
            counts.where(F.col("kind") == "item")
            .groupBy("billing_code").agg(F.sum("n").alias("items"))
            .orderBy(F.desc("items"), F.asc("billing_code")).first()
        )
        if code_row is None:
            return None, None
        code = code_row["billing_code"]
    uses = counts.where((F.col("kind") == "use") & (F.col("billing_code") == code)).select(
        "file_name", "ref_id", F.col("n").alias("listings")
    )
    groups = counts.where(F.col("kind") == "group").select("file_name", "ref_id", "tin_value", F.col("n").alias("groups"))
    tin_row = (
        uses.join(groups, ["file_name", "ref_id"])
        .groupBy("tin_value").agg(F.sum(F.col("listings") * F.col("groups")).alias("links"))
        .orderBy(F.desc("links"), F.asc("tin_value")).first()
    )
    return code, (tin_row["tin_value"] if tin_row else None)


def negotiated_price_lookup(
    spark: SparkSession, folder: str, billing_code: str | None = None, tin: str | None = None
) -> DataFrame:
    """Negotiated fee-for-service prices for one billing code and tax id.

    One pass keeps only that code's items and the provider references
    naming that tax id, and only that subset is checkpointed. A missing
    code (the busiest one) or tax id (the one most linked to the code) is
    first chosen from small per-file counts. The documents are then split
    once: the fragments stay in the executors' disk cache for the two
    passes (rebuilt from the documents if an executor is lost) and are
    released before returning, so no full copy is written to the shared
    checkpoint folder.
    """
    checkpoint_root(spark)
    if billing_code is not None and tin is not None:
        candidates = ops.lookup_candidates(fragments(spark, folder), billing_code, tin).checkpoint()
        return ops.candidate_price_lookup(candidates, billing_code, tin)
    frags = fragments(spark, folder).persist(StorageLevel.DISK_ONLY)
    try:
        counts = ops.lookup_choice_counts(frags).checkpoint()
        billing_code, busy_tin = busiest_code_and_tin(counts, billing_code)
        tin = tin if tin is not None else busy_tin
        candidates = ops.lookup_candidates(frags, billing_code, tin).checkpoint()
    finally:
        frags.unpersist()
    return ops.candidate_price_lookup(candidates, billing_code, tin)


def price_transparency(
    spark: SparkSession,
    landing: str,
    base: str,
    reset: bool = False,
    fragment_table: str = FRAGMENT_TABLE,
) -> DataFrame:
    """Rate documents in ``landing`` -> fragment table -> the five rate tables.

    Lands new documents with the checkpointed stream (state under ``base``) and
    adds only these to provider groups, procedure codes, negotiated rates,
    negotiated prices and the provider bridge. Returns each table's row count.
    """
    generation = load_arrived(spark, landing, base, fragment_table, reset)
    counts = [(name, register_parts(spark, table, part_folders(generation, name)).count()) for name, table in TABLES.items()]
    return spark.createDataFrame(counts, "table_name STRING, rows BIGINT")


def refresh_rate_tables(spark: SparkSession, landing: str, base: str) -> DataFrame:
    """Keeps rate tables at each insurer's current publication; returns their prices.

    Arrived documents are added to the stored parts, and nothing earlier is
    parsed again. An insurer's current files are all those with its latest date.
    The views named in ``CURRENT_VIEWS`` show the rows of current files only, so
    a publication is replaced in all five tables at once, whatever the order of
    arrival. Files without an insurer or a date are listed in ``ASIDE_TABLE``.
    """
    generation = load_arrived(spark, landing, base)
    stored = lambda name: rate_table(spark, generation, name)
    current = overwrite_table(current_files(dated_files(stored("rate_files"))), CURRENT_FILES_TABLE)
    overwrite_table(keep_others(stored("rate_files"), dated_files(stored("rate_files")), "file_name"), ASIDE_TABLE)
    for name, view in CURRENT_VIEWS.items():
        parts = f"{PARTS_DATABASE}.{name}"
        register_parts(spark, parts, part_folders(generation, name))
        publish_view(spark, view, f"SELECT * FROM {parts} LEFT SEMI JOIN {CURRENT_FILES_TABLE} USING (file_name)")
    prices = lookup_join(stored("rate_prices"), current, "file_name", "inner")
    codes = keep_members(stored("procedure_codes"), current, "file_name").select("sk_in_network_id", "billing_code_type", "billing_code")
    return prices.join(codes, "sk_in_network_id").select(
        "file_name", "item_ordinal", "rate_ordinal", "price_ordinal", "reporting_entity_name", "last_updated_on",
        "billing_code_type", "billing_code", "billing_class", "negotiated_rate",
    )
