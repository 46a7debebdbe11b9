"""Insurer rate documents -> fragments -> relational rate tables.

Fragments (see :mod:`tessera.streaming.fragments`) are parsed with Spark's
``from_json`` and explicit schemas, one fragment per row, so parsing
spreads over all tasks however unevenly documents are sized. Each
in-network item is parsed once; codes, rates, prices and provider bridges
are explodes of that one parse and carry their item's fields along, so
no table has to be joined back to another to recover a billing code.

Surrogate keys are deterministic: ``sk_in_network_id`` is built from
(file name, item ordinal) and ``sk_rate_id`` from (file name, item
ordinal, rate ordinal), so reruns over the same files give the same keys.
Provider group ids are unique only within a file, so every join on them
also matches ``file_name``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.columns import ordinal_key
from tessera.operators.joins import lookup_join
from tessera.streaming.fragments import FRAGMENT_SCHEMA, HEADER_KEY, split_pieces

HEADER_SCHEMA = (
    "reporting_entity_name STRING, reporting_entity_type STRING, last_updated_on STRING, version STRING"
)
PROVIDER_REFERENCE_SCHEMA = (
    "provider_group_id BIGINT, "
    "provider_groups ARRAY<STRUCT<npi: ARRAY<BIGINT>, tin: STRUCT<type: STRING, value: STRING>>>"
)
PRICE_STRUCT = (
    "STRUCT<negotiated_type: STRING, negotiated_rate: DOUBLE, expiration_date: STRING, "
    "billing_class: STRING, service_code: ARRAY<STRING>, billing_code_modifier: ARRAY<STRING>>"
)
IN_NETWORK_SCHEMA = (
    "negotiation_arrangement STRING, name STRING, billing_code_type STRING, "
    "billing_code_type_version STRING, billing_code STRING, description STRING, "
    f"negotiated_rates ARRAY<STRUCT<provider_references: ARRAY<BIGINT>, negotiated_prices: ARRAY<{PRICE_STRUCT}>>>"
)
ITEM_FIELDS = (
    "negotiation_arrangement", "name", "billing_code_type", "billing_code_type_version",
    "billing_code", "description",
)


# Bytes of a document that travel as one row, so that a batch of rows is small however large documents are.
_PIECE_BYTES = 4096


def document_pieces(files: DataFrame) -> DataFrame:
    """(file_name, content) rows of whole documents -> rows (file_name, start, piece) of their bytes, in order."""
    whole = files.select("file_name", F.col("content").cast("binary").alias("content"))
    starts = F.sequence(F.lit(0), F.octet_length("content"), F.lit(_PIECE_BYTES))
    return whole.select("file_name", "content", F.explode(starts).alias("start")).select(
        "file_name", "start", F.substring("content", F.col("start") + 1, F.lit(_PIECE_BYTES)).alias("piece")
    )


def split_documents(files: DataFrame) -> DataFrame:
    """(file_name, content) rows of whole documents -> fragment rows.

    One document is split by one task, which reads it piece by piece; the
    fragments are then rebalanced into partitions of like size, however large
    the input, so that the parse that follows is even when one document is
    most of the data.
    """
    return document_pieces(files).mapInArrow(split_pieces, FRAGMENT_SCHEMA).hint("rebalance")


def route(fragments: DataFrame, header_key: str) -> DataFrame:
    return fragments.where(F.col("header_key") == header_key)


def headers(fragments: DataFrame) -> DataFrame:
    """One row per file: reporting entity and document fields as text."""
    h = route(fragments, HEADER_KEY).select("file_name", F.from_json("json_payload", HEADER_SCHEMA).alias("h"))
    return h.select("file_name", "h.*")


def _groups(refs: DataFrame) -> DataFrame:
    """(file_name, reference_ordinal, r = parsed provider reference) -> one row per provider group."""
    groups = refs.select(
        "file_name", "reference_ordinal", F.col("r.provider_group_id").alias("provider_group_id"),
        F.posexplode("r.provider_groups").alias("group_ordinal", "g"),
    )
    return groups.select(
        "file_name", "reference_ordinal", F.col("group_ordinal").cast("bigint").alias("group_ordinal"),
        "provider_group_id", F.col("g.npi").alias("npi"),
        F.col("g.tin.type").alias("tin_type"), F.col("g.tin.value").alias("tin_value"),
    )


def provider_groups(fragments: DataFrame, header: DataFrame | None = None) -> DataFrame:
    """One row per provider group of each provider reference, with the file's entity."""
    refs = route(fragments, "provider_references").select(
        "file_name", F.col("ordinal").alias("reference_ordinal"),
        F.from_json("json_payload", PROVIDER_REFERENCE_SCHEMA).alias("r"),
    )
    header = header if header is not None else headers(fragments)
    entity = header.select("file_name", "reporting_entity_name", "reporting_entity_type")
    return lookup_join(_groups(refs), entity, "file_name")


def route_any(fragments: DataFrame, *header_keys: str) -> DataFrame:
    return fragments.where(F.col("header_key").isin(*header_keys))


def items(fragments: DataFrame) -> DataFrame:
    """Parsed in-network items with their surrogate key; one parse per item."""
    it = route(fragments, "in_network").select(
        "file_name", F.col("ordinal").alias("item_ordinal"),
        F.from_json("json_payload", IN_NETWORK_SCHEMA).alias("item"),
    )
    return it.withColumn("sk_in_network_id", ordinal_key("file_name", "item_ordinal"))


def procedure_codes(parsed_items: DataFrame) -> DataFrame:
    return parsed_items.select(
        "sk_in_network_id", "file_name", "item_ordinal", *[F.col(f"item.{f}").alias(f) for f in ITEM_FIELDS]
    )


def _rates(parsed_items: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    exploded = parsed_items.select(
        "sk_in_network_id", "file_name", "item_ordinal",
        *[F.col(f"item.{f}").alias(f) for f in carry],
        F.posexplode("item.negotiated_rates").alias("rate_ordinal", "rate"),
    )
    return exploded.withColumn("rate_ordinal", F.col("rate_ordinal").cast("bigint")).withColumn(
        "sk_rate_id", ordinal_key("file_name", "item_ordinal", "rate_ordinal")
    )


def negotiated_rates(parsed_items: DataFrame) -> DataFrame:
    return _rates(parsed_items).select(
        "sk_rate_id", "sk_in_network_id", "file_name", "item_ordinal", "rate_ordinal",
        F.coalesce(F.col("rate.provider_references"), F.array().cast("array<bigint>")).alias("provider_references"),
    )


def _prices(rates: DataFrame, price_type: str, carry: tuple[str, ...] = ()) -> DataFrame:
    p = rates.select(
        "sk_rate_id", "sk_in_network_id", "file_name", "item_ordinal", "rate_ordinal", *carry,
        F.posexplode("rate.negotiated_prices").alias("price_ordinal", "p"),
    ).where(F.col("p.negotiated_type") == price_type)
    return p.select(
        "sk_rate_id", "sk_in_network_id", "file_name", "item_ordinal", "rate_ordinal",
        F.col("price_ordinal").cast("bigint").alias("price_ordinal"),
        *carry,
        F.col("p.billing_class").alias("billing_class"),
        F.col("p.billing_code_modifier").alias("billing_code_modifier"),
        F.col("p.expiration_date").alias("expiration_date"),
        F.col("p.negotiated_rate").alias("negotiated_rate"),
        F.col("p.negotiated_type").alias("negotiated_type"),
        F.col("p.service_code").alias("service_code"),
    )


def rate_prices(parsed_items: DataFrame, price_type: str = "negotiated") -> DataFrame:
    return _prices(_rates(parsed_items), price_type)


def rate_providers(parsed_items: DataFrame) -> DataFrame:
    """Bridge rate -> provider reference id; repeats and dangling ids kept."""
    return _rates(parsed_items).select(
        "file_name", "sk_rate_id", F.explode("rate.provider_references").alias("provider_reference_id")
    )


def code_prices(parsed_items: DataFrame, price_type: str = "negotiated") -> DataFrame:
    """Prices of one type with their item's billing code carried along."""
    return _prices(_rates(parsed_items, ("billing_code",)), price_type, ("billing_code",))


def code_rate_spread(parsed_items: DataFrame) -> DataFrame:
    """Price spread per billing code and billing class across files."""
    return code_prices(parsed_items).groupBy("billing_code", "billing_class").agg(
        F.count(F.lit(1)).alias("prices"),
        F.countDistinct("file_name").alias("files"),
        F.min("negotiated_rate").alias("min_rate"),
        F.max("negotiated_rate").alias("max_rate"),
        F.avg("negotiated_rate").alias("avg_rate"),
    )


def code_rate_quantiles_approx(parsed_items: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile per billing code.

    ``percentile_approx`` keeps a mergeable sketch per group, so a code on a
    large share of the items is aggregated in parallel, not in one task;
    its rank error is at most count / ``accuracy``.
    """
    p = code_prices(parsed_items).where(F.col("negotiated_rate").isNotNull())
    q = p.groupBy("billing_code").agg(
        F.count("negotiated_rate").alias("prices"),
        F.percentile_approx("negotiated_rate", [0.5, 0.9], accuracy).alias("q"),
    )
    return q.select("billing_code", "prices", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


REFERENCE_USE_SCHEMA = (
    "provider_group_id BIGINT, negotiated_rates ARRAY<STRUCT<provider_references: ARRAY<BIGINT>>>"
)


def dangling_references(fragments: DataFrame) -> DataFrame:
    """Provider reference ids used by rates that their own file never defines.

    Definitions and uses come from one pass over the fragments: each
    provider reference gives a ``defined`` row for its id, each rate of an
    in-network item gives a use row per referenced id, and one aggregation
    per (file, id) keeps the ids with uses and no definition. No join and
    no second split of the documents; partial aggregation bounds what a
    heavily used id sends through the shuffle.
    """
    f = route_any(fragments, "provider_references", "in_network").select(
        "file_name", "header_key", F.col("ordinal").alias("item_ordinal"),
        F.from_json("json_payload", REFERENCE_USE_SCHEMA).alias("d"),
    )
    no_ids = F.array().cast("array<bigint>")
    defined = F.array(F.struct(
        F.col("d.provider_group_id").alias("id"), F.lit(True).alias("defined"),
        F.lit(None).cast("int").alias("rate_ordinal"),
    ))
    used = F.flatten(F.transform(
        "d.negotiated_rates",
        lambda rate, i: F.transform(
            F.coalesce(rate["provider_references"], no_ids),
            lambda ref: F.struct(ref.alias("id"), F.lit(False).alias("defined"), i.alias("rate_ordinal")),
        ),
    ))
    is_reference = F.col("header_key") == "provider_references"
    events = f.select(
        "file_name", "item_ordinal",
        F.explode(
            F.when(is_reference & F.col("d.provider_group_id").isNotNull(), defined)
            .when(~is_reference, used)
        ).alias("e"),
    )
    per_id = events.groupBy("file_name", F.col("e.id").alias("provider_reference_id")).agg(
        F.max("e.defined").alias("defined"),
        F.count(F.when(~F.col("e.defined"), F.lit(1))).alias("uses"),
        F.countDistinct("item_ordinal", "e.rate_ordinal").alias("rates"),
    )
    return per_id.where(~F.col("defined")).select("file_name", "provider_reference_id", "uses", "rates")


def price_lookup(parsed_items: DataFrame, groups: DataFrame, billing_code: str, tin: str) -> DataFrame:
    """Negotiated fee-for-service prices for one billing code and provider tax id.

    Filters come first: the code and arrangement on the items, the tax id on
    the groups. Provider references are matched to groups within the same
    file before they meet the prices, so only matching pairs are formed.
    """
    chosen = parsed_items.where(
        (F.col("item.billing_code") == billing_code) & (F.col("item.negotiation_arrangement") == "ffs")
    )
    rates = _rates(chosen, ("billing_code", "description"))
    refs = rates.select("file_name", "sk_rate_id", F.explode("rate.provider_references").alias("ref_id"))
    g = groups.where(F.col("tin_value") == tin).select(
        "file_name", F.col("provider_group_id").alias("ref_id"), "npi", "tin_value"
    )
    matched = refs.join(g, ["file_name", "ref_id"])
    prices = _prices(rates, "negotiated", ("billing_code", "description"))
    return prices.join(matched.drop("file_name"), "sk_rate_id").select(
        "billing_code", "description", "billing_class", "billing_code_modifier", "service_code",
        "negotiated_rate", "npi", "tin_value",
    )


def lookup_candidates(fragments: DataFrame, billing_code: str, tin: str) -> DataFrame:
    """The only fragments a price lookup needs, from one pass over the documents.

    Keeps the fee-for-service in-network items of ``billing_code`` (parsed
    as ``item``) and the provider references with a group of tax id
    ``tin`` (parsed as ``r``). Each fragment is parsed with the schema of
    its own kind only. The result is small next to the documents, so it
    is the part worth materialising.
    """
    hk = F.col("header_key")
    is_item, is_ref = hk == "in_network", hk == "provider_references"
    parsed = route_any(fragments, "in_network", "provider_references").select(
        "file_name", "header_key", "ordinal",
        F.when(is_item, F.from_json("json_payload", IN_NETWORK_SCHEMA)).alias("item"),
        F.when(is_ref, F.from_json("json_payload", PROVIDER_REFERENCE_SCHEMA)).alias("r"),
    )
    wanted_item = (F.col("item.billing_code") == billing_code) & (F.col("item.negotiation_arrangement") == "ffs")
    wanted_ref = F.exists(F.col("r.provider_groups"), lambda g: g["tin"]["value"] == tin)
    return parsed.where((is_item & wanted_item) | (is_ref & wanted_ref))


def candidate_price_lookup(candidates: DataFrame, billing_code: str, tin: str) -> DataFrame:
    """:func:`price_lookup` over the output of :func:`lookup_candidates`."""
    parsed_items = candidates.where(F.col("header_key") == "in_network").select(
        "file_name", F.col("ordinal").alias("item_ordinal"), "item",
        ordinal_key("file_name", "ordinal").alias("sk_in_network_id"),
    )
    refs = candidates.where(F.col("header_key") == "provider_references").select(
        "file_name", F.col("ordinal").alias("reference_ordinal"), "r"
    )
    return price_lookup(parsed_items, _groups(refs), billing_code, tin)


def reference_summaries(fragments: DataFrame) -> DataFrame:
    """One pass over in-network and provider-reference fragments, aggregated per
    (file, reference id): negotiated price summaries per billing code and
    class (``kind`` = 'price'), and the tax ids of the id's provider groups
    with their multiplicity (``kind`` = 'group').

    Each fragment is exploded into uniform link rows by higher-order
    functions, so one explode and one aggregation handle both kinds and
    the documents are split once. Partial aggregation bounds what a
    reference id used by a large share of the rates sends through the
    shuffle.
    """
    hk = F.col("header_key")
    is_item = hk == "in_network"
    parsed = route_any(fragments, "in_network", "provider_references").select(
        "file_name",
        hk.alias("header_key"),
        F.when(is_item, F.from_json("json_payload", IN_NETWORK_SCHEMA)).alias("item"),
        F.when(~is_item, F.from_json("json_payload", PROVIDER_REFERENCE_SCHEMA)).alias("r"),
    )
    no_ids = F.array().cast("array<bigint>")

    def link(ref, code, cls, rate, tin):
        return F.struct(
            ref.alias("ref_id"), code.alias("billing_code"), cls.alias("billing_class"),
            rate.alias("negotiated_rate"), tin.alias("tin_value"),
        )

    none_text, none_rate = F.lit(None).cast("string"), F.lit(None).cast("double")
    price_links = F.flatten(F.transform(
        "item.negotiated_rates",
        lambda rate: F.flatten(F.transform(
            F.filter(
                rate["negotiated_prices"],
                lambda p: (p["negotiated_type"] == "negotiated") & p["negotiated_rate"].isNotNull(),
            ),
            lambda p: F.transform(
                F.coalesce(rate["provider_references"], no_ids),
                lambda ref: link(ref, F.col("item.billing_code"), p["billing_class"], p["negotiated_rate"], none_text),
            ),
        )),
    ))
    group_links = F.transform(
        F.filter("r.provider_groups", lambda g: g["tin"]["value"].isNotNull()),
        lambda g: link(F.col("r.provider_group_id"), none_text, none_text, none_rate, g["tin"]["value"]),
    )
    links = parsed.select(
        "file_name",
        F.when(is_item, F.lit("price")).otherwise(F.lit("group")).alias("kind"),
        F.explode(F.when(is_item, price_links).otherwise(group_links)).alias("l"),
    )
    return links.groupBy(
        "file_name", "kind", "l.ref_id", "l.billing_code", "l.billing_class", "l.tin_value"
    ).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("l.negotiated_rate").alias("total"),
        F.min("l.negotiated_rate").alias("min_rate"),
        F.max("l.negotiated_rate").alias("max_rate"),
    )


def tin_code_prices(summaries: DataFrame) -> DataFrame:
    """Negotiated price statistics per provider tax id, billing code and billing class.

    Statistics are over (price, provider group) links: a negotiated price
    is linked to every provider group, with a tax id, of every reference
    id its rate lists, within the same file. A price reaching one tax id
    through two groups or two listed ids counts twice, as in a flattened
    price-by-provider table. ``summaries`` is the output of
    :func:`reference_summaries`; only those per-reference summaries, not
    the prices, meet the groups in the join on (file, reference id).
    """
    prices = summaries.where(F.col("kind") == "price").select(
        "file_name", "ref_id", "billing_code", "billing_class", "n", "total", "min_rate", "max_rate"
    )
    tins = summaries.where(F.col("kind") == "group").select(
        "file_name", "ref_id", "tin_value", F.col("n").alias("groups")
    )
    joined = prices.join(tins, ["file_name", "ref_id"])
    per = joined.groupBy("tin_value", "billing_code", "billing_class").agg(
        F.sum(F.col("n") * F.col("groups")).alias("links"),
        F.countDistinct("file_name").alias("files"),
        F.min("min_rate").alias("min_rate"),
        F.max("max_rate").alias("max_rate"),
        F.sum(F.col("total") * F.col("groups")).alias("_weighted"),
    )
    return per.select(
        "tin_value", "billing_code", "billing_class", "links", "files", "min_rate", "max_rate",
        (F.col("_weighted") / F.col("links")).alias("avg_rate"),
    )



def lookup_choice_counts(fragments: DataFrame) -> DataFrame:
    """What a default price lookup needs to choose its code and tax id, in one pass.

    Rows, counted per ``file_name`` and kind: ``item`` per fee-for-service
    billing code (its items), ``use`` per (billing code, reference id)
    listed by those items' rates (its listings), and ``group`` per
    (reference id, tax id) of the provider groups (its groups). One
    explode and one aggregation with map-side combining produce all
    three, so the result is small next to the documents.
    """
    hk = F.col("header_key")
    is_item = hk == "in_network"
    parsed = route_any(fragments, "in_network", "provider_references").select(
        "file_name",
        hk.alias("header_key"),
        F.when(is_item, F.from_json("json_payload", IN_NETWORK_SCHEMA)).alias("item"),
        F.when(~is_item, F.from_json("json_payload", PROVIDER_REFERENCE_SCHEMA)).alias("r"),
    )
    no_ids = F.array().cast("array<bigint>")
    none_text, none_id = F.lit(None).cast("string"), F.lit(None).cast("bigint")

    def row(kind, code, ref, tin):
        return F.struct(F.lit(kind).alias("kind"), code.alias("billing_code"), ref.alias("ref_id"), tin.alias("tin_value"))

    code = F.col("item.billing_code")
    ffs = (F.col("item.negotiation_arrangement") == "ffs") & code.isNotNull()
    item_rows = F.concat(
        F.array(row("item", code, none_id, none_text)),
        F.flatten(F.transform(
            F.coalesce(F.col("item.negotiated_rates"), F.array().cast(
                "array<struct<provider_references: array<bigint>, negotiated_prices: array<"
                + PRICE_STRUCT + ">>>"
            )),
            lambda rate: F.transform(
                F.coalesce(rate["provider_references"], no_ids), lambda ref: row("use", code, ref, none_text)
            ),
        )),
    )
    group_rows = F.transform(
        F.filter("r.provider_groups", lambda g: g["tin"]["value"].isNotNull()),
        lambda g: row("group", none_text, F.col("r.provider_group_id"), g["tin"]["value"]),
    )
    rows = parsed.select(
        "file_name",
        F.explode(F.when(is_item & ffs, item_rows).when(~is_item, group_rows)).alias("c"),
    )
    return rows.groupBy("file_name", "c.kind", "c.billing_code", "c.ref_id", "c.tin_value").agg(
        F.count(F.lit(1)).alias("n")
    )
