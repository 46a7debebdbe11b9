import datetime as dt
import json
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tessera.plans import publications as plan


def _price(rate, kind="negotiated", klass="professional", modifiers=None):
    return {"negotiated_type": kind, "negotiated_rate": rate, "billing_class": klass, "billing_code_modifier": modifiers}


def _document(insurer, date, prices, references, arrangement="ffs", code="A1"):
    rates = [{"provider_references": refs, "negotiated_prices": some} for refs, some in prices]
    item = {"negotiation_arrangement": arrangement, "billing_code_type": "CPT", "billing_code": code, "negotiated_rates": rates}
    groups = [{"provider_group_id": i, "provider_groups": [{"npi": [1], "tin": {"type": "ein", "value": t}} for t in tins]} for i, tins in references]
    return {"reporting_entity_name": insurer, "last_updated_on": date, "provider_references": groups, "in_network": [item]}


# Made-up publications: renumbered groups, split and repeated files, a skipped month, null keys and files that state no date.
DOCUMENTS = [
    _document("North", "2024-01-01", [([1, 1], [_price(5.0), _price(5.0), _price(7.0)])], [(1, ["t1", "t2"]), (2, ["t3"])]),
    _document("North", "2024-02-01", [([9], [_price(7.0)])], [(9, ["t1"])]),
    _document("North", "2024-02-01", [([4], [_price(5.0), _price(None)])], [(4, ["t1", None])]),
    _document("North", "2024-04-01", [([1, 77], [_price(5.5, modifiers=["b", "a", "b", None]), _price(6.0)])], [(1, ["t1"])]),
    _document("North", "2024-04-01", [([1], [_price(9.0, klass=None)])], [(1, ["t1"])], code=None),
    _document("North", "2024-05-01", [([1], [_price(9.5, klass=None), _price(6.0), _price(1.0, "derived")])], [(1, ["t1"])], code=None),
    _document("South", "2024-01-01", [([1], [_price(4.0)])], [(1, ["t1"])]),
    _document("South", "2023-12-01", [([1], [_price(6.0)])], [(1, ["t1"])], code=None),
    _document("South", "2024-01-01", [([1], [_price(6.5, klass=None)]), ([], [_price(1.0)])], [(1, ["t1"]), (1, ["t1"])], code=None),
    _document("South", None, [([1], [_price(0.5)])], [(1, ["t1"])]),
    _document("South", "soon", [([1], [_price(0.5)])], [(1, ["t1"])]),
    _document(None, "2024-06-01", [([1], [_price(0.5)])], [(1, ["t1"])]),
    _document("East", "2024-06-01", [([1], [_price(0.5)])], [(1, ["t1"])], arrangement="bundle"),
    {"reporting_entity_name": "East", "last_updated_on": "2024-07-01"},
]


def _published(documents):
    out = defaultdict(set)
    for d in documents:
        try:
            date = dt.date.fromisoformat(d.get("last_updated_on") or "")
        except ValueError:
            continue
        if d.get("reporting_entity_name") is None:
            continue
        out[d["reporting_entity_name"], date]
        tins = defaultdict(set)
        for r in d.get("provider_references") or []:
            for g in r["provider_groups"]:
                if g["tin"]["value"] is not None:
                    tins[r["provider_group_id"]].add((g["tin"]["type"], g["tin"]["value"]))
        for item in d.get("in_network") or []:
            for rate in item["negotiated_rates"] if item["negotiation_arrangement"] == "ffs" else []:
                for p in rate["negotiated_prices"]:
                    if p["negotiated_type"] == "negotiated" and p["negotiated_rate"] is not None:
                        modifiers = ",".join(sorted({m for m in p.get("billing_code_modifier") or [] if m is not None}))
                        for tin in {t for ref in rate["provider_references"] or [] for t in tins[ref]}:
                            service = (*tin, item.get("billing_code_type"), item.get("billing_code"), p.get("billing_class"), modifiers)
                            out[d["reporting_entity_name"], date].add((service, p["negotiated_rate"]))
    return out


def _changes(documents):
    found, last = [], {}
    for (insurer, date), rates in sorted(_published(documents).items()):
        now = defaultdict(set)
        for service, rate in rates:
            now[service].add(rate)
        for service, new in now.items():
            before, old = last.get((insurer, service), (None, None))
            if old is not None and old != new:
                found.append((insurer, *service, date, before, sorted(old), sorted(new)))
            last[insurer, service] = (date, new)
    return found


def _comparison(documents):
    published, lowest = _published(documents), defaultdict(dict)
    for insurer in {i for i, _ in published}:
        for service, rate in published[max(k for k in published if k[0] == insurer)]:
            lowest[service][insurer] = min(rate, lowest[service].get(insurer, rate))
    return [
        (*service, insurer, rate, min(some.values()), len(some), rate - min(some.values()))
        for service, some in lowest.items() if len(some) > 1 for insurer, rate in some.items()
    ]


@pytest.fixture(scope="module", params=["made up", "odd", "small"])
def updates(request, spark, scratch):
    if request.param != "made up":
        folder = request.getfixturevalue(request.param)
        return folder, [json.loads(r["content"]) for r in spark.read.parquet(f"{folder}/rate_updates.parquet").collect()]
    folder = f"{scratch}/publications"
    rows = [(f"f{i}", json.dumps(d)) for i, d in enumerate(DOCUMENTS)]
    spark.createDataFrame(rows, "file_name string, content string").write.parquet(f"{folder}/rate_updates.parquet")
    return folder, DOCUMENTS


def test_changes_and_comparison_equal_brute_force(spark, updates):
    folder, documents = updates
    plain = lambda rows: sorted((tuple(r) for r in rows), key=repr)
    assert plain(plan.rate_price_changes(spark, folder).collect()) == plain(_changes(documents))
    assert plain(plan.insurer_price_comparison(spark, folder, reload=False).collect()) == plain(_comparison(documents))


def test_stored_rates_are_not_shuffled_for_the_join(spark, updates):
    plan.store_publications(spark, updates[0])
    joined = spark.table(plan.RATES_TABLE).join(spark.table(plan.TAX_IDS_TABLE).hint("merge"), plan.ops.REFERENCE)
    tree = joined.agg(F.count(F.lit(1)))._jdf.queryExecution().executedPlan().toString()
    below = tree[tree.index("SortMergeJoin"):]
    assert "Exchange" not in below and below.count("Bucketed: true") == 2
