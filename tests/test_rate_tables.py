import json
import os
import tempfile

from tessera.plans import rates as plan
from tessera.streaming import rate_tables


def _document(insurer, date, rates):
    # Made-up rate document for the test.
    prices = [{"negotiated_type": "negotiated", "negotiated_rate": r, "billing_class": "professional"} for r in rates]
    item = {"negotiation_arrangement": "ffs", "billing_code_type": "CPT", "billing_code": "A1", "negotiated_rates": [{"provider_references": [1], "negotiated_prices": prices}]}
    return {"reporting_entity_name": insurer, "last_updated_on": date, "in_network": [item],
            "provider_references": [{"provider_group_id": 1, "provider_groups": [{"npi": [1], "tin": {"type": "ein", "value": "t"}}]}]}


ARRIVALS = [
    {"n2": _document("North", "2024-02-01", [2.0]), "s1": _document("South", "2024-01-01", [5.0, None])},
    {"n1": _document("North", "2024-01-01", [1.0]), "x": _document("North", None, [9.0]), "y": _document(None, "2024-09-01", [9.0])},
    {"n2b": _document("North", "2024-02-01", [3.0]), "s2": _document("South", "2024-03-01", [6.0])},
]
CURRENT = [("n2", "North", 2.0), ("n2b", "North", 3.0), ("s2", "South", 6.0)]


def _arrive(landing, documents):
    os.makedirs(landing, exist_ok=True)
    for name, document in documents.items():
        with open(os.path.join(landing, name), "w") as out:
            json.dump(document, out)


def _prices(df):
    return sorted((r["file_name"], r["reporting_entity_name"], r["negotiated_rate"]) for r in df.collect())


def test_current_publication_in_any_order_of_arrival(spark):
    for order in (ARRIVALS, ARRIVALS[::-1], [{k: v for some in ARRIVALS for k, v in some.items()}]):
        root = tempfile.mkdtemp(prefix="tessera-rates-")
        for documents in order:
            _arrive(f"{root}/in", documents)
            found = plan.refresh_rate_tables(spark, f"{root}/in", f"{root}/state")
        assert _prices(found) == CURRENT
        for view in plan.CURRENT_VIEWS.values():
            assert {r["file_name"] for r in spark.newSession().table(view).collect()} == {"n2", "n2b", "s2"}
        assert {r["file_name"] for r in spark.table(plan.ASIDE_TABLE).collect()} == {"x", "y"}
    assert _prices(plan.refresh_rate_tables(spark, f"{root}/in", f"{root}/state")) == CURRENT


def test_only_new_documents_are_parsed(spark, monkeypatch):
    root = tempfile.mkdtemp(prefix="tessera-rates-")
    seen, store = [], rate_tables.store_part

    def watch(fragments, batch, generation):
        seen.append({r["file_name"] for r in fragments.select("file_name").collect()})
        # A batch that is replayed adds nothing.
        store(fragments, batch, generation)
        store(fragments, batch, generation)

    monkeypatch.setattr(rate_tables, "store_part", watch)
    count = lambda: {r["table_name"]: r["rows"] for r in plan.price_transparency(spark, f"{root}/in", f"{root}/state").collect()}
    _arrive(f"{root}/in", ARRIVALS[0])
    assert count()["rate_prices"] == 3
    assert count()["rate_prices"] == 3
    _arrive(f"{root}/in", ARRIVALS[2])
    assert count() == {"provider_groups": 4, "procedure_codes": 4, "negotiated_rates": 4, "rate_prices": 5, "rate_providers": 4}
    assert seen == [{"n2", "s1"}, {"n2b", "s2"}]
    assert spark.table(plan.TABLES["rate_prices"]).count() == 5


def test_empty_folder_gives_empty_tables(spark):
    root = tempfile.mkdtemp(prefix="tessera-rates-")
    os.makedirs(f"{root}/in")
    assert plan.refresh_rate_tables(spark, f"{root}/in", f"{root}/state").count() == 0
    _arrive(f"{root}/in", ARRIVALS[0])
    assert plan.refresh_rate_tables(spark, f"{root}/in", f"{root}/state").count() == 3
