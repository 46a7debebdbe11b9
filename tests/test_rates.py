import io
import json
from collections import Counter

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tessera.operators import rates as ops
from tessera.plans import rates as plan
from tessera.streaming.fragments import split_document


def documents(folder):
    rows = pq.read_table(f"{folder}/rate_files.parquet").to_pylist()
    return {r["file_name"]: json.loads(r["content"]) for r in rows}


def expected_fragments(docs):
    out = []
    for name, doc in docs.items():
        header = {k: v for k, v in doc.items() if not isinstance(v, list)}
        out.append((name, "", 0, header))
        for key in ("provider_references", "in_network"):
            for i, el in enumerate(doc.get(key) or []):
                out.append((name, key, i, el))
    return out


@pytest.fixture(scope="module", params=["odd", "small"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_split_equals_json_loads(spark, folder):
    got = [(r.file_name, r.header_key, r.ordinal, json.loads(r.json_payload))
           for r in plan.rate_document_split(spark, folder).collect()]
    exp = expected_fragments(documents(folder))
    key = lambda t: (t[0], t[1], t[2])
    assert sorted(got, key=key) == sorted(exp, key=key)


# Made-up documents for the test: header members placed after the arrays, escapes and non-ASCII text.
SAMPLE = {
    "in_network": [{"billing_code": "A\"{}[]", "description": "Café ☃ \\ end", "negotiated_rates": []},
                   {"billing_code": 12.5e3, "x": [1, 2, {"y": None}]}],
    "reporting_entity_name": "Ünïcode Plan",
    "extra_list": [1, 2, 3],
    "provider_references": [],
    "version": "1.0",
    "nested": {"a": [1]},
    "count": 123456789,
}


@settings(max_examples=40, deadline=None)
@given(chunk=st.integers(min_value=1, max_value=64), ascii_only=st.booleans())
def test_split_at_any_buffer_size(chunk, ascii_only):
    text = json.dumps(SAMPLE, ensure_ascii=ascii_only)
    got = list(split_document(io.StringIO(text), chunk=chunk))
    assert [(k, o) for k, o, _ in got] == [("in_network", 0), ("in_network", 1), ("", 0)]
    assert json.loads(got[0][2]) == SAMPLE["in_network"][0]
    assert json.loads(got[1][2]) == SAMPLE["in_network"][1]
    header = json.loads(got[2][2])
    assert header == {"reporting_entity_name": "Ünïcode Plan", "version": "1.0", "nested": {"a": [1]},
                      "count": 123456789}


def test_headers(spark, folder):
    docs = documents(folder)
    got = {r.file_name: r for r in plan.rate_file_headers(spark, folder).collect()}
    assert set(got) == set(docs)
    for name, doc in docs.items():
        for f in ("reporting_entity_name", "reporting_entity_type", "last_updated_on", "version"):
            v = doc.get(f)
            assert got[name][f] == (None if v is None else str(v))


def test_codes_rates_prices_providers(spark, folder):
    docs = documents(folder)
    codes, rates, prices, bridge = [], [], [], Counter()
    for name, doc in docs.items():
        for i, item in enumerate(doc.get("in_network") or []):
            codes.append((name, i, *[item.get(f) for f in ops.ITEM_FIELDS]))
            for j, rate in enumerate(item.get("negotiated_rates") or []):
                rates.append((name, i, j, tuple(rate.get("provider_references") or [])))
                for ref in rate.get("provider_references") or []:
                    bridge[(name, i, j, ref)] += 1
                for k, p in enumerate(rate.get("negotiated_prices") or []):
                    if p.get("negotiated_type") == "negotiated":
                        prices.append((name, i, j, k, p.get("negotiated_rate"), p.get("billing_class"),
                                       p.get("billing_code_modifier"), p.get("service_code")))
    got_codes = [(r.file_name, r.item_ordinal, *[r[f] for f in ops.ITEM_FIELDS])
                 for r in plan.procedure_codes(spark, folder).collect()]
    assert sorted(got_codes, key=repr) == sorted(codes, key=repr)
    nr = plan.negotiated_rates(spark, folder).collect()
    assert sorted(((r.file_name, r.item_ordinal, r.rate_ordinal, tuple(r.provider_references)) for r in nr),
                  key=repr) == sorted(rates, key=repr)
    assert len({r.sk_rate_id for r in nr}) == len(nr)
    rp = plan.rate_prices(spark, folder).collect()
    assert sorted(((r.file_name, r.item_ordinal, r.rate_ordinal, r.price_ordinal, r.negotiated_rate,
                    r.billing_class, r.billing_code_modifier, r.service_code) for r in rp), key=repr) == \
        sorted(prices, key=repr)
    key_of = {r.sk_rate_id: (r.file_name, r.item_ordinal, r.rate_ordinal) for r in nr}
    got_bridge = Counter((*key_of[r.sk_rate_id], r.provider_reference_id)
                         for r in plan.rate_providers(spark, folder).collect())
    assert got_bridge == bridge


def test_provider_groups(spark, folder):
    docs = documents(folder)
    exp = []
    for name, doc in docs.items():
        for i, ref in enumerate(doc.get("provider_references") or []):
            for j, g in enumerate(ref.get("provider_groups") or []):
                tin = g.get("tin") or {}
                exp.append((name, i, j, ref.get("provider_group_id"), tuple(g.get("npi") or []) if g.get("npi") is not None else None,
                            tin.get("type"), tin.get("value"), doc.get("reporting_entity_name")))
    got = [(r.file_name, r.reference_ordinal, r.group_ordinal, r.provider_group_id,
            tuple(r.npi) if r.npi is not None else None, r.tin_type, r.tin_value, r.reporting_entity_name)
           for r in plan.provider_groups(spark, folder).collect()]
    assert sorted(got, key=repr) == sorted(exp, key=repr)


def _brute_prices(docs):
    for name, doc in docs.items():
        for item in doc.get("in_network") or []:
            for rate in item.get("negotiated_rates") or []:
                for p in rate.get("negotiated_prices") or []:
                    if p.get("negotiated_type") == "negotiated":
                        yield name, item.get("billing_code"), p.get("billing_class"), p.get("negotiated_rate")


def test_code_rate_spread(spark, folder):
    groups = {}
    for name, code, cls, rate in _brute_prices(documents(folder)):
        groups.setdefault((code, cls), []).append((name, rate))
    got = {(r.billing_code, r.billing_class): r for r in plan.code_rate_spread(spark, folder).collect()}
    assert set(got) == set(groups)
    for k, vals in groups.items():
        rates = [v for _, v in vals if v is not None]
        r = got[k]
        assert r.prices == len(vals) and r.files == len({n for n, _ in vals})
        if rates:
            assert r.min_rate == min(rates) and r.max_rate == max(rates)
            assert r.avg_rate == pytest.approx(sum(rates) / len(rates))


def test_quantiles_within_rank_tolerance(spark, folder):
    by_code = {}
    for _, code, _, rate in _brute_prices(documents(folder)):
        if rate is not None:
            by_code.setdefault(code, []).append(rate)
    got = {r.billing_code: r for r in plan.code_rate_quantiles_approx(spark, folder).collect()}
    assert set(got) == set(by_code)
    for code, vals in by_code.items():
        vals.sort()
        n = len(vals)
        r = got[code]
        assert r.prices == n
        tol = max(1, int(0.01 * n))
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            target = q * n
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(rk - target) for rk in ranks) <= tol + 1


def test_dangling_references(spark, folder):
    docs = documents(folder)
    exp = Counter()
    rates_of = {}
    for name, doc in docs.items():
        defined = {ref.get("provider_group_id") for ref in doc.get("provider_references") or []}
        for i, item in enumerate(doc.get("in_network") or []):
            for j, rate in enumerate(item.get("negotiated_rates") or []):
                for ref in rate.get("provider_references") or []:
                    if ref not in defined:
                        exp[(name, ref)] += 1
                        rates_of.setdefault((name, ref), set()).add((i, j))
    got = {(r.file_name, r.provider_reference_id): (r.uses, r.rates)
           for r in plan.dangling_provider_references(spark, folder).collect()}
    assert got == {k: (v, len(rates_of[k])) for k, v in exp.items()}


def expected_lookup(docs, code, tin):
    exp = []
    for doc in docs.values():
        groups = {}
        for ref in doc.get("provider_references") or []:
            for g in ref.get("provider_groups") or []:
                if (g.get("tin") or {}).get("value") == tin:
                    groups.setdefault(ref.get("provider_group_id"), []).append(g)
        for item in doc.get("in_network") or []:
            if item.get("billing_code") != code or item.get("negotiation_arrangement") != "ffs":
                continue
            for rate in item.get("negotiated_rates") or []:
                for p in rate.get("negotiated_prices") or []:
                    if p.get("negotiated_type") != "negotiated":
                        continue
                    for ref in rate.get("provider_references") or []:
                        for g in groups.get(ref, []):
                            exp.append((p.get("negotiated_rate"), p.get("billing_class"), tuple(g.get("npi") or [])))
    return sorted(exp, key=repr)


def lookup_rows(rows):
    return sorted(((r.negotiated_rate, r.billing_class, tuple(r.npi or [])) for r in rows), key=repr)


def test_price_lookup_matches_brute_force(spark, folder):
    docs = documents(folder)
    rows = plan.negotiated_price_lookup(spark, folder).collect()
    if not rows:
        pytest.skip("no default lookup rows")
    code, tin = rows[0].billing_code, rows[0].tin_value
    assert lookup_rows(rows) == expected_lookup(docs, code, tin)


def linked_pairs(docs):
    """(code, tin) pairs that some fee-for-service rate links, in a fixed order."""
    pairs = set()
    for doc in docs.values():
        tins = {}
        for ref in doc.get("provider_references") or []:
            for g in ref.get("provider_groups") or []:
                tins.setdefault(ref.get("provider_group_id"), set()).add((g.get("tin") or {}).get("value"))
        for item in doc.get("in_network") or []:
            if item.get("negotiation_arrangement") != "ffs" or item.get("billing_code") is None:
                continue
            for rate in item.get("negotiated_rates") or []:
                for ref in rate.get("provider_references") or []:
                    for t in tins.get(ref, ()):
                        if t is not None:
                            pairs.add((item["billing_code"], t))
    return sorted(pairs)


def test_price_lookup_with_arguments_matches_brute_force(spark, folder):
    docs = documents(folder)
    pairs = linked_pairs(docs)
    if not pairs:
        pytest.skip("no linked code and tax id")
    for code, tin in (pairs[0], pairs[len(pairs) // 2], pairs[-1], ("no-such-code", pairs[0][1])):
        rows = plan.negotiated_price_lookup(spark, folder, billing_code=code, tin=tin).collect()
        assert lookup_rows(rows) == expected_lookup(docs, code, tin), (code, tin)
        assert all(r.billing_code == code and r.tin_value == tin for r in rows)


def busiest_tin(docs, code):
    """Tax id on the most (rate reference, provider group) links of a code's fee-for-service items; ties by text."""
    counts = Counter()
    for doc in docs.values():
        groups = {}
        for ref in doc.get("provider_references") or []:
            for g in ref.get("provider_groups") or []:
                groups.setdefault(ref.get("provider_group_id"), []).append((g.get("tin") or {}).get("value"))
        for item in doc.get("in_network") or []:
            if item.get("billing_code") != code or item.get("negotiation_arrangement") != "ffs":
                continue
            for rate in item.get("negotiated_rates") or []:
                for ref in rate.get("provider_references") or []:
                    for t in groups.get(ref, []):
                        if t is not None:
                            counts[t] += 1
    return min(counts, key=lambda t: (-counts[t], t)) if counts else None


def test_price_lookup_code_only_uses_that_codes_busiest_tin(spark, folder):
    docs = documents(folder)
    pairs = linked_pairs(docs)
    if not pairs:
        pytest.skip("no linked code and tax id")
    for code in (pairs[0][0], pairs[-1][0]):
        tin = busiest_tin(docs, code)
        rows = plan.negotiated_price_lookup(spark, folder, billing_code=code).collect()
        assert all(r.billing_code == code and r.tin_value == tin for r in rows)
        assert lookup_rows(rows) == expected_lookup(docs, code, tin)


def expected_tin_code_prices(docs):
    acc = {}
    for name, doc in docs.items():
        tins = {}
        for ref in doc.get("provider_references") or []:
            gid = ref.get("provider_group_id")
            for g in ref.get("provider_groups") or []:
                t = (g.get("tin") or {}).get("value")
                if gid is not None and t is not None:
                    tins.setdefault(gid, []).append(t)
        for item in doc.get("in_network") or []:
            for rate in item.get("negotiated_rates") or []:
                for p in rate.get("negotiated_prices") or []:
                    if p.get("negotiated_type") != "negotiated" or p.get("negotiated_rate") is None:
                        continue
                    for ref in rate.get("provider_references") or []:
                        for t in tins.get(ref, []):
                            key = (t, item.get("billing_code"), p.get("billing_class"))
                            files, values = acc.setdefault(key, (set(), []))
                            files.add(name)
                            values.append(float(p["negotiated_rate"]))
    return {k: (len(v), len(f), min(v), max(v), sum(v) / len(v)) for k, (f, v) in acc.items()}


def test_tin_code_prices_match_brute_force(spark, folder):
    exp = expected_tin_code_prices(documents(folder))
    got = {(r.tin_value, r.billing_code, r.billing_class): (r.links, r.files, r.min_rate, r.max_rate, r.avg_rate)
           for r in plan.tin_code_prices(spark, folder).collect()}
    assert got.keys() == exp.keys()
    for k, (links, files, lo, hi, avg) in exp.items():
        g = got[k]
        assert g[:4] == (links, files, lo, hi), k
        assert abs(g[4] - avg) <= 1e-9 * max(1.0, abs(avg)), k


def test_tin_code_prices_edge_links(spark):
    # Made-up document for the test: id 1 is listed twice, id 9 is never defined, tax id "A"
    # is reached through two groups of id 1, one group has no tax id, and two prices must be skipped.
    doc = {
        "provider_references": [
            {"provider_group_id": 1, "provider_groups": [{"npi": [1], "tin": {"type": "ein", "value": "A"}},
                                                         {"npi": [2], "tin": {"type": "ein", "value": "A"}},
                                                         {"npi": [3], "tin": {"type": "ein", "value": None}}]},
            {"provider_group_id": 2, "provider_groups": [{"npi": [4], "tin": {"type": "npi", "value": "B"}}]},
        ],
        "in_network": [{
            "billing_code": "X",
            "negotiated_rates": [{
                "provider_references": [1, 1, 2, 9],
                "negotiated_prices": [
                    {"negotiated_type": "negotiated", "negotiated_rate": 10.0, "billing_class": "professional"},
                    {"negotiated_type": "fee schedule", "negotiated_rate": 99.0, "billing_class": "professional"},
                    {"negotiated_type": "negotiated", "negotiated_rate": None, "billing_class": "professional"},
                    {"negotiated_type": "negotiated", "negotiated_rate": 30.0, "billing_class": "professional"},
                ],
            }],
        }],
    }
    files = spark.createDataFrame([("f.json", json.dumps(doc))], "file_name STRING, content STRING")
    summaries = ops.reference_summaries(ops.split_documents(files))
    got = {r.tin_value: (r.links, r.files, r.min_rate, r.max_rate, r.avg_rate)
           for r in ops.tin_code_prices(summaries).collect()}
    # Tax id A: 2 prices x 2 listings of id 1 x 2 groups = 8 links; B: 2 prices x 1 listing x 1 group.
    assert got == {"A": (8, 1, 10.0, 30.0, 20.0), "B": (2, 1, 10.0, 30.0, 20.0)}


def test_documents_are_split_from_small_pieces(spark):
    # Made-up documents for the test, with characters of several bytes where pieces end.
    docs = {f"{i}.json": {"in_network": [{"name": "x" * i + "☃é" * 5000}, {"name": "last"}], "version": "1"} for i in range(3)}
    rows = [(name, json.dumps(doc, ensure_ascii=False)) for name, doc in docs.items()]
    files = spark.createDataFrame([*rows, rows[0], (None, rows[1][1]), ("none", None)], "file_name STRING, content STRING").coalesce(1)
    assert max(len(r.piece) for r in ops.document_pieces(files).collect()) <= 4096
    got = Counter((r.file_name, r.header_key, r.ordinal, r.json_payload) for r in ops.split_documents(files).collect())
    text = lambda value: json.dumps(value, ensure_ascii=False)
    expected = Counter()
    for name, doc in [*docs.items(), ("0.json", docs["0.json"]), (None, docs["1.json"])]:
        expected.update([(name, "", 0, text({"version": "1"})), *((name, "in_network", i, text(x)) for i, x in enumerate(doc["in_network"]))])
    assert got == expected
