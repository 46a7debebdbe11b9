from tessera.llm.url_rules import HOST_RULES_SQL, judge_urls

URLS = [
    "https://www.Example.com/en/a?x=1", "http://example.com/en/", "http://example.com/en", "http://badexample.com/en/", "http://example.com",
    "http://a.net/es/x", "net/es/", "x://net/fr/#a", "http://org/en/", "http://com/", "http://a.com?b/en/", "http://é.net/fr/", "", None,
    "http://a.b://c.com/", "http://example.com/en/" + "y" * 50_000, "a\nb://example.com/en/\n",
]
RULES = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block"), ("net/fr/", "block")]


def _expected(url):
    rest = url.partition("://")[2] if url and "://" in url else ""
    ends = [i for i, c in enumerate(rest) if c in "/?#"]
    host, rest = (rest[: ends[0]], rest[ends[0] :]) if ends else (rest, "")
    path = rest[: min([i for i, c in enumerate(rest) if c in "?#"], default=len(rest))]
    host = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in host)
    fits = []
    for rule, verdict in RULES:
        name, _, start = rule.partition("/")
        if (host == name or host.endswith("." + name)) and path.startswith("/" + start):
            fits.append((len(rule), rule, verdict))
    best = max(fits, default=(0, None, "allow"))
    return host, path, best[1], best[2]


def test_longest_fitting_rule_wins(spark):
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(URLS)] + [(0, URLS[0], "x")], "page_id long, url string, rule string")
    found = sorted(judge_urls(pages, spark.sql(HOST_RULES_SQL)).collect(), key=lambda r: r["page_id"])
    assert [tuple(r) for r in found] == [(0, *_expected(URLS[0])), *((i, *_expected(u)) for i, u in enumerate(URLS))]


def test_rules_without_tokens_and_quotes_in_rules(spark):
    pages = spark.createDataFrame([(1, "http://é/x"), (2, "http://a.b/\\E+")], "page_id long, url string")
    rules = spark.createDataFrame([("é/", "block"), ("a.b/\\E+", "block"), (None, "block")], "rule string, verdict string")
    assert [r["verdict"] for r in judge_urls(pages, rules).orderBy("page_id").collect()] == ["block", "block"]
    assert judge_urls(pages.limit(0), rules).count() == 0
    assert {r["verdict"] for r in judge_urls(pages, rules.limit(0)).collect()} == {"allow"}
