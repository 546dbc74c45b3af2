"""URL rules against a plain reading of them."""

import random

from holdfast.llm import url_rules

RULES = [("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"), ("block", "net", "/es/"),
         ("block", "org", ""), ("allow", "org", "/fo"), ("block", None, "/"), ("block", "a.b.net", "/es/x")]


def plainly(url):
    if url is None or "://" not in url:
        return "", "", None, "allow"
    rest = url.split("://", 1)[1]
    end = min((rest.index(c) for c in "/?#" if c in rest), default=len(rest))
    host, rest = "".join(c.lower() if c.isascii() else c for c in rest[:end]), rest[end:]
    path = rest[: min((rest.index(c) for c in "?#" if c in rest), default=len(rest))]
    fit = [(len(h) + len(p), a == "block", h + p, a) for a, h, p in RULES
           if h and (host == h or host.endswith("." + h)) and path.startswith(p)]
    best = max(fit, default=(0, 0, None, "allow"))
    return host, path, best[2], best[3]


def test_rules(spark):
    rnd = random.Random(7)
    urls = [None, "", "no scheme.com/en/", "http://", "x://COM", "http://EXAMPLE.com/en/a://b", "http://example.com?x=/en/", "http://é.net/es/\n#a",
            "http://..com/", "http://xcom/"]
    host = ["com", "net", "org", "example", "www", "WWW", "a", "b"]
    for _ in range(700):
        urls.append("http://" + ".".join(rnd.choice(host) for _ in range(rnd.randint(1, 4))) + rnd.choice(["", "/", "/en", "/en/", "/es/x", "/fo", "/foo/"])
                    + rnd.choice(["", "?q=/en/", "#x", "1/2"]))
    rows = [(i, u, "k") for i, u in enumerate(urls)] + [(None, urls[10], "k"), (0, None, "k")]
    df = spark.createDataFrame(rows, "page_id long, url string, rule string")
    out = url_rules.judge(df, spark.createDataFrame(RULES, url_rules.RULE_SCHEMA)).collect()
    assert len(out) == len(rows)
    for r in out:
        assert (r.host, r.path, r.rule, r.verdict) == plainly(r.url), r.url


def test_no_rules_and_no_pages(spark):
    none = spark.createDataFrame([], url_rules.RULE_SCHEMA)
    page = spark.createDataFrame([(1, "http://a.com/")], "page_id long, url string")
    assert url_rules.judge(page, none, "block").first().verdict == "block"
    assert url_rules.judge(page.limit(0), none).count() == 0


def test_hosts_of_very_many_labels(spark):
    page = spark.createDataFrame([(1, "http://" + "a." * 40_000 + "net/es/")], "page_id long, url string")
    assert url_rules.judge(page, spark.createDataFrame([("block", "net", "/es/")], url_rules.RULE_SCHEMA)).first().rule == "net/es/"
