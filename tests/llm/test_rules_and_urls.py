"""Quality rules and url filters against plain Python."""

import re

from pyspark.sql import functions as F

from tenantflow.llm import quality_rules as rules
from tenantflow.llm import url_filters as urls
from tests.llm.conftest import ODD, words


def measured(text):
    w = [x for x in re.split(r"[\x20\x09-\x0D]+", text or "") if x]
    windows = [tuple(w[i:i + 5]) for i in range(len(w) - 4)]
    counts = {}
    for x in windows:
        counts[x] = counts.get(x, 0) + 1
    inside = {i + k for i, x in enumerate(windows) if counts[x] > 1 for k in range(5)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(inside))


def test_measurements_match_plain_python(make_docs):
    texts = [t for _, t in ODD] + ["a b c d e f a b c d e", "x " * 40, "l1\nl1\n l1\n\n\n", words(0, 20) + " " + words(3, 9) + " # $$ <p>"]
    rows = rules.rule_ledger(make_docs(list(enumerate(texts)))).collect()
    for r in rows:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == measured(texts[r.doc_id]), texts[r.doc_id]
        assert (r._id, r.block) == ("x", 7)


def test_policies_read_the_same_bits(make_docs):
    docs = make_docs([(1, words(0, 50)), (2, "too short"), (3, "again " * 50), (4, words(0, 20) + " ###############")])
    ledger = rules.rule_ledger(docs)
    kept = {v: {r.doc_id for r in rules.apply_policy(ledger, v).where("kept").collect()} for v in rules.POLICIES}
    assert kept == {"v1": {1, 4}, "v2": {1}}
    cost = {r.rule: (r.failed, r.only_this_rule) for r in rules.ablation(ledger).collect()}
    assert cost["few_words"] == (1, 1) and cost["symbols"] == (1, 1)
    assert rules.rule_ledger(docs.limit(0)).count() == 0


def test_url_rules(spark):
    cases = {
        "http://A.Example.ORG/es/x?q#f": ("a.example.org", "/es/x", "example.org/es/", "block"),
        "https://example.org/en/123": ("example.org", "/en/123", "example.org/en/1", "block"),
        "https://example.org/en/2": ("example.org", "/en/2", "org/", "allow"),
        "https://example.org": ("example.org", "", None, "allow"),
        "https://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "ftp://x.com?u=/de/": ("x.com", "", None, "allow"),
        "example.org/es/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    given = [urls.UrlRule("org/", True), urls.UrlRule("example.org/es/", False), urls.UrlRule("example.org/en/1", False)]
    pages = spark.createDataFrame([(u, "c") for u in cases], "url string, suffix string")
    none = spark.createDataFrame([], "url string, good boolean")
    got = {r.url: (r.host, r.path, r.rule, r.verdict) for r in urls.filter_urls(pages, none, given).collect()}
    assert got == cases


def test_reputation_is_shrunk_towards_the_domain(spark):
    rows = [(f"http://h{i}.bad.com/{k}", k == 0) for i in range(20) for k in range(20)]
    rows += [(f"http://h{i}.good.net/{k}", k > 0) for i in range(20) for k in range(20)]
    rows += [("http://new.bad.com/", None), ("http://once.good.net/", False)]
    outcomes = spark.createDataFrame(rows, "url string, good boolean")
    verdict = {r.host: r.verdict for r in urls.filter_urls(outcomes, outcomes, []).select("host", "verdict").collect()}
    assert verdict["h3.bad.com"] == "block" and verdict["new.bad.com"] == "block"
    assert verdict["h3.good.net"] == "allow" and verdict["once.good.net"] == "allow"


def test_registered_domains():
    rules = urls.suffix_rules()
    cases = {
        "a.b.gov.uk": ("gov.uk", "b.gov.uk"), "shop.co.kr": ("co.kr", "shop.co.kr"), "gov.uk": ("gov.uk", "gov.uk"),
        "a.b.c.ck": ("c.ck", "b.c.ck"), "a.www.ck": ("ck", "www.ck"),  # a wildcard and its exception
        "x.y.公司.cn": ("公司.cn", "y.公司.cn"), "x.y.xn--55qx5d.cn": ("xn--55qx5d.cn", "y.xn--55qx5d.cn"),
        "me@a.example.com:8080": ("com", "example.com"), "a.b.unlisted": ("unlisted", "b.unlisted"),
        "10.0.0.1:80": ("", "10.0.0.1"), "[::1]:80": ("", "[::1]"), "": ("", ""), None: ("", ""),
    }
    assert {h: urls.suffix_and_domain(h, rules) for h in cases} == cases
    assert urls.suffix_and_domain("a.b.c.d", urls.suffix_rules("// own\nc.d\n")) == ("c.d", "b.c.d")


def test_sites_under_a_long_suffix_are_told_apart(spark):
    rows = [(f"http://h{i}.bad.com.mx/{k}", False) for i in range(30) for k in range(2)]
    rows += [(f"http://good{i}.com.mx/{k}", True) for i in range(30) for k in range(10)]
    rows += [("http://new.bad.com.mx/", None), ("http://other.com.mx/", None)]
    outcomes = spark.createDataFrame(rows, "url string, good boolean")
    verdict = {r.host: r.verdict for r in urls.filter_urls(outcomes, outcomes, []).select("host", "verdict").collect()}
    assert verdict["h3.bad.com.mx"] == "block" and verdict["new.bad.com.mx"] == "block"
    assert verdict["good3.com.mx"] == "allow" and verdict["other.com.mx"] == "allow"


def test_page_outcome(spark):
    html = spark.createDataFrame([("<p>" + words(0, 30) + "</p>",), ("<b>" + "buy### " * 30,), (None,)], "html string")
    assert [r[0] for r in html.select(urls.page_outcome(F.col("html"))).collect()] == [True, False, True]
