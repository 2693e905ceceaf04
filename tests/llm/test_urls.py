from tidemark.llm.urls import judge_urls

RULES = {"org/": "allow", "example.org/es/": "block", "com/fr/": "allow", "com/de/": "block"}


def test_given_rules_and_mined_rules(spark):
    odd = {None: ("", "", None, "allow"), "no-scheme.org/x": ("", "", None, "allow"), "": ("", "", None, "allow"),
           "http://A.Example.ORG/es/1?x=/y": ("a.example.org", "/es/1", "example.org/es/", "block"),
           "http://example.org/ES/1": ("example.org", "/ES/1", "org/", "allow"),
           "http://notexample.org": ("notexample.org", "", None, "allow"),
           "https://x.com/de/1#a": ("x.com", "/de/1", "com/de/", "block"),
           "u://v://w.com/fr/": ("v:", "//w.com/fr/", None, "allow")}
    # Made-up sites: in the judged part, casino pages are always blocked.
    known = [f"http://casino.s{i}.com/de/{i}" for i in range(60)] + [f"http://s{i}.org/en/{i}" for i in range(60)]
    new = {f"http://casino.t{i}.net/en/{i}": "block" for i in range(5)} | {f"http://news.t{i}.net/en/{i}": "allow" for i in range(5)}
    urls = [*odd, *odd, *known, *new]
    pages = spark.createDataFrame([(i, u, "h") for i, u in enumerate(urls)], "page_id long, url string, host string")
    got = judge_urls(pages, RULES).collect()
    assert len(got) == len(urls)
    for r in got:
        url = urls[r.page_id]
        if url in odd:
            assert (r.host, r.path, r.rule, r.verdict) == odd[url], url
        if url in new:
            assert (r.rule, r.verdict) == (None, new[url]), url


def test_empty_and_unjudged_tables(spark):
    assert judge_urls(spark.createDataFrame([], "page_id long, url string"), RULES).count() == 0
    assert judge_urls(spark.createDataFrame([(1, "http://a.b/c")], "page_id long, url string"), RULES).first().verdict == "allow"


def test_long_shared_paths_are_mined_quickly(spark):
    # Made-up addresses: a third of the judged ones share thirty words.
    words = "-".join("".join(chr(97 + int(d)) for d in f"{n:03d}") for n in range(30))
    known = [f"http://s{i}.com/de/{words}" for i in range(30)] + [f"http://s{i}.org/x" for i in range(60)]
    pages = spark.createDataFrame(list(enumerate([*known, f"http://new.net/{words}", "http://new.net/aab"])), "page_id long, url string")
    got = {r.page_id: r.verdict for r in judge_urls(pages, RULES).collect()}
    assert got[90] == got[91] == "block" and len(got) == 92
