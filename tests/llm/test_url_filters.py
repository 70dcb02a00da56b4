"""URL rules against a plain reading of them, and combinations learned from their verdicts."""

import random

from clinicflow.llm.url_filters import Rule, judge_urls

RULES = [Rule("allow", "com", "/"), Rule("block", "bad.com", "/x/"), Rule("allow", "www.bad.com", "/x/"), Rule("block", "org", "/ads/")]


def plain(url):
    if url is None or "://" not in url:
        return "", "", None, None
    rest = url.split("://", 1)[1]
    cut = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    host, path = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in rest[:cut]), rest[cut:]
    path = path[: min([path.find(c) for c in "?#" if c in path], default=len(path))]
    fits = [r for r in RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    best = max(fits, key=lambda r: len(r.host + r.path), default=None)
    return host, path, best and best.host + best.path, best and best.verdict


def url_parts(host, path):
    labels = host.split(".")
    domains = {"h:" + ".".join(labels[k:]) for k in range(len(labels))}
    return frozenset((domains | {"p:" + s for s in path.split("/")}) - {"h:", "p:"})


def learned(page, labelled, support, confidence):
    """Whether any combination of a page's parts marks blocked pages, by counting all of them."""
    found = sorted(url_parts(*page))
    for mask in range(1, 1 << len(found)):
        combination = {p for k, p in enumerate(found) if mask >> k & 1}
        verdicts = [blocked for parts, blocked in labelled if combination <= parts]
        if any(p.startswith("p:") for p in combination) and sum(verdicts) >= max(1, support * len(labelled)):
            if sum(verdicts) >= confidence * len(verdicts):
                return True
    return False


def test_rules_and_learned_combinations(spark):
    rng = random.Random(8)
    hosts = ["bad.com", "WWW.bad.com", "a.bad.com", "notbad.com", "com", "x.org", "É.org", "y.net", ""]
    urls = [f"http://{rng.choice(hosts)}{rng.choice(['', '/', '/x/', '/x', '/ads/1', '/ok/2'])}{rng.choice(['', '?q=/x/', '#a?b'])}" for _ in range(600)]
    urls += [None, "", "no scheme", "a://b://c/d", "http://bad.com/x/\nnew line", "http://h.org/" + "s/" * 4000]
    # No listed rule fits the last two, but their parts are those of blocked pages.
    urls += ["http://x.org/ads/promo"] * 10 + ["http://x.org//ads/9", "http://new.net/promo"]
    df = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").selectExpr("*", "1 AS host", "2 AS parts")
    found = {r["page_id"]: r for r in judge_urls(df, RULES, least_confidence=0.8).collect()}
    assert len(found) == len(urls)
    labelled = [(url_parts(host, path), verdict == "block") for host, path, _, verdict in map(plain, urls) if verdict]
    assert found[len(urls) - 1]["verdict"] == "block"
    for k, url in enumerate(urls):
        host, path, rule, verdict = plain(url)
        assert (found[k]["host"], found[k]["path"], found[k]["rule"]) == (host, path, rule), url
        assert found[k]["verdict"] == (verdict or ("block" if learned((host, path), labelled, 0.001, 0.8) else "allow")), url
    assert judge_urls(df.limit(0), RULES).count() == 0
