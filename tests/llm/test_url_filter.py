"""URL rules against a plain loop, and the character models on made-up hosts."""

from __future__ import annotations

import re

from moodstream.llm import url_filter


def plain_rule(url):
    m = re.search(r"(?s)^.*?://([^/?#]*)([^?#]*)", url or "")
    host, path = ("".join(c.lower() if "A" <= c <= "Z" else c for c in m[1]), m[2]) if m else ("", "")
    fits = [(len(r), r, v) for r, v in url_filter.RULES
            if (host == r.split("/")[0] or host.endswith("." + r.split("/")[0])) and path.startswith("/" + r.split("/", 1)[1])]
    return host, path, *(max(fits)[1:] if fits else (None, None))


def test_rules_equal_plain_loop(spark, small_dir):
    urls = [None, "", "no scheme", "http://", "HTTP://WWW.Example.COM/en/1?x=http://a.net/es/", "https://a.com", "https://a.com?q", "x://b.net/es/#f",
            "x://net/fr/", "x://anet/fr/", "a\nb://c.com/\n?", "https://É.com/en/", "https://example.com/en/", "https://example.com/en/"]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)] + [(None, None, None)], "page_id long, url string, host string")
    for table in (pages, spark.read.parquet(f"{small_dir}/pages.parquet").select("page_id", "url")):
        expected = sorted(((r.page_id, *plain_rule(r.url)) for r in table.collect()), key=str)
        got = sorted(((r.id, r.host, r.path, r.rule, r.verdict if r.rule else None) for r in url_filter.judge_urls(table).collect()), key=str)
        assert got == expected


def test_models_tell_accepted_from_rejected_urls(spark):
    rules = (("good.org/", "allow"), ("bad.org/", "block"))
    urls = [(i, f"http://{'news-garden' if i % 2 else 'cheap-pills'}{i}.{'good' if i % 2 else 'bad'}.org/{i}") for i in range(400)]
    new = [(1000 + i, f"http://{'news-garden' if i % 2 else 'cheap-pills'}{i}.other.net/{i}") for i in range(40)]
    judged = url_filter.judge_urls(spark.createDataFrame(urls + new, "page_id long, url string"), rules=rules).where("rule IS NULL").collect()
    assert len(judged) == 40
    assert sum(r.verdict == ("allow" if r.id % 2 else "block") for r in judged) >= 38


def test_rare_host_families_keep_their_evidence(spark):
    rules = (("good.org/", "allow"), ("bad.org/", "block"))
    urls = [f"http://{'news-garden' if i % 2 else 'cheap-pills'}{i}.{'good' if i % 2 else 'bad'}.org/{'page/' * 6}{i}" for i in range(6000)]
    # Both families have the same letters, so only longer sequences tell them apart.
    urls += [f"http://{name}{i}.{side}.org/" for name, side in (("zqxv", "good"), ("vxqz", "bad")) for i in range(4)]
    urls += ["http://zqxv.net/", "http://vxqz.net/"]
    judged = url_filter.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules=rules)
    good, bad = [r.score for r in judged.where("rule IS NULL").orderBy("id").collect()]
    assert good > bad + 0.1


def test_empty_table(spark):
    assert url_filter.judge_urls(spark.createDataFrame([], "page_id long, url string")).count() == 0
