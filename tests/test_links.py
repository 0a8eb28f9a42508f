"""Link extraction, crawl and blocklist jobs against plain-Python versions."""

import json
import os
import re
from html.parser import HTMLParser
from urllib.parse import urljoin

import pyarrow.parquet as pq
import pytest

from spamsift.operators import blocklist as bl
from spamsift.operators import links
from spamsift.plans import links as link_jobs
from spamsift.plans.batch import suspicious_links

WS = " \t\n\r\f"


class _Hrefs(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.hrefs = []

    def handle_starttag(self, tag, attrs):
        if tag in ("a", "area"):
            for name, value in attrs:
                if name == "href":
                    self.hrefs.append((value or "").strip(WS))
                    break


def brute_links(html):
    p = _Hrefs()
    p.feed(html)
    p.close()
    return p.hrefs


def clean(u, spaces=False):
    u = u.replace("\\", "")
    return u.rstrip("\r\n " if spaces else "\r\n")


def strip_fragment(u):
    return u.split("#", 1)[0]


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_extraction_matches_html_parser(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    pages = pq.read_table(os.path.join(data_dir, "web_pages.parquet")).to_pandas()
    want = {(int(pid), i, h) for pid, html in zip(pages.page_id, pages.html)
            for i, h in enumerate(brute_links(html))}
    got = {(r.page_id, r.pos, r.href) for r in link_jobs.extract_page_links(spark, data_dir).collect()}
    assert got == want


def test_extraction_edge_cases(spark):
    # Made-up page exercising quoting, case, comments, scripts and entities.
    html = ("<html><!-- <a href='http://hidden/c'> --><script>var s='<a href=\"http://hidden/s\">';</script>"
            "<A HREF=\"http://h/1?a=1&amp;b=2\">x</A><a class=x href='http://h/2'>y</a>"
            "<a href=http://h/3>z</a><area shape=rect href=\"  /rel  \"><a href>e</a><a name=n>no</a>"
            "<a title=\"see href=bad\" href=\"http://h/4\"><style>a{}</style><a href=\"http://h/5\"")
    pages = spark.createDataFrame([(1, "http://base/p", html)], "page_id BIGINT, url STRING, html STRING")
    got = [r.href for r in links.extract_page_links(pages).orderBy("pos").collect()]
    assert got == ["http://h/1?a=1&b=2", "http://h/2", "http://h/3", "/rel", "", "http://h/4"]


def test_crawlable_prefixes(spark):
    hrefs = ["/x", "//h/x", "HTTP://h", "mailto:x", "httpfoo", "ftp://h", "ssh://h", "file:/x", "ssl"]
    df = spark.createDataFrame([(1, i, h) for i, h in enumerate(hrefs)], "page_id BIGINT, pos INT, href STRING")
    assert [r.href for r in links.crawlable_links(df).orderBy("pos").collect()] == [
        "httpfoo", "ftp://h", "ssh://h", "file:/x", "ssl"]


def _pages(spark, spec):
    rows = [(i, url, "".join(f'<a href="{d}">l</a>' for d in dsts)) for i, (url, dsts) in enumerate(spec)]
    return spark.createDataFrame(rows, "page_id BIGINT, url STRING, html STRING")


def test_crawl_chain_depths(spark):
    spec = [(f"http://p/{i}", [f"http://p/{i + 1}"]) for i in range(9)]
    pages = _pages(spark, spec)
    seeds = spark.createDataFrame([("http://p/0",)], "url STRING")
    got = {r.url: r.depth for r in links.crawl(spark, seeds, pages, links.extract_page_links(pages)).collect()}
    assert got == {f"http://p/{i}": i for i in range(1, 7)}


def test_crawl_cycle_and_fragments(spark):
    spec = [("http://p/a", ["http://p/b#x"]), ("http://p/b", ["http://p/a", "http://leaf/1"]),
            ("http://p/b#dup", ["http://p/c"])]
    pages = _pages(spark, spec)
    seeds = spark.createDataFrame([("http://p/a",)], "url STRING")
    got = {r.url: r.depth for r in links.crawl(spark, seeds, pages, links.extract_page_links(pages)).collect()}
    assert got == {"http://p/b#x": 1, "http://p/a": 2, "http://leaf/1": 2, "http://p/c": 2}


def test_crawl_page_budget(spark):
    spec = [("http://p/root", [f"http://p/{c}" for c in "dcba"])] + [
        (f"http://p/{c}", [f"http://q/{c}"]) for c in "abcd"]
    pages = _pages(spark, spec)
    seeds = spark.createDataFrame([("http://p/root",)], "url STRING")
    got = {r.url for r in links.crawl(spark, seeds, pages, links.extract_page_links(pages),
                                      max_pages=3).collect()}
    assert got == {"http://p/a", "http://p/b", "http://p/c", "http://p/d", "http://q/a", "http://q/b"}


def brute_crawl(pages, seeds, max_depth=5, max_pages=1000, with_pages=False):
    out_links = {}
    for url, html in zip(pages.url, pages.html):
        key = strip_fragment(url)
        for h in brute_links(html):
            if h.startswith(("http", "file", "ssh", "ftp", "ssl")):
                out_links.setdefault(key, set()).add(clean(h))
    page_keys = {strip_fragment(u) for u in pages.url}
    reached, expanded, spent, frontier, at = {}, set(), 0, set(seeds), {}
    for d in range(max_depth + 1):
        cands = sorted({strip_fragment(u) for u in frontier} & page_keys - expanded)[:max_pages - spent]
        if not cands:
            break
        spent += len(cands)
        expanded |= set(cands)
        at.update({k: d for k in cands})
        new = {dst for k in cands for dst in out_links.get(k, ()) if dst not in reached}
        for u in new:
            reached[u] = d + 1
        frontier = new
    return (reached, at) if with_pages else reached


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_crawl_matches_brute_force(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    pages = pq.read_table(os.path.join(data_dir, "web_pages.parquet")).to_pandas()
    seeds = [r.url for r in suspicious_links(spark, data_dir).collect()]
    assert seeds
    want = brute_crawl(pages, seeds)
    got = {r.url: r.depth for r in link_jobs.crawl_links(spark, data_dir).collect()}
    assert got == want and len(got) > 0


def test_match_blocklist_matches_brute_force(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    pages = pq.read_table(os.path.join(data_dir, "web_pages.parquet")).to_pandas()
    block = pq.read_table(os.path.join(data_dir, "blocklist.parquet")).to_pandas()
    keys = {(v, "link") for v in block.link if v is not None} | {(v, "tco") for v in block.tco if v is not None}
    want = {(int(pid), h, on) for pid, html in zip(pages.page_id, pages.html)
            for h in brute_links(html) for k, on in keys if h == k}
    got = {tuple(r) for r in link_jobs.match_blocklist(spark, data_dir).collect()}
    assert got == want and len(got) > 0


def test_trailing_slash_does_not_match(spark):
    page_links = spark.createDataFrame([(1, 0, "http://h/x/"), (1, 1, "http://h/y")],
                                       "page_id BIGINT, pos INT, href STRING")
    block = spark.createDataFrame([("http://h/x", None), ("http://h/z", "http://h/y")], "link STRING, tco STRING")
    assert [tuple(r) for r in links.match_blocklist(page_links, block).collect()] == [(1, "http://h/y", "tco")]


def test_merge_is_idempotent_and_compat_grows(spark):
    old = spark.createDataFrame([("http://a", None), ("http://a", None), ("http://b", "http://t/1")],
                                "link STRING, tco STRING")
    log = spark.createDataFrame([("http://a\r\n",), ("http:\\/\\/c ",), ("",), ("http://a/",)], "link STRING")
    once = bl.merge_blocklist(old, log)
    twice = bl.merge_blocklist(once, log)
    assert sorted(map(tuple, once.collect()), key=repr) == sorted(map(tuple, twice.collect()), key=repr)
    assert {r.link for r in once.collect()} == {"http://a", "http://b", "http://c", "http://a/"}
    c1 = bl.merge_blocklist_compat(old, log)
    assert bl.merge_blocklist_compat(c1, log).count() == c1.count() + log.count()


def test_blocklist_document_roundtrip_keeps_strings(spark, tmp_path):
    from spamsift.sources.documents import read_blocklist_document, write_blocklist_document

    rows = [("http://a/ü?x=1&y=2", None), ("http://b/\"q\" ", "http://t/1"), ("line\nbreak", None)]
    df = spark.createDataFrame(rows, "link STRING, tco STRING")
    write_blocklist_document(df.repartition(3), str(tmp_path / "doc"))
    back = sorted(map(tuple, read_blocklist_document(spark, str(tmp_path / "doc")).collect()), key=repr)
    assert back == sorted(rows, key=repr)
    parts = sorted((tmp_path / "doc").glob("part-*"))
    whole = json.loads("".join(part.read_text(encoding="utf-8") for part in parts))
    assert len(parts) > 2 and {(e["link"], e.get("tco")) for e in whole["links"]} == set(rows)
    write_blocklist_document(df.limit(0), str(tmp_path / "none"))
    assert read_blocklist_document(spark, str(tmp_path / "none")).count() == 0


def test_crawl_log_lists_every_link_of_expanded_pages(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    pages = pq.read_table(os.path.join(data_dir, "web_pages.parquet")).to_pandas()
    seeds = [r.url for r in suspicious_links(spark, data_dir).collect()]
    _, at = brute_crawl(pages, seeds, with_pages=True)
    want = []
    for pid, url, html in zip(pages.page_id, pages.url, pages.html):
        key = strip_fragment(url)
        if key in at:
            for pos, h in enumerate(brute_links(html)):
                if h.startswith(("http", "file", "ssh", "ftp", "ssl")):
                    want.append((at[key], key, int(pid), pos, clean(h)))
    got = [tuple(r) for r in link_jobs.crawl_log_compat(spark, data_dir).collect()]
    assert got == sorted(want) and got


def test_recrawl_follows_relative_links_to_the_end(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    pages = pq.read_table(os.path.join(data_dir, "web_pages.parquet")).to_pandas()
    listed = pq.read_table(os.path.join(data_dir, "blocklist.parquet")).to_pandas().link
    out_links = {}
    for url, html in zip(pages.url, pages.html):
        for h in brute_links(html):
            # Absolute links stay as written, also "HTTP:", which urljoin would lower-case.
            absolute = re.match(r"[A-Za-z][A-Za-z0-9+.-]*:", h)
            u = clean(h if absolute else urljoin(url, h) if h else strip_fragment(url), spaces=True)
            if u.startswith(links.CRAWL_PREFIXES):
                out_links.setdefault(strip_fragment(url), set()).add(u)
    depth = {u: 0 for u in (clean(v, spaces=True) for v in listed) if u}
    level = list(depth)
    while level:
        new = {v for u in level for v in out_links.get(strip_fragment(u), ()) if v not in depth}
        depth.update({v: depth[level[0]] + 1 for v in new})
        level = list(new)
    linking = {}
    for key in {strip_fragment(u) for u in depth}:
        for v in out_links.get(key, ()):
            linking[v] = linking.get(v, 0) + 1
    got = {tuple(r) for r in link_jobs.recrawl_blocklist(spark, data_dir).collect()}
    assert got == {(u, d, linking.get(u, 0)) for u, d in depth.items()} and max(depth.values()) > 0


def test_host_links_count_pages_urls_and_links_back(spark):
    pages = _pages(spark, [("http://A.com/1", ["http://b.com:80/x", "http://b.com:80/x#f", "/own", "mailto:m"]),
                           ("http://a.com/2#t", ["https://u@b.com/y", "http://sub.a.com"]),
                           ("http://b.com/x", ["http://a.com?q"])])
    assert {tuple(r) for r in links.host_links(links.extract_page_links(pages)).collect()} == {
        ("a.com", "b.com", 2, 2, 1), ("b.com", "a.com", 1, 1, 2), ("a.com", "sub.a.com", 1, 1, 0)}


def test_short_links_are_added_once_and_replace_null(spark):
    ddl = "link STRING, tco STRING"
    entries = spark.createDataFrame([("a", None), ("a", "s1"), ("b", None), ("c", None)], ddl)
    shared = spark.createDataFrame([("a", "s2"), ("a", "s1"), ("b", "s3"), ("z", "s4"), ("c", None)], ddl)
    once = bl.with_short_links(entries, shared)
    want = {("a", "s1"), ("a", "s2"), ("b", "s3"), ("c", None)}
    for result in (once, bl.with_short_links(once, shared)):
        assert result.count() == 4 and {tuple(r) for r in result.collect()} == want
