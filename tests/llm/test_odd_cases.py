"""Cases that once were lost or slow (texts, notices and URLs are made up)."""

import random
import time

import numpy as np

from farebox.llm import licenses, sharding, toxicity, url_rules

RULES = url_rules.DEFAULT_RULES


def judged_plainly(url):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        end = min([rest.find(c) for c in "/?#" if c in rest] or [len(rest)])
        host, tail = rest[:end], rest[end:]
        host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
        path = tail.split("?")[0].split("#")[0]
    fit = [r for r in RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    best = max(fit, key=lambda r: (len(r.host) + len(r.path), len(r.host)), default=None)
    return host, path, best and best.host + best.path


def test_url_rules_equal_a_plain_search(spark):
    rng = random.Random(1)
    pieces = ["example.com", "example,x.com", "www.", "net", "com", "://", "/", "?", "#", "/en/", "/fr/", "/es/", "a", ".", "-", "EXAMPLE.COM", "é", ",", "http://", "x.net"]
    urls = ["http://example.com?u=http://net/fr/", "http://a.net#x://b/es/", "http://example,x.com/en/"]
    urls += ["http://" * (rng.random() < 0.8) + "".join(rng.choices(pieces, k=rng.randrange(7))) for _ in range(1_500)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: (r.host, r.path, r.rule) for r in url_rules.judge_urls(pages).collect()}
    assert got == {i: judged_plainly(u) for i, u in enumerate(urls)}


def test_a_notice_without_its_two_rarest_words_is_found(spark):
    template = licenses.TEMPLATES[3]
    words = template.text.split()
    kept = set(template.key.split())
    free = [i for i, w in enumerate(words) if w not in kept]
    edits = [" ".join("edited" if i in (a, b) else w for i, w in enumerate(words)) for a in free for b in free if a < b]
    docs = spark.createDataFrame([*enumerate(edits)], "doc_id long, text string")
    weights = licenses.document_frequencies(docs, (template,))
    total = sum(weights[w] for w in words)
    for r in licenses.scan_licenses(docs, (template,)).collect():
        agreement = sum(weights[w] for w, own in zip(words, edits[r.doc_id].split()) if w == own) / total
        assert (r.labels == template.label) == (agreement >= licenses.AGREEMENT)


def test_packing_by_sizes_equals_packing_one_by_one():
    rng = random.Random(2)
    for _ in range(200):
        sizes = {rng.randrange(1, 60): rng.randrange(1, 9) for _ in range(rng.randrange(1, 9))}
        capacity, rooms = rng.randrange(60, 200), []
        for size in sorted((s for s, n in sizes.items() for _ in range(n)), reverse=True):
            fit = min((r for r in rooms if r >= size), default=None)
            rooms.remove(fit) if fit is not None else None
            rooms.append((capacity if fit is None else fit) - size)
        deals = sharding.best_fit_decreasing(sorted(sizes.items(), reverse=True), capacity, len(rooms))
        used = {d.shard: 0 for d in deals}
        for d in deals:
            used[d.shard] += d.size * (d.end - d.first)
        assert sorted(capacity - u for u in used.values()) == sorted(rooms)
        assert sharding.best_fit_decreasing(sorted(sizes.items(), reverse=True), capacity, len(rooms) - 1) is None
        packed = sharding.pack_evenly(list(sizes.items()), 4)
        assert {s: sorted(i for d in packed if d.size == s for i in range(d.first, d.end)) for s in sizes} == {s: list(range(n)) for s, n in sizes.items()}


def test_segments_of_a_very_long_text_take_linear_time():
    start = time.perf_counter()
    assert len(toxicity.maximal_segments(np.tile([1.0, -2.0], 100_000))) == 100_000
    assert len(toxicity.maximal_segments(np.tile([2.0, -1.0], 100_000))) == 1
    assert time.perf_counter() - start < 3
