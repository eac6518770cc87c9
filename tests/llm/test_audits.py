"""The filter audit, the URL filter and the source divergence, against plain versions of the same rules."""

import re
from collections import Counter, defaultdict
from itertools import permutations

import pytest
from corpus_texts import prose
from pyspark.sql import functions as F

from tidemark.llm import filter_audit, source_divergence, url_filter

LABELS = "doc_id long, quality int, toxic int"


def plain_orders(rows, labels):
    """One document after the other through every order of the filters."""
    first = {}
    for i, t, _ in rows:
        if i is not None:
            first[t or ""] = min(i, first.get(t or "", i))
    good, toxic = ({i for i, *marks in labels if marks[k] == 1} for k in (0, 1))
    failed, parts = [], defaultdict(list)
    for i, t, part in rows:
        t = t or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", t)
        failed.append({"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", t)) > 2 * len(t),
                       "D": bool(re.search(r"[#$%&*|]", t)), "E": i is not None and i > first[t]})
        parts[part or ""].append((i, failed[-1]))
    out, shapley = {}, Counter()
    for part, docs in parts.items():
        for order in map("".join, permutations("ABCDE")):
            left = docs
            for step, f in enumerate(order, 1):
                gone = [i for i, fails in left if fails[f]]
                left = [(i, fails) for i, fails in left if not fails[f]]
                failing = [fails for _, fails in docs if fails[f]]
                shapley[part, f] += len(gone)
                out[part, order, step] = [len(left), len(gone), len(failing) - len(gone), sum(sum(x.values()) == 1 for x in failing),
                                          sum(i in good for i in gone), sum(i in toxic for i in gone)]
    return {(part, order, step): (*v, shapley[part, order[step - 1]]) for (part, order, step), v in out.items()}


def test_every_order_of_the_filters_matches_applying_them_one_by_one(spark, rng):
    long = prose(rng, 230)
    texts = [None, "", long, long, long + " A#", "na " * 300, "SHOUT " * 210, prose(rng, 250) + " 5%", prose(rng, 250).upper(), *(prose(rng, n) for n in (199, 200, 201)), long]
    rows = [(i, t, None if i == 2 else "" if i == 3 else f"host{i % 3}") for i, t in enumerate(texts)]
    labels = [(i, int(i % 2), int(i % 3 == 0)) for i in range(0, 12)] + [(99, 1, 1), (7, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, part string").selectExpr("*", "'mine' as mask", "'mine' as digest", "'mine' as docs")
    got = filter_audit.audit_filters(docs, spark.createDataFrame(labels, LABELS), "part").collect()
    assert {(r.part, r.filter_order, r.step): tuple(r[c] for c in filter_audit.TOTALS) for r in got} == plain_orders(rows, labels)
    assert len(got) == 600 * len({p or "" for _, _, p in rows})


def test_copies_of_one_text_and_id_have_one_original(spark):
    docs = spark.createDataFrame([(1, "x", "a"), (1, "x", "b"), (1, "x", "b"), (None, "x", "b")], "doc_id long, text string, source string")
    counts = filter_audit.count_masks(docs.withColumnRenamed("source", "part"), spark.createDataFrame([], LABELS)).collect()
    assert sorted((r.part, r["mask"], r.docs) for r in counts) == [("a", 1, 1), ("b", 17, 3)]


def test_each_mask_goes_once_in_every_order():
    spans = filter_audit.removal_spans(5)
    for mask in range(32):
        ranks = [r for m, _, start, end in spans for r in range(start, end) if m == mask]
        assert sorted(ranks) == (list(range(120)) if mask else [])


def test_no_documents_give_no_orders(spark, no_docs):
    assert filter_audit.audit_filters(no_docs, spark.createDataFrame([], LABELS)).count() == 0


def test_the_longest_rule_that_fits_decides(spark):
    urls = {"http://a.example.com/en/1": ("block", "example.com/en/"), "http://WWW.Example.com/en/": ("allow", "www.example.com/en/"),
            "x://m.www.example.com/en/": ("allow", "www.example.com/en/"), "http://example.com/de/?u=://b.net/es/": ("allow", "com/"), "http://notexample.com/en/": ("allow", "com/"),
            "http://b.net/fr/x#y": ("block", "net/fr/"), "http://b.net/frx": None, "http://b.com": None, "http://b.com?/en/": None, "com/": None, "": None, None: None}
    rows = spark.createDataFrame([(u,) for u in urls], "url string")
    got = rows.select("url", url_filter.fitting_rule(*url_filter.host_and_path(F.col("url")), url_filter.RULES).alias("r")).collect()
    assert {r.url: r.r and tuple(r.r) for r in got} == urls


def test_hosts_and_paths_are_cut_at_their_marks(spark):
    urls = {"http://A.b:8/C/d?e#f": ("a.b:8", "/C/d"), "HTTP://É.X#/a": ("É.x", ""), "a://b\nc/d\ne": ("b\nc", "/d\ne"), "://": ("", ""), "nothing/here": ("", ""), None: ("", "")}
    rows = spark.createDataFrame([(u,) for u in urls], "url string")
    host, path = url_filter.host_and_path(F.col("url"))
    assert {r.url: (r.h, r.p) for r in rows.select("url", host.alias("h"), path.alias("p")).collect()} == urls


def test_trees_recognise_held_out_urls(spark, rng):
    def url(i):
        spam = rng.random() < 0.4
        name = prose(rng, 1)
        return (f"http://{name}-{rng.randint(100, 9999)}-deals.example.info/{rng.randint(10**6, 10**8)}?id={i}&ref={i * 7}&p=1" if spam
                else f"http://{name}.example.org/{prose(rng, 1)}/{prose(rng, 1)}", int(spam))

    # made-up URLs of two kinds
    rows = spark.createDataFrame([(*url(i), i % 4 == 0) for i in range(800)], "url string, blocked int, held boolean")
    got = url_filter.judge_urls(rows.where("held"), (), rows.where("not held")).collect()
    assert sum((r.verdict == "block") == (r.blocked == 1) for r in got) >= 0.97 * len(got) > 0


def test_urls_keep_their_other_columns_and_rows(spark):
    rows = spark.createDataFrame([(1, None), (2, ""), (2, ""), (3, "http://a.net/fr/" + "x" * 30_000), (4, "http://a.org/q")], "page_id long, url string")
    got = url_filter.judge_urls(rows.selectExpr("*", "'mine' as folder", "'old' as verdict", "'mine' as features", "7 as `a.b`")).collect()
    assert sorted((r.page_id, r.folder, r.features, r["a.b"]) for r in got) == [(i, "mine", "mine", 7) for i in (1, 2, 2, 3, 4)]
    assert {r.verdict for r in got} == {"block"}  # the only verdict that the labels know
    assert {r.verdict for r in url_filter.judge_urls(rows, ()).collect()} == {"allow"}
    assert url_filter.judge_urls(rows.where("page_id < 0")).count() == 0


def plain_divergence(rows, least=3, top=200):
    used, total, docs = defaultdict(Counter), defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        used[lang or "", source or ""].update(words)
        total[lang or ""].update(words)
        docs[lang or ""].update(set(words))
    out = set()
    for lang, source in used:
        kept = [t for t, n in docs[lang].items() if n >= least]
        share = lambda counts: {t: 1 + 10**9 * (counts[t] + 1) // (sum(counts[x] for x in kept) + len(kept)) for t in kept}
        p, q = share(used[lang, source]), share(total[lang])
        f = lambda a, b: (a - b) ** 2 // b
        pairs = []
        for other_lang, other in used:
            if other_lang == lang and other != source:
                theirs = share(used[lang, other])
                pairs.append((-sum(f(p[t], theirs[t]) for t in kept), other.encode()))
        terms = sorted((-f(p[t], q[t]), t.encode()) for t in kept if used[lang, source][t] and p[t] > q[t])[:top]
        for part, found in (("pair", sorted(pairs)), ("term", terms)):
            out |= {(lang, source, part, item.decode(), -v, i) for i, (v, item) in enumerate(found, 1)}
    return out


@pytest.mark.parametrize("held", [source_divergence.HELD_TERMS, 5])
def test_divergence_matches_weighing_term_by_term(spark, rng, monkeypatch, held):
    monkeypatch.setattr(source_divergence, "HELD_TERMS", held)
    monkeypatch.setattr(source_divergence, "BLOCK_TERMS", 16)
    monkeypatch.setattr(source_divergence, "TOP_TERMS", 20)
    pool = prose(rng, 150).split() + ["É漢", "e2e", "Don't"]
    rows = [(rng.choice(["en", "en", "de", None]), rng.choice(["a", "a", "a", "b", "É", "z", None]), " ".join(rng.choices(pool[: rng.randint(1, 150)], k=rng.randint(0, 90))))
            for _ in range(60)]
    rows += [("en", "quiet", None), ("en", "blank", "12 ;"), ("xx", "a", "once only"), ("xx", "b", ""), rows[0], rows[0], ("de", "b", "word " * 70_000)]
    docs = spark.createDataFrame(rows, "lang string, source string, text string").selectExpr("*", "'mine' as term", "1 as n", "2 as id")
    got = source_divergence.source_divergence(docs).select("lang", "source", "part", "item", "value", "rank").collect()
    assert {tuple(r) for r in got} == plain_divergence(rows, top=20) and len(got) == len({tuple(r) for r in got})


def test_no_documents_have_no_divergence(no_docs):
    assert source_divergence.source_divergence(no_docs).count() == 0
