"""The audit equals a plain computation over dense counts in Python's own integers."""

import random
import re
from collections import Counter, defaultdict

from tidepool.llm import divergence

SCHEMA = "doc_id bigint, text string, lang string, source string, term string"
TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def plain(rows, least=10, top=10):
    counts, documents = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, _ in rows:
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        terms = TERM.findall(lower)
        counts[lang or "", source or ""].update(terms)
        documents[lang or ""].update(set(terms))
    out = []
    for lang, found in documents.items():
        kept = [t for t, n in found.items() if n >= least]
        groups = {s: c for (l, s), c in counts.items() if l == lang}

        def shares(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 2) // (total + 2 * len(kept)) for t in kept}

        of = {s: shares(c) for s, c in groups.items()}
        whole = shares(sum(groups.values(), Counter()))
        f = lambda p, q: (p - q) ** 2 // (p + q)
        for s in groups:
            pairs = [(-sum(f(of[s][t], of[o][t]) for t in kept), o.encode()) for o in groups if o != s]
            terms = [(-f(of[s][t], whole[t]), t.encode()) for t in kept if groups[s][t] and of[s][t] > whole[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out += [(lang, s, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(items, 1)]
    return sorted(out)


def documents(count=300):
    rng = random.Random(5)
    words = ["The", "cat", "Émile", "naïve", "ÉMILE", "x", "don't", "A1b2", "日本語", "\U0001f600", *(f"w{chr(97 + i)}" for i in range(26))]
    rows = []
    for i in range(count):
        source = rng.choice(["a", "a", "a", "b", "é", "Z", None])
        some = rng.choices(words, [len(source or "") + (j * 7 % 5) for j in range(len(words))], k=rng.randrange(30))
        rows.append((i, rng.choice([" ", ", ", "\x00\n"]).join(some), rng.choice(["en", "en", None]), source, "extra"))
    rows += [(900, None, "en", "silent", None), (901, "", "xx", "s1", None), (902, "only here", "xx", "s2", None)]
    rows += [(903, "same words again " * 5000, "en", "long", None)] + [(904, "copied row", "yy", "one", None)] * 12
    return rows


def test_audit_equals_dense_counts(spark):
    rows = documents()
    found = divergence.audit(spark.createDataFrame(rows, SCHEMA))
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(map(tuple, found.collect())) == plain(rows)


def test_parts_and_shards_change_nothing(spark, monkeypatch):
    rows = documents(120)
    batch = spark.createDataFrame(rows, SCHEMA).fillna("").select("lang", "source", "text").toArrow().combine_chunks().to_batches()[0]
    whole = Counter({tuple(r.values())[:3]: r["n"] for r in divergence.count_terms(batch).to_pylist()})
    monkeypatch.setattr(divergence, "PART_CHARS", 200)
    split = Counter()
    for part in divergence.parts(batch):
        for r in divergence.count_terms(part).to_pylist():
            split[tuple(r.values())[:3]] += r["n"]
    assert whole == split
    monkeypatch.setattr(divergence, "SHARD_CELLS", 20)
    assert sorted(map(tuple, divergence.audit(spark.createDataFrame(rows, SCHEMA)).collect())) == plain(rows)


def test_no_documents(spark):
    assert divergence.audit(spark.createDataFrame([], SCHEMA)).collect() == []
