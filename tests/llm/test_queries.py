"""The queries on documents against plain versions on a small folder, and the pipeline from end to end."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict

import pytest

import corpus_pipeline
from ridelens.llm import queries

SPLIT = re.compile(r"[^\x20\x09-\x0D]+")
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def words(text):
    return SPLIT.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def valid(kind, found):
    digits = re.sub("[^0-9]", "", found)
    if kind == "ip":
        return all(int(part) <= 255 for part in found.split("."))
    return kind == "email" or (10 <= len(digits) <= 15 if kind == "phone" else 14 <= len(digits) <= 19 and luhn(digits))


@pytest.fixture(scope="module")
def texts(spark, small_dir):
    return {r.doc_id: r for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}


def test_personal_data_of_every_kind(spark, small_dir, texts):
    total = Counter()
    for row in queries.personal_data(spark, small_dir).collect():
        spans = [(m.start(), place, m.end(), kind) for place, (kind, pattern) in enumerate(PATTERNS.items())
                 for m in re.finditer(pattern, texts[row.doc_id].text or "") if valid(kind, m[0])]
        counts = Counter(kind for *_, kind in spans)
        total += counts
        assert (row.n_email, row.n_ip, row.n_card, row.n_phone) == tuple(counts[kind] for kind in PATTERNS)
        joined = ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in sorted(spans))
        assert row.base_sha256 == hashlib.sha256(joined.encode()).hexdigest()
    assert total


def test_near_duplicates_equal_all_pairs(spark, small_dir, texts):
    sets = {}
    for doc, row in texts.items():
        w = words(row.text)
        sets[doc] = {tuple(w[i:i + 3]) for i in range(max(len(w) - 2, 1))} if w else set()
    group = {doc: doc for doc in sets}

    def find(doc):
        while group[doc] != doc:
            doc = group[doc]
        return doc

    order = sorted(sets)
    for i, a in enumerate(order):
        for b in order[i + 1:]:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 85 * (len(sets[a]) + len(sets[b]) - both):
                low, high = sorted((find(a), find(b)))
                group[high] = low
    for row in queries.near_duplicate_documents(spark, small_dir).collect():
        assert (row.n_shingles, row.component_id, row.kept) == (len(sets[row.doc_id]), find(row.doc_id), find(row.doc_id) == row.doc_id)


def test_mix_comes_near_its_targets(spark, small_dir, texts):
    rows = queries.source_mix(spark, small_dir).collect()
    assert len(rows) == len(texts)
    sizes, taken, target = Counter(), Counter(), {}
    for row in rows:
        source = texts[row.doc_id].source
        assert row.size == len(words(texts[row.doc_id].text)) and row.taken <= 3 * row.size
        sizes[source] += row.size
        taken[source] += row.taken
        target[source] = row.target
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight, want, free = {s: 1 + i % 3 for i, s in enumerate(names)}, {}, set(names)
    while True:  # sources above three times their size stop there; the others share the rest
        left = sum(sizes.values()) - sum(want.values())
        share = {s: left * weight[s] / sum(weight[f] for f in free) for s in free}
        full = {s for s in free if share[s] > 3 * sizes[s]}
        if not full:
            break
        want |= {s: 3 * sizes[s] for s in full}
        free -= full
    want |= share
    for source in names:
        longest = max(len(words(r.text)) for r in texts.values() if r.source == source)
        assert target[source] == pytest.approx(want[source]) and abs(taken[source] - want[source]) <= longest


def test_pipeline_keeps_clean_documents_once_and_hides_addresses(spark, small_dir, texts):
    out = corpus_pipeline.run(spark, small_dir).collect()
    toxic = {r.doc_id for r in spark.read.parquet(f"{small_dir}/labels.parquet").where("toxic = 1").collect()}
    kept = {r.doc_id: r for r in out}
    assert set(kept) <= set(texts) and len(kept) > len(texts) / 3
    assert len(set(kept) & toxic) <= len(toxic) / 4
    assert not any(re.search(PATTERNS["email"], r.text) for r in out)
    same = defaultdict(set)
    for doc in kept:
        same[texts[doc].text].add(doc)
    assert all(len(docs) == 1 for docs in same.values())
