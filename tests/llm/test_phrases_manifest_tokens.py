"""Phrase mining, the Merkle manifest and byte-pair encoding against plain versions, on made-up rows."""

import os
import random
import re
import tracemalloc
import zlib
from collections import Counter, defaultdict
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from ridelens.llm import byte_pairs, merkle, phrases, queries

RANKS = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def made_up_documents():
    """Invented texts of a few words in two languages: odd spaces, no text, one very long text, copies."""
    rnd = random.Random(5)
    words = ["red", "Fox", "runs", "far", "new", "york", "city", "été", "x\x1cy", "don't", "12,5", "a"]
    rows = []
    for i in range(400):
        text = "".join(rnd.choice(words) + rnd.choice([" "] * 6 + ["  ", "\t", ". ", "\n", ";"]) for _ in range(rnd.randint(0, 40)))
        rows.append((i, text, rnd.choice(["en", "en", "fr", None]), rnd.choice(["a", "a", "a", "é", "", None]), len(text), "clash", 1))
    rows += [(1000, None, "en", "a", None, "x", 1), (1001, "", "fr", "only", 0, "x", 1), (1002, "new york " * 5000, "en", "b", 45000, "x", 1)]
    return rows


SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, root string, n int"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("documents")
    spark.createDataFrame(made_up_documents(), SCHEMA).repartition(5).write.parquet(f"{path}/documents.parquet")
    return str(path)


@pytest.fixture(scope="module")
def empty_folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("none")
    spark.createDataFrame([], SCHEMA).write.parquet(f"{path}/documents.parquet")
    return str(path)


def plain_collocations(rows, most=2000):
    counts, total = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for size in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    found = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= 10}
        rows = []
        for p, a in candidates.items():
            if any(p in (q[:2], q[1:]) and 2 * b >= a for q, b in candidates.items() if len(q) > len(p)):
                continue
            score, _, l, r = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            rows.append((-score, -a, " ".join(p).encode(), l, r))
        rows.sort()
        found += [(lang, i + 1, p.decode(), -a, l, r, total[lang], -s) for i, (s, a, p, l, r) in enumerate(rows[:most])]
    return sorted(found)


@pytest.mark.parametrize("held,part", [(phrases.TRIE_PHRASES, phrases.PART_WORDS), (40, 50)])
def test_collocations_match_plain_counts(spark, folder, held, part, monkeypatch):
    monkeypatch.setattr(phrases, "TRIE_PHRASES", held)
    monkeypatch.setattr(phrases, "PART_WORDS", part)
    assert sorted(map(tuple, queries.phrase_collocations(spark, folder).collect())) == plain_collocations(made_up_documents())


def test_a_trie_bursts_and_spills_without_losing_phrases(monkeypatch):
    monkeypatch.setattr(phrases, "CONTAINER_PHRASES", 10)
    rnd, trie, expected, found = np.random.default_rng(3), phrases.PhraseTrie(2), Counter(), Counter()
    for _ in range(20):
        batch = rnd.integers(1, 300, 500) << phrases.WORD_BITS | rnd.integers(1, 4, 500)
        expected.update(batch.tolist())
        trie.add(batch)
        runs = list(trie.spill(300))
        assert sum(trie.sizes) <= 300
        for keys, counts in runs:
            assert (np.diff(keys) > 0).all()
            found.update(dict(zip(keys.tolist(), counts.tolist())))
    for keys, counts in trie.spill(0):
        found.update(dict(zip(keys.tolist(), counts.tolist())))
    assert found == expected


def plain_manifest(rows):
    h = lambda *parts: sha256("".join(parts).encode()).hexdigest()
    enc = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaf = lambda r, text: h(*map(enc, (r[0], r[3], r[2], r[4], text)))

    def tree(nodes):
        """Root, and for each node the siblings before and after it on the way up."""
        below, paths, level = [[i] for i in range(len(nodes))], [[] for _ in nodes], list(nodes)
        while len(level) > 1:
            above, covered = [], []
            for i in range(0, len(level), 16):
                run = level[i:i + 16]
                for j in range(len(run)):
                    for leaf_at in below[i + j]:
                        paths[leaf_at].append((run[:j], run[j + 1:]))
                above.append(h(*run))
                covered.append(sum(below[i:i + 16], []))
            level, below = above, covered
        return level[0], paths

    groups = defaultdict(list)
    for r in sorted(rows):
        groups[r[3]].append(r)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = [tree([leaf(r, r[1]) for r in groups[s]]) for s in names]
    root, tops = tree([t[0] for t in trees])
    found = {}
    for name, (subroot, paths), top in zip(names, trees, tops):
        for r, path in zip(groups[name], paths):
            changed = r[1]
            if changed is not None and zlib.crc32(str(r[0]).encode()) % 5 == 0:
                changed = "".join(c.lower() if "A" <= c <= "Z" else c for c in changed)
            folded = leaf(r, changed)
            for before, after in path + top:
                folded = h(*before, folded, *after)
            proof = h(*(x for before, after in path + top for x in before + after))
            found[r[0]] = (leaf(r, r[1]), subroot, root, proof, folded, folded == root)
    return found


@pytest.mark.parametrize("levels", [merkle.LEVELS, 1])
def test_manifest_matches_a_tree_built_at_once(spark, folder, levels, monkeypatch):
    monkeypatch.setattr(merkle, "LEVELS", levels)
    monkeypatch.setattr(merkle, "BLOCK", merkle.FANOUT ** levels)
    found = {r[0]: tuple(r)[1:] for r in queries.dataset_manifest(spark, folder).collect()}
    assert found == plain_manifest(made_up_documents())
    assert {v[-1] for v in found.values()} == {True, False}


def test_ids_and_texts_match_the_reference_encoder(spark, folder):
    plain = tiktoken.Encoding("plain", pat_str=r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""",
                              mergeable_ranks=byte_pairs.read_ranks(RANKS.read_bytes()), special_tokens={})
    texts = {r[0]: r[1] or "" for r in made_up_documents()}
    found = {r.doc_id: r for r in queries.byte_pair_ids(spark, folder).collect()}
    assert found.keys() == texts.keys()
    for i, text in texts.items():
        ids = np.array(plain.encode_ordinary(text), "<u4")
        digests = (sha256(ids.tobytes()).hexdigest(), sha256(text.encode()).hexdigest())
        assert (found[i].n_tokens, found[i].ids_sha256, found[i].decoded_sha256) == (len(ids), *digests)


def test_transducer_matches_plain_merging(monkeypatch):
    monkeypatch.setattr(byte_pairs, "MOST_KEPT", 50)
    ranks = byte_pairs.read_ranks(RANKS.read_bytes())
    transducer, rnd = byte_pairs.Transducer(ranks), random.Random(4)
    for size in [*range(1, 60), 3000]:
        piece = "".join(rnd.choice("etaoins-=é漢") for _ in range(size)).encode()
        plain = [ranks[piece]] if piece in ranks else [ranks[t] for t in byte_pairs.merge_pairs(piece, ranks)]
        assert transducer.encode(piece) == plain
    assert len(transducer.neighbours) <= 51


def test_a_batch_of_long_texts_is_converted_part_by_part():
    texts = pa.array(["x" * 10_000] * 3000)
    tracemalloc.start()
    found = byte_pairs._in_parts(lambda t: t[:3], texts, pa.string())
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found.to_pylist() == ["xxx"] * 3000
    assert most < 5_000_000


def test_decoding_joins_characters_cut_between_parts(monkeypatch):
    monkeypatch.setattr(byte_pairs, "STREAMED", 1)
    assert "".join(byte_pairs.decoded([0, 1, 2, 0], {0: "é".encode()[:1], 1: "é".encode()[1:], 2: b"x"})) == "éx�"


def test_empty_tables_give_no_rows(spark, empty_folder):
    for job in (queries.phrase_collocations, queries.dataset_manifest, queries.byte_pair_ids):
        assert job(spark, empty_folder).count() == 0
