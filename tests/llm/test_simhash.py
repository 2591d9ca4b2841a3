"""SimHash groups on made-up texts, against comparing every text with every other one."""

from __future__ import annotations

import re

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from hydrant.llm import simhash


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))
    runs = [" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))] if words else []
    hashes = [xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(ids, marks):
    root = list(ids)
    while True:
        new = [min(r for r, other in zip(root, marks) if (mark ^ other).bit_count() <= 4) for mark in marks]
        if new == root:
            return root
        root = new


@pytest.fixture(scope="module")
def texts():
    random = np.random.default_rng(3)
    words = np.array([f"Wörd{k}" for k in range(500)])
    out = [None, "", " \t\n", "one", "one two\x0bTHREE", "ONE  two three ", "a\x1cb c d e", "É é", "x" * 50_000]
    for _ in range(40):
        story = random.choice(words, 300)
        for _ in range(3):
            changed = story.copy()
            changed[random.integers(0, 300)] = "other"
            out.append("\n".join(changed))
    return out + out[20:30]


@pytest.mark.parametrize("tile", [simhash.TILE, 4])
def test_groups(spark, texts, tile, monkeypatch):
    monkeypatch.setattr(simhash, "TILE", tile)
    monkeypatch.setattr(simhash, "COMMON_ROWS", tile)
    ids = list(range(5, 5 + len(texts)))
    rows = spark.createDataFrame([(i, t, 1, "f") for i, t in zip(ids, texts)], "doc_id long, text string, part int, fingerprint string").repartition(3)
    found = sorted(simhash.similar_by_simhash(rows).collect())
    marks = [plain_fingerprint(t) for t in texts]
    assert [(r.doc_id, r.fingerprint % (1 << 64)) for r in found] == list(zip(ids, marks))
    assert [r.component_id for r in found] == plain_components(ids, marks)


def test_rows_without_ids(spark):
    rows = spark.createDataFrame([(None, "a b"), (None, "A b"), (3, "a b"), (None, "quite another text")], "doc_id long, text string")
    assert sorted(r.component_id or 0 for r in simhash.similar_by_simhash(rows).collect()) == [0, 3, 3, 3]
    assert simhash.similar_by_simhash(rows.limit(0)).count() == 0


def test_close_fingerprints_always_share_bits():
    random = np.random.default_rng(4)
    for n in (10, 10**7, 10**10):
        masks = simhash.agreeing_bits(n, 4)
        for _ in range(200):
            change = sum(1 << int(b) for b in random.choice(64, 4, replace=False))
            assert any(not change & m % (1 << 64) for m in masks)
