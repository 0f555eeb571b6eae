"""The benchmark job over the folder of odd rows against plain Python."""

from __future__ import annotations

import re
from collections import defaultdict
from hashlib import sha256

import pyarrow.parquet as pq

from ledgerlens.llm.queries import benchmark_leaks


def words(text):
    return [w.lower() if w.isascii() else re.sub("[A-Z]", lambda m: m[0].lower(), w)
            for w in re.findall("[0-9a-zA-Z\x80-\U0010ffff]+", text or "")]


def test_benchmark_leaks(spark, sf_odd):
    windows = defaultdict(set)
    for item in pq.read_table(f"{sf_odd}/benchmark.parquet").to_pylist():
        w = words(item["text"])
        size = min(10, len(w))
        for i in range(len(w) - size + 1 if size else 0):
            windows[tuple(w[i:i + size])].add(str(item["item_id"]))
    sizes, expected = {len(k) for k in windows}, set()
    for doc in pq.read_table(f"{sf_odd}/documents.parquet").to_pylist():
        w, hit, items = words(doc["text"]), set(), set()
        for size in sizes:
            for i in range(len(w) - size + 1):
                if tuple(w[i:i + size]) in windows:
                    hit.update(range(i, i + size))
                    items |= windows[tuple(w[i:i + size])]
        expected.add((doc["doc_id"], len(w), len(hit), len(items), sha256(",".join(sorted(items)).encode()).hexdigest(), bool(hit)))
    assert {tuple(r) for r in benchmark_leaks(spark, sf_odd).collect()} == expected
    assert any(row[-1] for row in expected)
