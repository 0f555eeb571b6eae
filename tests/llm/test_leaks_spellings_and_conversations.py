"""Decontamination, spelling variants and the conversation trie against plain Python.

All texts and chat turns are made up for these tests.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerlens.llm.conversation_trie import conversation_trie
from ledgerlens.llm.decontaminate import remove_benchmark_text
from ledgerlens.llm.spelling_variants import group_spellings, near_words

FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
WORD = re.compile("[0-9a-zA-Z\x80-\U0010ffff]+")
QUESTION = "Which of the three rivers, named above, flows north past École 42 and why?"
LONG = " ".join(f"w{i}" for i in range(3000))
ITEMS = [(1, QUESTION), (1, "blue whale"), (2, None), (3, "?!"), (None, "a nameless item"), (10, " ".join(["again"] * 12)),
         (11, LONG[300:500]), (12, QUESTION.upper())]
TEXTS = [None, "", "  ", "Clean text.", f"Before. {QUESTION} After!", QUESTION.lower().replace(",", " --"), QUESTION[:40],
         "A BLUE   WHALE, blue. whale\n", "a nameless item", "again " * 30, "again " * 9, LONG, LONG, "blue whales"]


def windows_of(items, width):
    found = defaultdict(set)
    for item, text in items:
        w = [x.translate(FOLD) for x in WORD.findall(text or "")]
        size = min(width, len(w))
        for i in range(len(w) - size + 1 if size else 0):
            found[tuple(w[i:i + size])].add(item)
    return found


@pytest.mark.parametrize("block_windows", [500_000, 7])
def test_benchmark_words_are_cut_and_named(spark, block_windows):
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    # The same id twice, and column names that the operator adds itself.
    docs = spark.createDataFrame([(None if i == 4 else max(i, 2), t, i) for i, t in enumerate(TEXTS)],
                                 "doc_id long, text string, n_hit int").withColumnRenamed("n_hit", "row").withColumn("hits", F.lit(1))
    got = {r.row: r for r in remove_benchmark_text(docs, items, block_windows=block_windows).collect()}
    windows = windows_of(ITEMS, 10)
    assert len(got) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        spans = [m.span() for m in WORD.finditer(text or "")]
        w = [text[a:b].translate(FOLD) for a, b in spans]
        hit, names = set(), set()
        for window, owners in windows.items():
            for k in range(len(w) - len(window) + 1):
                if tuple(w[k:k + len(window)]) == window:
                    hit.update(range(k, k + len(window)))
                    names |= owners
        assert (got[i].n_words, got[i].n_hit, got[i].hit_words) == (len(w), len(hit), sorted(hit)), text
        assert got[i].leaked_items == sorted(str(n) for n in names if n is not None)
        left = text
        for k in sorted(hit, reverse=True):
            left = left[:spans[k - 1][1] if k else 0] + left[spans[k][1]:]
        assert got[i].text == left


def test_empty_tables_leave_documents_as_they_are(spark):
    docs = spark.createDataFrame([(1, "one two"), (2, None)], "doc_id long, text string")
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    kept = remove_benchmark_text(docs, items.limit(0)).orderBy("doc_id").collect()
    assert [tuple(r) for r in kept] == [(1, "one two", 2, 0, [], []), (2, None, 0, 0, [], [])]
    assert remove_benchmark_text(docs.limit(0), items).count() == 0


def one_edit_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_every_pair_one_edit_apart_is_found(spark):
    base = ["settlement", "aaaaaaaa", "économique"]
    words = set(base)
    for w in base:
        for i in range(len(w) + 1):
            words |= {w[:i] + "a" + w[i:], w[:i] + "e" + w[i + 1:], w[:i] + w[i + 1:], w[:i] + w[i + 1:i + 2] + w[i:i + 1] + w[i + 2:]}
    counts = spark.createDataFrame([(w, 1) for w in sorted(words)], "word string, n long")
    got = [(r.word, r.near) for r in near_words(counts).collect()]
    assert len(got) == len(set(got))
    assert set(got) == {(a, b) for a in words for b in words if one_edit_apart(a, b)}


def test_spellings_lead_to_the_most_frequent_form(spark):
    texts = ["payment " * 300, "PAYMENT payments " * 25, "paymants " * 2, "paymant " * 2, None, "", "alone-standing standing short",
             "tallied tellied " * 20, "tollied " * 2, "unique words"]
    docs = spark.createDataFrame([(1, t) for t in texts], "word long, text string")
    got = {r.word: tuple(r)[1:] for r in group_spellings(docs).collect()}
    assert got == {
        "payment": (325, 2, None, None, "payment"), "payments": (25, 2, "payment", 325, "payment"),
        "paymants": (2, 2, "payments", 25, "payment"), "paymant": (2, 2, "payment", 325, "payment"),
        "standing": (2, 0, None, None, "standing"), "tallied": (20, 2, None, None, "tallied"),
        "tellied": (20, 2, None, None, "tellied"), "tollied": (2, 2, "tallied", 20, "tallied")}
    assert group_spellings(docs.limit(0)).count() == 0


CHATS = {1: ["hi", "hello", "how?"], 2: ["hi", "hello", "why?", "so"], 3: ["hi"], 4: ["", ""], 5: ["hi", "hello", "how?"],
         7: ["deep"] * 40, 8: ["deep"] * 23 + ["other"]}


@pytest.mark.parametrize("height", [None, 2, 3, 50])
def test_trie_totals_equal_a_count_over_all_prefixes(spark, height):
    rows = [(c, i if i else None, None if c == 4 else "user", t or None, 0) for c, turns in CHATS.items() for i, t in enumerate(turns)]
    turns = spark.createDataFrame([*rows, (None, 0, "user", "hi", 0)], "conv_id long, turn int, role string, text string, node int")
    silent = spark.createDataFrame([(3,), (6,), (None,)], "conv_id long")
    nodes, ends = conversation_trie(turns, silent, height)
    chats = CHATS | {6: []}
    members = defaultdict(list)
    for c in sorted(chats):
        for k in range(len(chats[c]) + 1):
            members[("" if c == 4 else "user", *chats[c][:k]) if k else ()].append(c)
    parent = lambda k: k[:-1] if len(k) > 2 else ()
    children = Counter(parent(k) for k in members if k)
    leaves, spared = Counter(), Counter()
    for k in members:
        above = k
        while True:
            leaves[above] += k not in children
            spared[above] += (len(members[k]) - 1) * len(k[-1].encode()) if k else 0
            if not above:
                break
            above = parent(above)
    expected = Counter((members[k][0], max(len(k) - 1, 0), members[parent(k)][0] if k else None, len(members[k]), children[k],
                        leaves[k], spared[k]) for k in members)
    got = nodes.collect()
    assert Counter((r.conv_id, r.depth, r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_bytes) for r in got) == expected
    depth = {r.node: r.depth for r in got}
    assert {r.conv_id: depth[r.node] for r in ends.collect()} == {c: len(t) for c, t in chats.items()}


def test_no_conversations_make_no_nodes(spark):
    nodes, ends = conversation_trie(spark.createDataFrame([], "conv_id long, turn int, role string, text string"))
    assert nodes.count() == 0 and ends.count() == 0
