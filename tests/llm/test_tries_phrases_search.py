"""The conversation trie, phrase collocations and top-k search against plain Python."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from martlet.llm.phrases import collocations, frequent_phrases
from martlet.llm.prefix_trie import Node, conversation_trie, insert, turn_nodes
from martlet.llm.topk_search import _meet, top_scores, whole_numbers

TURNS = "conv_id long, turn long, role string, text string, depth string"


def trie_by_hand(conversations):
    """Every beginning of the conversations with its figures, straight from their definitions."""
    members, children = defaultdict(list), defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        words = len(re.findall(r"[^ \t-\r]+", node[-1][1])) if node else 0
        leaves[node] = sum(leaves[x] for x in children[node]) or 1
        saved[node] = (len(members[node]) - 1) * words + sum(saved[x] for x in children[node])
    return {(min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), len(children[node]),
             leaves[node], saved[node], hashlib.sha256(",".join(
                 str(x) for x in sorted(ids) if len(conversations[x]) == len(node)).encode()).hexdigest())
            for node, ids in members.items()}


def found_nodes(frame):
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    return [tuple(row) for row in frame.select(columns).collect()]


def test_radix_tree_keeps_every_string_in_all_layouts():
    random.seed(5)
    keys = sorted({bytes(random.choices(range(256), k=4)) * random.choice((1, 2)) for _ in range(3000)} | {b""})
    root = Node(b"", 0)
    for row, key in enumerate(keys):
        insert(root, key, row)
    ends = {row: depth for _, depth, _, rows in turn_nodes(root, 4) for row in rows}
    assert ends == {row: len(key) // 4 for row, key in enumerate(keys)}
    expected = {key[:depth] for key in keys for depth in range(0, len(key) + 1, 4)}
    assert len(list(turn_nodes(root, 4))) == len(expected)


def test_trie_equals_plain_python(spark):
    # Turns made up for the test: a third of the conversations are the same, one is long.
    random.seed(7)
    said = [("user", "hello"), ("user", "hello there"), ("", ""), ("assistant", " a  b\tc\n")]
    conversations = {conv_id: random.choices(said, k=random.randrange(6)) for conv_id in range(-40, 160)}
    conversations |= {conv_id: [said[0], said[3]] * 2 for conv_id in range(200, 300)}
    conversations[300] = [said[0], said[3]] * 400
    rows = [(conv_id, at, role or None, text or None, "other") for conv_id, turns in conversations.items()
            for at, (role, text) in enumerate(turns)]
    rows += [(None, 1, "user", "nobody's", "other")]
    random.shuffle(rows)
    ids = spark.createDataFrame([(x,) for x in conversations], "conv_id long")
    found = found_nodes(conversation_trie(spark.createDataFrame(rows, TURNS), ids))
    assert len(found) == len(set(found))
    assert set(found) == trie_by_hand(conversations)


def test_trie_of_nothing_and_of_repeated_rows(spark):
    assert found_nodes(conversation_trie(spark.createDataFrame([], TURNS))) == []
    twice = [(1, None, "user", "hi", ""), (1, None, "user", "hi", "")]
    found = found_nodes(conversation_trie(spark.createDataFrame(twice, TURNS)))
    assert set(found) == trie_by_hand({1: [("user", "hi")] * 2})


def phrases_by_hand(texts, longest):
    counts, words = defaultdict(Counter), Counter()
    for lang, text in texts:
        lang, text = lang or "und", re.sub("[A-Z]", lambda x: x[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", text):
            said = re.findall(r"[^ \t]+", piece)
            words[lang] += len(said)
            for size in range(1, longest + 1):
                counts[lang].update(" ".join(said[at:at + size]) for at in range(len(said) - size + 1))
    return counts, words


@pytest.mark.parametrize("slots", [3, 1 << 16])
def test_phrase_counts_equal_plain_python(spark, slots):
    random.seed(3)
    vocabulary = ["a", "B", "c", "É", "dé", "e f", "\x00", "g\x1c", "a a a a"]
    texts = [(random.choice(["en", "fr", None]), random.choice([" ", "\t ", ", ", "\r\n"]).join(
        random.choices(vocabulary, k=random.randrange(30)))) for _ in range(400)]
    texts += [("en", None), ("en", ""), (None, " . "), ("de", "once only"), ("fr", "a " * 100_000)]
    frame = spark.createDataFrame([(*x, 1) for x in texts], "lang string, text string, a int").repartition(6)
    phrases, sizes = frequent_phrases(frame, 20, slots=slots)
    counts, words = phrases_by_hand(texts, 5)
    assert {(x["lang"], x["phrase"], x["a"]) for x in phrases.collect()} == {
        (lang, phrase, a) for lang, found in counts.items() for phrase, a in found.items() if a >= 20}
    assert {tuple(x) for x in sizes.collect()} == set(words.items())


def test_collocations_by_hand(spark):
    # "x y z" always occurs whole, so "x y" and "y z" are left out; "p q" occurs 3 times, p 6 and q 3 times.
    texts = [("en", "x y z. P q; p, p")] * 3
    frame = spark.createDataFrame(texts, "lang string, text string")
    found = [tuple(x) for x in collocations(frame, least=3).orderBy("rank").collect()]
    # 21 words: cut after x, "x y z" has l = r = 3 and scores 1000 * 3 * 21 / 9.
    assert found == [("en", 1, "x y z", 3, 3, 3, 21, 7000), ("en", 2, "p q", 3, 9, 3, 21, 2333)]
    assert collocations(frame.limit(0), least=3).collect() == []


@pytest.mark.parametrize("lists", [1, 2, 5])
def test_top_scores_equal_brute_force(spark, lists):
    generator = np.random.default_rng(4)
    vectors = {at: generator.integers(-300, 300, 7).tolist() for at in range(300)}
    vectors |= {at: vectors[10] for at in range(300, 400)}  # copies
    vectors |= {400: [], 401: [5], 402: [0] * 7, 403: [1 << 28] * 7, 404: None}
    rows = spark.createDataFrame(list(vectors.items()), "vec_id long, numbers array<long>")
    rows = rows.withColumn("rank", F.lit("other"))
    found = {tuple(x) for x in top_scores(rows, F.col("vec_id") % 5 == 0, 4, lists).collect()}
    expected = set()
    usable = {at: vector for at, vector in vectors.items() if vector is not None}
    for query in (x for x in usable if x % 5 == 0):
        scores = sorted((-sum(a * b for a, b in zip(usable[query], vector)), at)
                        for at, vector in usable.items() if at != query)
        expected |= {(query, place + 1, at, -score) for place, (score, at) in enumerate(scores[:4])}
    assert found == expected


def test_few_and_odd_vectors(spark):
    rows = spark.createDataFrame([(0, [0.5, -0.001]), (1, [1.0, math.nan]), (2, [None, 1.0]), (3, [math.inf, 1.0]),
                                  (4, None), (5, [1.0, 2.0])], "vec_id long, embedding array<double>")
    numbers = rows.select("vec_id", whole_numbers(F.col("embedding")).alias("numbers"))
    assert [x["numbers"] for x in numbers.orderBy("vec_id").collect()] == [[128, -1], None, None, None, None, [256, 512]]
    found = top_scores(numbers, F.lit(True))
    assert {tuple(x) for x in found.collect()} == {(0, 1, 5, 128 * 256 - 512), (5, 1, 0, 128 * 256 - 512)}
    assert top_scores(numbers.limit(0), F.lit(True)).collect() == []


def test_blocks_of_queries_are_not_gathered_in_one_place(spark):
    # Few and small as stored, but repeated for each of a thousand tiles.
    blocks = spark.createDataFrame([(0, b"", [b""], None)], "tile int, ids binary, parts array<binary>, cutoffs binary")
    met = _meet(blocks, blocks.drop("cutoffs"), None, 1000 * 4096)
    plan = met._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
