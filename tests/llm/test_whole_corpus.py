"""Common lines, the trie of conversations and the manifest, against brute force on small made-up tables."""

import collections
import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from geotwin.llm import common_lines, conversation_trie
from geotwin.llm.manifest import add_proofs, fold, row_digest, siblings_digest

SPACE = " \t\n\x0b\f\r"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def ordered(rows):
    return sorted(rows, key=lambda r: tuple((x is not None, x) for x in r))


def test_common_lines_equal_brute_force(spark):
    rng = random.Random(5)
    texts = [None, "", "\n\n", "É\né", "long line " * 50_000 + "\n" + "\n".join(f"own {i}" for i in range(20_000))]
    # Lines 0 to 9 get rarer; case and outer white space vary.
    for i in range(60):
        lines = [rng.choice(["Line {}", " line {}\t", "LINE {}\r"]).format(k) for k in range(10) if rng.random() < 1 / (k + 1)]
        texts.append("\n".join([*lines, f"own {i}", "", *lines[:1]]))
    texts += [texts[7]] * 3
    rows = [(min(i, 62), t, 1, "kept") for i, t in enumerate(texts)]  # some ids stand twice
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_lines int, keys string")
    found = common_lines.remove_common_lines(docs, min_docs=10)
    assert found.columns == ["doc_id", "text", "keys", "n_lines", "n_dropped"]

    def key(line):
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(SPACE))

    counts = collections.Counter(k for t in texts for k in {key(line) for line in (t or "").split("\n")} if k)
    assert 1 <= sum(n >= 10 for n in counts.values()) < 10
    want = []
    for doc_id, t, _, _ in rows:
        lines = (t or "").split("\n")
        left = [line for line in lines if counts[key(line)] < 10]
        want.append((doc_id, None if t is None else "\n".join(left), "kept", len(lines), len(lines) - len(left)))
    assert ordered(map(tuple, found.collect())) == ordered(want)
    assert common_lines.remove_common_lines(docs.limit(0)).count() == 0


def test_line_index_merges_runs_and_keeps_totals(spark):
    index = common_lines.LineIndex(spark, min_docs=3)
    for batch in ("a b", "a c", "a b", "b c", "a a"):
        texts = spark.createDataFrame([(x,) for x in batch.split()], "text string")
        index.add(texts.select(common_lines.line_keys(F.col("text")).alias("keys")))
    assert [run is not None for run in index.levels] == [True, False, True]
    names = {spark.range(1).select(F.xxhash64(F.lit(x))).first()[0]: x for x in "abc"}
    assert {names[r.key]: r.n_docs for r in index.common().collect()}.keys() == {"a", "b"}


def trie_by_hand(talks):
    members, children = collections.defaultdict(list), collections.defaultdict(set)
    for c, turns in talks:
        path = tuple((role or "", text or "") for role, text in turns or [])
        for d in range(len(path) + 1):
            members[path[:d]].append((c, d == len(path)))
            if d:
                children[path[: d - 1]].add(path[:d])
    below = {}
    for p in sorted(members, key=len, reverse=True):
        own = (len(members[p]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", p[-1][1])) if p else 0
        below[p] = (int(not children[p]) + sum(below[k][0] for k in children[p]), own + sum(below[k][1] for k in children[p]))
    smallest = {p: min(c for c, _ in m) for p, m in members.items()}
    return [
        (smallest[p], len(p), smallest[p[:-1]] if p else None, len(m), len(children[p]), *below[p], sha(",".join(str(c) for c, ends in sorted(m) if ends)))
        for p, m in members.items()
    ]


@pytest.mark.parametrize("shard_turns", [3, 40, 250_000])
def test_trie_equals_brute_force_however_it_is_cut(spark, monkeypatch, shard_turns):
    monkeypatch.setattr(conversation_trie, "SHARD_TURNS", shard_turns)
    monkeypatch.setattr(conversation_trie, "ID_BLOCK", 7)
    rng = random.Random(8)
    talks = [(c, [(rng.choice("ua"), rng.choice(["hi", "hi  there", "", None])) for _ in range(rng.randrange(5))]) for c in range(-5, 150)]
    talks += [(200 + c, [("u", "hi"), ("a", "the same")]) for c in range(60)]
    talks += [(300, None), (301, [("u", f"turn {i}") for i in range(500)]), (302, [("u", "word " * 100_000)])]
    docs = spark.createDataFrame([(c, t, "x") for c, t in [*talks, (None, [("u", "hi")])]], "conv_id long, turns array<struct<role:string,text:string>>, path string")
    assert ordered(map(tuple, conversation_trie.prefix_trie(docs).collect())) == ordered(trie_by_hand(talks))
    assert conversation_trie.prefix_trie(docs.limit(0)).count() == 0


def test_manifest_equals_a_tree_built_by_hand(spark):
    # 70 rows make a tree of three levels; the row of null language stands alone, and one row stands twice.
    rows = [(i, "en", f"text {i}", "x") for i in range(70)] + [(70, None, None, "x"), (71, "de", "", "x"), (71, "de", "", "x"), (None, "de", "Ä" * 100_000, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string, path string")
    digest = row_digest(F.col("doc_id"), F.col("text"))
    proofs = add_proofs(docs.withColumn("leaf", digest), "leaf", "lang", "doc_id")
    assert proofs.columns == ["doc_id", "lang", "text", "leaf", "subroot", "root", "path"]
    changed = row_digest(F.col("doc_id"), F.concat("text", F.lit("!")))
    got = proofs.select("doc_id", "leaf", "subroot", "root", siblings_digest(F.col("path")), fold(F.col("leaf"), F.col("path")), fold(changed, F.col("path")) == F.col("root")).collect()

    def leaf(r):
        return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (r[0], r[2])))

    def levels(nodes):
        found = [nodes]
        while len(found[-1]) > 1:
            found.append([sha("".join(found[-1][i : i + 8])) for i in range(0, len(found[-1]), 8)])
        return found

    trees = {lang: levels([leaf(r) for r in ordered(r for r in rows if r[1] == lang)]) for lang in (None, "de", "en")}
    top = levels([t[-1][0] for t in trees.values()])
    want = []
    for k, (lang, tree) in enumerate(trees.items()):
        for i, r in enumerate(ordered(r for r in rows if r[1] == lang)):
            siblings = ""
            for nodes, place in ((tree, i), (top, k)):
                for level in nodes[:-1]:
                    run = place // 8 * 8
                    siblings += "".join(x for j, x in enumerate(level[run : run + 8], run) if j != place)
                    place //= 8
            # A null text stays null when something is added to it.
            want.append((r[0], leaf(r), tree[-1][0], top[-1][0], sha(siblings), top[-1][0], r[2] is None))
    assert ordered(map(tuple, got)) == ordered(want)
    assert add_proofs(docs.withColumn("leaf", digest).limit(0), "leaf", "lang", "doc_id").count() == 0
