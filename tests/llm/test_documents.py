"""Operators on documents, against brute force and exact round trips on small tables."""

import hashlib
import itertools
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from geotwin.llm import chat_format, decontamination, near_duplicates, secret_scan, toxic_passages

DOCS = "doc_id long, text string, source string, bucket string"


def frame(spark, texts, first=0):
    """Documents with an extra column named like one that the operators use inside."""
    return spark.createDataFrame([(first + i, t, f"s{i % 3}", "x") for i, t in enumerate(texts)], DOCS)


def invented(rng, n):
    return [f"w{rng.randrange(400)}" for _ in range(n)]


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(3)
    texts = [None, "", " \t\n", "one two", "ONE  two", "one two three"]
    for _ in range(12):
        words = invented(rng, 80)
        texts.append(" ".join(words))
        for _ in range(4):
            words = list(words)
            words[rng.randrange(80)] = "changed"
            texts.append(" ".join(words))
    texts += [texts[8]] * 5 + ["long " * 200_000]

    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()

    sets = [shingles(t) for t in texts]
    label = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and label[a] != label[b]:
            low, high = sorted((label[a], label[b]))
            label = [low if x == high else x for x in label]
    rows = near_duplicates.near_duplicate_groups(frame(spark, texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == {i: (len(sets[i]), label[i], label[i] == i) for i in range(len(texts))}


def test_near_duplicates_of_an_empty_table(spark):
    assert near_duplicates.near_duplicate_groups(frame(spark, ["a"]).limit(0)).count() == 0


def test_posterior_bounds_rise_and_spare_likely_pairs():
    bounds = near_duplicates.least_matches(0.75, 1e-4, 100, 25)
    assert [n for n, _ in bounds] == [25, 50, 75, 100]
    assert all(m < 0.75 * n for n, m in bounds) and bounds[-1][1] > 0.5 * 100


ITEM = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu"


def test_contamination_report_and_removal(spark):
    bench = spark.createDataFrame([("7", ITEM), ("8", ITEM), ("9", "short item"), ("10", None), ("11", "")], "item_id string, text string")
    texts = [f"Before, {ITEM.upper()}! After.", "clean text here", None, "", "a SHORT-item b", f"{ITEM[6:]} {ITEM[:5]}"]
    rows = {r.doc_id: r for r in decontamination.contamination_report(frame(spark, texts), bench).collect()}
    assert (rows[0].n_words, rows[0].n_hit, rows[0]["items"]) == (14, 12, ["7", "8"])
    assert (rows[4].n_hit, rows[4]["items"]) == (2, ["9"])
    assert rows[5].n_hit == 11 and not any(rows[i].contaminated for i in (1, 2, 3))
    kept = decontamination.decontaminate(frame(spark, texts), bench)
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2, 3] and kept.columns == ["doc_id", "text", "source", "bucket"]
    cut = {r.doc_id: r.text for r in decontamination.decontaminate(frame(spark, texts), bench, remove="spans").collect()}
    assert cut == {0: "Before, After.", 1: texts[1], 2: None, 3: "", 4: "a b", 5: "alpha"}


# Credentials made up for the test.
KEY = "AKIA" + "QWERTY0123456789"


def test_secrets_are_placed_by_owner_and_masked(spark):
    example = "password: example-value-1"
    texts = [f"é {KEY} and token = short; {example}", example, example, example, None, "", f"x {KEY}"]
    rows = {r.doc_id: r.secrets for r in secret_scan.secret_report(frame(spark, texts).withColumn("source", F.concat("source", "doc_id"))).collect()}
    assert [(s.kind, s.start, s.end, s.live, s.n_owners) for s in rows[0]] == [("access", 2, 22, True, 2), ("assign", 42, 67, False, 4)]
    assert rows[4] == rows[5] == [] and len(rows) == 7
    masked = secret_scan.mask_secrets(frame(spark, texts).withColumn("source", F.concat("source", "doc_id")))
    assert {r.doc_id: r.text for r in masked.collect()}[0] == f"é [secret] and token = short; {example}"
    assert masked.count() == 7


def test_random_secrets_are_live_unless_widely_copied(spark):
    # All values are made up for the test.
    copied, shared, spread, hot = "token=9f8e7d6c5b4a39281706", "token=1a2b3c4d5e6f70819203", "token=0c1d2e3f4a5b60718293", "token=7b6a5f4e3d2c1b0a9988"
    opaque = "q7RtY2mZx9LpW4sVb8NcK3dF"
    rows = [(f"{copied} {opaque}", f"s{i}") for i in range(30)] + [(f"page {i} {shared}", f"s{i}") for i in range(4)]
    rows += [(f"page {i} {spread}", f"s{i}") for i in range(12)] + [(f"page {i} {hot}", "s0") for i in range(120)]
    docs = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, text string, source string")
    texts = {r.doc_id: r.text for r in secret_scan.mask_secrets(docs).collect()}
    assert {texts[i] for i in range(30)} == {"[secret] [secret]"}
    assert [texts[i] for i in range(30, 34)] == [f"page {i} [secret]" for i in range(4)]
    assert all(texts[i] == rows[i][0] for i in range(34, len(rows)))


def test_secret_candidates_equal_plain_search(spark):
    # Pieces of credentials made up for the test, in random order.
    assign = r"""(?i:(password|passwd|secret|token|api_?key))["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    plain = [(assign, 2, 8), ("AKIA[A-Z0-9]{12,}", 0, 16), ("[0-9a-f]{32,}", 0, 32), ("[A-Za-z0-9+/_-]{24,}", 0, 24)]
    pieces = ["password", "PassWd", "SECRET", "token", "api_key", "ApiKey", "pa", "\u017fecret", "to\u212aen", ":", "=", '"', "'", " ", " ", "\n", "\u00e9", "\U0001f600", ".", "+", "/", "-", "_"]
    pieces += [KEY, "AKIA", "0123456789abcdef", "0123456789abcdef" * 2, "q7RtY2mZx9LpW4sVb8NcK3dF", "aB3", "word", "example-value-1"]
    rng = random.Random(5)
    texts = [None, "", *["".join(rng.choices(pieces, k=rng.randrange(1, 25))) for _ in range(400)]]
    rows = [(None if i % 50 == 7 else i // 2, text, None if i % 9 == 0 else "s") for i, text in enumerate(texts)]
    expected = set()
    for doc_id, text, _ in rows:
        for kind_no, (pattern, group, least) in enumerate(plain):
            for m in re.finditer(pattern, text or "", re.ASCII):
                random_looking = all(re.search(x, m[group]) for x in ("[0-9]", "[a-z]", "[A-Z]"))
                if len(m[group]) >= least and (kind_no < 3 or random_looking):
                    expected.add((doc_id, kind_no, m.start(), m.end(), hashlib.sha256(m[group].encode()).hexdigest()))
    docs = spark.createDataFrame(rows + rows[:50], "doc_id long, text string, source string")
    found = secret_scan.secret_candidates(docs, "doc_id", "text", "source", "doc_id")
    assert {k for _, k, *_ in expected} == {0, 1, 2, 3}
    assert {(r.doc_id, r.kind_no, r.start, r.end, r.value_sha256) for r in found.collect()} == expected


def test_texts_are_searched_for_secrets_in_one_place(spark):
    found = secret_scan.secret_candidates(frame(spark, [KEY]), "doc_id", "text", "source", "doc_id")
    plan = found._jdf.queryExecution().optimizedPlan().toString().splitlines()
    assert ["Generate" in line for line in plan if "regexp_extract_all" in line] == [True]


def test_maximal_segments_equal_recursive_definition():
    def recursive(scores, offset=0):
        sums = list(itertools.accumulate(scores, initial=0))
        best = max(((sums[j] - sums[i], i - j, -i, i, j) for i in range(len(scores)) for j in range(i + 1, len(scores) + 1)), default=(0,))
        if best[0] <= 0:
            return []
        _, _, _, i, j = best
        return recursive(scores[:i], offset) + [(offset + i, offset + j)] + recursive(scores[j:], offset + j)

    rng = random.Random(1)
    import numpy as np

    for _ in range(200):
        scores = [rng.uniform(-3, 2) for _ in range(rng.randrange(12))]
        assert [s[:2] for s in toxic_passages.maximal_segments(np.array(scores))] == recursive(scores)


def test_toxicity_finds_the_passage(spark):
    rng = random.Random(2)
    # Invented words; "vile" stands for an insult.
    texts = [" ".join(invented(rng, 60) + ["vile", "vilest"] * (i % 4 == 0) + invented(rng, 60)) for i in range(400)]
    labelled = frame(spark, texts).withColumn("toxic", (F.col("doc_id") % 4 == 0).cast("int"))
    model = toxic_passages.learn_toxicity(labelled)
    rows = {r.doc_id: r for r in toxic_passages.score_toxicity(frame(spark, ["w1 w2 é vile vilest w3", "w1 w2 w3", None, ""]), model).collect()}
    assert rows[0].toxicity.score > 0.5 > max(rows[i].toxicity.score for i in (1, 2, 3))
    assert [(p.start, p.end) for p in rows[0].toxicity.passages] == [(8, 19)]
    # A text's score doesn't depend on the one before it.
    after = toxic_passages.score_toxicity(frame(spark, ["w1 vile", "vile", "w1 w2", "vile"]).coalesce(1), model).collect()
    assert after[1].toxicity == after[3].toxicity


def test_chat_layouts_and_round_trip(spark):
    # Made-up turns that hold the template's own markers.
    odd = r"<|end|> <\|turn|> <\\|x| \### </turn> é"
    records = ['{"messages":[{"role":"user","content":"%s"},{"role":"assistant","content":null}]}', '{"prompt":"%s","response":"b"}', '{"conversations":[{"from":"human","value":"%s"},{"from":"gpt","value":"b"}]}']
    rows = [(r % odd.replace("\\", "\\\\"),) for r in records] + [("no json",), (None,), ('{"other": 1}',)]
    out = chat_format.canonical_turns(spark.createDataFrame(rows, "record string"), "record").withColumn("f", chat_format.format_turns(F.col("turns")))
    out = out.select("layout", "turns", chat_format.read_turns(F.col("f.formatted")).alias("again"), chat_format.masked_texts(F.col("f.formatted"), F.col("f.mask")).alias("learnt")).collect()
    assert [r.layout for r in out] == ["messages", "prompt_response", "from_value", None, None, None]
    assert all(r.turns == r.again for r in out) and [t.text for t in out[0].turns] == [odd, ""]
    assert [r.learnt for r in out[:3]] == [[""], ["b"], ["b"]] and out[3].turns is None


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_pieces_and_tokens(spark):
    import sentencepiece

    from geotwin.llm import piece_encoding, token_counts

    folder = os.environ["TOKENIZER_DIR"]
    model = os.path.join(folder, "piece_bpe_32k.model")
    texts = ["The quick  brown fox.\nNew line\n", None, "", " ", "é😀\x00" * 5, "a" * 5000, "x" + " " * 40 + "y"]
    encoded = piece_encoding.encode_pieces(frame(spark, texts), model)
    rows = {r.doc_id: r for r in piece_encoding.decode_pieces(encoded, model).collect()}
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    for i, text in enumerate(texts):
        assert rows[i].piece_ids == library.encode(text or "") and rows[i].decoded == (text or "")
    counts = token_counts.count_section_tokens(frame(spark, texts), os.path.join(folder, "byte_bpe_50k.tiktoken")).collect()
    first = [r for r in counts if r.doc_id == 0]
    assert [(r.start, r.end) for r in first] == [(0, 22), (22, 31)] and all(r.n_tokens > 0 for r in first)
    assert {r.doc_id for r in counts} == set(range(7)) and sum(r.n_tokens for r in counts if r.doc_id in (1, 2)) == 0


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_frequent_words_stay_remembered(monkeypatch):
    """Rare words make room for each other, not at the cost of words that return in every text."""
    import pyarrow as pa
    import sentencepiece

    from geotwin.llm import piece_encoding

    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    monkeypatch.setattr(piece_encoding, "REMEMBERED_BYTES", 100 * piece_encoding.UNIT_BYTES)
    encode_units, learned = piece_encoding.encode_units, []
    monkeypatch.setattr(piece_encoding, "encode_units", lambda units, vocabulary: learned.extend(units) or encode_units(units, vocabulary))
    encoder = piece_encoding._Encoder(piece_encoding.read_vocabulary(model))
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    for k in range(20):
        texts = ["river river " + " ".join(f"rare{k}x{i}" for i in range(30)), None, "\u2581\u2581 river  stone\u2581 ", "   ", "über\n\u2581x river"]
        ids, starts = encoder.encode(pa.array(texts))
        assert [ids[i:j].tolist() for i, j in zip(starts, starts[1:])] == [library.encode(t or "") for t in texts]
        assert encoder.size <= piece_encoding.REMEMBERED_BYTES
    assert sum("river" in unit and len(unit) == 6 for unit in learned) == 1
