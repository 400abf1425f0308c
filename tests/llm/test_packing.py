"""Packing, token alignment and hard negatives against brute force on small tables."""

import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from barlytics.llm.alignment import Aligner, align_tokens, rate_links, shared_ends
from barlytics.llm.hard_negatives import hard_negatives
from barlytics.llm.packing import WORD_END_PATTERN, document_pieces, pack, sequence_tokens

ODD_TEXTS = ["It's we'LL 'tis don't! A1b22 C_d --x'd'", "Don't-stop, 'RE: 50%%% of_it'", None, "", " ", "a", "The cat's  whiskers \n\n\n and  \t tabs ", "naïve Σίσυφος 中文字符没有空格 🙂 x", "<|endoftext|> is text", "a \n b",
             "▁ is a sign of its own", "=" * 300, "tail space ", "\x00\x1c \x1f b", "it is " * 300, "x  y", "e ́ accent", "a\r\n b \r\n\r\n c"]


def _file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def odd_docs(spark):
    # The column names clash with those that the operators add.
    rows = [(i, t, "x", 7) for i, t in enumerate([*ODD_TEXTS, *ODD_TEXTS[6:9]])] + [(None, "no id", None, None), (3, "a", "x", 7)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, groups string, piece int")


def test_pieces_hold_every_token_of_whole_documents(spark, odd_docs):
    tokenizer = Tokenizer.from_file(_file("word_bpe_49k.json"))
    tokenizer.encode_special_tokens = True
    got = document_pieces(odd_docs, f"file://{_file('word_bpe_49k.json')}", 16, end_id=1, ascii_words=WORD_END_PATTERN).collect()
    whole = Counter()
    for text, doc_id in ((r["text"], r["doc_id"]) for r in odd_docs.collect()):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for piece in range(-(-len(ids) // 16)):
            part = ids[16 * piece:16 * piece + 16]
            whole[doc_id, piece, 16 * piece, len(part), np.array(part, "<u4").tobytes()] += 1
    assert Counter((r["doc_id"], r["piece"], r["start"], r["length"], bytes(r["tokens"])) for r in got) == whole


@pytest.mark.parametrize("block", [250_000, 40])
def test_packed_sequences_are_full_and_hold_every_piece(spark, block):
    rng = np.random.default_rng(4)
    sizes = [int(x) for x in np.minimum(64, rng.geometric(0.08, 900))]
    rows = [(i, n, np.full(n, i, "<u4").tobytes(), "x") for i, n in enumerate(sizes)] + [(5000, None, b"", "x"), (5001, 0, b"", None)]
    items = spark.createDataFrame(rows, "item int, length int, tokens binary, offset string")
    packed = pack(items, 64, block=block)
    assert packed.columns == ["item", "length", "tokens", "sequence_id", "offset"]
    found = packed.collect()
    assert sorted(r["item"] for r in found) == [r[0] for r in rows]
    sequences = {}
    for r in sorted(found, key=lambda r: (r["offset"], r["length"] or 0)):
        assert r["offset"] == sequences.get(r["sequence_id"], 0)
        sequences[r["sequence_id"]] = r["offset"] + (r["length"] or 0)
    assert max(sequences.values()) <= 64
    assert len(sequences) <= -(-sum(sizes) // 64) * (1.01 if block > 900 else 1.05) + 2
    tokens = {r["sequence_id"]: len(r["tokens"]) // 4 for r in sequence_tokens(packed).collect()}
    assert tokens == sequences


def test_pieces_that_never_fit_together_stay_apart(spark):
    packed = pack(spark.range(300).withColumn("length", F.lit(40)), 64, block=50)
    assert packed.select("sequence_id").distinct().count() == 300
    assert pack(packed.limit(0)).count() == 0


def test_shared_ends_equal_the_intersection():
    rng = np.random.default_rng(5)
    for _ in range(500):
        size = int(rng.integers(1, 60))
        a, b = (sorted({size, *(rng.integers(1, size + 1, rng.integers(0, size + 1)).tolist())}) for _ in range(2))
        assert shared_ends(a, b) == [(a.index(x), b.index(x)) for x in sorted({*a} & {*b})]


def _plain_alignment(text, tokenizer, model, aligner):
    """Groups, links and token counts from the two whole encodings."""
    if not text:
        return "", [], 0, 0
    a, b = tokenizer.encode(" " + text, add_special_tokens=False).ids, model.encode(text)
    assert tokenizer.decode(a) == " " + text
    parts = [[aligner.a_bytes[i] for i in a], [aligner.b_bytes[i] for i in b]]
    if {b"".join(p) for p in parts} != {(" " + text).encode()}:
        return "", [], 0, 0
    a_ends, b_ends = (np.cumsum([len(x) for x in p]).tolist() for p in parts)
    groups, links, i0, j0 = [], [], 0, 0
    for end in sorted({*a_ends} & {*b_ends}):
        i, j = a_ends.index(end), b_ends.index(end)
        groups.append(",".join(map(str, a[i0:i + 1])) + "|" + ",".join(map(str, b[j0:j + 1])))
        links.append((a[i], b[j]))
        i0, j0 = i + 1, j + 1
    return ";".join(groups), links, len(a), len(b)


def test_alignment_equals_that_of_whole_encodings(spark, odd_docs):
    names = _file("byte_bpe_50k.tiktoken"), _file("piece_bpe_32k.model")
    aligner = Aligner(*(open(n, "rb").read() for n in names))
    tokenizer, model = Tokenizer.from_file(_file("byte_bpe_50k.json")), SentencePieceProcessor(model_file=names[1])
    tokenizer.encode_special_tokens = True
    rng = np.random.default_rng(8)
    signs = [" ", " ", " ", "\n", "\t", "a", "b", "it", "'s", "é", "中", "　", ".", "12", "🙂", "\x1d", " "]
    for _ in range(3000):
        text = "".join(rng.choice(signs, rng.integers(1, 14)))
        got = aligner.align(text)
        assert (got[0], [(x >> 32, x & 0xFFFFFFFF) for x in got[1].tolist()], *got[2:]) == _plain_alignment(text, tokenizer, model, aligner), repr(text)
    plain = {r["text"]: _plain_alignment(r["text"], tokenizer, model, aligner) for r in odd_docs.collect()}
    counts = Counter(link for r in odd_docs.collect() for link in plain[r["text"]][1])
    highest = {b: max(n for (_, other), n in counts.items() if other == b) for _, b in counts}
    aligned = align_tokens(odd_docs, *(f"file://{n}" for n in names))
    rated = rate_links(aligned)
    assert rated.columns == ["doc_id", "text", "piece", "n_a", "n_b", "n_groups", "groups", "n_links", "n_best", "count_sum"]
    rows = rated.collect()
    assert len(rows) == odd_docs.count()
    for r in rows:
        groups, links, n_a, n_b = plain[r["text"]]
        assert (r["groups"], r["n_a"], r["n_b"], r["n_groups"], r["n_links"]) == (groups, n_a, n_b, len(links), len(links))
        assert (r["n_best"], r["count_sum"]) == (sum(counts[x] == highest[x[1]] for x in links), sum(counts[x] for x in links))
    assert rate_links(aligned.limit(0)).count() == 0


def test_hard_negatives_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr("barlytics.llm.hard_negatives.BLOCK", 64)
    monkeypatch.setattr("barlytics.llm.hard_negatives.ANCHOR_BLOCK", 8)
    rng = np.random.default_rng(9)
    vectors = rng.integers(-3, 9, (300, 4))
    labels = rng.integers(0, 3, 300)
    rows = [(i, v.tolist(), int(x), "s") for i, (v, x) in enumerate(zip(vectors, labels, strict=True))]
    usable = list(rows)
    rows += [(10, vectors[10].tolist(), int(labels[10]), "copy"), (600, None, 1, None), (610, vectors[0].tolist(), None, None),
             (620, [1, None, 2, 3], 1, None), (None, vectors[0].tolist(), 1, None), (630, [5, 5], 7, None)]
    df = spark.createDataFrame(rows, "vec_id bigint, vector array<bigint>, label int, score string")
    want = set()
    for anchor, v, label, _ in usable:
        if anchor % 10:
            continue
        scored = sorted((-int(np.dot(v, w)), other, x) for other, w, x, _ in usable if other != anchor)
        for limit, positive, _ in [s for s in scored if s[2] == label][:5]:
            near = [s for s in scored if s[2] != label and 80 * -limit <= 100 * -s[0] <= 100 * -limit][:5]
            want |= {(anchor, positive, rank, other, -limit, -score) for rank, (score, other, _) in enumerate(near, 1)}
    got = hard_negatives(df, "id % 10 = 0").collect()
    assert len(got) == len(want) > 300 and {tuple(r) for r in got} == want
    assert hard_negatives(df.limit(0), "id % 10 = 0").count() == 0
