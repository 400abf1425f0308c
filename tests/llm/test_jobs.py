"""Every corpus job on whole tables, against brute force where the result can be stated."""

import os
import zlib
from hashlib import sha256

import numpy as np
import pandas as pd
import pytest
import regex
import tiktoken
import xxhash

import corpus_pipeline
from barlytics.llm import jobs
from barlytics.llm.bpe import SPLIT_PATTERN, parse_ranks

WORD = regex.compile(r"[^\x20\x09-\x0D]+")


def _table(folder, name):
    return pd.read_parquet(os.path.join(folder, f"{name}.parquet"))


def _texts(folder):
    return {r.doc_id: r.text or "" for r in _table(folder, "documents").itertuples()}


def _smallest_reachable(ids, linked):
    """Smallest id that links reach from each id, given a symmetric matrix of links."""
    smallest = np.array(ids)
    while True:
        lower = np.where(linked | np.eye(len(ids), dtype=bool), smallest[None, :], np.iinfo(np.int64).max).min(axis=1)
        if (lower == smallest).all():
            return dict(zip(ids, smallest.tolist()))
        smallest = lower


def test_token_digests_equal_the_published_library(spark, sf0001):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], jobs.RANK_FILE), "rb") as file:
        library = tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=parse_ranks(file.read()), special_tokens={})
    want = {}
    for doc_id, text in _texts(sf0001).items():
        ids = library.encode_ordinary(text)
        want[doc_id] = (len(ids), sha256(",".join(map(str, ids)).encode()).hexdigest(), sha256(text.encode()).hexdigest())
    got = {r["doc_id"]: (r["n_tokens"], r["ids_sha256"], r["decoded_sha256"]) for r in jobs.token_round_trip(spark, sf0001).collect()}
    assert got == want
    sections = jobs.section_tokens(spark, sf0001).toPandas()
    counted = sections.groupby("doc_id")["n_tokens"].sum()
    assert {i: counted.get(i, 0) for i in want} == {i: w[0] for i, w in want.items()}


@pytest.mark.parametrize("folder", ["sf0001", "odd_dir"])
def test_archive_records_equal_brute_force(spark, request, folder):
    folder = request.getfixturevalue(folder)
    pages = _table(folder, "pages")
    payloads = [(r.page_id, (r.html or "").encode()) for r in pages.itertuples()]
    first = {}
    for page_id, payload in payloads:
        first[payload] = min(page_id, first.get(payload, page_id))
    want = []
    for page_id, payload in payloads:
        revisit = len(payload) >= 100 and first[payload] != page_id
        want.append((page_id, len(payload), sha256(payload).hexdigest(), "revisit" if revisit else "response", first[payload] if revisit else None))
    cols = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    got = [tuple(r) for r in jobs.warc_round_trip(spark, folder).select(*cols).collect()]
    if pages.page_id.is_unique:
        assert sorted(got, key=repr) == sorted(want, key=repr)
    assert sorted(r[:3] for r in got) == sorted(r[:3] for r in want)


def test_fingerprint_groups_equal_brute_force(spark, sf0001):
    prints = {}
    for doc_id, text in _texts(sf0001).items():
        words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text))
        shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
        prints[doc_id] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    ids = sorted(prints)
    linked = np.array([[(prints[a] ^ prints[b]).bit_count() <= 2 for b in ids] for a in ids])
    groups = _smallest_reachable(ids, linked)
    got = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in jobs.simhash_groups(spark, sf0001).collect()}
    assert got == {i: (f"{prints[i]:016x}", groups[i]) for i in ids}


def test_embedding_groups_equal_brute_force(spark, sf0001):
    table = _table(sf0001, "embeddings").sort_values("vec_id")
    vectors = np.stack(table.embedding).astype(float)
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    labels = table.label.to_numpy()
    linked = (units @ units.T >= 0.98) & (labels[:, None] == labels) & ~np.eye(len(table), dtype=bool)
    groups = _smallest_reachable(table.vec_id.tolist(), linked)
    want = {i: (int(n), groups[i], groups[i] == i) for i, n in zip(table.vec_id, linked.sum(axis=1))}
    assert {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in jobs.embedding_groups(spark, sf0001).collect()} == want


def test_mixture_meets_its_targets(spark, sf0001):
    docs = _table(sf0001, "documents")
    sizes = {r.doc_id: len(WORD.findall(r.text or "")) for r in docs.itertuples()}
    mix = jobs.source_mixture(spark, sf0001).toPandas().merge(docs[["doc_id", "source"]], on="doc_id")
    assert dict(zip(mix.doc_id, mix["size"])) == sizes
    assert (mix.taken <= 2 * mix["size"]).all()
    by_source = mix.groupby("source", dropna=False)
    assert abs(by_source.target.first().sum() - 1.5 * sum(sizes.values())) < 1e-6 * sum(sizes.values())
    assert (by_source.target.first() <= 2 * by_source["size"].sum() + 1e-6).all()
    largest = by_source["size"].max()
    assert ((by_source.taken.sum() - by_source.target.first()).abs() <= largest).all()


@pytest.mark.parametrize("folder", ["sf0001", "odd_dir"])
def test_scores_pages_passages_and_packs_cover_all_rows(spark, request, folder):
    folder = request.getfixturevalue(folder)
    docs, pages = _table(folder, "documents"), _table(folder, "pages")
    scores = jobs.toxicity_scores(spark, folder).toPandas()
    assert sorted(scores.doc_id) == sorted(docs.doc_id)
    assert scores.score.between(0, 1).all() and (scores.predicted == (scores.score >= 0.3)).all()
    assert (scores.held_out == [zlib.crc32(str(i).encode()) % 4 == 2 for i in scores.doc_id]).all()
    texts = jobs.page_texts(spark, folder).toPandas()
    assert sorted(texts.page_id) == sorted(pages.page_id) and (texts.text.map(len) == texts.n_chars).all()
    assert sorted(jobs.repeated_passages(spark, folder).toPandas().doc_id) == sorted(docs.doc_id)
    packed = jobs.packed_documents(spark, folder).toPandas().sort_values(["sequence_id", "offset"])
    ends = packed.offset + packed.length
    same = packed.sequence_id == packed.sequence_id.shift()
    assert set(packed.doc_id) == set(docs.doc_id) and ends.max() <= 4096
    assert (packed.offset == ends.shift().where(same, 0)).all()


def test_pipeline_keeps_clean_documents(spark, sf0001):
    docs = _table(sf0001, "documents")
    result = corpus_pipeline.run(spark, sf0001).toPandas()
    assert result.round_trip.all() and (result.n_tokens == result.token_ids.map(len)).all()
    assert set(result.doc_id) <= set(docs.doc_id) and result.doc_id.nunique() > len(docs) / 3
