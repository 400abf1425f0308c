"""Distributed operators against brute force on small tables with odd rows."""

import base64

import numpy as np
from pyspark.sql import functions as F

from corpus_pipeline import cut_repeated_passages
from barlytics.llm import line_chunks
from barlytics.llm.cap_filters import embedding_near_duplicates
from barlytics.llm.components import connected_components
from barlytics.llm.line_chunks import hashed_lines, passage_chunks, remove_repeated_passages
from barlytics.llm.mixing import mix_sources
from barlytics.llm.simhash import keep_one_of_each, linked_fingerprints, near_duplicates
from barlytics.llm.token_counts import count_section_tokens
from barlytics.llm.top_k import searchable, top_k
from barlytics.llm.toxicity import fit_toxicity, score_toxicity
from barlytics.llm.warc import archive_round_trip
from barlytics.llm.wrappers import extract_articles

DOCS = "doc_id bigint, text string, source string, score string"
PASSAGE = " ".join(f"Sentence number {i} of the shared passage runs on for a while." for i in range(6))


def test_components_take_the_smallest_member(spark):
    links = spark.createDataFrame([(1, 9), (9, 4), (4, 7), (20, 30), (30, 20), (5, 5), (None, 3)], "a bigint, b bigint")
    found = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert found == {1: 1, 4: 1, 7: 1, 9: 1, 20: 20, 30: 20}


def test_vector_search_and_groups_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    base = rng.standard_normal((40, 8))
    vectors = np.concatenate([base, base + 0.02 * rng.standard_normal(base.shape), base[:5]]).astype(np.float32).astype(float)
    rows = [(i, v.tolist(), i % 40 % 3) for i, v in enumerate(vectors)]
    rows += [(900, None, 1), (901, [0.0] * 8, 1), (902, [float("nan")] * 8, 1), (903, vectors[0].tolist(), None)]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")
    usable = {i: np.floor(256 * np.array(v)) for i, v, _ in rows if v is not None and not np.isnan(v[0])}
    data = searchable(df, "embedding")
    got = {}
    for r in top_k(data, data.filter("vec_id % 10 = 0")).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    assert got == {q: [(i, int(v @ usable[q])) for i, v in sorted(
        ((i, v) for i, v in usable.items() if i != q), key=lambda x: (-(x[1] @ usable[q]), x[0]))[:5]] for q in usable if q % 10 == 0}
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    labels = np.array([r[2] for r in rows[: len(vectors)]])
    links = ((units @ units.T >= 0.98) & (labels[:, None] == labels)).sum(axis=1) - 1
    groups = {r["vec_id"]: r for r in embedding_near_duplicates(df).collect()}
    assert [groups[i]["n_links"] for i in range(len(vectors))] == links.tolist()
    assert all(groups[i]["component_id"] == i and groups[i]["kept"] for i in (900, 901, 902, 903))


def test_near_duplicate_texts_keep_one(spark):
    long = " ".join(f"w{i}" for i in range(400))
    rows = [(5, long, "a", None), (3, long.upper(), "b", None), (8, "other words here entirely", None, None),
            (9, None, None, None), (10, "", None, None), (None, long, None, None)]
    docs = spark.createDataFrame(rows, DOCS)
    groups = {r["doc_id"]: r["component_id"] for r in near_duplicates(docs).collect()}
    assert groups == {5: 3, 3: 3, 8: 8, 9: 9, 10: 9, None: 3}
    kept = keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"] or 0) for r in kept.collect()) == [0, 3, 8, 9]


def test_fingerprints_link_without_a_broadcast(spark, capsys):
    links = linked_fingerprints(spark.range(8).withColumnRenamed("id", "fingerprint"))
    links.explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert {tuple(r) for r in links.collect()} == {(a, b) for b in range(8) for a in range(b) if a + b != 7}


def test_repeated_passages_go_and_the_first_stays(spark):
    rows = [(1, "An opening of its own. " + PASSAGE, None, "x"), (2, "Another start altogether. " + PASSAGE + " And an end.", None, "y"),
            (3, "All rights reserved.", None, None), (4, "All rights reserved.", None, None), (5, None, None, None), (6, "", None, None)]
    got = {r["doc_id"]: r["text"] for r in remove_repeated_passages(spark.createDataFrame(rows, DOCS)).collect()}
    assert got == {r[0]: r[1] for r in rows} | {2: "Another start altogether. And an end."}


def test_one_line_passages_go_in_any_surroundings(spark):
    line = " ".join(f"word{i}" for i in range(60))
    rows = [(i, f"Start {i * 7}.\nLine before {i}.\n{line}" + f"\nLine after {i}. End {i * 3}." * (i % 4 > 0), None, None) for i in range(40)]
    got = {r["doc_id"]: (r["text"], r["removed_lines"]) for r in remove_repeated_passages(spark.createDataFrame(rows, DOCS)).collect()}
    assert got == {i: (text.replace(line + "\n", "").replace(line, ""), 1) if i else (text, 0) for i, text, _, _ in rows}


def test_passages_of_short_lines_go_whole_as_by_brute_force(spark):
    rng = np.random.default_rng(6)
    verse = [f"Verse {i} of it\n" for i in range(100)]
    pool = ["x" * 70 + "\n", "y" * 230 + "\n", "\n", *(f"{i} " + "ab" * i + "\n" for i in range(1, 30))]
    texts = [[f"Own {i}\n", *(verse if i in (3, 8) else []), *rng.choice(pool, 60), *rng.choice(pool[:4], 20)] for i in range(12)]
    seen, expected = set(), {}
    for i, lines in enumerate(texts):
        full = [(at, line.strip()) for at, line in enumerate(lines) if line.strip()]
        runs = [full[a:b] for a in range(len(full)) for b in range(a + 1, len(full) + 1)]
        runs = {(run[0][0], run[-1][0]): tuple(line for _, line in run) for run in runs if sum(len(line) for _, line in run) >= 200 and len(run) <= 110}
        cut = {at for (start, end), run in runs.items() if hash(run) in seen for at in range(start, end + 1)}
        seen |= {hash(run) for run in runs.values()}
        for at in range(full[-1][0]):
            if at - 1 in cut and not lines[at].strip():
                cut.add(at)
        expected[i] = "".join(line for at, line in enumerate(lines) if at not in cut)
    docs = spark.createDataFrame([(i, "".join(lines), None, None) for i, lines in enumerate(texts)], DOCS)
    got = {r["doc_id"]: r["text"] for r in remove_repeated_passages(docs).collect()}
    assert got == expected and "Verse" in got[3] and "Verse" not in got[8]


def test_passages_with_equal_hashes_but_other_text_stay(spark, monkeypatch):
    monkeypatch.setattr(line_chunks, "_window_hash", lambda lines: F.size(lines).cast("bigint"))
    one, other = ("".join(f"{word} {i} of a passage that runs on.\n" for i in range(9)) for word in ("Line", "Part"))
    rows = [(1, one, None, None), (2, other, None, None), (3, "Own.\n" + other, None, None), (4, one + "Own.", None, None)]
    got = {r["doc_id"]: r["text"] for r in remove_repeated_passages(spark.createDataFrame(rows, DOCS)).collect()}
    assert got == {1: one, 2: other, 3: "Own.\n", 4: "Own."}


def test_long_passages_fall_into_the_same_chunks_in_any_surroundings(spark, monkeypatch):
    shared = "".join(f"Line {i} of a passage that two documents share.\n" for i in range(300))
    docs = spark.createDataFrame([(1, "Own start.\n" + shared, None, None), (2, shared + "Own end.", None, None)], DOCS)
    chunks = [{r["hash"] for r in passage_chunks(hashed_lines(docs)).where(F.col("_doc") == i).collect()} for i in (1, 2)]
    assert len(chunks[0] & chunks[1]) > 5 and len(chunks[0] ^ chunks[1]) <= 4
    monkeypatch.setattr(line_chunks, "passage_windows", lambda lines, copied: passage_chunks(lines).limit(0))
    by_chunks = {r["doc_id"]: r["removed_lines"] for r in remove_repeated_passages(docs).collect()}
    assert by_chunks[1] == 0 and by_chunks[2] > 150


def test_texts_of_chunks_and_windows_are_looked_up_together(spark, monkeypatch):
    lookups, look_up = [], line_chunks._window_texts
    monkeypatch.setattr(line_chunks, "_window_texts", lambda *args: lookups.append(args) or look_up(*args))
    shared = "".join(f"Line {i} of a passage that two documents share.\n" for i in range(300))
    docs = spark.createDataFrame([(1, shared + PASSAGE, None, None), (2, shared, None, None), (3, f"Before.\n{PASSAGE}", None, None)], DOCS)
    got = {r["doc_id"]: r["text"] for r in remove_repeated_passages(docs).collect()}
    assert got == {1: shared + PASSAGE, 2: "", 3: "Before.\n"}
    assert len(lookups) == 1


def test_the_training_mix_keeps_passages_that_only_share_a_hash(spark, monkeypatch):
    monkeypatch.setattr(line_chunks, "_window_hash", lambda lines: F.size(lines).cast("bigint"))
    rows = [(i, "".join(f"{word} {k} of a passage that runs on.\n" for k in range(9)), None, None) for i, word in enumerate(("Line", "Part", "Line"))]
    got = {r["doc_id"]: r["text"] for r in cut_repeated_passages(spark, spark.createDataFrame(rows, DOCS), "").collect()}
    assert got == {0: rows[0][1], 1: rows[1][1], 2: ""}


def test_mix_meets_targets_with_whole_copies(spark):
    rng = np.random.default_rng(2)
    rows = [(i, "w " * int(rng.integers(0, 60)), [None, "a", "b", "c"][i % 4], None) for i in range(400)] + [(None, None, "a", None)]
    docs = spark.createDataFrame(rows, DOCS)
    mixed = mix_sources(docs)
    assert mixed.count() == len(rows) and mixed.filter("taken > 2 * size OR taken % greatest(size, 1) != 0").count() == 0
    per_source = mixed.groupBy("target", "source_size").agg(F.sum("taken").alias("taken")).collect()
    assert len(per_source) == 4 and all(abs(r["taken"] - r["target"]) <= 2 for r in per_source)
    total = sum(r["source_size"] for r in per_source)
    assert abs(sum(r["target"] for r in per_source) - 1.5 * total) < 1e-6 * total
    assert sorted(map(str, mixed.collect())) == sorted(map(str, mix_sources(docs).collect()))


def test_toxicity_learns_from_labels_and_takes_odd_rows(spark):
    # Terms and texts are made up for the test.
    rng = np.random.default_rng(4)
    words = [f"plain{i}word" for i in range(300)]
    texts = [(i, " ".join(rng.choice(words, 20)) + (" zorkish grumbel" if i % 5 == 0 else ""), "a", "1") for i in range(600)]
    docs = spark.createDataFrame(texts + [(1000, None, None, None), (1001, "", None, None)], DOCS)
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(600)], "doc_id bigint, toxic int")
    model = fit_toxicity(docs, labels)
    scores = {r["doc_id"]: r["score"] for r in score_toxicity(docs, model).collect()}
    assert all((scores[i] >= 0.3) == (i % 5 == 0) for i in range(600)) and scores[1000] == scores[1001] < 0.3
    assert not fit_toxicity(docs, labels.limit(0)).stems


def test_pages_archive_and_articles(spark):
    article = "<body><nav>Menu</nav><article><p>" + "text " * 40 + "</p></article></body>"
    rows = [(1, "http://a.example/1", article), (2, "http://a.example/2", article), (3, None, None), (4, "odd\n", "")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    records = {r["page_id"]: (r["record_type"], r["refers_to"], r["payload_bytes"]) for r in archive_round_trip(pages).collect()}
    size = len(article)
    assert records == {1: ("response", None, size), 2: ("revisit", 1, size), 3: ("response", None, 0), 4: ("response", None, 0)}
    texts = {r["page_id"]: r["text"] for r in extract_articles(pages).collect()}
    assert texts == {1: ("text " * 40).strip(), 2: ("text " * 40).strip(), 3: "", 4: ""}


def test_pages_of_one_host_may_have_different_templates(spark):
    bodies = ["<article><p>In an article.</article><p>Beside.", "<main><p>In a main element.</main><p>Beside.", "<div><p>In plain elements.</div>"]
    texts = ["In an article.", "In a main element.", "In plain elements."]
    rows = [(i, url, bodies[i % 3]) for i, url in enumerate(["http://a.example/"] * 3 + [None] * 3)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    assert {r["page_id"]: r["text"] for r in extract_articles(pages).collect()} == {i: texts[i % 3] for i in range(6)}


def test_article_texts_keep_all_other_columns(spark):
    rows = [(1, "http://a.example/", "<article>One</article>", "h", 2, "r", "old")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string, host string, salt int, row string, text string")
    texts = extract_articles(pages)
    assert texts.columns == pages.columns and texts.first() == (*rows[0][:-1], "One")


def test_texts_on_every_page_of_a_host_are_no_main_text(spark):
    texts = [f"Story {i} " + f"tells of number {i} " * 9 for i in range(6)]
    rows = [(i, "http://a.example/", f"<div>Home</div><div>Prices</div><div><h1>Day {i}</h1><p>{text}</p>{'<ul><li>More' * (i % 2)}</div><div>All free</div>")
            for i, text in enumerate(texts)]
    rows += [(10, "http://b.example/", "<div>Home</div><div>Alone</div>"), (11, "http://c.example/", "<div>Twice</div>"), (12, "http://c.example/", "<div>Twice</div>")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    expected = {i: f"Day {i}\n{text.strip()}" + "\nMore" * (i % 2) for i, text in enumerate(texts)}
    got = {r["page_id"]: r["text"] for r in extract_articles(pages).collect()}
    assert got == expected | {10: "Home\nAlone", 11: "Twice", 12: "Twice"}


def test_tokens_of_given_sections(spark, tmp_path):
    ranks = tmp_path / "bytes.tiktoken"
    ranks.write_bytes(b"".join(base64.b64encode(bytes([i])) + f" {i}\n".encode() for i in range(256)))
    rows = [(1, "Title: body\ntext", [(7, None), (0, 5), (2, 9), (12, 99), (4, 4)]), (2, None, [(0, 3)]), (3, "none", None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, parts array<struct<char_start: int, char_end: int>>")
    got = count_section_tokens(docs, f"file://{ranks}", sections="parts").orderBy("doc_id", "section").collect()
    assert [tuple(r) for r in got] == [(1, 0, 7, 16, 9), (1, 1, 0, 5, 5), (1, 2, 2, 9, 7), (1, 3, 12, 16, 4), (1, 4, 4, 4, 0), (2, 0, 0, 0, 0)]


def test_empty_tables_give_empty_results(spark):
    docs = spark.createDataFrame([], DOCS)
    pages = spark.createDataFrame([], "page_id bigint, url string, html string")
    vectors = spark.createDataFrame([], "vec_id bigint, embedding array<float>, label int")
    data = searchable(vectors, "embedding")
    for result in (near_duplicates(docs), remove_repeated_passages(docs), mix_sources(docs), archive_round_trip(pages),
                   extract_articles(pages), embedding_near_duplicates(vectors), top_k(data, data)):
        assert result.count() == 0
