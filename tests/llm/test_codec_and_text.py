"""Operators whose core is a plain function: codec, fingerprints, page blocks, archives, lexicon."""

import io
import os
import random
from functools import reduce
from time import process_time

import pytest
import tiktoken
import xxhash

from barlytics.llm.bpe import SPLIT_PATTERN, BytePairCodec, parse_ranks
from barlytics.llm.simhash import fingerprint
from barlytics.llm.token_counts import attribute_tokens, line_starts
from barlytics.llm.toxicity import EXACT, MISSPELLED, LexiconAutomaton, term_counts
from barlytics.llm.warc import read_archive, record_member
from barlytics.llm.wrappers import Part, align, fold, page_blocks

ODD_TEXTS = ["", " ", "\n\n \t", "it's we'll 'S", "a" * 3000, "ab" * 2000, "\U0001f600" * 300, "<|endoftext|> x", "Zürich  12½ 東京 x"]


@pytest.fixture(scope="module")
def codec():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        return BytePairCodec(parse_ranks(file.read()))


def test_ids_equal_the_published_library(codec):
    library = tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=codec.ranks, special_tokens={})
    rng = random.Random(5)
    mixed = ["".join(rng.choice("abe éß.,'\n1") for _ in range(400)) for _ in range(30)]
    for text in ODD_TEXTS + mixed:
        ids = codec.encode(text).tolist()
        assert ids == library.encode_ordinary(text)
        assert codec.decode(ids) == text.encode()


@pytest.mark.parametrize("rule", ["first", "last", "most"])
def test_section_counts_add_up(codec, rule):
    for text in [t for t in ODD_TEXTS if t] + ["one\ntwo\n\n\nthree", "a\n\n\n b"]:
        starts = line_starts(text)
        counts = attribute_tokens(text, starts, codec, rule)
        assert len(counts) == len(starts) and counts.sum() == len(codec.encode(text))


def test_fingerprint_counts_bits_over_all_shingles():
    def plain(text):
        words = text.lower().split()
        shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    for text in ["", "One", "one TWO", "a b c d e f a b c d", "x " * 500 + "y z"]:
        assert fingerprint(text) % 2**64 == plain(text)


def test_archive_records_round_trip_and_damage_is_found():
    payload = b"\r\n\x00<html>" + bytes(range(256)) * 20
    digest = __import__("hashlib").sha256(payload).hexdigest()
    archive = record_member(7, "http://a.example/\r\nX: 1", payload, digest, None) + record_member(9, None, payload, digest, 7)
    first, second = read_archive(io.BytesIO(archive))
    assert (first["page_id"], first["payload"], first["record_type"]) == (7, payload, "response")
    assert (second["refers_to"], second["payload_bytes"], second["payload"]) == (7, len(payload), None)
    with pytest.raises(ValueError):
        list(read_archive(io.BytesIO(record_member(7, "", payload, "0" * 64, None))))
    with pytest.raises(ValueError):
        list(read_archive(io.BytesIO(archive[:-9])))


def test_page_blocks_of_malformed_markup():
    page = ("<body><nav><a>Menu</a></nav><article><h1>T &amp; t</h1><p><b>One<br>two<p>three  \n four</p></i>"
            "<script>'</p>'</script><div class='comments'>no</div></article><footer>end")
    assert [text for path, text in page_blocks(page) if "!" not in path] == ["T & t", "One two", "three four"]


def test_layout_words_in_names_hide_no_article():
    def shown(page):
        return [text for path, text in page_blocks(page) if "!" not in path]

    text = "The whole story. " * 9
    for opening in ("<body class='right-sidebar'><article>", "<body><div class='content no-sidebar'>", "<article class='has-banner'>",
                    "<article class='banner'>", "<div class='sidebar'><main>", "<div id=search>"):
        assert shown(f"{opening}<p>{text}</p>") == [text.strip()]
    page = f"<div class='site-footer'>a</div><div class='x comment-list'><article>b</article></div><p class=ad>c<article><p>{text}</article>"
    assert shown(page) == [text.strip()]
    assert shown(f"<div class='with-sidebar'>Short</div><p>{text}") == ["Short", text.strip()]


def test_tags_end_outside_quotes_and_items_end_by_themselves():
    assert list(page_blocks('<p title="a > b">Hello<p title=it\'s data-id="menu">there')) == [("p", "Hello"), ("p", "there")]
    page = "<ul><li>One<ul><li>Inner</ul><li>Two</ul><table><tr><td>a<td><p>b<tr><td>c</table><dl><dt>d<dd>e</dl>"
    assert [path for path, _ in page_blocks(page)] == [
        "ul/li", "ul/li/ul/li", "ul/li", "table/tr/td", "table/tr/td/p", "table/tr/td", "dl/dt", "dl/dd"]


def test_long_pages_take_time_in_line_with_their_length():
    for piece in ("<li>item", "<div>text", "<p>a<h2>b</i></td>", "<span class=ad>x"):
        started = process_time()
        assert len(list(page_blocks("<ul>" + piece * 100_000))) >= 100_000
        assert process_time() - started < 30


def test_wrappers_of_different_pages_stay_small():
    pages = [fold([("nav", 4)] + [(f"p{page * at % 97}", 5) for at in range(1, 60)]) for page in range(1, 300)]
    wrapper = reduce(align, pages)
    assert len(wrapper) < 100 and wrapper[0].slots == ("nav",) and not wrapper[0].optional


def test_wrappers_find_repeated_and_optional_parts():
    one = fold([("h1", 5), ("p", 9), ("p", 9), ("p", 9)])
    assert one == [Part(("h1",), False, False, 5), Part(("p",), True, False, 27)]
    both = align(one, fold([("h1", 5), ("ul", 3), ("p", 9)]))
    assert [(p.slots, p.repeated, p.optional) for p in both] == [(("h1",), False, False), (("ul",), False, True), (("p",), True, False)]


def test_lexicon_takes_inflections_and_one_edit():
    # The term is made up for the test.
    lexicon = LexiconAutomaton(["grumbel", "zork"])
    assert lexicon["grumbels"] == EXACT and lexicon["zorking"] == EXACT
    assert [lexicon[w] for w in ("grumel", "gruumbel", "grambel", "rumbel")] == [MISSPELLED] * 4
    assert [lexicon[w] for w in ("grmel", "zor", "zark", "", "table")] == [0] * 5
    assert term_counts('You grumbel! "What a grumbel," said she, "indeed"', lexicon) == (1, 0, 1)
