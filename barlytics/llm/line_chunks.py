"""Remove passages that repeat across documents, by content-defined chunks of lines.

A line ends at a line break or a sentence end.  Lines' own hashes decide where
chunks end, so long passages fall into the same chunks wherever they stand.
Chunks with equal hashes are compared byte for byte, and those that also stand
in a document with a smaller id go.

Shorter passages, and the ends of long ones, need not fill a chunk.  They are
found by windows: from every line on, and up to every line, the shortest run of
lines that holds enough characters.  A passage's windows cover all its lines, be
it one long line or hundreds of short ones.  They are compared like chunks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlytics.llm.tables import stored

LINE_END = r"(?<=\n|[.!?] )"
MIN_CHARS = 200  # shorter repeats are everyday phrases and stay
CHUNK_LINES = 16  # on average; a power of two
MAX_COMMON = 10_000  # windows so common that one task could not hold all places of one
NO_ID = 2**63 - 1
_MARK = "\u0001"
_BLANK = " \t\r\n"


def text_lines(text: Column) -> Column:
    """The lines of a text; joined again they give the text.

    Line ends are marked with a control character and split at it, which is
    much faster than a regular expression.  Texts that hold that character
    themselves take the expression.
    """
    marked = text
    for end in ("\n", ". ", "! ", "? "):
        marked = F.replace(marked, F.lit(end), F.lit(end + _MARK))
    return F.when(F.contains(text, F.lit(_MARK)), F.split(text, LINE_END, -1)).otherwise(F.split(marked, _MARK, -1))


def _keyed(docs: DataFrame, text: str) -> DataFrame:
    """``docs`` with its rows' keys: the id, null as the last one, and a hash of the text."""
    return docs.withColumns({"_doc": F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NO_ID)),
                             "_text": F.hash(F.coalesce(F.col(text), F.lit("")))})


def _window_sizes(lines: Column, min_chars: int) -> Column:
    """For each line, from the first on, how many lines it takes to hold ``min_chars``.

    The lengths are drawn as text, ``A`` for a line's first character and ``b``
    for each other one, so that one expression finds the shortest sufficient
    run from every ``A``.  The last lines, which are too short together, get no number.
    """
    drawn = F.array_join(F.transform(lines, lambda x: F.concat(F.lit("A"), F.repeat(F.lit("b"), F.length(x) - 1))), "")
    runs = F.regexp_extract_all(drawn, F.lit(f"A(?=(.{{{min_chars - 1}}}b*))"), F.lit(1))
    return F.transform(runs, lambda run: F.octet_length(run) - F.octet_length(F.replace(run, F.lit("A"), F.lit(""))) + 1)


def _window_hash(line_hashes: Column) -> Column:
    """Brings windows together that may be equal; their text then decides."""
    return F.xxhash64(line_hashes)


def _run(first: Column, stop: Column) -> Column:
    """The lines from index ``first`` (from 0) to before ``stop``: first and last line number, and a hash.

    Blank lines between two others belong to the one before them.
    """
    return F.struct(F.get("_at", first).alias("start"), F.coalesce(F.get("_at", stop) - 1, F.get("_at", stop - 1)).alias("end"),
                    _window_hash(F.slice("_hashes", first + 1, stop - first)).alias("hash"))


def hashed_lines(docs: DataFrame, text: str = "text", min_chars: int = MIN_CHARS) -> DataFrame:
    """Per document, the numbers (from 1), hashes and window sizes of its lines, and where its chunks end.

    Blank lines and white space at line ends don't count.  A chunk ends after each
    line whose own hash says so, so a passage is cut alike wherever it stands.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    numbered = F.transform(text_lines(whole), lambda x, i: F.struct((i + 1).alias("at"), F.rtrim(x, F.lit(_BLANK)).alias("line")))
    split = _keyed(docs, text).select("_doc", "_text", F.filter(numbered, lambda x: x["line"] != "").alias("_lines"))
    hashed = split.select("_doc", "_text", F.col("_lines.at").alias("_at"), F.transform("_lines.line", lambda x: F.xxhash64(x)).alias("_hashes"),
                          _window_sizes(F.col("_lines.line"), min_chars).alias("_sizes"))
    ends = F.transform("_hashes", lambda h, i: F.when((h.bitwiseAND(F.lit(CHUNK_LINES - 1)) == 0) | (i + 1 == F.size("_hashes")), i + 1))
    return hashed.withColumn("_ends", F.array_compact(ends))


def _chunk_start(k: Column) -> Column:
    return F.when(k > 0, F.get("_ends", k - 1)).otherwise(0)


def passage_chunks(lines: DataFrame) -> DataFrame:
    """One row per chunk that holds enough characters: document, first and last line (from 1) and a hash."""
    chunks = F.transform("_ends", lambda stop, k: F.when(F.get("_sizes", _chunk_start(k)) <= stop - _chunk_start(k), _run(_chunk_start(k), stop)))
    return lines.select("_doc", "_text", F.inline(F.array_compact(chunks)))


def passage_windows(lines: DataFrame, copied_chunks: DataFrame) -> DataFrame:
    """One row per window: document, first and last line (from 1) and a hash.

    From each line on, the shortest run of lines that holds enough characters is a
    window, and so is the one up to each line.  Lines whose windows all lie within a
    copied chunk are left out: the chunk's first document has these windows too.
    """
    def copied_up_to(stop: Column, k: Column) -> Column:
        """For each line of a chunk: the chunk's end if it is a copy, else 0."""
        is_copy = F.array_contains("_copied.start", F.get("_at", _chunk_start(k)))
        return F.array_repeat(F.when(is_copy, stop).otherwise(0), stop - _chunk_start(k))

    def last_stop(size: Column, i: Column) -> Column:
        return F.greatest(i + size, F.coalesce(i + F.get("_sizes", i + 1), F.size("_hashes")))

    def from_line(size: Column, i: Column) -> Column:
        """Windows that start at line i (from 0): up to its own end, and up to each line before the next one's end."""
        return F.transform(F.sequence(i + size, last_stop(size, i)), lambda stop: _run(i, stop))

    def beyond_copy(size: Column, i: Column) -> Column:
        return F.when(last_stop(size, i) > F.get("_known", i), from_line(size, i))

    known = F.when(F.col("_copied").isNotNull(), F.flatten(F.transform("_ends", copied_up_to)))
    joined = lines.join(copied_chunks, ["_doc", "_text"], "left").withColumn("_known", known)
    windows = F.when(F.col("_copied").isNull(), F.transform("_sizes", from_line)).otherwise(F.array_compact(F.transform("_sizes", beyond_copy)))
    return joined.select("_doc", "_text", F.inline(F.flatten(windows)))


def _repeated_windows(windows: DataFrame) -> DataFrame:
    """The windows whose hash stands in several documents, with the smallest of these as ``first``.

    The few hashes that make up more than 1 in ``MAX_COMMON`` of all places are
    looked up in a broadcast table, which can't have more rows than that; their
    places are never brought together.
    """
    found = windows.groupBy("hash").agg(F.min("_doc").alias("first"), F.max("_doc").alias("last"), F.count(F.lit(1)).alias("places"))
    repeated = stored(found.filter("first < last").drop("last"), "hashes")
    common = F.col("places") > windows.count() / MAX_COMMON
    few = F.broadcast(repeated.filter(common).drop("places"))
    others = windows.join(few, "hash", "left_anti").join(repeated.filter(~common).drop("places"), "hash")
    return stored(windows.join(few, "hash").unionByName(others), "repeated")


def _copies(repeated: DataFrame) -> DataFrame:
    """Per document, as ``_copied``, its windows that also stand in a document with a smaller id."""
    return repeated.filter("first < _doc").groupBy("_doc", "_text").agg(F.collect_list(F.struct("start", "end")).alias("_copied"))


def _window_texts(docs: DataFrame, text: str, repeated: DataFrame) -> DataFrame:
    """The ``repeated`` windows with their lines as ``passage``."""
    keys = ["_doc", "_text"]
    listed = repeated.groupBy(*keys).agg(F.collect_list(F.struct("start", "end", "hash")).alias("_windows"))
    concerned = _keyed(docs, text).select(*keys, F.coalesce(F.col(text), F.lit("")).alias("_whole")).join(listed, keys)
    lines = concerned.select(*keys, "_windows", F.transform(text_lines(F.col("_whole")), lambda x: F.rtrim(x, F.lit(_BLANK))).alias("_lines"))

    def with_text(w: Column) -> Column:
        covered = F.array_remove(F.slice("_lines", w["start"], w["end"] - w["start"] + 1), "")
        return F.struct(w["start"].alias("start"), w["end"].alias("end"), w["hash"].alias("hash"), F.array_join(covered, "\n").alias("passage"))

    return lines.select(*keys, F.inline(F.transform("_windows", with_text)))


def _copied_passages(docs: DataFrame, text: str, lines: DataFrame) -> DataFrame:
    """Per document, as ``_copied``, its chunks and windows that also stand in a document with a smaller id.

    All texts behind a hash are compared, those of chunks and windows at once, so
    that the documents are looked up only once.  Where they differ, each text has a
    first document of its own, and windows cover the chunks concerned, too.
    """
    chunks = _repeated_windows(stored(passage_chunks(lines), "chunks"))
    repeated = chunks.unionByName(_repeated_windows(stored(passage_windows(lines, _copies(chunks)), "windows")))
    passages = _window_texts(docs, text, repeated).select("hash", "passage").distinct()
    differing = stored(passages.groupBy("hash").count().filter("count > 1").select("hash"), "differing")
    if not differing.isEmpty():
        alike = chunks.join(differing, "hash", "left_anti")
        windows = _repeated_windows(stored(passage_windows(lines, _copies(alike)), "windows"))
        texts = _window_texts(docs, text, chunks.unionByName(windows))
        repeated = texts.join(texts.groupBy("hash", "passage").agg(F.min("_doc").alias("first")), ["hash", "passage"])
    return _copies(repeated)


def remove_repeated_passages(docs: DataFrame, text: str = "text", removed: str = "removed_lines", min_chars: int = MIN_CHARS) -> DataFrame:
    """Cut passages out of ``text`` that also stand in a document with a smaller ``doc_id``.

    All rows and columns stay; ``removed`` (replaced if present) counts the
    lines taken out.  A text without repeated passages stays as it is, null
    included.  Repeats of fewer than ``min_chars`` characters stay.  Rows that
    share a ``doc_id`` do not count as repeats of each other, and rows without one
    come after all others.
    """
    hashed = stored(hashed_lines(docs, text, min_chars), "lines")
    covered = F.flatten(F.transform("_copied", lambda w: F.sequence(w["start"], w["end"])))
    cuts = stored(_copied_passages(docs, text, hashed).select("_doc", "_text", F.array_distinct(covered).alias("_cut")), "cuts")
    whole = F.coalesce(F.col(text), F.lit(""))
    joined = _keyed(docs.drop(removed), text).join(cuts, ["_doc", "_text"], "left")
    lines = F.when(F.col("_cut").isNotNull(), text_lines(whole))
    kept = F.transform(F.array_except(F.sequence(F.lit(1), F.size("_lines")), "_cut"), lambda i: F.get("_lines", i - 1))
    return joined.withColumn("_lines", lines).withColumns({
        text: F.when(F.col("_cut").isNull(), F.col(text)).otherwise(F.array_join(kept, "")),
        removed: F.when(F.col("_cut").isNull(), 0).otherwise(F.size("_cut")),
    }).select(*[c for c in docs.columns if c != removed], removed)
