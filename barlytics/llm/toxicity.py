"""Score texts for toxicity with a learned lexicon that tolerates misspellings.

Word stems that labelled toxic texts use and clean ones do not form a trie.
Words run through a Levenshtein automaton intersected with that trie, so
inflected and misspelled terms are found in one walk.  Terms inside quotations
or next to a reporting verb count apart from direct ones, and a small logistic
model turns the counts into a score.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlytics.llm.tables import stored

TRAIN_ROWS = 6_000  # labelled texts, about, that the model is fitted on
STEM_LENGTHS = range(4, 13)
LEXICON_ROWS = 5_000  # candidate stems looked at, most frequent first
MIN_TOXIC = 5  # toxic texts that must use a stem
MIN_LIFT = 20  # times as frequent in toxic texts as in clean ones
WINDOW = 60  # characters on either side of a term that show whether it is quoted
MEMO_WORDS = 150_000
THRESHOLD = 0.3

WORDS = re.compile(r"\w+")
QUOTED = re.compile(r"[\"“”„«»]|\b(?:said|says|called|quote[ds]?|wrote|sagte|schrieb|dijo|llamó|disait|écrit)\b")
EXACT, MISSPELLED = 1, 2


class LexiconAutomaton(dict):
    """Whether a word starts with a stem (EXACT) or is one edit from a stem of five letters or more (MISSPELLED).

    A state is a set of (trie node, edits); states and moves are built as words
    need them.  The mapping itself remembers words already judged.
    """

    def __init__(self, stems: list[str]):
        super().__init__()
        self.children: list[dict[str, int]] = [{}]
        self.ends: dict[int, int] = {}
        for stem in stems:
            node = 0
            for letter in stem:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                node = self.children[node][letter]
            self.ends[node] = len(stem)
        self.states: dict[frozenset, int] = {}
        self.members: list[frozenset] = []
        self.moves: list[dict[str, int]] = []
        self.found: list[bool] = []
        self.dead = self._state(set())
        self.start = self._state({(0, 0)})

    def _state(self, reached: set[tuple[int, int]]) -> int:
        skipped = {(child, 1) for node, edits in reached if not edits for child in self.children[node].values()}
        key = frozenset(reached | skipped)
        if key not in self.states:
            self.states[key] = len(self.members)
            self.members.append(key)
            self.moves.append({})
            self.found.append(any(not edits and node in self.ends for node, edits in key))
        return self.states[key]

    def _move(self, state: int, letter: str) -> int:
        reached = set()
        for node, edits in self.members[state]:
            child = self.children[node].get(letter)
            if child is not None:
                reached.add((child, edits))
            if not edits:
                reached.add((node, 1))
                reached.update((other, 1) for other in self.children[node].values())
        self.moves[state][letter] = target = self._state(reached)
        return target

    def __missing__(self, word: str) -> int:
        state, verdict = self.start, 0
        for letter in word:
            known = self.moves[state].get(letter)
            state = self._move(state, letter) if known is None else known
            if self.found[state]:
                verdict = EXACT
                break
            if state == self.dead:
                break
        else:
            if any(self.ends.get(node, 0) >= 5 for node, _ in self.members[state]):
                verdict = MISSPELLED
        if len(self) >= MEMO_WORDS:
            self.clear()
        self[word] = verdict
        return verdict


def term_counts(text: str, lexicon: LexiconAutomaton) -> tuple[int, int, int]:
    """Direct terms, direct misspelled terms, and quoted terms of either kind."""
    text = text.lower()
    if not any(map(lexicon.__getitem__, set(WORDS.findall(text)))):
        return 0, 0, 0
    counts = [0, 0, 0]
    for word in WORDS.finditer(text):
        verdict = lexicon[word[0]]
        if verdict:
            start, end = word.span()
            quoted = QUOTED.search(text, max(0, start - WINDOW), start) and QUOTED.search(text, end, end + WINDOW)
            counts[2 if quoted else verdict - 1] += 1
    return tuple(counts)


@dataclass
class ToxicityModel:
    """Stems and the weights of: constant, direct, misspelled and quoted terms (log of one plus the count)."""

    stems: list[str] = field(default_factory=list)
    weights: tuple[float, ...] = (-4.0, 4.0, 1.0, 1.0)


def is_held_out(doc_id: Column) -> Column:
    """Rows never learned from: a quarter of all ids."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def _training_texts(docs: DataFrame, labels: DataFrame, text: str) -> DataFrame:
    """About TRAIN_ROWS labelled texts, picked by a hash of their ids."""
    usable = labels.filter(F.col("toxic").isNotNull() & ~is_held_out(F.col("doc_id"))).select("doc_id", "toxic").distinct()
    share = min(1.0, TRAIN_ROWS / max(1, usable.count()))
    picked = usable.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    return docs.select("doc_id", F.coalesce(F.col(text), F.lit("")).alias("text")).join(F.broadcast(picked), "doc_id")


def _learn_stems(texts: DataFrame) -> list[str]:
    """Word beginnings that mark toxic texts, the longest of those that mark the same texts.

    Near copies share their smallest hash of a long word and count as one
    text, or every word of a much copied toxic text would pass for a term.
    """
    sizes = texts.agg(F.sum("toxic"), F.sum(1 - F.col("toxic"))).first()
    toxic_texts, clean_texts = (float(n or 0) for n in sizes)
    if not toxic_texts or not clean_texts:
        return []
    split = texts.select("doc_id", "toxic", F.array_distinct(F.split(F.lower("text"), r"[^\p{L}\p{N}_]+")).alias("words"))
    mark = F.array_min(F.transform("words", lambda w: F.when(F.length(w) >= 8, F.xxhash64(w))))
    words = split.select("toxic", F.coalesce(mark, "doc_id").alias("mark"), F.explode("words").alias("word"))
    words = words.filter(F.length("word") >= STEM_LENGTHS[0])
    starts = F.explode(F.array_distinct(F.array(*(F.substring("word", 1, n) for n in STEM_LENGTHS)))).alias("stem")
    bad = words.filter("toxic = 1").select("mark", starts).distinct().groupBy("stem").agg(F.count("mark").alias("bad"))
    clean = words.filter("toxic = 0").groupBy("word").count().select("count", starts)
    both = bad.filter(F.col("bad") >= MIN_TOXIC).join(clean, "stem", "left")
    stems = both.groupBy("stem", "bad").agg(F.coalesce(F.sum("count"), F.lit(0)).alias("clean"))
    lift = (F.col("bad") / toxic_texts) / ((F.col("clean") + 0.5) / clean_texts)
    marked = stems.filter(lift >= MIN_LIFT)
    counts = {r["stem"]: r["bad"] for r in marked.orderBy(F.desc("bad"), "stem").limit(LEXICON_ROWS).collect()}
    chosen: list[str] = []
    for stem in sorted(counts, key=len):
        if any(stem.startswith(c) or c.startswith(stem) for c in chosen):
            continue
        longer = [s for s in counts if s.startswith(stem) and counts[s] >= 0.95 * counts[stem]]
        chosen.append(max(longer, key=len))
    return sorted(chosen)


def _fit_weights(counts: np.ndarray, toxic: np.ndarray) -> tuple[float, ...]:
    """Logistic regression by Newton steps, drawn towards the default weights."""
    x = np.column_stack([np.ones(len(counts)), np.log1p(counts)])
    start = w = np.array(ToxicityModel().weights)
    pull = np.array([0.1, 1.0, 1.0, 1.0])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - toxic) + pull * (w - start)
        w = w - np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(pull), slope)
    return tuple(map(float, w))


def count_terms(stems: list[str]):
    """A column function from texts to their three term counts."""

    @F.arrow_udf("array<int>")
    def counted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        lexicon = LexiconAutomaton(stems)
        for texts in batches:
            yield pa.array([term_counts(t.as_py() or "", lexicon) for t in texts], pa.list_(pa.int32()))

    return counted


def fit_toxicity(docs: DataFrame, labels: DataFrame, text: str = "text") -> ToxicityModel:
    """Learn stems and weights from labelled texts that are not held out.

    Without labels of both kinds the model has no stems and scores every text low.
    """
    texts = stored(_training_texts(docs, labels, text), "labelled")
    stems = _learn_stems(texts)
    if not stems:
        return ToxicityModel()
    rows = texts.select("toxic", count_terms(stems)(F.col("text")).alias("counts")).collect()
    return ToxicityModel(stems, _fit_weights(np.array([r["counts"] for r in rows], float), np.array([r["toxic"] for r in rows], float)))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", output: str = "score") -> DataFrame:
    """Add ``output``, 0 to 1, for each whole ``text``; null and empty texts get the score of a text without terms."""
    if not model.stems:
        counts = F.array(*[F.lit(0)] * 3)
    else:
        counts = count_terms(model.stems)(F.col(text))
    constant, *weights = model.weights
    scored = docs.withColumn("_counts", counts)
    total = sum((w * F.log1p(F.get("_counts", i)) for i, w in enumerate(weights)), F.lit(constant))
    return scored.withColumn(output, 1 / (1 + F.exp(-total))).drop("_counts")
