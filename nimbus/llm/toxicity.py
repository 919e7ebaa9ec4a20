"""Toxicity scores from a learned lexicon that also catches misspelled terms.

Terms that mark toxic texts are learned from labelled documents: whole words,
and word beginnings where endings vary.  They form a trie.  Levenshtein
automata for all terms run over it at once: a state is the set of trie nodes
that a word's letters can reach within the allowed edits, where two swapped
letters are one edit.  States are built on first use and kept, so most words
leave the automaton after a few letters.  Words of clean texts that only look
like a misspelled term are learned too, and are no hits.
Each hit is weighed by its surroundings: terms crowd together in abuse, while a
term in quotation marks or after a reporting word is likely only mentioned.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nimbus.llm.tables import stored

#: At most so many labelled documents are used for training, those with the smallest hashes.
TRAINING_DOCS = 20_000
LEXICON = 400
STEMS = range(4, 9)
MIN_DOCS = 3
MIN_ODDS = 20.0
LIMIT = 0.7
CONTEXT = 6
REPORTING = frozenset("said says wrote called quote quoted word term schrieb sagte nannte dit écrit dijo escribió".split())
#: "near" is counted in "plain" too: a misspelled term weighs as much as the term unless the labels say otherwise.
FEATURES = ("plain", "near", "mentioned", "crowded", "share")
END = "$"
_TOKEN = regex.compile(r"[\p{L}\p{M}\p{N}]+|[\"“”„«»]")
_WORD = regex.compile(r"[\p{L}\p{M}\p{N}]+")


def terms(text: str) -> set[str]:
    """The distinct words of ``text``, marked as whole with ``$``, and their beginnings."""
    words = set(_WORD.findall(text.lower()))
    return {w[:64] + END for w in words} | {w[:k] for w in words for k in STEMS if len(w) > k}


def edits(term: str) -> int:
    """Allowed edits: none in short terms and word beginnings, two in long words."""
    return 0 if term[-1] != END or len(term) < 6 else 1 if len(term) < 10 else 2


class Lexicon:
    """A trie of terms, walked by the Levenshtein automata of all of them together."""

    def __init__(self, found: Iterable[str], strict: frozenset[str] = frozenset()):
        """``strict`` terms allow no edits."""
        allowed = lambda term: 0 if term in strict else edits(term)
        self.lookalikes: frozenset[str] = frozenset()  # words that are no misspelled terms
        self.children: list[dict[str, int]] = [{}]
        self.ends: dict[int, int] = {}
        self.reach = [0]  # the most edits that any term below a node allows
        for term in found:
            node = 0
            self.reach[0] = max(self.reach[0], allowed(term))
            for letter in term:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.reach.append(0)
                node = self.children[node][letter]
                self.reach[node] = max(self.reach[node], allowed(term))
            self.ends[node] = allowed(term)
        self.start = self._closed({0: 0})
        self.steps: dict = {}
        self.words: dict[str, int] = {}

    def _closed(self, state: dict) -> frozenset:
        """Add the nodes reached when letters of a term are missing in the word."""
        todo = [node for node in state if not isinstance(node, tuple)]
        while todo:
            node = todo.pop()
            for letter, child in self.children[node].items():
                used = state[node] + 1
                if letter != END and used <= self.reach[child] and used < state.get(child, 99):
                    state[child] = used
                    todo.append(child)
        return frozenset(state.items())

    def step(self, state: frozenset, letter: str) -> tuple[frozenset, int]:
        """The state after ``letter``, and the fewest edits of a term that ends there (99: none).

        Besides nodes, a state holds pairs (node, letter): the node is reached
        if this letter follows, as the second of two swapped ones.
        """
        after: dict = {}

        def reach(node: int, used: int, then: str = "") -> None:
            key = (node, then) if then else node
            if used <= self.reach[node] and used < after.get(key, 99):
                after[key] = used

        for node, used in state:
            if isinstance(node, tuple):
                if node[1] == letter:
                    reach(node[0], used)
                continue
            for other, child in self.children[node].items():
                if other == letter:
                    reach(child, used)
                elif other != END and letter != END:
                    reach(child, used + 1)
                    if letter in self.children[child]:
                        reach(self.children[child][letter], used + 1, other)
            if letter != END:
                reach(node, used + 1)
        ended = min((used for node, used in after.items() if used <= self.ends.get(node, -1)), default=99)
        return self._closed(after), ended

    def match(self, word: str) -> int:
        """The fewest edits between ``word`` (lower case) and a term; 99 if none fits."""
        found = self.words.get(word)
        if found is None:
            state, found = self.start, 99
            for letter in word + END:
                if (step := self.steps.get((state, letter))) is None:
                    if len(self.steps) > 200_000:
                        self.steps.clear()
                    step = self.steps[state, letter] = self.step(state, letter)
                state, ended = step
                found = min(found, ended)
                if not state or not found:
                    break
            if 0 < found < 99 and word in self.lookalikes:
                found = 99
            if len(self.words) > 200_000:
                self.words.clear()
            self.words[word] = found
        return found

    def __getstate__(self):
        return self.__dict__ | {"steps": {}, "words": {}}

    def features(self, text: str) -> list[float]:
        """``FEATURES`` of a text: hits by kind, the densest window of hits, and their share of the words."""
        tokens = _TOKEN.findall(text.lower())
        match = self.match
        hits = [(i, used) for i, t in enumerate(tokens) if (used := match(t)) != 99]
        if not hits:
            return [0.0] * len(FEATURES)
        kinds, crowd, first = Counter(), 0, 0
        for n, (i, used) in enumerate(hits):
            before, behind = tokens[max(0, i - CONTEXT) : i], tokens[i + 1 : i + 1 + CONTEXT]
            quoted = any(not t[0].isalnum() for t in before) and any(not t[0].isalnum() for t in behind)
            kinds["mentioned" if quoted or not REPORTING.isdisjoint(before[-2:]) else "near" if used else "exact"] += 1
            while hits[first][0] < i - 5 * CONTEXT:
                first += 1
            crowd = max(crowd, n - first)
        plain = kinds["exact"] + kinds["near"]
        return [min(3.0, plain), min(3.0, kinds["near"]), min(3.0, kinds["mentioned"]), min(3.0, crowd), min(1.0, 20 * len(hits) / len(tokens))]


def _counted(training: DataFrame, found_in) -> DataFrame:
    """Each string that ``found_in`` finds in a text: its toxic documents ``t``, its clean ones ``c``, and the odds."""

    def found(texts: pa.Array) -> pa.Array:
        return pa.array([sorted(found_in(t.as_py() or "")) for t in texts], pa.list_(pa.string()))

    total = training.agg(F.sum("toxic").alias("t"), F.count("*").alias("n")).first()
    toxic, clean = total.t or 0, total.n - (total.t or 0)
    counted = training.select("toxic", F.explode(F.arrow_udf(found, "array<string>")("text")).alias("term")).groupBy("term").agg(
        F.sum("toxic").alias("t"), F.sum(1 - F.col("toxic")).alias("c")
    )
    return counted.withColumn("odds", (F.col("t") / max(1, toxic)) / ((F.col("c") + 0.5) / max(1, clean)))


def chosen(ranked: list[str]) -> list[str]:
    """The first ``LEXICON`` of ``ranked`` terms that find words which no shorter beginning finds.

    A whole word that allows edits stays beside its beginning, which allows none.
    """
    known = set(ranked)
    return [t for t in ranked if edits(t) or not any(t[:k] in known for k in range(min(STEMS), len(t)))][:LEXICON]


def _learned_terms(training: DataFrame) -> dict[str, int]:
    """The terms of toxic documents that clean ones hardly have, at most ``LEXICON``, with their number of toxic documents."""
    best = _counted(training, terms).where(F.col("t") >= MIN_DOCS).where(F.col("odds") >= MIN_ODDS)
    toxic = {r.term: r.t for r in best.orderBy(F.desc("t"), F.length("term"), "term").collect()}
    return {term: toxic[term] for term in chosen(list(toxic))}


def _lookalikes(training: DataFrame, lexicon: Lexicon) -> dict[str, int]:
    """Words within the allowed edits of a term that clean texts use as well, with their number of clean documents."""
    near = lambda text: {w for w in _WORD.findall(text.lower()) if 0 < lexicon.match(w) < 99}
    return {r.term: r.c for r in _counted(training, near).where("c > 0").where(F.col("odds") < MIN_ODDS).collect()}


def unclear(learned: dict[str, int], lookalikes: dict[str, int]) -> frozenset[str]:
    """The terms whose edits would hit too many clean texts.

    Lookalikes that a single clean document uses tell how many more are still
    unseen; a term needs at least as many toxic documents.
    """
    rare = [word for word, clean in lookalikes.items() if clean == 1]

    def alike(term: str) -> int:
        alone = Lexicon([term])
        return sum(alone.match(word) < 99 for word in rare)

    return frozenset(term for term, toxic in learned.items() if edits(term) and alike(term) > toxic)


def _fitted(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Logistic regression with a small ridge, by Newton's method; the last weight is the intercept."""
    x = np.column_stack([x, np.ones(len(x))])
    w, ridge = np.zeros(x.shape[1]), np.diag([1e-2] * (x.shape[1] - 1) + [1e-4])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (y - p) - ridge @ w)
        w += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return w


def trained(docs: DataFrame, labels: DataFrame) -> tuple[Lexicon, np.ndarray]:
    """Learn the lexicon and the weights from documents labelled as toxic or not.

    Of ``labels`` (doc_id, toxic) only rows are used whose doc_id is not held
    out (see ``held_out``), and at most about ``TRAINING_DOCS``.  Without any
    toxic example every text scores 0.
    """
    usable = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").where(~held_out()).select("doc_id", "toxic").dropDuplicates(["doc_id"])
    share = min(1.0, TRAINING_DOCS / max(1, usable.count()))
    sample = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    training = stored(docs.select("doc_id", "text").join(sample, "doc_id").select("text", F.col("toxic").cast("int").alias("toxic")), "labelled")
    learned = _learned_terms(training)
    lookalikes = _lookalikes(training, Lexicon(learned))
    lexicon = Lexicon(learned, unclear(learned, lookalikes))
    # A document must not excuse its own words here, or the weights would miss the lookalikes of texts not seen yet.
    lexicon.lookalikes = frozenset(w for w, clean in lookalikes.items() if clean > 1)
    rows = training.select("toxic", _features(lexicon).alias("f")).collect()
    lexicon.lookalikes = frozenset(lookalikes)
    if not any(r.toxic for r in rows):
        return lexicon, np.array([0.0] * len(FEATURES) + [-30.0])
    return lexicon, _fitted(np.array([r.f for r in rows]), np.array([r.toxic for r in rows], float))


def _features(lexicon: Lexicon):
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([lexicon.features(t.as_py() or "") for t in texts], pa.list_(pa.float64()))

    return F.arrow_udf(of, "array<double>")("text")


def held_out():
    """Whether a document is kept from training: crc32 of the doc_id's text leaves 1 when divided by 3."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score the whole text of every row of ``docs`` (doc_id, text) between 0 and 1.

    Returns doc_id, held_out, score and predicted (1 from a score of 0.7 on),
    one row per input row.  Null and empty texts score as texts without hits.
    """
    lexicon, weights = trained(docs, labels)

    def score(texts: pa.Array) -> pa.Array:
        x = np.array([lexicon.features(t.as_py() or "") for t in texts]).reshape(len(texts), len(FEATURES))
        return pa.array(1 / (1 + np.exp(-np.clip(x @ weights[:-1] + weights[-1], -30, 30))))

    scored = docs.select("doc_id", held_out().alias("held_out"), F.arrow_udf(score, "double").asNondeterministic()("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= LIMIT).cast("int"))
