"""Toxicity scores that see through disguised spelling.

Disguised words (``1d10t``, ``s t u p i d``, ``moooron``) are treated as the
output of a noisy channel.  Each span of text that looks disguised becomes a
lattice of the characters it may stand for, and a Viterbi search takes the
path that a character language model of the corpus finds likeliest.  A
logistic model then scores the words of the restored text.

Three jobs: count character trigrams over every document; learn the model
from labelled documents; score every document.  The labelled documents used
are bounded by ``MAX_LABELLED`` and the model by ``MAX_FEATURES``.  The language
model has an exact count for each distinct trigram, so it grows with the
variety of characters in the corpus.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.common import few_at_a_time, stored, without

# Distinct trigrams that a task counts before it hands them on.
MAX_HELD = 1 << 20
MAX_LABELLED = 20_000
MAX_FEATURES = 4_096
# Lengths of the word beginnings that serve as features beside whole words.
PREFIXES = (3, 4, 5, 6, 7)

# Letters that digits and symbols commonly stand for.
LOOKALIKES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b",
    "9": "g", "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e",
}
SEPARATORS = " .-_*~"
# Log-probabilities of the channel: a letter was replaced, repeated or set apart.
REPLACED, REPEATED, APART, NEW_WORD = -1.0, -0.5, -0.1, -2.0
# A look-alike stands for itself: it ends a word, or sets letters apart.
KEPT = -6.0

WORD = re.compile(r"[^\W\d_]+")
_SIGN = r"[0-9@$!|+(€]"
DISGUISED = re.compile(
    # a letter look-alike in front of a letter
    rf"(?<![\w@$!|+(€])(?=[^\W\d_]*{_SIGN}+[^\W\d_])[\w@$!|+(€]{{3,}}"
    # single characters set apart
    rf"|(?<!\w)[^\W_](?:[{re.escape(SEPARATORS)}][\w@$!|+(€]){{3,}}(?!\w)"
)
TRIPLED = re.compile(r"([^\W\d_])\1\1")
LONG_RUN = re.compile(r"(.)\1{3,}", re.S)
# What may stand between the letters of one word.  Ordinary short words would spell
# shorter features than these, so such features have all their letters apart.
GAP = r"[\W_]*"
APART_ALL = r"[\W_]+"
SHORTEST = 4
# A word of letters alone, with stops that stand for no letter.
PLAIN = re.compile(r"([^\W\d_]+)[.,;:?\"'»…]*")
DOUBLED = re.compile(r"(.)\1+")
# Distinct words whose findings a task remembers.
REMEMBERED = 200_000


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each character code: itself if a letter, else a space."""
    codes = np.arange(0x110000)
    return np.where([chr(c).isalpha() for c in range(0x110000)], codes, 32)


SEPARATOR, SIGN, LETTER = 1, 2, 4


@lru_cache(maxsize=1)
def _kinds() -> np.ndarray:
    """What each 16-bit character code may be; the last one stands for all above."""
    kinds = np.array([LETTER if WORD.match(chr(c)) else 0 for c in range(1 << 16)], np.uint8)
    kinds[[ord(c) for c in SEPARATORS]] |= SEPARATOR
    kinds[[ord(c) for c in LOOKALIKES]] |= SIGN
    kinds[-1] = LETTER
    return kinds


def look(text: str) -> tuple[set[str], bool, bool]:
    """The plain words of a text, and whether it may have disguised or stretched ones.

    A disguised span has a look-alike in front of a letter, or three separators
    with one character between each; a stretched word has a letter three times
    in a row.  Few texts do, so this quick look spares most the search for spans.
    """
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    kinds = _kinds()[np.minimum(codes, 0xFFFF)]
    letter = (kinds & LETTER).astype(bool)
    if (codes >= 0xFFFF).any():
        words = set(WORD.findall(text))
    else:
        spaced = np.where(letter, codes, np.uint32(32)).tobytes()
        words = set(spaced.decode("utf-32-le", "surrogatepass").split())
    replaced = (kinds[:-1] & SIGN).astype(bool) & letter[1:]
    apart = kinds[:-4] & kinds[2:-2] & kinds[4:] & SEPARATOR
    same = codes[1:] == codes[:-1]
    stretched = same[1:] & same[:-1] & letter[2:]
    return words, bool(replaced.any() or apart.any()), bool(stretched.any())


def _gram(a, b, c):
    """Number of the trigram abc, 21 bits a character; 0 stands for "any"."""
    return a << 42 | b << 21 | c


@dataclass(frozen=True)
class Characters:
    """How often each trigram occurs, and each of its shorter contexts."""

    grams: np.ndarray
    counts: np.ndarray
    # Log-probabilities that were asked for before.
    known: dict[str, float] = field(default_factory=dict, compare=False, repr=False)

    def count(self, a: int, b: int, c: int) -> int:
        gram = _gram(a, b, c)
        at = int(self.grams.searchsorted(gram))
        return int(self.counts[at]) if at < len(self.grams) and self.grams[at] == gram else 0


def _count_characters(batches):
    """Counts of the trigrams in a task's texts."""
    held = pd.Series(dtype="int64")
    texts = (batch["text"].iloc[i : i + 100] for batch in batches for i in range(0, len(batch), 100))
    for some in texts:
        text = " ".join(["", *some.dropna(), ""]).lower()
        codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        for lo in range(0, len(codes), 1 << 20):
            part = _letters()[codes[lo : lo + (1 << 20) + 2]]
            part = part[np.r_[True, (part[1:] != 32) | (part[:-1] != 32)]]
            found = pd.Series(_gram(part[:-2], part[1:-1], part[2:])).value_counts(sort=False)
            held = held.add(found, fill_value=0).astype("int64")
            if len(held) > MAX_HELD:
                yield pd.DataFrame({"gram": held.index.astype("int64"), "n": held.to_numpy()})
                held = held.iloc[:0]
    yield pd.DataFrame({"gram": held.index.astype("int64"), "n": held.to_numpy()})


def character_model(docs: DataFrame, text: str = "text") -> Characters:
    """Exact trigram counts over every text."""
    counted = (
        docs.select(F.col(text).alias("text"))
        .mapInPandas(_count_characters, "gram long, n long")
        .groupBy("gram")
        .agg(F.sum("n").alias("n"))
        .toPandas()
    )
    gram, n = counted["gram"].to_numpy("int64"), counted["n"].to_numpy("int64")
    c, bc, ab = gram & 0x1FFFFF, gram & ((1 << 42) - 1), gram >> 21 << 21
    total = pd.Series(np.tile(n, 4)).groupby(np.concatenate([gram, ab, bc, c])).sum()
    return Characters(total.index.to_numpy("int64"), total.to_numpy("int64"))


def _log_probability(model: Characters, letters: str) -> float:
    """log P(c | ab) of three letters abc, backed by P(c | b)."""
    found = model.known.get(letters)
    if found is None:
        a, b, c = map(ord, letters)
        three = model.count(a, b, c) / (model.count(a, b, 0) + 1)
        two = model.count(0, b, c) / (model.count(0, 0, b) + 1)
        found = math.log(min(1.0, 0.8 * three + 0.2 * two) + 1e-7)
        if len(model.known) < REMEMBERED:
            model.known[letters] = found
    return found


def restore(model: Characters, span: str) -> str:
    """The likeliest plain text behind a disguised span (lower case).

    Every state is the last two characters of a path; the best path into each
    state is kept.
    """
    paths = {"  ": (0.0, "")}
    before = ""
    # No word has a letter four times in a row, so longer runs say no more.
    for char in LONG_RUN.sub(r"\1\1\1", span):
        if char in LOOKALIKES:
            choices = [(x, REPLACED) for x in LOOKALIKES[char]] + [(" ", KEPT)]
            if not char.isalnum():
                choices.append(("", KEPT))
        elif not WORD.match(char):
            choices = [("", APART), (" ", NEW_WORD)]
        else:
            choices = [(char, 0.0)]
        if char == before:
            choices.append(("", REPEATED))
        before = char
        following: dict[str, tuple[float, str]] = {}
        for state, (score, plain) in paths.items():
            for emitted, cost in choices:
                new, reached = score + cost, state
                if emitted:
                    new += _log_probability(model, state + emitted)
                    reached = state[1] + emitted
                if reached not in following or new > following[reached][0]:
                    following[reached] = (new, plain + emitted)
        paths = following
    ends = (
        (score + _log_probability(model, state + " "), plain)
        for state, (score, plain) in paths.items()
    )
    return max(ends)[1]


class Restorer:
    """Finds the words of a text, those behind disguised spans included."""

    def __init__(self, model: Characters):
        self.restored = lru_cache(maxsize=20_000)(lambda span: restore(model, span))

    def words(self, text: str | None) -> set[str]:
        text = (text or "").lower()
        words, disguised, stretched = look(text)
        spans = {m.group() for m in DISGUISED.finditer(text)} if disguised else set()
        if stretched:
            spans.update(w for w in words if TRIPLED.search(w))
        for span in spans:
            words.update(self.restored(span).split())
        return words


def features(words: set[str]) -> set[str]:
    """The words themselves, and their beginnings as ``abcd~``."""
    return words.union(*({f"{w[:n]}~" for w in words if len(w) >= n} for n in PREFIXES))


class Telling:
    """Picks those of a set of words' features that are among a few known ones."""

    def __init__(self, known: Iterable[str]):
        self.known = frozenset(known)
        self.beginnings = {
            n: frozenset(f[:-1] for f in self.known if f[-1] == "~" and len(f) == n + 1)
            for n in sorted(PREFIXES, reverse=True)
        }

    def features(self, words: set[str]) -> set[str]:
        found = words & self.known
        for n, telling in self.beginnings.items():
            # Longer words were cut down to the beginnings looked at before.
            words = {w[:n] for w in words}
            found |= {f"{w}~" for w in words & telling}
        return found


def disguises(known: Iterable[str], begun: bool = False) -> re.Pattern[str] | None:
    """A pattern of all spans that may stand for a word with one of these features.

    Each letter may be replaced, repeated and set apart, in any mixture.  With
    ``begun``, it finds instead where a text's end may begin such a span.
    """
    apart: dict = {}
    spelled: dict = {}
    together: dict = {}
    for feature in known:
        word = feature.rstrip("~")
        for tree in (apart,) if len(word) >= SHORTEST else (together, spelled):
            for letter, _ in groupby(word):
                tree = tree.setdefault(letter, {})
            tree[""] = {}

    def following(node: dict, between: str, gap: str) -> str:
        ways = []
        for letter, rest in sorted(node.items()):
            signs = {c for c, plain in LOOKALIKES.items() if letter and letter in plain}
            # A sign that may be the next letter too must not count as a repetition.
            unclear = {x: n for x, n in rest.items() if x and any(x in LOOKALIKES[c] for c in signs)}
            clear = {x: n for x, n in rest.items() if x not in unclear}
            one = f"[{re.escape(letter + ''.join(sorted(signs)))}]"
            for part, again in ((unclear, re.escape(letter)), (clear, one)):
                if letter and part:
                    ways.append(f"(?>{one}(?:{gap}{again})*){following(part, gap, gap)}")
        if not ways:
            return ""
        return f"(?:{between}(?:{'|'.join(ways)})){'?' if '' in node or (begun and between) else ''}"

    trees = [(apart, GAP), (spelled, APART_ALL), *([] if begun else [(together, "")])]
    starts = [following(tree, "", gap) for tree, gap in trees if tree]
    if not starts:
        return None
    found = f"(?:{'|'.join(starts)})"
    end = rf"(?={found}[\W_]*\Z)" if begun else rf"{found}[\w@$!|+(€]*"
    return re.compile(rf"(?<![^\W\d_]){end}")


class Spotter:
    """Finds the telling features of texts, those behind disguises included.

    Words between white space are looked at once and remembered, with the places
    where a disguised word may begin that goes on in the next ones.
    """

    def __init__(self, model: ToxicityModel):
        self.telling = Telling(model.weights)
        self.pattern = disguises(model.weights)
        self.begun = disguises(model.weights, begun=True)
        self.restored = lru_cache(maxsize=20_000)(lambda span: restore(model.characters, span))
        # Telling words with each letter once, and what they may begin with before a gap.
        words = {f.rstrip("~") for f in model.weights}
        self.stems = {DOUBLED.sub(r"\1", w) for w in words}
        self.lengths = sorted({len(w) for w in self.stems})
        self.openings = {w[:1] for w in words} | {
            stem[:n] for w in words if len(w) >= SHORTEST
            for stem in [DOUBLED.sub(r"\1", w)] for n in range(1, len(stem) + 1)}
        self.features_of: dict[str, set[str]] = {}
        self.begins_in: dict[str, list[int]] = {}

    def _restored_words(self, spans: set[str]) -> set[str]:
        return {w for span in spans for w in WORD.findall(self.restored(span))}

    def _learn(self, new: set[str]) -> None:
        nothing: set[str] = set()
        for part in new:
            plain = PLAIN.fullmatch(part)
            if plain:
                # Words of letters alone are disguised only by repetition: look-ups tell.
                stem = DOUBLED.sub(r"\1", plain[1])
                begins = [0] if stem in self.openings else []
                near = any(stem[:n] in self.stems for n in self.lengths)
                search = stem != plain[1]
            else:
                begins = [m.start() for m in self.begun.finditer(part)] if self.begun else []
                near = search = True
            found = nothing
            if near:
                words = set(WORD.findall(part))
                if search and self.pattern:
                    words |= self._restored_words({m.group() for m in self.pattern.finditer(part)})
                found = self.telling.features(words) or nothing
            self.features_of[part] = found
            if begins:
                self.begins_in[part] = begins

    def features(self, text: str | None) -> set[str]:
        # No word has a letter four times in a row, so longer runs say no more.
        parts = LONG_RUN.sub(r"\1\1\1", (text or "").lower()).split()
        distinct = set(parts)
        new = distinct.difference(self.features_of)
        if len(self.features_of) + len(new) > REMEMBERED:
            self.features_of, self.begins_in, new = {}, {}, distinct
        self._learn(new)
        found = set().union(*map(self.features_of.__getitem__, distinct))
        if not distinct.isdisjoint(self.begins_in):
            line = " ".join(parts)
            spans, at = set(), 0
            for part in parts:
                end = at + len(part)
                for begin in self.begins_in.get(part, ()):
                    span = self.pattern.match(line, at + begin)
                    if span and span.end() > end:
                        spans.add(span.group())
                at = end + 1
            if spans:
                found |= self.telling.features(self._restored_words(spans))
        return found


@dataclass(frozen=True)
class ToxicityModel:
    """What scoring needs: the character counts, feature weights and intercept."""

    characters: Characters
    weights: dict[str, float]
    intercept: float


def _fit(rows: list[list[int]], labels: np.ndarray, n_features: int) -> tuple[np.ndarray, float]:
    """Logistic regression on sets of features, by accelerated gradient steps."""
    owner = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    feature = np.concatenate([*map(np.asarray, rows), []]).astype(np.int64)
    weights = momentum = np.zeros(n_features + 1)
    widest = 1 + max(map(len, rows), default=0)
    step = 4.0 / widest
    for i in range(600):
        margin = momentum[-1] + np.bincount(owner, momentum[feature], len(rows))
        error = 1 / (1 + np.exp(-margin)) - labels
        slope = np.append(np.bincount(feature, error[owner], n_features), error.sum())
        slope = slope / max(1, len(rows)) + 1e-5 * np.append(momentum[:-1], 0)
        following = momentum - step * slope
        momentum = following + i / (i + 3) * (following - weights)
        weights = following
    return weights[:-1], float(weights[-1])


def train(
    docs: DataFrame,
    labels: DataFrame,
    characters: Characters,
    key: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    max_labelled: int = MAX_LABELLED,
) -> ToxicityModel:
    """Learn which words mark a toxic document.

    ``labels`` has 0 or 1 per key; rows with a NULL are ignored and a key
    labelled both ways counts as 1.  Of more than ``max_labelled`` keys, those
    with the smallest hashes are used.  Without any labelled text, every
    document scores 0.
    """
    spark = docs.sparkSession
    chosen = (
        labels.where(F.col(key).isNotNull() & F.col(label).isNotNull())
        .groupBy(F.col(key).alias("key"))
        .agg(F.max(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("key"), "key")
        .limit(max_labelled)
    )
    shared = spark.sparkContext.broadcast(characters)

    def find(batches):
        restorer = Restorer(shared.value)
        for batch in batches:
            # A text has many more features than words, so few texts are held at once.
            for lo in range(0, len(batch), 100):
                some = batch.iloc[lo : lo + 100]
                found = [sorted(features(restorer.words(t))) for t in some["text"]]
                yield pd.DataFrame({"label": some["label"], "features": found})

    labelled = stored(
        docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
        .join(F.broadcast(chosen), "key")
        .select("label", "text")
        .mapInPandas(find, "label int, features array<string>")
        .withColumn("row", F.monotonically_increasing_id()),
        "labelled-features",
    )
    outcomes = labelled.select("row", "label").toPandas()
    n, toxic = len(outcomes), int(outcomes["label"].sum())
    if not 0 < toxic < n:
        return ToxicityModel(characters, {}, -30.0 if toxic == 0 else 30.0)

    # How surprising a feature's share of toxic documents is (log-likelihood
    # ratio); it must stand out among all the features looked at.
    counts = labelled.select("label", F.explode("features").alias("feature")).groupBy("feature").agg(
        F.count("*").alias("n"), F.sum("label").alias("k")
    )
    rate = toxic / n
    term = "CASE WHEN {0} > 0 THEN {0} * ln({0} / (n * {1})) ELSE 0 END"
    surprise = F.expr(f"2 * ({term.format('k', rate)} + {term.format('(n - k)', 1 - rate)})")
    looked_at = counts.where("n > 1").count()
    selected = (
        counts.where((F.col("k") > F.col("n") * rate)
                     & (surprise > 2 * math.log(max(looked_at, 2))))
        .orderBy(surprise.desc(), "feature")
        .limit(max(1, MAX_FEATURES))
        .select("feature")
        .toPandas()["feature"]
    )
    number = {f: i for i, f in enumerate(selected)}
    known = spark.createDataFrame(list(number.items()), "feature string, number int")
    present = (
        labelled.select("row", F.explode("features").alias("feature"))
        .join(F.broadcast(known), "feature")
        .groupBy("row")
        .agg(F.collect_list("number").alias("numbers"))
        .toPandas()
        .set_index("row")["numbers"]
    )
    rows = [list(present.get(r, [])) for r in outcomes["row"]]
    weights, intercept = _fit(rows, outcomes["label"].to_numpy(float), len(number))
    return ToxicityModel(characters, dict(zip(selected, weights.tolist())), intercept)


def score(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on).

    Whole texts are scored; NULL and empty ones get the score of a text without
    any telling word.  Columns of these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def probability(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = shared.value
        spotter = Spotter(known)
        for texts in batches:
            margins = [
                known.intercept + math.fsum(known.weights[f] for f in spotter.features(t))
                for t in few_at_a_time(texts)
            ]
            yield pa.array(1 / (1 + np.exp(-np.clip(np.array(margins, float), -30, 30))), pa.float64())

    return without(docs, "score", "predicted").withColumn("score", probability(F.col(text))).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )
