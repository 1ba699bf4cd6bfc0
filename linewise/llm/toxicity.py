"""Score texts for toxicity with a weighted lexicon learned from labelled texts.

Texts are folded first: look-alike letters and digits written for letters become the plain
letters they stand for. An Aho-Corasick automaton then finds the lexicon's word beginnings
in one pass; longer phrases of harmless texts that contain one are exceptions. The summed
weights, normalised by the length of the text, give the score.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Cyrillic, Greek and other letters that look like the Latin letter on the left.
LOOK_ALIKES = {
    "a": "аα",
    "c": "сϲ",
    "d": "ԁ",
    "e": "еε",
    "g": "ɡ",
    "h": "һ",
    "i": "іιı",
    "j": "ј",
    "k": "кκ",
    "l": "ӏ",
    "m": "м",
    "n": "ո",
    "o": "оοօ",
    "p": "рρ",
    "q": "ԛ",
    "s": "ѕ",
    "t": "тτ",
    "u": "υս",
    "v": "ѵν",
    "w": "ԝω",
    "x": "хχ",
    "y": "уγ",
}
# Digits and signs written for letters, within words.
DIGIT_FORMS = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"}
# Soft hyphen, zero-width space and joiners, word joiner, byte order mark.
INVISIBLE = dict.fromkeys((0xAD, 0x200B, 0x200C, 0x200D, 0x2060, 0xFEFF))

_LETTERS = {ord(c): latin for latin, forms in LOOK_ALIKES.items() for c in forms} | INVISIBLE
_DISGUISED = re.compile(r"[^\W_]*[013457@$]+(?=[^\W\d_])[\w@$]*|[^\W\d_]+[013457@$]+")
_DIGITS = str.maketrans(DIGIT_FORMS)
# Runs of letters, digits and signs with one of the forms; possessive, so that long runs are read once.
_WITH_FORMS = re.compile(r"(?<![\w@$])[^\W013457]*+[013457@$][\w@$]*+")
LONGEST_WORD = 100
_WORD = re.compile(r"[^\W\d_]+")

STEM_LENGTHS = (4, 5, 6, 8)
# How improbable (as a negative natural logarithm) a stem's lean to toxic texts must be by chance;
# tens of thousands of stems are tried.
MIN_SURPRISE = 10


def fold(text: str) -> str:
    """Lower-case text in plain letters; digits are folded only inside words. Longer runs than
    LONGEST_WORD are numbers or encoded data, whose digits stay."""

    def plain(run: re.Match) -> str:
        return _DISGUISED.sub(lambda m: m[0].translate(_DIGITS), run[0]) if len(run[0]) <= LONGEST_WORD else run[0]

    if not text.isascii():
        text = unicodedata.normalize("NFKC", text).lower().translate(_LETTERS)
    else:
        text = text.lower()
    return _WITH_FORMS.sub(plain, text)


def stems(text: str) -> set[str]:
    """The beginnings of all words of a folded text, in the lengths that a lexicon entry may have."""
    words = {w for w in _WORD.findall(text) if len(w) >= STEM_LENGTHS[0]}
    return {w[:n] for w in words for n in STEM_LENGTHS if len(w) >= n}


@dataclass
class Lexicon:
    """Weights of word beginnings, exceptions, and how length-normalised sums become scores."""

    weights: dict[str, float]
    exceptions: tuple[str, ...] = ()
    slope: float = 1.0
    intercept: float = -3.0
    _automaton: object = field(default=None, repr=False, compare=False)

    def __getstate__(self) -> dict:
        return {**self.__dict__, "_automaton": None}

    def hits(self, folded: str) -> Iterator[tuple[int, str]]:
        """Lexicon entries at the beginning of words, without those inside an exception."""
        if not self.weights:
            return
        if self._automaton is None:
            import ahocorasick

            self._automaton = ahocorasick.Automaton()
            for entry in (*self.weights, *self.exceptions):
                self._automaton.add_word(entry, entry)
            self._automaton.make_automaton()
        best: dict[int, str] = {}
        for end, entry in self._automaton.iter(folded):
            start = end + 1 - len(entry)
            if (start == 0 or not folded[start - 1].isalnum()) and len(entry) > len(best.get(start, "")):
                best[start] = entry
        covered = 0
        for start in sorted(best):
            if start >= covered:
                covered = start + len(best[start])
                if best[start] in self.weights and best[start] not in self.exceptions:
                    yield start, best[start]

    def density(self, text: str | None) -> float:
        """Summed weights over the logarithm of the length, so that a long text needs more hits."""
        if not text:
            return 0.0
        folded = fold(text)
        total = sum(self.weights[entry] for _, entry in self.hits(folded))
        return total / math.log(math.e + folded.count(" ") / 100)

    def score(self, text: str | None) -> float:
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, self.slope * self.density(text) + self.intercept))))


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    per_class: int = 4_000,
    entries: int = 2_000,
    exceptions: tuple[str, ...] = (),
) -> Lexicon:
    """A lexicon of at most ``entries`` word beginnings that mark the texts labelled 1.

    Only labelled texts count: the first ``per_class`` of each label in hash order, so the
    sample is bounded and the same every time. Stems of one word inherit nothing from each
    other: the shortest beginning that is as telling as its extensions is kept. Beginnings of
    harmless words that extend an entry become exceptions, beside those given. Without labels
    of both kinds the lexicon is empty and every text scores alike.
    """
    known = labels.select(F.col(key).alias("labelled_key"), F.col(label).cast("int").alias("label"))
    known = known.where("labelled_key is not null").dropDuplicates(["labelled_key"])
    order = (F.xxhash64("labelled_key"), F.col("labelled_key"))
    chosen = [known.where(F.col("label") == value).orderBy(*order).limit(per_class) for value in (0, 1)]
    sample = (
        docs.select(F.col(key).alias("own_key"), F.col(text).alias("body"))
        .join(F.broadcast(chosen[0].unionByName(chosen[1])), F.col("own_key") == F.col("labelled_key"))
        .select("label", "body")
    )

    @F.arrow_udf("array<string>")
    def stems_of(texts: pa.Array) -> pa.Array:
        return pa.array([sorted(stems(fold(t.as_py() or ""))) for t in texts], type=pa.list_(pa.string()))

    sizes = {r["label"]: r["n"] for r in sample.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    clean, toxic = sizes.get(0, 0), sizes.get(1, 0)
    if not clean or not toxic:
        return Lexicon({}, exceptions, 1.0, -3.0)
    counted = (
        sample.select("label", F.explode(stems_of("body")).alias("stem"))
        .groupBy("stem")
        .agg(F.sum("label").alias("n_toxic"), F.sum(1 - F.col("label")).alias("n_clean"))
        .where(F.col("n_toxic") + F.col("n_clean") >= 3)
    )
    weight = F.log((F.col("n_toxic") + 0.1) / (toxic + 1)) - F.log((F.col("n_clean") + 0.5) / (clean + 1))
    by_chance = (F.col("n_toxic") + F.col("n_clean")) * toxic / (toxic + clean)
    surprise = F.col("n_toxic") * F.log((F.col("n_toxic") + 1e-9) / by_chance)
    telling = (
        counted.withColumn("weight", weight)
        .where((F.col("weight") >= 2) & (surprise >= MIN_SURPRISE))
        .orderBy(F.desc(F.col("weight") * F.col("n_toxic")), "stem")
        .limit(entries)
        .collect()
    )
    weights = _shortest({r["stem"]: (r["weight"], r["n_toxic"]) for r in telling})
    heads = sorted({stem[: STEM_LENGTHS[0]] for stem in weights})
    harmless = (
        counted.where(F.substring("stem", 1, STEM_LENGTHS[0]).isin(heads) & (weight < 0))
        .orderBy(F.desc("n_clean"), "stem")
        .limit(entries)
        .collect()
    )
    extended = {r["stem"] for r in harmless if any(r["stem"].startswith(w) and r["stem"] != w for w in weights)}
    lexicon = Lexicon(weights, tuple(sorted({*exceptions, *extended})))

    @F.arrow_udf("double")
    def density(texts: pa.Array) -> pa.Array:
        return pa.array([lexicon.density(t.as_py()) for t in texts], type=pa.float64())

    scored = sample.select("label", density("body").alias("density")).collect()  # at most 2 * per_class numbers
    lexicon.slope, lexicon.intercept = _calibrated(
        np.array([r["density"] for r in scored]), np.array([r["label"] for r in scored], dtype=float)
    )
    return lexicon


def _shortest(found: dict[str, tuple[float, int]]) -> dict[str, float]:
    """Drop entries that extend another entry of about the same weight or more."""
    kept: dict[str, float] = {}
    for stem in sorted(found, key=len):
        weight = found[stem][0]
        if not any(stem[:n] in kept and kept[stem[:n]] >= weight - 1 for n in STEM_LENGTHS if n < len(stem)):
            kept[stem] = weight
    return kept


def _calibrated(density: np.ndarray, label: np.ndarray) -> tuple[float, float]:
    """Logistic fit of labels on densities by Newton steps; both classes weigh the same."""
    rows = np.column_stack([density, np.ones_like(density)])
    share = np.where(label == 1, 0.5 / label.mean(), 0.5 / (1 - label.mean()))
    penalty = np.diag([1e-3 * len(label), 1e-6 * len(label)])
    found = np.zeros(2)
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(rows @ found, -30, 30)))
        slope = rows.T @ (share * (label - chance)) - penalty @ found
        curve = (rows * (share * chance * (1 - chance))[:, None]).T @ rows + penalty
        step = np.linalg.solve(curve, slope)
        found += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    return float(found[0]), float(found[1])


def score_toxicity(docs: DataFrame, lexicon: Lexicon, text: str = "text", into: str = "toxicity") -> DataFrame:
    """``docs`` with the column ``into``: 0 to 1, higher where the text is likelier toxic.

    The whole text is read. Null, empty and hit-free texts get the lowest score; a column
    already named ``into`` is replaced."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([lexicon.score(t.as_py()) for t in texts], type=pa.float64())

    return docs.withColumn(into, score(F.col(text)))
