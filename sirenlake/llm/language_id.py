"""Language identification with error-correcting output codes.

Every known language gets a codeword of bits.  One binary classifier per bit
reads hashed letter n-grams and predicts that bit; a text gets the language
whose codeword has the least loss against all the bits, so single bits may be
wrong.  Two codewords with nearly the same loss flag the text as ambiguous.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sirenlake.llm.common import with_own_columns
from sirenlake.session import read_table

UNKNOWN = "und"
FEATURES = 4096
# Labelled rows per language that the classifiers are fitted on, at most.
TRAINING_ROWS_PER_LANGUAGE = 600
MAX_BITS = 63
# The fit mostly ends after a few dozen steps.
MAX_STEPS = 500
AMBIGUOUS_BELOW = 0.6
# Mean loss against the nearest codeword above which a text may be in no known language; 1 is a text that says
# nothing.  Odd texts in a known language get there too, so its letters decide then.
FAR_ABOVE = 0.5
# The share of a language's texts that hold each of its letters, at least.
COMMON_LETTER = 0.05

# ASCII letters in lower case, bytes of non-ASCII characters as they are, all else a space.
_FOLD = np.array([b | 32 if chr(b).isalpha() else b if b >= 128 else 32 for b in range(256)], dtype=np.uint32)


def has_letter(text: str) -> bool:
    """Whether the text holds a letter of any script; signs such as a raised two are none."""
    return any(map(str.isalpha, text))


def ngram_features(text: str) -> np.ndarray:
    """Hashed counts of byte bigrams and trigrams of the whole text, square-rooted, of length 1."""
    data = _FOLD[np.frombuffer(f" {text} ".encode("utf-8", "replace"), dtype=np.uint8)]
    two = data[:-1] << np.uint32(8) | data[1:]
    three = two[:-1] << np.uint32(8) | data[2:]
    counts = np.zeros(FEATURES)
    for grams, factor in ((two, 2654435761), (three, 2246822519)):
        cells = (grams * np.uint32(factor)) >> np.uint32(32 - FEATURES.bit_length() + 1)
        counts += np.bincount(cells, minlength=FEATURES)
    counts = np.sqrt(counts)
    return (counts / max(np.linalg.norm(counts), 1e-9)).astype(np.float32)


def codewords(n: int) -> np.ndarray:
    """A +1/-1 codeword per language: every split in two for few languages, else random splits."""
    if n < 2:
        return np.ones((n, 1), dtype=np.float32)
    if 2 ** (n - 1) - 1 <= MAX_BITS:
        bits = np.array([[split >> i & 1 for split in range(1, 2 ** (n - 1))] for i in range(n)])
    else:
        width = max(MAX_BITS, 12 * n.bit_length())
        bits = np.random.default_rng(7).integers(0, 2, size=(n, width))
    return (2 * bits - 1).astype(np.float32)


@dataclass
class LanguageModel:
    """Fitted bit classifiers; ``languages`` is empty when nothing was labelled."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    # Letters of the known languages, in lower case.
    letters: frozenset = frozenset()

    def _is_foreign(self, text: str) -> bool:
        """Whether most letters of a text are none of the known languages'."""
        letters = [c for c in text.lower() if c.isalpha()]
        return 2 * sum(c not in self.letters for c in letters) > len(letters)

    def predict(self, text: str | None) -> tuple[str, float, bool, bool]:
        """(language, score from 0 to 1, ambiguous, far from every language).

        A text without a letter is ``und`` with score 0.
        """
        if not text or not self.languages or not has_letter(text):
            return UNKNOWN, 0.0, False, False
        margins = self.codes * (ngram_features(text) @ self.weights[:-1] + self.weights[-1])
        # Squared hinge loss of each bit against each codeword.
        losses = np.mean(np.maximum(0, 1 - margins) ** 2, axis=1)
        odds = np.exp(-8 * (losses - losses.min()))
        best = int(losses.argmin())
        score = float(odds[best] / odds.sum())
        far = bool(losses[best] > FAR_ABOVE) and self._is_foreign(text)
        return self.languages[best], score, score < AMBIGUOUS_BELOW, far


def fit_language_model(labelled: DataFrame, per_language: int = TRAINING_ROWS_PER_LANGUAGE) -> LanguageModel:
    """Fit on at most ``per_language`` rows of each ``lang`` in ``labelled`` (``doc_id, text, lang``).

    The sample is the rows with the smallest hash of ``doc_id``, found from ids
    alone, so that only sampled texts are read further.
    """
    rank = F.xxhash64(F.lit("sample"), F.col("doc_id"))
    usable = labelled.where("lang IS NOT NULL AND text IS NOT NULL").withColumn("rank", rank)
    # Ranking needs about twice the sample only: hashes are spread evenly, so each language's count says how far
    # they can be cut.  The least hash always stays, as rows that repeat one id share theirs.
    share = F.least(F.lit(1.0), (2.0 * per_language + 50) / F.count("*"))
    cuts = usable.groupBy("lang").agg(F.greatest(share * 2.0**64 - 2.0**63, F.min("rank").cast("double")).alias("cut"))
    order = Window.partitionBy("lang").orderBy("rank")
    limits = (
        usable.select("lang", "rank").join(F.broadcast(cuts), "lang").where(F.col("rank").cast("double") <= F.col("cut"))
        .withColumn("n", F.row_number().over(order)).where(F.col("n") <= per_language)
        .groupBy("lang").agg(F.max("rank").alias("limit"))
    )

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            keep = [i for i, text in enumerate(texts) if has_letter(text)]
            yield pa.RecordBatch.from_arrays([
                batch.column("lang").take(pa.array(keep, pa.int64())),
                pa.array([ngram_features(texts[i]).tobytes() for i in keep], pa.binary()),
                pa.array(["".join(filter(str.isalpha, set(texts[i].lower()))) for i in keep], pa.string()),
            ], names=["lang", "features", "letters"])

    sample = (
        usable.join(F.broadcast(limits), "lang").where(F.col("rank") <= F.col("limit")).select("lang", "text")
        .mapInArrow(features, "lang string, features binary, letters string")
    )
    # Rows that repeat a doc_id share its rank, so the bound is applied once more here.
    seen: Counter = Counter()
    letters: dict[str, Counter] = {}
    system = _BitSystem()
    for row in sample.toLocalIterator():
        if seen[row["lang"]] < per_language:
            seen[row["lang"]] += 1
            letters.setdefault(row["lang"], Counter()).update(row["letters"])
            system.add(row["lang"], np.frombuffer(row["features"], dtype=np.float32))
    languages = sorted(seen)
    # A letter that few texts of a language hold is no letter of it.
    common = frozenset(c for lang in languages for c, n in letters[lang].items() if n >= COMMON_LETTER * seen[lang])
    codes = codewords(len(languages))
    if not languages:
        return LanguageModel([], codes, np.zeros((FEATURES + 1, 1), dtype=np.float32))
    return LanguageModel(languages, codes, system.solve(languages, codes), common)


class _BitSystem:
    """Ridge regression of all bits, added up row by row: as large as the features, however many rows there are."""

    BLOCK = 512

    def __init__(self):
        self.products = np.zeros((FEATURES + 1, FEATURES + 1), dtype=np.float32)
        self.sums: dict[str, np.ndarray] = {}
        self.block = np.ones((self.BLOCK, FEATURES + 1), dtype=np.float32)
        self.held = self.rows = 0

    def add(self, lang: str, features: np.ndarray) -> None:
        row = self.block[self.held]
        row[:-1] = features
        self.sums.setdefault(lang, np.zeros(FEATURES + 1))
        self.sums[lang] += row
        self.held += 1
        self.rows += 1
        if self.held == self.BLOCK:
            self._add_block()

    def _add_block(self) -> None:
        rows = self.block[: self.held]
        for at in range(0, FEATURES + 1, self.BLOCK):
            self.products[at : at + self.BLOCK] += rows[:, at : at + self.BLOCK].T @ rows
        self.held = 0

    def solve(self, languages: list[str], codes: np.ndarray) -> np.ndarray:
        """A column of weights for each bit of ``codes``, which has a codeword per language.

        Conjugate gradients need no second matrix of this size, which the driver may not have room for.
        """
        self._add_block()
        # The ridge grows with very large samples, so that single precision suffices.
        self.products[np.diag_indices(FEATURES + 1)] += max(0.02, 1e-5 * self.rows)
        scale = self.products.diagonal()[:, None].astype(np.float64)
        left = np.stack([self.sums[lang] for lang in languages]).T @ codes
        weights = np.zeros_like(left)
        ahead = left / scale
        size = first = (left * ahead).sum(axis=0)
        for _ in range(MAX_STEPS):
            if (size <= 1e-9 * first).all():
                break
            change = self.products @ ahead.astype(np.float32)
            step = size / np.maximum((ahead * change).sum(axis=0), 1e-30)
            weights += step * ahead
            left -= step * change
            scaled = left / scale
            before, size = size, (left * scaled).sum(axis=0)
            ahead = scaled + size / np.maximum(before, 1e-30) * ahead
        return weights.astype(np.float32)


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score``, ``ambiguous`` and ``far``; only ``text`` is looked at.

    A null text, or one without a letter, is ``und`` with score 0.
    """
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.predict(text.as_py()) for text in batch.column(text_at)]
            names, scores, doubts, far = zip(*found, strict=True) if found else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(i) for i in range(batch.num_columns) if i not in dropped),
                 pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array(doubts, pa.bool_()), pa.array(far, pa.bool_())],
                names=[f.name for f in schema.fields])

    added = ["lang_pred", "score", "ambiguous", "far"]
    text_at = docs.columns.index("text")
    dropped = {i for i, name in enumerate(docs.columns) if name in added}
    kept = docs.drop(*added)
    schema = kept.withColumns({
        "lang_pred": F.lit(""), "score": F.lit(0.0), "ambiguous": F.lit(False), "far": F.lit(False)
    }).schema
    return docs.mapInArrow(predict, schema)


def _held_out(fold: int, folds: int):
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % folds == fold


def drop_unidentified(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` (``doc_id, text, lang``) whose text is in a known language, columns unchanged.

    Texts without a letter go, and those whose bits are far from every codeword and
    most of whose letters are none of the known languages'.
    Without any labelled text no language is known, and every row stays.
    """
    model = fit_language_model(docs.where(~_held_out(2, 4)))
    if not model.languages:
        return docs
    return with_own_columns(docs, lambda texts: predict_languages(texts, model).where((F.col("lang_pred") != UNKNOWN) & ~F.col("far")))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document; every fourth document is held out of training."""
    docs = read_table(spark, tables_dir, "documents")
    model = fit_language_model(docs.where(~_held_out(2, 4)))
    predicted = predict_languages(docs.select("doc_id", _held_out(2, 4).alias("held_out"), "text"), model)
    return predicted.drop("text")
