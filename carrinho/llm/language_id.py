"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. Three letters in a row are
bound into one vector: the first one's rotated by two places, times the second
one's rotated by one, times the third one's. The sum of these vectors over a
text is its profile; the sum of the profiles of a language's texts, each of
length 1, is that of the language. A text has the language whose profile it
forms the smallest angle with.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DoubleType, FloatType, StringType, StructField, StructType

from carrinho.llm.batches import slices

DIMENSIONS = 1024
UNKNOWN = "und"
_LETTERS = 128  # letters beyond the Latin ones share vectors by code point; 0 stands for whatever parts words
_TOGETHER = 2048
_SLICE_BYTES = 2 << 20
_SURE_LENGTH = 100  # characters from which on a score can be relied on


def _letter_numbers() -> np.ndarray:
    """The number of the vector of each code point; upper and lower case share one, and what is no letter has 0."""
    numbers = np.zeros(0x110000, np.uint8)
    for code in range(0x110000):
        c = chr(code)
        if c.isalpha():
            numbers[code] = 1 + ord(c.lower()[0]) % (_LETTERS - 1)
    return numbers


class Profiler:
    """Turns texts into profiles."""

    def __init__(self, dimensions: int = DIMENSIONS):
        letters = np.random.default_rng(20).choice(np.array([-1, 1], np.int8), (_LETTERS, dimensions))
        self._first, self._second, self._third = np.roll(letters, 2, 1), np.roll(letters, 1, 1), letters
        self._numbers = _letter_numbers()
        self.dimensions = dimensions

    def _triples(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(text, triple) for every three characters in a row with a letter in the middle."""
        codes = np.frombuffer("".join(f" {t}  " for t in texts).encode("utf-32-le", "surrogatepass"), np.uint32)
        n = self._numbers[codes].astype(np.int32)
        row = np.repeat(np.arange(len(texts)), [len(t) + 3 for t in texts])[:-2]
        inside = n[1:-1] > 0
        return row[inside], ((n[:-2] * _LETTERS + n[1:-1]) * _LETTERS + n[2:])[inside]

    def profiles(self, texts: list[str]) -> np.ndarray:
        """A profile of length 1 for each text; zeros for a text without letters."""
        row, triple = self._triples(texts)
        found = np.zeros((len(texts), self.dimensions), np.float32)
        present = np.flatnonzero(np.bincount(triple, minlength=1))
        column = np.searchsorted(present, triple)
        order = np.argsort(column, kind="stable") if len(present) > _TOGETHER else slice(None)
        row, column = row[order], column[order]
        for at in range(0, len(present), _TOGETHER):
            some = present[at : at + _TOGETHER]
            low, high = (0, len(column)) if len(present) <= _TOGETHER else np.searchsorted(column, [at, at + _TOGETHER])
            counts = np.bincount(row[low:high] * len(some) + column[low:high] - at, minlength=len(texts) * len(some))
            bound = self._first[some // _LETTERS**2] * self._second[some // _LETTERS % _LETTERS] * self._third[some % _LETTERS]
            found += counts.reshape(len(texts), len(some)).astype(np.float32) @ bound.astype(np.float32)
        size = np.linalg.norm(found, axis=1, keepdims=True)
        return found / np.where(size > 0, size, 1)


@dataclass
class LanguageProfiles:
    languages: list[str]
    profiles: np.ndarray  # one row of length 1 for each language


def _texts(batch: pa.RecordBatch, text: str) -> list[str]:
    return [t or "" for t in batch.column(text).to_pylist()]


def learn_languages(docs: DataFrame, lang: str = "lang", text: str = "text") -> LanguageProfiles:
    """The profile of every non-null value of ``lang`` over all its texts.

    Each task adds up its own texts; only those sums, one per language, are
    shuffled and brought to the driver.
    """
    schema = StructType([StructField("lang", StringType()), StructField("profile", ArrayType(FloatType()))])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        profiler, sums = Profiler(), {}
        for batch in slices(batches, text, _SLICE_BYTES):
            found = profiler.profiles(_texts(batch, text))
            names = np.array(batch.column("lang").to_pylist(), object)
            for name in set(names.tolist()):
                sums[name] = sums.get(name, 0) + found[names == name].sum(0, dtype=np.float64)
        if sums:
            rows = pa.array([v.astype(np.float32) for v in sums.values()], pa.list_(pa.float32()))
            yield pa.record_batch([pa.array(list(sums), pa.string()), rows], names=schema.names)

    rows = docs.where(F.col(lang).isNotNull()).select(F.col(lang).cast("string").alias("lang"), text)
    sums = rows.mapInArrow(add_up, schema).select("lang", F.posexplode("profile")).groupBy("lang", "pos").agg(F.sum("col").alias("sum"))
    table = sums.orderBy("lang", "pos").toPandas()
    languages = sorted(table["lang"].unique().tolist())
    profiles = table["sum"].to_numpy(np.float64).reshape(len(languages), DIMENSIONS)
    size = np.linalg.norm(profiles, axis=1, keepdims=True)
    return LanguageProfiles(languages, (profiles / np.where(size > 0, size, 1)).astype(np.float32))


def identify_languages(
    docs: DataFrame, known: LanguageProfiles, keep: list[str] | None = None, text: str = "text", min_score: float | None = None
) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (the cosine, at least 0) to the columns ``keep`` of every document.

    A text that is null or has no letter is ``und`` with score 0, as is every
    text if no language is known. Of languages at the same angle, the first by
    name is taken. With ``min_score``, only documents that have a language and
    reach that score are returned, as they came. Short texts score low in their
    own language too, so below 100 characters the limit falls with the length.
    """
    extra = [StructField("lang_pred", StringType()), StructField("score", DoubleType())] if min_score is None else []
    keep = [c for c in (docs.columns if keep is None else keep) if c not in {field.name for field in extra}]
    schema = StructType([*[docs.schema[c] for c in keep], *extra])

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        profiler = Profiler()
        names = np.array([*known.languages, UNKNOWN], object)
        for batch in slices(batches, text, _SLICE_BYTES):
            found = profiler.profiles(_texts(batch, text))
            angles = found @ known.profiles.T if known.languages else np.zeros((len(found), 1), np.float32)
            best = angles.argmax(1)
            score = np.clip(angles[np.arange(len(best)), best].astype(float), 0, 1)
            best[~found.any(1)] = len(names) - 1
            columns = [batch.column(c) for c in keep]
            if min_score is None:
                yield pa.record_batch([*columns, pa.array(names[best], pa.string()), pa.array(score)], names=schema.names)
            else:
                lengths = np.array([len(t) for t in _texts(batch, text)])
                limit = min_score * np.minimum(lengths / _SURE_LENGTH, 1)
                good = pa.array((names[best] != UNKNOWN) & (score >= limit))
                yield pa.record_batch(columns, names=schema.names).filter(good)

    return docs.select(*dict.fromkeys([*keep, text])).mapInArrow(identify, schema)


def in_fold(id: str, fold: int, folds: int = 3) -> Column:
    """Whether a document belongs to one of the folds that the checksum of its id deals out."""
    return F.coalesce(F.crc32(F.col(id).cast("string").cast("binary")) % folds == fold, F.lit(False))


def keep_known_languages(docs: DataFrame, min_score: float = 0.3) -> DataFrame:
    """The documents in one of the corpus's languages, with all their columns.

    Texts score about 0.9 in their own language and 0.2 in others of the same script.
    """
    return identify_languages(docs, learn_languages(docs), min_score=min_score)


def language_id_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of the corpus; the rest is held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    known = learn_languages(docs.where(~in_fold("doc_id", 1)))
    return identify_languages(docs, known, ["doc_id"]).select(
        "doc_id", in_fold("doc_id", 1).alias("held_out"), "lang_pred", "score"
    )
