"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter maps to a random vector of +1 and -1 derived from its code point, so any script works without a lookup
table. A trigram *binds* its letters: their vectors are rotated by two, one and zero positions and multiplied
element-wise. A text's profile *bundles* (sums) its trigram vectors, and a language's prototype bundles the
profiles of its texts. A text is assigned to the prototype with the highest cosine similarity.

Trigrams are weighted by the square root of their frequency in the text, so one repeated word can't dominate a
profile. Profiles are integer-valued, so they don't depend on how the rows are partitioned.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, length, posexplode, struct

from haulsight.llm.arrays import (
    byte_lengths,
    map_to_tuples,
    slice_by_weight,
    find_run_boundaries,
)

DIMENSIONS = 2048
MAX_LANGUAGES = 1000
UNDETERMINED = "und"
# The cosine similarity of unrelated profiles has mean 0 and a standard deviation of about 1 / sqrt(dimensions).
MIN_SCORE = 0.05
# Texts of one or two words may score no better than chance, even against their own language.
MIN_DETECTION_CHARS = 20

_CHUNK_BYTES = 2**19
_CHUNK_TRIGRAMS = 2048
_CELLS_PER_WEIGHT = 16
_ROW_BITS = 8
_SPACE = ord(" ")
_PREDICTION_TYPE = "struct<lang_pred: string, score: double>"


@dataclass(frozen=True)
class LanguageProfiles:
    """Language classifier with one row of ``prototypes`` for each entry in ``languages``."""

    languages: tuple[str, ...]
    prototypes: np.ndarray

    @classmethod
    def learn(
        cls, documents: DataFrame, dimensions: int = DIMENSIONS
    ) -> "LanguageProfiles":
        """Train on the full ``text`` of every row with a non-null ``lang``. Rows are not deduplicated.

        Each task emits one partial sum per language. Raises ``ValueError`` for more than ``MAX_LANGUAGES`` languages.
        """
        if dimensions < 8 or dimensions % 8:
            raise ValueError("dimensions must be a positive multiple of 8")
        examples = documents.selectExpr("string(lang)", "string(text)").dropna()
        sum_partition = partial(_sum_prototypes, dimensions=dimensions)
        partial_sums = map_to_tuples(
            examples, sum_partition, "lang string, sums array<bigint>"
        )
        cells = (
            partial_sums.select("lang", posexplode("sums"))
            .groupBy("lang", "pos")
            .agg(F.sum("col").alias("value"))
        )
        return cls._from_cells(cells, dimensions)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageProfiles":
        cells = spark.read.parquet(path)
        return cls._from_cells(
            cells, cells.agg(F.max("pos") + 1).first()[0] or DIMENSIONS
        )

    @classmethod
    def _from_cells(cls, cells: DataFrame, dimensions: int) -> "LanguageProfiles":
        table = cells.limit(MAX_LANGUAGES * dimensions + 1).toArrow()
        if len(table) > MAX_LANGUAGES * dimensions:
            raise ValueError(f"there are more than {MAX_LANGUAGES} languages")
        table = table.sort_by([("lang", "ascending"), ("pos", "ascending")])
        return cls(
            tuple(table["lang"].unique().to_pylist()),
            table["value"].to_numpy().reshape(-1, dimensions),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the prototypes as Parquet to ``path``, which must not already exist."""
        rows, positions = np.indices(self.prototypes.shape).reshape(2, -1)
        languages = pa.array(self.languages, pa.string()).take(rows)
        cells = pa.table(
            {"lang": languages, "pos": positions, "value": self.prototypes.ravel()}
        )
        spark.createDataFrame(cells).write.parquet(path)

    def predict(self, text: Column | str) -> Column:
        """Return a struct of ``lang_pred`` and ``score``, the cosine similarity to its prototype, clipped to [0, 1].

        Ties resolve to the language that sorts first. Returns ``und`` with a score of 0 if the text is null or has
        no letters, or if the model has no languages.
        """
        labels = pa.array([*self.languages, UNDETERMINED], pa.string())
        unit_prototypes = _normalize_rows(self.prototypes)

        def predict_batch(texts: pa.Array) -> pa.Array:
            label_ids = np.full(len(texts), len(unit_prototypes))
            scores = np.zeros(len(texts))
            if len(unit_prototypes):
                for rows, trigrams in _iter_trigram_blocks(texts):
                    profiles = trigrams.bundle(
                        np.arange(rows.stop - rows.start), unit_prototypes.shape[1]
                    )
                    cosines = (_normalize_rows(profiles) @ unit_prototypes.T).round(9)
                    label_ids[rows] = np.where(
                        profiles.any(axis=1),
                        cosines.argmax(axis=1),
                        len(unit_prototypes),
                    )
                    scores[rows] = cosines.max(axis=1).clip(0, 1)
            return pa.StructArray.from_arrays(
                [labels.take(label_ids), pa.array(scores)], ["lang_pred", "score"]
            )

        # Mark as nondeterministic to prevent filter pushdown from evaluating the UDF twice.
        return arrow_udf(predict_batch, _PREDICTION_TYPE).asNondeterministic()(text)

    def keep_recognised(
        self,
        documents: DataFrame,
        languages: tuple[str, ...] | None = None,
        min_score: float = MIN_SCORE,
    ) -> DataFrame:
        """Filter to rows whose predicted language is in ``languages`` (default: all trained languages).

        Drops texts without letters, and texts of at least ``MIN_DETECTION_CHARS`` characters that score below
        ``min_score``, which by default excludes chance-level matches. Remaining rows are unchanged.
        """
        predictions = documents.select(
            struct("*").alias("row"), self.predict("text").alias("found")
        )
        is_allowed = col("found.lang_pred").isin(
            list(self.languages if languages is None else languages)
        )
        passes_score_check = (col("found.score") >= min_score) | (
            length("row.text") < MIN_DETECTION_CHARS
        )
        return predictions.filter(is_allowed & passes_score_check).select("row.*")


def letter_bits(code_point: int, dimensions: int) -> np.ndarray:
    """Return a letter's random vector as bits, encoding +1 as 0 and -1 as 1 so that XOR acts as multiplication."""
    digest = hashlib.shake_128(code_point.to_bytes(4, "big")).digest(dimensions // 8)
    return np.unpackbits(np.frombuffer(digest, np.uint8))


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)


def _encode_letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lowercase and encode the texts, padding each with spaces and collapsing runs of non-letters to one space.

    Returns the alphabet of code points (space first), the texts as indices into that alphabet, and the
    offset of each text's leading space. A text's trailing space is also the next text's leading space.
    """
    decoded = [
        (data or b"").decode(errors="replace")
        for data in texts.cast(pa.large_binary()).to_pylist()
    ]
    code_points = np.frombuffer(
        f" {' '.join(decoded)} ".encode("utf-32-le"), "<u4"
    ).astype(np.intp)
    distinct_points = np.flatnonzero(np.bincount(code_points))
    normalized = [
        ord(char.lower()[0]) if char.isalpha() else _SPACE
        for char in map(chr, distinct_points)
    ]
    alphabet, symbol_ids = np.unique(normalized, return_inverse=True)
    symbol_lookup = np.zeros(distinct_points[-1] + 1, np.min_scalar_type(len(alphabet)))
    symbol_lookup[distinct_points] = symbol_ids
    symbols = symbol_lookup.take(code_points)

    is_letter = symbols > 0
    keep_indices = np.flatnonzero(is_letter | np.append(True, is_letter[:-1]))
    offsets = np.cumsum([0, *(len(text) + 1 for text in decoded)])
    return (
        alphabet,
        symbols.take(keep_indices),
        np.searchsorted(keep_indices, offsets, "right") - 1,
    )


class _Trigrams(NamedTuple):
    """Distinct trigrams per text in a batch. ``codes`` is sorted and encodes the letters in base ``len(alphabet)``."""

    alphabet: np.ndarray
    codes: np.ndarray
    texts: np.ndarray
    weights: np.ndarray

    def bundle(self, text_to_bundle: np.ndarray, dimensions: int) -> np.ndarray:
        """Sum the text profiles in each bundle, as a matrix product of trigram weights and trigram vectors.

        Bundles are batched into one product only to the extent that they share trigrams, which is rare in
        scripts with large alphabets.
        """
        letter_vectors = np.stack(
            [
                letter_bits(code_point, dimensions)
                for code_point in self.alphabet.tolist()
            ]
        )
        first, second, third = (
            np.packbits(np.roll(letter_vectors, shift, axis=1), axis=1)
            for shift in (2, 1, 0)
        )
        byte_to_signs = 1 - 2 * np.unpackbits(
            np.arange(256, dtype=np.uint8)[:, None], axis=1
        ).astype(np.float32)
        base = len(self.alphabet)
        bundle_ids = text_to_bundle[self.texts]
        sums = np.zeros((text_to_bundle.max() + 1, dimensions))
        batch_size = max(
            1,
            _CELLS_PER_WEIGHT * len(self.codes) // len(find_run_boundaries(self.codes)),
        )
        for offset in range(0, len(sums), batch_size):
            indices = np.flatnonzero(bundle_ids // batch_size == offset // batch_size)
            batch_sums = sums[offset : offset + batch_size]
            all_bounds = find_run_boundaries(self.codes[indices])
            for start in range(0, len(all_bounds) - 1, _CHUNK_TRIGRAMS):
                bounds = all_bounds[start : start + _CHUNK_TRIGRAMS + 1]
                codes = self.codes[indices[bounds[:-1]]]
                entries = indices[bounds[0] : bounds[-1]]
                cells = (bundle_ids[entries] - offset) * len(codes) + np.repeat(
                    np.arange(len(codes)), np.diff(bounds)
                )
                weights = np.bincount(
                    cells, self.weights[entries], len(batch_sums) * len(codes)
                ).astype(np.float32)
                trigram_bits = (
                    first[codes // base**2]
                    ^ second[codes // base % base]
                    ^ third[codes % base]
                )
                batch_sums += weights.reshape(len(batch_sums), -1) @ byte_to_signs.take(
                    trigram_bits, axis=0
                ).reshape(len(codes), -1)
        return sums


def _iter_trigram_blocks(texts: pa.Array) -> Iterator[tuple[slice, _Trigrams]]:
    for rows in slice_by_weight(byte_lengths(texts), _CHUNK_BYTES, 2**_ROW_BITS):
        alphabet, symbols, offsets = _encode_letters(texts[rows])
        base = len(alphabet)
        symbols = symbols.astype(
            np.uint32 if base**3 < 2 ** (32 - _ROW_BITS) else np.uint64
        )
        # Assign each trigram to the text containing its middle letter, and drop trigrams centered on a space.
        text_ids = np.repeat(
            np.arange(len(offsets) - 1, dtype=symbols.dtype), np.diff(offsets)
        )[1:]
        codes = (symbols[:-2] * base + symbols[1:-1]) * base + symbols[2:]
        entries = np.sort((codes << _ROW_BITS | text_ids)[symbols[1:-1] > 0])
        bounds = find_run_boundaries(entries)
        entries = entries[bounds[:-1]]
        yield rows, _Trigrams(
            alphabet,
            entries >> _ROW_BITS,
            entries % 2**_ROW_BITS,
            np.sqrt(np.diff(bounds)).round(),
        )


def _sum_prototypes(batches, dimensions: int) -> Iterator[tuple[str, np.ndarray]]:
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        for rows, trigrams in _iter_trigram_blocks(batch["text"]):
            labels = batch["lang"][rows].dictionary_encode()
            partial_sums = trigrams.bundle(labels.indices.to_numpy(), dimensions)
            for lang, partial_sum in zip(
                labels.dictionary.to_pylist(), partial_sums.astype(np.int64)
            ):
                sums[lang] = sums.get(lang, 0) + partial_sum
    yield from sums.items()
