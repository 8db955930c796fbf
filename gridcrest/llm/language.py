"""Language identification by kernel ridge regression with a string kernel.

The kernel is the blended-spectrum presence kernel: the number of distinct 1- to 4-byte n-grams that two texts share,
normalized so that self-similarity is 1. A text's set of n-grams is its spectrum. The Nyström method restricts the
solution to the span of a few landmark texts, so fitting only sums small matrices and the model size does not depend on
the corpus size.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import batched
from typing import NamedTuple

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import approx_count_distinct

from gridcrest.functions.literals import literals
from gridcrest.llm.arrays import (
    Batches,
    distinct,
    expand_counts,
    search_sorted,
    map_batches,
    runs,
    slice_batches,
)
from gridcrest.llm.corpus import Workspace

UNDETERMINED = "und"

_HAS_LETTER = r"text RLIKE r'\p{L}'"
_TEXTS_PER_PRODUCT = 32
_GRAMS_PER_PRODUCT = 1 << 14
_FITTING_TASKS = 12


class LanguageModel(NamedTuple):
    """A fitted classifier. ``weights`` has one row per n-gram in ``vocabulary`` and one column per language."""

    languages: list[str]
    vocabulary: np.ndarray
    weights: np.ndarray


def extract_ngrams(text: str) -> np.ndarray:
    """Return the distinct n-grams of the lower-cased text, padded to 32 bits with 0xFF, which UTF-8 never uses."""
    data = f" {text.lower()} ".encode() + b"\xff\xff\xff"
    four_grams = distinct(
        np.ndarray(len(data) - 3, ">u4", data, strides=1).astype(np.uint32)
    )
    return distinct(
        np.concatenate(
            [four_grams | padding for padding in (0, 0xFF, 0xFFFF, 0xFFFFFF)]
        )
    )


def _project(
    spectra: Sequence[np.ndarray],
    vocabulary: np.ndarray,
    get_rows: Callable[[np.ndarray], np.ndarray],
) -> np.ndarray:
    """Multiply the texts' L2-normalized presence vectors by a matrix with one row per vocabulary n-gram.

    For each small batch of texts, only the required rows are fetched through ``get_rows``, in chunks of bounded size.
    """
    products = []
    for batch in batched(spectra, _TEXTS_PER_PRODUCT):
        sizes = np.array([len(ngrams) for ngrams in batch])
        indices, in_vocabulary = search_sorted(vocabulary, np.concatenate(batch))
        rows = np.repeat(np.arange(len(batch)), sizes)[in_vocabulary]
        indices = indices[in_vocabulary]
        is_used = np.zeros(len(vocabulary), bool)
        is_used[indices] = True
        used_indices = np.flatnonzero(is_used)
        presence = np.zeros((len(batch), len(used_indices)), bool)
        presence[rows, np.cumsum(is_used)[indices] - 1] = True
        chunks = (
            slice(start, start + _GRAMS_PER_PRODUCT)
            for start in range(0, len(used_indices) + 1, _GRAMS_PER_PRODUCT)
        )
        total = sum(
            presence[:, chunk].astype(np.float32) @ get_rows(used_indices[chunk])
            for chunk in chunks
        )
        products.append(total / np.sqrt(sizes)[:, None])
    return np.concatenate(products)


class Landmarks:
    """A sparse presence matrix, stored as an inverted index from each n-gram to the landmark texts that contain it."""

    def __init__(self, spectra: Sequence[np.ndarray]):
        ngrams, sizes = np.concatenate(spectra), [len(ngrams) for ngrams in spectra]
        order = ngrams.argsort()
        self._holders = np.repeat(np.arange(len(spectra), dtype=np.int32), sizes)[order]
        self._firsts, self._counts = runs(ngrams[order])
        self.vocabulary = ngrams[order[self._firsts]]
        self.norms = np.sqrt(sizes)

    def _presence(self, indices: np.ndarray) -> np.ndarray:
        rows, offsets = expand_counts(self._counts[indices])
        presence = np.zeros((len(indices), len(self.norms)), np.float32)
        presence[rows, self._holders[self._firsts[indices][rows] + offsets]] = 1
        return presence

    def kernel(self, spectra: Sequence[np.ndarray]) -> np.ndarray:
        """Return the kernel matrix between the texts and the landmarks."""
        return _project(spectra, self.vocabulary, self._presence) / self.norms

    def fold(self, coefficients: np.ndarray) -> np.ndarray:
        """Return per-n-gram weights that compute ``kernel(texts) @ coefficients`` in one product instead of two."""
        sums = (
            np.add.reduceat(column[self._holders], self._firsts)
            for column in coefficients.T / self.norms
        )
        return np.column_stack([total.astype(np.float32) for total in sums])


def _accumulate_normal_equations(
    batches: Batches, landmark_spectra: Broadcast, languages: list[str]
) -> Iterator[dict]:
    """Yield one partition's partial sums of ``K'K`` and ``K'Y``, where Y is 1 for a text's language and -1 otherwise."""
    landmarks = Landmarks(landmark_spectra.value)
    total = np.zeros((len(landmarks.norms), len(landmarks.norms) + len(languages)))
    for batch in slice_batches(batches, "text"):
        kernel = landmarks.kernel(
            [extract_ngrams(text) for text in batch["text"].to_pylist()]
        )
        targets = [
            [1 if label == lang else -1 for lang in languages]
            for label in batch["lang"].to_pylist()
        ]
        total += kernel.T @ np.hstack([kernel, targets])
    yield {"sums": [total.tobytes()]}


def _sample_per_language(
    examples: DataFrame, text_counts: dict[str, int], texts_per_language: int
) -> DataFrame:
    """Sample and rank each language's distinct texts by smallest hash. Most rows are filtered out before the shuffle."""
    fractions = ", ".join(
        literals([lang, 1.25 * texts_per_language / max(count, 1)])
        for lang, count in text_counts.items()
    )
    hashed = examples.selectExpr(
        "*", f"pmod(xxhash64(text), {1 << 52}) / {1 << 52} AS draw"
    )
    sampled = hashed.filter(f"draw < map({fractions})[lang]").distinct()
    ranked = sampled.selectExpr(
        "lang",
        "text",
        "row_number() OVER (PARTITION BY lang ORDER BY draw, text) AS place",
    )
    return ranked.filter(f"place <= {texts_per_language}")


def fit(
    labelled: DataFrame,
    texts_per_language: int = 2000,
    landmarks: int = 384,
    ridge: float = 0.01,
) -> LanguageModel:
    """Train one-versus-rest classifiers on the ``text`` and ``lang`` columns.

    At most ``texts_per_language`` distinct texts per language are used, untruncated, and the ``landmarks`` are split
    evenly across languages. Both are sampled by text hash, so row order and duplicates do not affect the result. Rows
    with a null language or no letters are ignored; if no rows remain, the model has no languages.
    """
    examples = labelled.selectExpr("string(lang) AS lang", "string(text) AS text")
    examples = examples.filter(f"lang IS NOT NULL AND {_HAS_LETTER}")
    text_counts = dict(
        examples.groupBy("lang")
        .agg(approx_count_distinct("text"))
        .orderBy("lang")
        .take(landmarks + 1)
    )
    if len(text_counts) > landmarks:
        raise ValueError(f"There are more languages than the {landmarks} landmarks.")
    if not text_counts:
        return LanguageModel([], np.empty(0, np.uint32), np.empty((0, 0), np.float32))
    with Workspace() as workspace:
        sample = workspace.table(
            _sample_per_language(examples, text_counts, texts_per_language)
        )
        landmark_rows = sample.filter(
            f"place <= {landmarks // len(text_counts)}"
        ).collect()
        spectra = [extract_ngrams(row.text) for row in sorted(landmark_rows)]
        broadcast_spectra = labelled.sparkSession.sparkContext.broadcast(spectra)
        partial_sums = map_batches(
            sample.repartition(_FITTING_TASKS),
            _accumulate_normal_equations,
            "sums binary",
            broadcast_spectra,
            list(text_counts),
        )
        sums = sum(
            np.frombuffer(row.sums).reshape(len(spectra), -1)
            for row in partial_sums.collect()
        )
    basis = Landmarks(spectra)
    gram_matrix, moments = np.hsplit(sums, [len(spectra)])
    coefficients = np.linalg.lstsq(
        gram_matrix + ridge * basis.kernel(spectra), moments, rcond=1e-12
    )[0]
    return LanguageModel(list(text_counts), basis.vocabulary, basis.fold(coefficients))


def _classify_partition(batches: Batches, shared_model: Broadcast) -> Iterator[dict]:
    languages, vocabulary, weights = shared_model.value
    for batch in slice_batches(batches, "text"):
        has_text = batch["text"].is_valid().to_numpy(zero_copy_only=False)
        predictions = np.full(len(batch), UNDETERMINED, object)
        scores = np.zeros(len(batch))
        if languages and has_text.any():
            spectra = [
                extract_ngrams(text) for text in batch["text"].drop_null().to_pylist()
            ]
            outputs = _project(spectra, vocabulary, weights.__getitem__)
            predictions[has_text] = np.array(languages, object)[outputs.argmax(axis=1)]
            scores[has_text] = np.clip((outputs.max(axis=1) + 1) / 2, 0, 1).round(4)
        yield {"doc_id": batch["doc_id"], "lang_pred": predictions, "score": scores}


def predict(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` for every row, using only its full text and without a shuffle.

    The score is the highest classifier output, rescaled from -1..1 to 0..1; ties go to the first language in order. A
    text that is null or has no letters is ``und`` with score 0, as is every text if the model has no languages.
    Duplicate rows and null ids are preserved, and other columns are ignored. Empty input returns no rows.
    """
    texts = docs.selectExpr(
        "bigint(doc_id) AS doc_id", f"IF({_HAS_LETTER}, string(text), NULL) AS text"
    )
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))
    return map_batches(
        texts,
        _classify_partition,
        "doc_id bigint, lang_pred string, score double",
        broadcast_model,
    )
