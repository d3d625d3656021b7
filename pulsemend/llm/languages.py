"""Language identification using rank-order profiles of character n-grams.

A profile lists the most frequent n-grams of a text or language in descending order of frequency.
The out-of-place distance from a text to a language is the sum of the rank differences of the
text's n-grams, with the maximum penalty for n-grams missing from the language profile. The
language with the smallest distance is predicted.
"""

from __future__ import annotations

import unicodedata
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulsemend.functions.values import column_named
from pulsemend.llm.arrays import ranges, run_starts
from pulsemend.llm.frames import (
    ROW_COLUMN,
    add_computed_columns,
    pack_columns,
    iter_slices,
    text_column,
)

UNDETERMINED = "und"

NgramCounts = tuple[np.ndarray, np.ndarray]

_MAX_NGRAM_LENGTH = 5
_SPACE_CODE_POINT = 32
# Exclusive upper bound on the code points of Unicode letters.
_LETTER_CODE_POINT_LIMIT = 0x34000
_CHUNK_CHARACTERS = 2**18
_MAX_BUFFERED_NGRAMS = 2**20
# Maximum number of profile rows (16 bytes each) sent to every task.
_MAX_RANKS = 2**22


def learn_profiles(
    documents: DataFrame, text: str = "text", language: str = "lang", size: int = 4000
) -> DataFrame:
    """Return the top ``size`` n-grams per language as ``language``, ``rank`` and ``gram``.

    N-grams are one to five lowercase characters of a space-padded word, identified by a 64-bit
    hash. All labelled texts are counted in full, including duplicate rows, and each task
    pre-aggregates its counts before the shuffle. Frequency ties are broken by ascending hash.
    A language whose texts contain no letters gets no profile.
    """
    counter = _NgramCounter()

    def count_partition_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer: dict[str, NgramCounts] = {}
        for batch in batches:
            for row_slice in iter_slices(batch["text"]):
                texts_by_language = defaultdict(list)
                for row in batch[row_slice].to_pylist():
                    texts_by_language[row["language"]].append(row["text"])
                for lang, texts in texts_by_language.items():
                    counts = counter.count(" ".join(texts))
                    buffer[lang] = (
                        _merge_counts(buffer[lang], counts)
                        if lang in buffer
                        else counts
                    )
                if (
                    sum(len(ngrams) for ngrams, _ in buffer.values())
                    > _MAX_BUFFERED_NGRAMS
                ):
                    yield from _flush_counts(buffer)
        yield from _flush_counts(buffer)

    labelled_df = documents.filter(column_named(language).isNotNull()).select(
        column_named(language).cast("string").alias("language"),
        text_column(text).alias("text"),
    )
    counts_df = labelled_df.mapInArrow(
        count_partition_ngrams, "language string, gram bigint, n bigint"
    )
    frequency_window = Window.partitionBy("language").orderBy(F.desc("n"), "gram")
    return (
        counts_df.groupBy("language", "gram")
        .agg(F.sum("n").alias("n"))
        .select("language", F.row_number().over(frequency_window).alias("rank"), "gram")
        .filter(F.col("rank") <= size)
    )


def identify_languages(
    documents: DataFrame, profiles: DataFrame, text: str = "text", size: int = 400
) -> DataFrame:
    """Add ``lang_pred``, the language predicted from the top ``size`` n-grams of the full text.

    Also adds ``score``, from 0 for disjoint profiles to 1 for identical ones. Ties are broken by
    ascending language name. Null texts and texts without letters get ``und`` and score 0, as do
    all texts if ``profiles`` is empty. No shuffle is needed, and duplicate rows get identical
    results. The profiles are sent to every task and are rejected above about four million rows.
    """
    classifier = _Classifier(profiles, size)
    return add_computed_columns(
        documents,
        text_column(text),
        classifier.predict,
        "lang_pred string, score double",
    )


def filter_by_language(
    documents: DataFrame,
    profiles: DataFrame,
    languages: Sequence[str] | None = None,
    min_score: float = 0.25,
    text: str = "text",
) -> DataFrame:
    """Keep documents classified as one of ``languages`` with a score of at least ``min_score``.

    By default every learned language is allowed, so only texts with no letters or no sufficiently
    close language are dropped. If ``profiles`` is empty, all texts containing letters are kept.
    """
    if profiles.isEmpty():
        return documents.filter(text_column(text).rlike(r"\p{L}"))
    predictions_df = identify_languages(
        pack_columns(documents, text=column_named(text)), profiles
    )
    prediction = F.col("lang_pred")
    is_allowed = (
        prediction != UNDETERMINED
        if languages is None
        else prediction.isin(list(languages))
    )
    return predictions_df.filter(is_allowed & (F.col("score") >= min_score)).select(
        f"{ROW_COLUMN}.*"
    )


class _NgramCounter:
    def __init__(self) -> None:
        self._folded = np.full(
            _LETTER_CODE_POINT_LIMIT + 1, _SPACE_CODE_POINT, np.uint32
        )
        for character in map(chr, range(_LETTER_CODE_POINT_LIMIT)):
            if unicodedata.category(character)[0] in "LM":
                self._folded[ord(character)] = ord(character.lower()[0])

    def count(self, text: str) -> NgramCounts:
        """Return the text's distinct n-gram hashes in ascending order, with their counts."""
        code_points = np.frombuffer(f" {text} ".encode("utf-32-le"), np.uint32)
        code_points = self._folded.take(code_points, mode="clip")
        in_word = code_points != _SPACE_CODE_POINT
        code_points = code_points[np.append(True, in_word[1:] | in_word[:-1])]
        counts = _count_chunk_ngrams(code_points)
        for start in range(_CHUNK_CHARACTERS, len(code_points), _CHUNK_CHARACTERS):
            counts = _merge_counts(counts, _count_chunk_ngrams(code_points[start:]))
        return counts


class _Classifier:
    """Nearest-profile classifier that stores all profiles in one index sorted by n-gram."""

    def __init__(self, profiles: DataFrame, size: int) -> None:
        entries = (
            profiles.select("language", "rank", "gram").limit(_MAX_RANKS + 1).toArrow()
        )
        if entries.num_rows > _MAX_RANKS:
            raise ValueError(
                f"the profiles have over {_MAX_RANKS} rows; learn smaller ones"
            )
        entries = entries.sort_by("gram")
        self._names = sorted(entries["language"].unique().to_pylist())
        index_by_language = {lang: index for index, lang in enumerate(self._names)}
        self._language = np.array(
            [index_by_language[lang] for lang in entries["language"].to_pylist()],
            np.int32,
        )
        self._grams = entries["gram"].to_numpy()
        self._ranks = entries["rank"].to_numpy()
        self._penalty = max(size, int(self._ranks.max(initial=0)))
        self._size, self._counter = size, _NgramCounter()

    def predict(self, texts: pa.Array) -> list[tuple[str, float]]:
        return [self._nearest(text) for text in texts.to_pylist()]

    def _nearest(self, text: str) -> tuple[str, float]:
        if not (self._names and any(map(str.isalpha, text))):
            return UNDETERMINED, 0.0
        ngrams, counts = self._counter.count(text)
        profile = ngrams[np.argsort(-counts, kind="stable")[: self._size]]
        starts = self._grams.searchsorted(profile, "left")
        match_counts = self._grams.searchsorted(profile, "right") - starts
        match_indices = ranges(starts, match_counts)
        text_ranks = np.repeat(np.arange(len(profile)) + 1, match_counts)

        # Start with the maximum penalty per n-gram and reduce it for languages that contain it.
        reductions = self._penalty - np.abs(self._ranks[match_indices] - text_ranks)
        max_distance = self._penalty * len(profile)
        distances = max_distance - np.bincount(
            self._language[match_indices], reductions, len(self._names)
        )
        return self._names[distances.argmin()], float(
            1 - distances.min() / max_distance
        )


def _count_chunk_ngrams(code_points: np.ndarray) -> NgramCounts:
    """Count the n-grams that start within the first ``_CHUNK_CHARACTERS`` characters."""
    code_points = code_points[: _CHUNK_CHARACTERS + _MAX_NGRAM_LENGTH - 1].astype(
        np.int64
    )
    in_word = code_points != _SPACE_CODE_POINT
    chunk = slice(_CHUNK_CHARACTERS)
    hashes = code_points
    is_valid = np.ones(len(code_points), bool)
    ngrams = [code_points[chunk][in_word[chunk]]]
    for length in range(2, _MAX_NGRAM_LENGTH + 1):
        hashes = (
            hashes[:-1] * (_LETTER_CODE_POINT_LIMIT + 3) + code_points[length - 1 :]
        ) & (2**63 - 1)
        is_valid = is_valid[:-1] & (in_word[length - 2 : -1] if length > 2 else True)
        ngrams.append(hashes[chunk][is_valid[chunk]])
    ngrams = np.sort(np.concatenate(ngrams))
    starts = run_starts(ngrams)
    return ngrams[starts], np.append(starts[1:], len(ngrams))[: len(starts)] - starts


def _merge_counts(left: NgramCounts, right: NgramCounts) -> NgramCounts:
    ngrams, counts = map(np.concatenate, zip(left, right))
    order = np.argsort(ngrams, kind="stable")
    starts = run_starts(ngrams[order])
    return ngrams[order[starts]], np.add.reduceat(counts[order], starts)


def _flush_counts(buffer: dict[str, NgramCounts]) -> Iterator[pa.RecordBatch]:
    while buffer:
        lang, (ngrams, counts) = buffer.popitem()
        yield pa.record_batch(
            {"language": pa.repeat(lang, len(ngrams)), "gram": ngrams, "n": counts}
        )
