"""Tests for language identification against reference n-gram profiles and held-out documents."""

import re
from collections import Counter

import pytest

from pulsemend.llm.languages import (
    identify_languages,
    filter_by_language,
    learn_profiles,
)
from pulsemend.llm.queries import language_predictions, read_corpus_table
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    documents,
    collect_sorted,
    table,
    with_colliding_columns,
)

TRAINING_SAMPLES = [
    (
        "The weather is fine and the children are playing in the garden with their friends.",
        "en",
    ),
    ("Das Wetter ist schön und die Kinder spielen mit ihren Freunden im Garten.", "de"),
    ("Погода хорошая, и дети играют в саду со своими друзьями.", "ru"),
    ("Unlabelled words", None),
    (None, "fr"),
    ("1234 !", "es"),
]


@pytest.fixture(scope="module")
def profiles(spark):
    return learn_profiles(
        table(spark, TRAINING_SAMPLES, "text string, lang string")
    ).cache()


def reference_ngram_profile(text, size):
    counts = Counter()
    for word in re.findall(r"[^\W\d_]+", text.lower()):
        for length in range(1, 6):
            ngrams = (
                f" {word} "[i : i + length] for i in range(len(word) + 3 - length)
            )
            counts.update(ngram for ngram in ngrams if ngram != " ")
    counts_by_hash = {}
    for ngram, count in counts.items():
        hash_terms = (
            ord(char) * 0x34003**power for power, char in enumerate(reversed(ngram))
        )
        counts_by_hash[sum(hash_terms) % 2**63] = count
    return sorted(
        counts_by_hash, key=lambda ngram_hash: (-counts_by_hash[ngram_hash], ngram_hash)
    )[:size]


def test_scores_match_reference_out_of_place_distance(spark, profiles):
    reference_profiles = {
        lang: reference_ngram_profile(text, 4000) for text, lang in TRAINING_SAMPLES[:3]
    }
    texts = ["Their garden is fine", "DIE FREUNDE, 12", "дети"]
    texts.append("the " * 70_000 + "Kinder " * 90_000)
    for text, row in zip(
        texts, collect_sorted(identify_languages(documents(spark, texts), profiles))
    ):
        doc_profile = reference_ngram_profile(text, 400)
        distances = {
            lang: sum(
                abs(lang_profile.index(g) - i) if g in lang_profile else 400
                for i, g in enumerate(doc_profile)
            )
            for lang, lang_profile in sorted(reference_profiles.items())
        }
        assert row.lang_pred == min(distances, key=distances.get)
        assert row.score == pytest.approx(
            1 - min(distances.values()) / (400 * len(doc_profile))
        )


def test_held_out_accuracy(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    labelled_df = read_corpus_table(spark, data_dir, "documents")
    predictions_df = (
        language_predictions(spark, data_dir)
        .filter("held_out")
        .join(labelled_df, "doc_id")
    )
    is_correct = [row.lang_pred == row.lang for row in predictions_df.collect()]
    assert len(is_correct) > 250 and sum(is_correct) >= 0.98 * len(is_correct)


def test_texts_without_letters_are_undetermined_and_ties_break_alphabetically(
    spark, profiles
):
    texts = [None, "", " \n", "12 ² _ €", "\u0301", "日本語", "日本語"]
    actual = collect_sorted(identify_languages(documents(spark, texts), profiles))
    assert [(row.lang_pred, row.score) for row in actual] == [("und", 0)] * 5 + [
        ("de", 0)
    ] * 2


def test_filter_keeps_requested_languages_and_preserves_columns(spark, profiles):
    df = with_colliding_columns(
        documents(spark, ["the garden", "die Kinder", "日本語", "123", None])
    )
    assert [row.doc_id for row in collect_sorted(filter_by_language(df, profiles))] == [
        0,
        1,
    ]
    assert [
        row.doc_id for row in collect_sorted(filter_by_language(df, profiles, ["de"]))
    ] == [1]
    assert_colliding_columns_preserved(filter_by_language(df, profiles))
    assert_colliding_columns_preserved(identify_languages(df, profiles), "score")


def test_handles_empty_training_set_and_empty_input(spark, profiles):
    empty_profiles = learn_profiles(table(spark, [], "text string, lang string"))
    df = documents(spark, ["words", "123"])
    assert {
        row.lang_pred for row in identify_languages(df, empty_profiles).collect()
    } == {"und"}
    assert [row.text for row in filter_by_language(df, empty_profiles).collect()] == [
        "words"
    ]
    assert identify_languages(documents(spark, []), profiles).collect() == []
