import random

import pytest

from chalkline.llm.language import fit_language_model, with_languages
from chalkline.llm.letters import WordTokenizer
from tests.llm.corpus import DOCUMENTS_SCHEMA, SYLLABLES, generate_text


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        (generate_text(rng, 200, lang), lang) for lang in [*SYLLABLES, "en", "en"] * 20
    ]
    rows += [(None, "fr"), ("1 2 3", "fr"), ("unlabelled words", None)]
    return fit_language_model(
        spark.createDataFrame([(0, *row, "", 0) for row in rows], DOCUMENTS_SCHEMA)
    )


def detect_languages(documents, model, texts):
    return with_languages(documents(texts), model).orderBy("doc_id").collect()


def test_detects_language_of_unseen_monolingual_texts(documents, model):
    rng = random.Random(2)
    expected = [*SYLLABLES] * 25
    rows = detect_languages(
        documents, model, [generate_text(rng, 12, lang).upper() for lang in expected]
    )
    assert [row.lang_pred for row in rows] == expected
    assert all(len(row.languages) == 1 and 0.99 < row.score <= 1 for row in rows)


def test_estimates_language_proportions_and_ignores_single_foreign_word(
    documents, model
):
    rng = random.Random(3)
    trilingual = " ".join(
        [
            generate_text(rng, 100, "en"),
            generate_text(rng, 300, "kn"),
            generate_text(rng, 600, "de"),
        ]
    )
    with_foreign_word = f"{generate_text(rng, 300, 'es')} {generate_text(rng, 1, 'de')}"
    long_bilingual = (
        f"{generate_text(rng, 40_000, 'en')} {generate_text(rng, 60_000, 'es')}"
    )
    rows = detect_languages(
        documents, model, [trilingual, with_foreign_word, long_bilingual]
    )
    expected = [{"de": 0.6, "kn": 0.3, "en": 0.1}, {"es": 1}, {"es": 0.6, "en": 0.4}]
    for row, shares in zip(rows, expected, strict=True):
        assert [entry.lang for entry in row.languages] == [*shares]
        assert dict(row.languages) == pytest.approx(shares, abs=0.02)
        assert row.score == pytest.approx(shares[row.lang_pred], abs=0.02)


def test_only_texts_without_letters_are_undetermined(documents, model):
    rows = detect_languages(
        documents,
        model,
        [None, "", "12 + ½ 😀", "́", "漢字", "x" * 600_000 + "." * 600_000],
    )
    assert [(row.lang_pred, row.score) for row in rows[:4]] == [("und", 0)] * 4
    assert all(row.lang_pred in SYLLABLES for row in rows[4:]) and rows[4].score < 0.7
    assert model.languages == sorted(SYLLABLES)


def test_words_and_offsets_are_independent_of_chunk_size():
    texts = ["Ab, ಕನ್ನಡ!", "", "İx 9 longerthanastretch z"]
    for chunk_size in (1, 4, 1000):
        words = [
            texts[text_index][offset : offset + end - start]
            for chunk in WordTokenizer().stretches(texts, chunk_size)
            for start, end, text_index, offset in zip(*chunk[1:])
        ]
        assert words == ["Ab", "ಕನ್ನಡ", "İx", "longerthanastretch", "z"]
