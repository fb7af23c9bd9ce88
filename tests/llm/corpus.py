"""Synthetic text generators for tests. No real text is used."""

import random

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at".split(),
    "de": "sch ein ung keit lich ü ä tz pf ge".split(),
    "es": "ción ñ ado ll rr que mente í ó ga".split(),
    "kn": "ಕ ನ್ನ ಡ ಪು ಸ್ತ ಶಾ ಲೆ ಮ".split(),
}


def generate_text(rng: random.Random, n_words: int, lang: str = "en") -> str:
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    cased_words = (word.title() if rng.random() < 0.08 else word for word in words)
    return "".join(
        word + rng.choices([" ", ".\n"], [30, 1])[0] for word in cased_words
    ).rstrip()


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"x{rng.getrandbits(40)}"
    return " ".join(words)
