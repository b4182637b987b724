"""Rows made up for the tests of text operators."""

import random

#: Odd texts: empty, blank, uneven spaces, other scripts, controls, and a word without any space.
ODD_TEXTS = [
    None, "", " ", "  ", "a", " a", "a ", "a  b", "one\ntwo", "one \n two", "\ttabbed\t", "ﬁne １２ ▁ mark",
    "日本語 と 𠮷野家", "naïve café \x00 end", "<s> </s> <|endoftext|> text", "é" * 300, "ab" * 3000, "…  ---- ==== !!",
]

SYLLABLES = {"en": "the and ing ion ent her tha nth int ere".split(), "de": "der die und sch ich ein ung ver gen cht".split()}


def prose(rng, lang, words):
    """Invented text of one language."""
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(words))


def labelled_texts(n=300):
    """(doc_id, text, lang, quality): every third text is junk, with a mark behind every word."""
    rng = random.Random(7)
    rows = []
    for i in range(n):
        lang = ("en", "de")[i % 2]
        text = prose(rng, lang, rng.randint(20, 80))
        good = int(i % 3 > 0)
        rows.append((i, text if good else text.replace(" ", "$$$ "), lang, good))
    return rows
