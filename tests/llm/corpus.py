"""Invented texts for the corpus tests; all credentials in them are made up."""

import random

SCHEMA = "doc_id long, text string, source string, n_words string, score double, kept string"
INSULTS = ("grobbish", "snurfing", "blatherous")


def prose(rng, n):
    words = ["the", "of", "and", "to", "in"] + [a + b + c for a in "bdfgk" for b in "aeiou" for c in ("n", "rt", "st", "lm", "é")]
    return [rng.choice(words) for _ in range(n)]


def rows():
    """Plain prose with copies, shared passages, self-repeats and odd rows; extra columns bear names that the jobs use."""
    rng = random.Random(3)
    passage, texts = " ".join(prose(rng, 120)), []
    for i in range(60):
        text = " ".join(prose(rng, rng.randint(12, 200)))
        if i % 6 == 0:
            text = f"{text}\n{passage}  \n{text[:50]}"
        texts.append(text)
    texts += [texts[3], texts[3], texts[7] + " end", "", None, " \t\n", "one", "one two", "ha " * 400, "é" * 700, "x" * 399, "y" * 401]
    made = [(i, t, f"s{i % 3}" if i % 7 else None, "n", 0.5, None) for i, t in enumerate(texts)]
    return [*made, made[5], made[5], (None, texts[1], "s1", None, None, "x"), (None, None, None, None, None, None)]
