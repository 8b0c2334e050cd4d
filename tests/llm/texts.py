"""Texts made up for the tests of corpus operators."""

import random

SCHEMA = "doc_id bigint, text string, source string, size string, id string"
VOCABULARY = [a + b + c for a in "bdfgklmnprst" for b in "aeiou" for c in "nrst"]


def prose(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(VOCABULARY) + draw.choice(VOCABULARY) for _ in range(words))


def texts_of(docs):
    return {r.doc_id: r.text or "" for r in docs.collect()}
