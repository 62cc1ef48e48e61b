"""Synthetic text for testing the corpus operators."""

import random
import re

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
DOCUMENT_SCHEMA = "doc_id long, text string"

SYLLABLES = "ba de ki lo mu na pe ri so tu va we xi yo zu".split()


def words_of(text):
    return WORD_PATTERN.findall(text or "")


def lower_ascii(text):
    return (text or "").encode().lower().decode()


def generate_words(seed, count, syllables=SYLLABLES):
    rng = random.Random(seed)
    return ["".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(count)]


def generate_prose(seed, count, syllables=SYLLABLES):
    """Generate a single line of ``count`` words, grouped into ten-word sentences."""
    words = generate_words(seed, count, syllables)
    return " ".join(
        " ".join(words[start : start + 10]).capitalize() + "."
        for start in range(0, count, 10)
    )


# Covers null, blank, very long and non-Latin texts, very long words, and null and duplicate ids and rows.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\v\f "),
    (9004, "one"),
    (9005, "Two\u00a0joined WORDS"),
    (9006, "Ünïcode 日本語 😀 текст \x00 \x1f e\u0301\n\n\nend  "),
    (9007, "\n".join(generate_prose(seed, 100) for seed in range(9000, 9600))),
    (9008, f"{'x' * 50_000}a {'x' * 50_000}b " * 2),
    (9009, generate_prose("twice", 80)),
    (9009, generate_prose("twice", 80)),
    (9009, generate_prose("other", 80)),
    (None, generate_prose("unnamed", 80)),
    (None, None),
    (-5, "echo " * 100),
]
