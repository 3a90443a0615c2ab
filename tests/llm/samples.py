"""Synthetic texts and rows for tests."""

import random

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

CLASHING_NAMES = (
    "key row id hash n count rank group label score fingerprint seed place shard slot ids spans"
    " n_tokens terms statistics trusted ambiguous stratum draw position a.b"
).split()

_EDGE_CASE_FRAGMENTS = (
    *(
        " ",
        " ",
        " ",
        "  ",
        " " * 9,
        "\n",
        "\t",
        "\r",
        "\0",
        "\x1c",
        "\x85",
        "\xa0",
        "　",
    ),
    *("a", "aa", "The", "s", "'s", "'", "re", "1", "23", "-", "--", "=", ".", "*", "_"),
    *("é", "è", "à", "Σ", "中", "\U0001f600", "▁", "<s>", "<0x41>", "<|endoftext|>"),
)


def random_prose(seed: object, n_words: int = 60, letters: str = "aeinorst") -> str:
    """Generate sentences of random words."""
    rng = random.Random(str(seed))
    words = ["".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(n_words)]
    sentences = (" ".join(words[start : start + 11]) for start in range(0, n_words, 11))
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def edge_case_texts(n: int) -> list[str]:
    """Generate strings mixing whitespace, control characters, non-ASCII text and special tokens."""
    rng = random.Random(n)
    return [
        "".join(rng.choices(_EDGE_CASE_FRAGMENTS, k=rng.randrange(25)))
        for _ in range(n)
    ]


EDGE_CASE_ROWS = (
    (1, None, None, None, None),
    (2, "", "en", "a", 0),
    (3, " \n\t", "en", "a", 3),
    (4, "12 34 !?", None, "b", None),
    (5, random_prose("repeated"), "en", "a", 1),
    (5, random_prose("repeated"), "en", "a", 1),
    (6, random_prose("repeated"), "en", None, 1),
    (7, random_prose("same id"), "en", "b", 1),
    (7, random_prose("same id, other text", letters="bdgkuyz"), "xx", "b", 1),
    (None, random_prose("no id"), "en", "a", 1),
    (8, random_prose("very long", 150_000), "en", "a", 1),
    (9, "x" * 100_000, None, "a", 1),
)
