"""Synthetic text generators and edge-case texts that every operator must handle."""

from random import Random

DOCS_SCHEMA = "doc_id bigint, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "ONE",
    "two words",
    "words two",
    "nul\x00byte no break wide\x1cspace\x85next line",
    "Ünï çödé é ΣΊΣΥΦΟΣ İstanbul 漢字かな 😀👩‍👩‍👧 \U0010fffd",
    "<s> </s> <unk> <0x41> <|endoftext|> ▁mark▁▁s",
    "a" * 700,
    "ab" * 400,
    " " * 90 + "indented" + " " * 33,
    "same line\nsame line\n\n\nsame line\r\n same line",
]

_SYLLABLES = "ba de ki lo mu ra se ti vo zu an el ir on ur sché ñá".split()


def generate_text(rng: Random, num_words: int) -> str:
    """Generate random synthetic words with occasional line breaks."""
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return "".join(word + rng.choice(" " * 14 + "\n") for word in words).strip()


def mutate_text(rng: Random, text: str, num_edits: int) -> str:
    """Apply `num_edits` random edits to `text`, each replacing one word with zero to two new words."""
    words = text.split(" ")
    for _ in range(num_edits):
        position = rng.randrange(len(words) or 1)
        words[position : position + 1] = generate_text(rng, rng.randint(0, 2)).split()
    return " ".join(words)


def assign_random_ids(texts: list, seed: int = 0) -> list[tuple]:
    """Pair the texts with shuffled IDs, including negative and very large values."""
    ids = [-(2**62), 2**62, *range(-3, len(texts))][: len(texts)]
    Random(seed).shuffle(ids)
    return list(zip(ids, texts))
