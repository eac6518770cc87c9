"""Made-up prose for the tests."""

import random


def prose(rng: random.Random, words: int, letters: str = "aeiourstln") -> str:
    return " ".join("".join(rng.choice(letters) for _ in range(rng.randint(2, 8))) for _ in range(words))
