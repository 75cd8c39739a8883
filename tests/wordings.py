"""Synthetic log templates with equal token counts and a shared vocabulary, simulating a large service."""

from __future__ import annotations

import random
from itertools import product

NAMES = [
    "".join(parts)
    for parts in product(
        ("ba", "ke", "lo", "mi", "nu", "ru", "ta", "ve", "zo", "dax"), repeat=3
    )
]


def generate_templates(rng: random.Random, count: int) -> list[str]:
    """Generate six-token templates: two names, three words from 20-word vocabularies and a randomly placed wildcard."""
    vocabularies = [
        [f"{name}{suffix}" for name in NAMES[:20]] for suffix in ("ed", "ish", "ing")
    ]
    templates = []
    for middle_tokens in rng.sample(list(product(*vocabularies)), count):
        tokens = [rng.choice(NAMES), *middle_tokens, rng.choice(NAMES)]
        tokens.insert(rng.randrange(6), "<*>")
        templates.append(" ".join(tokens))
    return templates


def fill_template(rng: random.Random, template: str) -> str:
    return template.replace("<*>", rng.choice(NAMES))
