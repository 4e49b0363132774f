"""Synthetic training examples for the PII tagger, for use with an unlabelled corpus.

Corpus excerpts provide the background text. Random names and secrets are injected once after a cue phrase and often
again without one, which provides the training signal for the skip edges. Some examples repeat a name, a secret or a
non-PII word dozens of times to simulate long documents.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, length, lit, pmod, substring, xxhash64

from emberline.functions.arrow import map_rows
from emberline.llm.frames import staged
from emberline.llm.pii import NAME_CUES, SECRET_CUES, SPANS_TYPE
from emberline.llm.pii_patterns import Span

# Templates for the name or secret that follows a cue word.
_NAME_TEMPLATES = (" {}", " {}", ". {}", ": {}", ", {}", " is {}")
_ASSIGNMENT_TEMPLATES = (
    ' = "{}"',
    " = '{}'",
    '="{}"',
    "={}",
    " = {}",
    ": {}",
    '": "{}"',
    " is {}",
    " {}",
)
_ASSIGNED_SECRET = re.compile(rf"(?i)(?:{'|'.join(SECRET_CUES)})\W{{1,5}}\w+")
_REPETITIVE_SHARE = 0.05


def generate_synthetic_examples(
    documents: DataFrame,
    *,
    excerpts: int = 1000,
    excerpt_chars: int = 600,
    seed: int = 0,
    text_column: str = "text",
) -> DataFrame:
    """Generate about ``excerpts`` rows of ``text`` and ``spans``, each from ``excerpt_chars`` characters of a document.

    Documents and excerpt offsets are sampled by hash. For a small corpus, each excerpt is reused for several examples.
    Null and empty texts are skipped.
    """
    text = col(text_column)
    sample_hash = xxhash64(lit(seed), text)
    start = pmod(sample_hash, greatest(length(text) - excerpt_chars, lit(1))).cast(
        "int"
    )
    excerpt = substring(text, start + 1, excerpt_chars)
    excerpts_df = documents.where(text != "").select(
        sample_hash.alias("lot"), excerpt.alias("text")
    )
    sample_df = staged(excerpts_df.orderBy("lot").limit(excerpts))
    variants = range(excerpts // max(sample_df.count(), 1))

    def generate_examples(rows: Iterator[tuple]) -> Iterator[tuple]:
        return (
            inject_synthetic_pii(value, random.Random(row_seed + i))
            for row_seed, value in rows
            for i in variants
        )

    return map_rows(sample_df, generate_examples, f"text string, spans {SPANS_TYPE}")


def inject_synthetic_pii(excerpt: str, rng: random.Random) -> tuple[str, list[Span]]:
    """Insert a name, a secret and hard negatives for both between an excerpt's words; return the text and spans."""
    name = [_random_word(rng) for _ in range(rng.choice((1, 2, 2)))]
    secret = _random_code(rng)
    phrases = [
        (rng.choice(NAME_CUES) + rng.choice(_NAME_TEMPLATES), " ".join(name), "name"),
        (rng.choice(SECRET_CUES) + rng.choice(_ASSIGNMENT_TEMPLATES), secret, "secret"),
    ]
    name_variants = name[0], name[-1], name[-1].upper(), " ".join(name)
    phrases += [
        ("{}", rng.choice(name_variants), "name") for _ in range(rng.randrange(4))
    ]
    phrases += [("{}", secret, "secret")] * rng.randrange(3)
    title = [_random_word(rng) for _ in range(rng.randint(4, 6))]
    for negative in (
        title[0],
        title[1].upper(),
        " ".join(title[2:]),
        _random_code(rng),
    ):
        phrases += [("{}", negative, None)] * rng.choice((0, 0, 1, 1, 2))
    negative_template = rng.choice(NAME_CUES + SECRET_CUES) + rng.choice(
        (" {}", " is {}")
    )
    phrases.append((negative_template, _random_word(rng).lower(), None))

    # Strip secrets already in the corpus so they don't become negative examples.
    segments = [
        ("{}", word, None) for word in _ASSIGNED_SECRET.sub("", excerpt).split(" ")
    ]
    if rng.random() < _REPETITIVE_SHARE:
        repeated = rng.choice(
            (
                (name[-1], "name"),
                (secret, "secret"),
                (title[0], None),
                (_random_code(rng), None),
            )
        )
        phrases += [("{}", *repeated)] * rng.randint(50, 80)
        segments *= 1 + 2 * len(phrases) // len(segments)
    positions = rng.sample(
        range(len(segments) + 1), min(len(phrases), len(segments) + 1)
    )
    for position, (template, value, kind) in sorted(
        zip(positions, phrases), reverse=True
    ):
        # End the sentence if the next word is capitalised, as it would otherwise look like part of the name.
        ends_sentence = any(
            word[:1].isupper() for _, word, _ in segments[position : position + 1]
        )
        segments.insert(
            position,
            (
                template + ("." if ends_sentence else rng.choice(("", "", "", ","))),
                value,
                kind,
            ),
        )
    text, spans = "", []
    for template, value, kind in segments:
        prefix, suffix = template.split("{}")
        if kind:
            spans.append(
                Span(
                    kind, len(text) + len(prefix), len(text) + len(prefix) + len(value)
                )
            )
        text += f"{prefix}{value}{suffix} "
    return text[:-1], spans


def _random_word(rng: random.Random) -> str:
    syllables = (
        rng.choice("bdfgjklmnprstvwz") + rng.choice("aaeeiioouyéö")
        for _ in range(rng.randint(2, 5))
    )
    return (
        "".join(syllables)[rng.randrange(2) :] + rng.choice(("", "n", "r", "s"))
    ).capitalize()


def _random_code(rng: random.Random) -> str:
    letters = rng.choice(
        ("abcdef", string.ascii_lowercase, string.ascii_uppercase, string.ascii_letters)
    )
    characters = rng.choices(
        letters + string.digits, k=rng.choice((6, 8, 10, 14, 18, 30, 38, 62))
    )
    return "".join([*characters, rng.choice(letters), rng.choice(string.digits)])
