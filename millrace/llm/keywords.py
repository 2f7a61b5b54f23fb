"""Extract required literals from regular expressions so a cheap substring prefilter can skip most texts."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

# Matches a group opener, escape, character class or single character, followed by an optional quantifier.
_TOKEN = re.compile(
    r"(\(\?(?::|<?[=!])|\((?!\?)|\\[bBdDsSwW\W]|\[[^\[\]\\]+\]|[^\\\[\]({?*+])((?:[?*+]|\{[0-9,]+\})[?+]?)?"
)


def required_words(patterns: Iterable[str]) -> list[str]:
    """Return alphabetic literals such that any text matching one of the patterns contains at least one of them.

    A pattern with no required letters or with unsupported syntax yields the empty string, which matches every text.
    """
    words = set()
    for pattern in patterns:
        tokens = _TOKEN.findall(pattern)
        is_fully_parsed = (
            "".join(atom + quantifier for atom, quantifier in tokens) == pattern
        )
        words |= (
            _parse_group_words(iter([*tokens, (")", "")])) if is_fully_parsed else {""}
        )
    return sorted(
        word for word in words if not any(other in word for other in words - {word})
    )


def _parse_group_words(tokens: Iterator[tuple[str, str]]) -> set[str]:
    """Consume a group and return, for each alternative, the required literals with the greatest minimum length."""
    required, candidates, word = set(), [], ""
    for atom, quantifier in tokens:
        if atom.isalpha() and not quantifier:
            word += atom
            continue
        candidates, word = [*candidates, {word}], ""
        if atom.startswith("("):
            nested_words = _parse_group_words(tokens)
            candidates.append({""} if atom.endswith("!") else nested_words)
        elif atom in ("|", ")"):
            required = required | max(
                candidates, key=lambda words: min(map(len, words))
            )
            candidates = []
            if atom == ")":
                return {""} if quantifier else required
    return {""}
