"""Tests for extracting required literals from regular expressions."""

import pytest

from millrace.llm.keywords import required_words

REQUIRED_LITERALS = {
    r"\bfree software\b": ["software"],
    "free|libre": ["free", "libre"],
    "colou?r": ["colo"],
    "authori[sz]ed": ["authori"],
    "(?:strictly )?banned": ["banned"],
    "(?:strictly |)banned": ["banned"],
    "(?:strictly ){0,2}banned": ["banned"],
    "(given|lent) to": ["given", "lent"],
    "use(?! commercially)": ["use"],
    "use(?= commercially)": ["commercially"],
    "use|reuse": ["use"],
    "free|[0-9]{4}": [""],
    "(?i)FREE": [""],
    r"\p{Alpha}": [""],
    "[a[b]cdef]": [""],
}


@pytest.mark.parametrize("pattern", REQUIRED_LITERALS)
def test_extracts_only_required_literals(pattern):
    assert required_words([pattern]) == REQUIRED_LITERALS[pattern]
