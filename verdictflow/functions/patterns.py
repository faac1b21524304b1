"""What a regular expression tells about the texts that it can match."""

from __future__ import annotations

import re
from collections.abc import Iterator

# A part of a pattern and how often it may occur. Other syntax (flags, look-around, back
# references, classes within classes) is left out, and patterns with it are not read.
_PART = re.compile(r"""
    (?P<part> \((?!\?) | [)|]
      | (?P<char> \\[!-/:-@\[-^{-~] | [A-Za-z0-9_!"\#%&',/:;<=>@~-] )
      | \\[bBdDsSwW] | [\s.^$] | [^\x00-\x7f] | \[\^?[^]\[\\&^]+\] )
    (?P<times> (?: [?*+] | \{[0-9]+(?:,[0-9]*)?\} )? ) [?+]?
""", re.VERBOSE)


def needed_words(pattern: str) -> set[str]:
    """Words without white space, of which every text that `pattern` matches holds at least one.

    Empty if there are none or the pattern is not read. `\\b(cat|dogs?) food` needs 'cat' or 'dog'.
    """
    parts, at = [], 0
    while at < len(pattern) + 1:
        part = _PART.match(f"{pattern})", at)
        if not part:
            return set()
        parts.append(part)
        at = part.end()
    return _group_words(iter(parts))


def _group_words(parts: Iterator[re.Match]) -> set[str]:
    """The words that a group needs, up to its closing bracket; none if it may be left out."""
    branches, choices, word = [], [], ""
    for part in parts:
        optional = part["times"].startswith(("?", "*", "{0"))
        if part["char"] and not optional:
            word += part["char"][-1]
        if part["times"] or not part["char"]:
            choices.append({word})
            word = ""
        if part["part"] == "(":
            choices.append(_group_words(parts))
        elif part["part"] in ("|", ")"):
            branches.append(max(choices, key=_shortest))
            choices = []
        if part["part"] == ")":
            return set().union(*branches) if all(map(_shortest, branches)) and not optional else set()
    return set()


def _shortest(words: set[str]) -> int:
    return min(map(len, words), default=0)
