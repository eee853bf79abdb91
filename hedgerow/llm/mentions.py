"""Extract validated and candidate mentions of personal data from a text, along with their lexical patterns.

All searches run in linear time, even on very long runs of letters, digits or separators.
"""

from __future__ import annotations

import hashlib
import re
import string
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

SEED_KINDS = ("email", "ip", "card", "phone")
# Number of characters on each side of a mention used to build its context patterns.
CONTEXT_CHARS = 48
# (tokens before, tokens after) the placeholder for each context pattern.
CONTEXT_WINDOWS = ((1, 0), (2, 0), (3, 0), (1, 1), (0, 2))
PLACEHOLDER = "<X>"

_EMAIL_LOCAL_CHARS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN_RE = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
_IPV4_RE = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_DIGIT_GROUPS_RE = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_RE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# Candidate identifiers: grouped digits, or a word containing a digit or an at sign.
_CANDIDATE_RE = re.compile(
    r"""(?<![\w@])(?:
        (?:\([0-9]++\)\x20?)?[0-9]++(?:(?:[\x20./-]|\x20?\([0-9]++\)\x20?)[0-9]++(?![\w@]))++
        | (?P<word>[\w@]++(?:[.:+%-][\w@]++)*+)(?<=[^\x20]{6})
    )""",
    re.VERBOSE,
)
_DIGIT_OR_AT_RE = re.compile("[0-9@]")
_MIN_MENTION_CHARS = 6
_TOKEN_RE = re.compile(r"\w+|\S")
_DIGITS = re.compile("[0-9]+")
_LETTERS = re.compile(r"[^\W\d_]+")
_SEPARATORS = re.compile(r"[ ()+/-]")


class Mention(NamedTuple):
    kind: str | None
    """One of ``SEED_KINDS``, or None for a candidate."""
    start: int
    end: int


def mentions(text: str) -> list[Mention]:
    """Return the seed mentions in ``text``, followed by the candidates that do not overlap a seed."""
    if not _DIGIT_OR_AT_RE.search(text):
        return []
    results = list(seeds(text))
    sorted_seeds = sorted(results, key=lambda seed: seed.start)
    starts = [seed.start for seed in sorted_seeds]
    max_ends = [0, *accumulate((seed.end for seed in sorted_seeds), max)]
    for match in _CANDIDATE_RE.finditer(text):
        is_plausible = (
            _DIGIT_OR_AT_RE.search(match[0])
            if match["word"]
            else len(_extract_digits(match[0])) >= _MIN_MENTION_CHARS
        )
        if is_plausible and max_ends[bisect_left(starts, match.end())] <= match.start():
            results.append(Mention(None, *match.span()))
    return results


def seeds(text: str) -> Iterator[Mention]:
    """Yield mentions that pass format validation. Takes the leftmost matches of each kind and drops invalid ones."""
    scan_pos = 0
    for domain in _EMAIL_DOMAIN_RE.finditer(text):
        start = scan_pos + len(
            text[scan_pos : domain.start()].rstrip(_EMAIL_LOCAL_CHARS)
        )
        if start < domain.start():
            yield Mention("email", start, domain.end())
        scan_pos = domain.end() if start < domain.start() else domain.start()
    for kind, pattern, is_valid in (
        ("ip", _IPV4_RE, _is_ipv4_address),
        ("card", _DIGIT_GROUPS_RE, _is_card_number),
        ("phone", _PHONE_RE, lambda number: 8 <= len(_extract_digits(number)) <= 15),
    ):
        yield from (
            Mention(kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        )


def instance(text: str, mention: Mention) -> bytes:
    """Return a digest of the identifier, normalized for case and digit grouping."""
    normalized = _SEPARATORS.sub("", text[mention.start : mention.end].lower())
    return hashlib.blake2b(normalized.encode(), digest_size=16).digest()


def patterns(text: str, mention: Mention) -> list[str]:
    """Return a mention's same-line context patterns (e.g. ``call me on <X>``) and word shape (e.g. ``<a-0000>``)."""
    before = text[max(mention.start - CONTEXT_CHARS, 0) : mention.start].rpartition(
        "\n"
    )[2]
    after = text[mention.end : mention.end + CONTEXT_CHARS].partition("\n")[0]
    left, right = (
        _TOKEN_RE.findall(_DIGITS.sub("0", side.lower())) for side in (before, after)
    )
    contexts = (
        (left[len(left) - n :], right[:m])
        for n, m in CONTEXT_WINDOWS
        if n <= len(left) and m <= len(right)
    )
    # Require at least one word, since punctuation alone carries no signal.
    context_patterns = [
        " ".join([*a, PLACEHOLDER, *b])
        for a, b in contexts
        if any(token[0].isalpha() for token in a + b)
    ]
    shape = _DIGITS.sub(
        lambda match: "0" * len(match[0]),
        _LETTERS.sub("a", text[mention.start : mention.end]),
    )
    return [*context_patterns, f"<{shape}>"]


def _extract_digits(number: str) -> str:
    return "".join(_DIGITS.findall(number))


def _is_ipv4_address(dotted: str) -> bool:
    return all(
        len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
        for octet in dotted.split(".")
    )


def _is_card_number(number: str) -> bool:
    """Return whether ``number`` has 16 to 19 digits and passes the Luhn check."""
    digits = _extract_digits(number)
    weighted = (int(digit) << (i & 1) for i, digit in enumerate(reversed(digits)))
    return (
        16 <= len(digits) <= 19
        and sum(sum(divmod(value, 10)) for value in weighted) % 10 == 0
    )
