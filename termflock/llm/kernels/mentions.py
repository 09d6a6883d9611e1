"""Extract validated identifiers, candidate identifiers and their context patterns from a text."""

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

# Every mention contains one of these characters, so texts without any can be skipped.
PREFILTER_PATTERN = "[0-9@]"
CONTEXT_CHARS = 48

# The optional group and the lookbehind avoid rescanning a long run from every start position.
EMAIL = re.compile(r"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?")
IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Matches a token containing a digit or an at sign, plus any digit groups that follow it.
IDENTIFIER_CANDIDATE = re.compile(
    r"(?<![\w.@+/-])(?=\(?(?:[^\W0-9]|[.+/-])*[0-9@])"
    r"(?:\([0-9]+\) ?)?[\w.@+/-]*\w(?:(?<=[0-9]) (?:\([0-9]+\) ?)?[0-9][0-9.-]*[0-9](?![\w@]))*"
)
CONTEXT_TOKEN = re.compile(r"\w+|[^\w\s]")


def _extract_digits(text: str) -> list[int]:
    return [int(char) for char in text if char.isdigit()]


def _is_ip_address(match: re.Match) -> bool:
    octets = (octet.lstrip("0") for octet in match[0].split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card_number(match: re.Match) -> bool:
    digits = _extract_digits(match[0])
    luhn_doubled = (sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return 12 <= len(digits) <= 19 and (sum(digits[::-2]) + sum(luhn_doubled)) % 10 == 0


SEED_RULES = {
    "email": (EMAIL, lambda match: match[1]),
    "ip": (IP, _is_ip_address),
    "card": (CARD, _is_card_number),
    "phone": (PHONE, lambda match: 9 <= len(_extract_digits(match[0])) <= 15),
}


def find_seed_spans(text: str) -> list[tuple[str, int, int]]:
    """Return ``(kind, start, end)`` for each validated match, sorted by start, then rule order."""
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in SEED_RULES.items()
        if kind != "email" or "@" in text
        for match in pattern.finditer(text)
        if is_valid(match)
    ]
    return sorted(spans, key=lambda span: span[1])


def find_mentions(text: str) -> Iterator[dict]:
    """Yield seed and candidate mentions with their context patterns.

    Candidates have a ``kind`` of None and are skipped if they overlap a seed.
    """
    seeds = find_seed_spans(text)
    starts = [start for _, start, _ in seeds]
    max_ends = list(accumulate((end for _, _, end in seeds), max, initial=0))
    candidates = [
        (None, *match.span())
        for match in IDENTIFIER_CANDIDATE.finditer(text)
        if _is_identifier_candidate(match[0])
        and max_ends[bisect_left(starts, match.end())] <= match.start()
    ]
    for kind, start, end in seeds + candidates:
        instance = text[start:end].lower()
        patterns = _extract_context_patterns(text, start, end)
        yield {
            "kind": kind,
            "start": start,
            "end": end,
            "instance": instance,
            "patterns": patterns,
        }


def _is_identifier_candidate(token: str) -> bool:
    return len(token) >= 6 and ("@" in token or len(re.findall("[0-9]", token)) >= 5)


def _extract_context_patterns(text: str, start: int, end: int) -> list[str]:
    """Build patterns from a placeholder for the mention's shape and its neighbouring tokens.

    The windows are one token before, two before, one on each side, and two after.
    """
    mention = text[start:end]
    shape = (
        "address"
        if "@" in mention
        else "code" if re.search(r"[^\W\d]", mention) else "number"
    )
    placeholder = f"<{shape}>"
    before = _tokenize_context(
        text[max(start - CONTEXT_CHARS, 0) : start].rpartition("\n")[2]
    )[-2:]
    after = _tokenize_context(text[end : end + CONTEXT_CHARS].partition("\n")[0])[:2]
    contexts = [(before[-1:], []), (before, []), (before[-1:], after[:1]), ([], after)]
    with_words = (
        pair
        for pair in contexts
        if any(token.isalpha() for side in pair for token in side)
    )
    return sorted(
        {" ".join([*left, placeholder, *right]) for left, right in with_words}
    )


def _tokenize_context(context: str) -> list[str]:
    return CONTEXT_TOKEN.findall(re.sub(r"\d+", "0", context.lower()))
