"""Splitting raw UTF-8 text into words, on bytes so that whole corpora can be scanned quickly."""

from __future__ import annotations


def _word_byte(b: int) -> int:
    if 0x41 <= b <= 0x5A:
        return b + 32
    keep = 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80
    return b if keep else 0x20


# Lower-cases A-Z and blanks every ASCII character that is neither a letter nor a digit.
_WORD_BYTES = bytes(_word_byte(b) for b in range(256))


def plain_words(raw: bytes | None) -> list[bytes]:
    """Words of lower-cased letters, digits and non-ASCII characters; none for a missing text."""
    return raw.translate(_WORD_BYTES).split() if raw else []


def spaced_words(raw: bytes | None) -> list[bytes]:
    """Words between ASCII white space, as written; none for a missing text."""
    return raw.split() if raw else []
