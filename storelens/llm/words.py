"""Words as runs of ASCII letters, digits and characters beyond ASCII."""

from __future__ import annotations

#: Lower-cases A-Z and turns every other ASCII character that is no letter or digit into a space.
_FOLD = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())


def folded_words(text: bytes | None) -> list[bytes]:
    """The words of a UTF-8 text with A-Z in lower case; none for null."""
    return (text or b"").translate(_FOLD).split()
