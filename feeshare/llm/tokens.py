"""Token counts gathered inside tasks, a document at a time.

Counts of many documents are added up before they leave a task, so a frequent
word is a few rows, not one for each time it is read.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

# Characters of a text that are read at once, and distinct keys held before they are passed on.
PIECE = 1 << 20
HELD = 500_000


def pieces(text: str | bytes, gap: re.Pattern, size: int = PIECE) -> Iterator[str | bytes]:
    """``text`` in parts of about ``size``, cut only where ``gap`` matches."""
    start = 0
    while len(text) - start > size:
        cut = gap.search(text, start + size)
        if cut is None:
            break
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:] if start else text


def full(held: Counter | dict) -> bool:
    return len(held) >= HELD
