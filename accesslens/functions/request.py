"""Split a logged request line into method, path and protocol."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Three greedy groups separated by spaces; the leftmost match wins, so with
# more than two spaces the split falls at the last two. ``(?d)`` makes ``.``
# stop only at ``\n`` (Java's default also stops at ``\r`` and other line
# terminators), so a carriage return inside a request stays in a group.
REQUEST_PATTERN = r"(?d)(.+) (.+) (.+)"


def split_request(request: Column | str) -> list[Column]:
    """``[method, path, protocol]``: '' each when unsplittable, NULL for NULL."""
    col = F.col(request) if isinstance(request, str) else request
    return [F.regexp_extract(col, REQUEST_PATTERN, i) for i in (1, 2, 3)]
