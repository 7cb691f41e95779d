"""What a Python worker keeps between tasks.

Spark gives a worker tasks of one step after another.  A tokenizer and the words
it has met are worth keeping for the next task of the same step, but would take
memory from all later steps.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

import pyarrow as pa

_kept: dict[tuple[Callable[[str], Any], str], Any] = {}


def kept_tool(make: Callable[[str], Any], path: str) -> Any:
    """``make(path)``, kept for the next task; a worker keeps one tool at a time."""
    if (make, path) not in _kept:
        release_tool()
        _kept[make, path] = make(path)
    return _kept[make, path]


def release_tool() -> None:
    """Drop the kept tool, for steps that need none."""
    if _kept:
        _kept.clear()
        pa.default_memory_pool().release_unused()
