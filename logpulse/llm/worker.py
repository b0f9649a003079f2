"""What a Python worker keeps from task to task."""

from __future__ import annotations

from collections.abc import Callable, Hashable
from typing import Any

_name: Hashable = None
_kept: Any = None


def keep_in_worker(name: Hashable, build: Callable[[], Any]) -> Any:
    """The object of this name, built when first asked for.

    Spark reuses its Python workers for later jobs. Only the last object stays, so
    that one operator's word caches don't fill the memory that the next one needs.
    """
    global _name, _kept
    if _name != name:
        _name = _kept = None
        _kept = build()
        _name = name
    return _kept
