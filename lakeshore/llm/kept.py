"""The one large cache that a worker process keeps between tasks."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

_KEPT: dict[Any, Any] = {}


def kept(key: Any, make: Callable[[], Any]) -> Any:
    """What ``make`` gave for ``key`` in this process; the cache of any other key is dropped first, to bound memory."""
    if key not in _KEPT:
        _KEPT.clear()
        _KEPT[key] = make()
    return _KEPT[key]
