"""An object that a Python worker builds once and keeps for its later tasks."""

from __future__ import annotations

import sys
from collections.abc import Callable
from types import ModuleType
from typing import TypeVar

T = TypeVar("T")


def once_per_worker(make: Callable[..., T], *args: str) -> T:
    """``make(*args)``, built at the first call in this process and kept until another object is asked for.

    Workers serve one stage after the other, so keeping one object bounds their
    memory.  It hangs on a module of its own: functions shipped to workers by
    value get new globals in every task, that module stays.
    """
    kept = vars(sys.modules.setdefault("_kept_by_worker", ModuleType("_kept_by_worker"))).setdefault("objects", {})
    key = repr((make.__module__, make.__qualname__, args))
    if key not in kept:
        kept.clear()
        kept[key] = make(*args)
    return kept[key]
