"""Values that a Python worker keeps from one task to the next.

Functions travel with the job, so their modules are new in every task.  What is kept
between tasks lives in a module of its own.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Hashable
from types import ModuleType
from typing import TypeVar

Value = TypeVar("Value")


def kept(name: str, key: Hashable, make: Callable[[], Value]) -> Value:
    """The value under ``name``, made anew if there is none or it was made for another ``key``."""
    home = sys.modules.setdefault("_kept_between_tasks", ModuleType("_kept_between_tasks")).__dict__
    if name not in home or home[name][0] != key:
        home[name] = key, make()
    return home[name][1]
