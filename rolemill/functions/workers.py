"""Cache expensive-to-load objects for the lifetime of a Python worker."""

import sys
from collections.abc import Callable, Hashable
from types import ModuleType

# This package is serialized with each task, so its globals are reset every time. A module
# created on the worker persists across tasks.
_CACHE_NAME = "rolemill_worker_objects"


def get_or_load[Loaded](
    namespace: str, key: Hashable, loader: Callable[[], Loaded]
) -> Loaded:
    """Return the result of `loader`, cached per process for only the latest key per namespace."""
    cache = vars(sys.modules.setdefault(_CACHE_NAME, ModuleType(_CACHE_NAME)))
    if namespace not in cache or cache[namespace][0] != key:
        cache[namespace] = key, loader()
    return cache[namespace][1]
