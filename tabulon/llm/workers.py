"""Help for functions that run in Python workers."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterable, Iterator
from functools import wraps

import pyarrow as pa

from tabulon.session import send_package

__all__ = ["freeing_memory", "give_back_memory", "in_parts", "send_package"]

def in_parts(texts: Iterable[str], characters: int = 1_000_000) -> Iterator[list[str]]:
    """The texts in lists of about so many characters, at least one text each."""
    part, size = [], 0
    for text in texts:
        part.append(text)
        size += len(text)
        if size >= characters:
            yield part
            part, size = [], 0
    if part:
        yield part


def give_back_memory() -> None:
    """Returns freed memory to the system; workers live on after a task and would keep it."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # where the C library has it
    if trim:
        trim(0)


def freeing_memory(work: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """``work`` on a task's batches, giving back memory when all that it held is free."""
    @wraps(work)
    def run(batches: Iterator) -> Iterator:
        yield from work(batches)
        give_back_memory()

    return run
