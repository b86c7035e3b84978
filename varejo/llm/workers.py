"""What a Python worker process keeps from task to task."""

from __future__ import annotations

import ctypes
import os
import re
from collections.abc import Callable
from typing import Any

import pyarrow as pa

#: A single space between two characters that are no white space. Byte-level pre-tokenizers
#: start a new token at each such space, so texts may be encoded part by part.
GAP = re.compile(r" (?<=\S )(?=\S)")


def kept(key: tuple, make: Callable[[], Any]) -> Any:
    """The object this process made for key, made at first use.

    Objects hang on the tokenizers library, since this package may be sent to workers by value.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    import tokenizers

    objects = vars(tokenizers).setdefault("_kept_objects", {})
    if key not in objects:
        objects[key] = make()
    return objects[key]


def release_memory() -> None:
    """Give the memory that this process has freed back to the system.

    Spark keeps idle workers for later tasks and starts others beside them for other kinds
    of steps, so what idle ones hold on to is missing there.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only the GNU C library has it
    if trim:
        trim(0)
