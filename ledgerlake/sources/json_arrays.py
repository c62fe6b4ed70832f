"""Incrementally split a JSON array of any size into the raw text of its elements."""

import re
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np

WHITESPACE = b" \t\r\n"

_ESCAPE = re.compile(rb"\\.", re.DOTALL)
_IS_STRUCTURAL = np.isin(np.arange(256), list(b'"[]{},'))


def iter_array_elements(blocks: Iterable[bytes]) -> Iterator[bytes]:
    """Yield the elements of the JSON array in ``blocks``, stripped of surrounding whitespace.

    Only quotes, brackets and commas are inspected, so an element may contain anything as long as
    its delimiters balance. No data is dropped: non-array input is yielded as a single element. An
    unterminated array yields its opening bracket as an extra element, and trailing content is
    yielded together with the closing bracket. Neither is valid JSON, so a corrupt file always
    produces a dead letter.
    """
    blocks = iter(blocks)
    first_block = next(
        filter(None, (block.lstrip(WHITESPACE) for block in blocks)), b""
    )
    if not first_block.startswith(b"["):
        yield b"".join([first_block, *blocks]).rstrip(WHITESPACE)
        return

    scanner, parts, is_first = _Scanner(), [], True
    for block in chain([first_block[1:]], blocks):
        start = 0
        for end in scanner.element_ends(block):
            element = b"".join([*parts, block[start:end]]).strip(WHITESPACE)
            is_last = block[end] != ord(",")
            if element or not (is_first and is_last):
                yield element
            if is_last:
                if (
                    remainder := b"".join([block[end:], *blocks]).rstrip(WHITESPACE)
                ) != b"]":
                    yield remainder
                return
            parts, start, is_first = [], end + 1, False
        parts.append(block[start:])
    if partial_element := b"".join(parts).strip(WHITESPACE):
        yield partial_element
    yield b"["


class _Scanner:
    """Tracks string state and nesting depth across blocks, starting inside the array."""

    def __init__(self) -> None:
        self._depth = 0
        self._in_string = False
        self._is_escaped = False

    def element_ends(self, block: bytes) -> list[int]:
        """Return the offsets of the array's top-level commas and its closing bracket."""
        if not block:
            return []
        masked = _ESCAPE.sub(b"__", b"_" + block[1:] if self._is_escaped else block)
        self._is_escaped = masked.endswith(b"\\")
        data = np.frombuffer(masked, np.uint8)
        offsets = np.flatnonzero(_IS_STRUCTURAL[data])
        if not len(offsets):
            return []
        in_string = (
            np.logical_xor.accumulate(data[offsets] == ord('"')) ^ self._in_string
        )
        tokens = np.where(in_string, 0, data[offsets])
        depth_deltas = np.isin(tokens, list(b"[{")).astype(int) - np.isin(
            tokens, list(b"]}")
        )
        depths = self._depth + np.cumsum(depth_deltas)
        self._depth, self._in_string = depths[-1], in_string[-1]
        return offsets[(depths < 0) | ((depths == 0) & (tokens == ord(",")))].tolist()
