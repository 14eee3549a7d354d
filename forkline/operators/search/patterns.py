"""Batch regex matching of cuisine search patterns against cuisine lists."""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Without these constructs, an alternative can match only if all of its words occur in the text.
_MAKES_WORDS_OPTIONAL = re.compile(r"[\\*?\[{]|\(.*\|", re.DOTALL)
_WORD_CACHE_SIZE = 1024

# Only quantifiers or alternation inside a group can cause catastrophic backtracking.
_CAN_BACKTRACK = re.compile(r"[*+?{]|\(.*\|", re.DOTALL)
_TOKEN = re.compile(r"\[\^?\]?(?:\\.|[^\]\\])*\]|\\.|.", re.DOTALL)
# RE2 equivalents of Python's Unicode character classes.
_RE2_CHARACTER_CLASSES = {
    "d": r"\p{Nd}",
    "w": r"\pL\pN_",
    "s": r"\t-\r\x1c-\x1f\x85\pZ",
}
# Syntax that RE2 interprets differently on any input, and syntax that is equivalent only on ASCII input.
_RE2_INCOMPATIBLE_SYNTAX = re.compile(r"\{,|[{,]0[0-9]|\[:|\\[1-9]")
_RE2_ASCII_ONLY_SYNTAX = re.compile(r"\\[bBDSW]|\(\?[^:P]")


class CuisineListIndex:
    """A lazy inverted index from pattern words to a tile's distinct cuisine lists.

    Many patterns share a small vocabulary, so prefiltering by word excludes most lists without running a regex.
    """

    def __init__(self, cuisine_lists: pa.Array):
        self._menus = cuisine_lists
        self._texts = cuisine_lists.to_numpy(zero_copy_only=False)
        self._holding = lru_cache(_WORD_CACHE_SIZE)(
            lambda word: pc.match_substring(cuisine_lists, word).to_numpy(
                zero_copy_only=False
            )
        )

    def search(self, pattern: str) -> np.ndarray:
        """Return a boolean mask of the cuisine lists that match the regex. An invalid regex matches nothing."""
        match_mask = np.zeros(len(self._texts), bool)
        try:
            regex = re.compile(pattern)
        except (re.error, OverflowError, RecursionError, ValueError):
            return match_mask
        if _MAKES_WORDS_OPTIONAL.search(pattern):
            match_mask[:] = True
        else:
            for alternative in pattern.split("|"):
                match_mask |= np.all(
                    [self._holding(word) for word in re.findall(r"\w+", alternative)],
                    axis=0,
                )
        pending_mask = match_mask.copy()
        if _CAN_BACKTRACK.search(pattern):
            compatible_mask, re2_matches = self._in_linear_time(pattern)
            match_mask[compatible_mask], pending_mask[compatible_mask] = (
                re2_matches,
                False,
            )
        match_mask[pending_mask] = np.fromiter(
            map(regex.search, self._texts[pending_mask]), bool
        )
        return match_mask

    def _in_linear_time(self, pattern: str) -> tuple[np.ndarray, np.ndarray]:
        """Match with RE2 to avoid backtracking. Return a mask of the lists where RE2 is equivalent, and their results."""
        re2_pattern = _TOKEN.sub(_translate_to_re2, pattern)
        compatible_mask = np.full(
            len(self._texts), not _RE2_INCOMPATIBLE_SYNTAX.search(pattern)
        )
        if _RE2_ASCII_ONLY_SYNTAX.search(re2_pattern):
            compatible_mask &= pattern.isascii() and np.asarray(
                pc.match_substring_regex(self._menus, "^[ -~]+$")
            )
        if "$" in pattern:
            compatible_mask &= ~np.asarray(pc.ends_with(self._menus, "\n"))
        try:
            return compatible_mask, np.asarray(
                pc.match_substring_regex(
                    self._menus.filter(compatible_mask), re2_pattern
                )
            )
        except pa.ArrowInvalid:
            return np.zeros_like(compatible_mask), compatible_mask[:0]


def _translate_to_re2(token: re.Match) -> str:
    text = token[0]
    if text.startswith("["):
        return re.sub(
            r"\\(.)",
            lambda escape: _RE2_CHARACTER_CLASSES.get(escape[1], escape[0]),
            text,
            flags=re.DOTALL,
        )
    if character_class := _RE2_CHARACTER_CLASSES.get(text[1:].lower()):
        return f"[^{character_class}]" if text.isupper() else f"[{character_class}]"
    return r"\z" if text == r"\Z" else text
