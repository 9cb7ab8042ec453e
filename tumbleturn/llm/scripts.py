"""Unicode script detection and word segmentation for batches of texts."""

import sys
import unicodedata
from dataclasses import dataclass
from functools import cache
from typing import Self

import numpy as np

from tumbleturn.llm.arrays import lengths_to_offsets, runs

# Each script's main Unicode blocks, as inclusive code point ranges. Unlisted letters are "other".
SCRIPT_RANGES = {
    "other": (),
    "latin": ((0x41, 0x2FF), (0x1E00, 0x1EFF), (0x2C60, 0x2C7F), (0xFF21, 0xFF5A)),
    "greek": ((0x370, 0x3FF), (0x1F00, 0x1FFF)),
    "cyrillic": ((0x400, 0x52F),),
    "armenian": ((0x530, 0x58F),),
    "hebrew": ((0x590, 0x5FF),),
    "arabic": ((0x600, 0x6FF), (0x750, 0x77F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)),
    "devanagari": ((0x900, 0x97F),),
    "bengali": ((0x980, 0x9FF),),
    "gurmukhi": ((0xA00, 0xA7F),),
    "gujarati": ((0xA80, 0xAFF),),
    "tamil": ((0xB80, 0xBFF),),
    "telugu": ((0xC00, 0xC7F),),
    "kannada": ((0xC80, 0xCFF),),
    "malayalam": ((0xD00, 0xD7F),),
    "thai": ((0xE00, 0xE7F),),
    "georgian": ((0x10A0, 0x10FF),),
    "hangul": ((0x1100, 0x11FF), (0xAC00, 0xD7AF)),
    "ethiopic": ((0x1200, 0x139F),),
    "kana": ((0x3040, 0x30FF),),
    "han": ((0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)),
}

_SEPARATOR, _MARK = -1, -2


@dataclass(frozen=True)
class ScriptWords:
    """Words as runs of letters in one script. Combining marks are skipped and do not end a word.

    ``letters`` holds the lowercase code points of all words, and ``per_text`` the word count of
    each text. The other arrays have one entry per word: its letter count, its script index, and
    its half-open span of code points within its text.
    """

    letters: np.ndarray
    per_text: np.ndarray
    sizes: np.ndarray
    scripts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, texts: list[str]) -> Self:
        """Split a batch of texts into single-script words."""
        script_table, lowercase_table = _build_character_tables()
        code_points = np.frombuffer("\n".join(texts).encode("utf-32-le"), "<u4")
        classes = script_table.take(code_points)
        letter_idx = np.flatnonzero(classes >= 0)
        scripts = classes[letter_idx]
        first, sizes = runs(
            np.cumsum(classes == _SEPARATOR, dtype=np.int32)[letter_idx], scripts
        )

        starts = letter_idx[first]
        ends = letter_idx[first + sizes - 1] + 1
        offsets = lengths_to_offsets(np.array([len(text) + 1 for text in texts]))
        word_counts = np.diff(np.searchsorted(starts, offsets))
        base = np.repeat(offsets[:-1], word_counts)
        letters = lowercase_table.take(code_points[letter_idx])
        return cls(
            letters, word_counts, sizes, scripts[first], starts - base, ends - base
        )


@cache
def _build_character_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables from code point to script index (for letters) and to lowercase."""
    code_points = range(sys.maxunicode + 1)
    categories = np.fromiter(
        (unicodedata.category(chr(cp))[0] for cp in code_points), "U1"
    )
    script_table = np.zeros(len(code_points), np.int8)
    for script_idx, blocks in enumerate(SCRIPT_RANGES.values()):
        for first, last in blocks:
            script_table[first : last + 1] = script_idx
    script_table[categories != "L"] = _SEPARATOR
    script_table[categories == "M"] = _MARK

    lowercase_table = np.arange(len(code_points), dtype=np.uint32)
    letters = np.flatnonzero(script_table >= 0)
    lowercase_table[letters] = [ord(chr(cp).lower()[0]) for cp in letters]
    return script_table, lowercase_table
