"""Lookup tables that map Unicode code points to scripts."""

import sys
import unicodedata
from functools import cache
from typing import NamedTuple

import numpy as np

# The main Unicode blocks of each script, as inclusive ranges of code points.
SCRIPT_RANGES = {
    "Latin": [(0x0041, 0x036F), (0x1E00, 0x1EFF), (0x2C60, 0x2C7F), (0xA720, 0xA7FF)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F), (0xA640, 0xA69F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Sinhala": [(0x0D80, 0x0DFF)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Lao": [(0x0E80, 0x0EFF)],
    "Tibetan": [(0x0F00, 0x0FFF)],
    "Myanmar": [(0x1000, 0x109F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Khmer": [(0x1780, 0x17FF)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x2FA1F)],
}

NO_SCRIPT = 0
OTHER_SCRIPT = len(SCRIPT_RANGES) + 1
SCRIPTS = OTHER_SCRIPT + 1


class CodePointTables(NamedTuple):
    """Lookup arrays indexed by code point."""

    is_letter: np.ndarray
    script: np.ndarray  # 1-based script id for letters and combining marks
    folded: np.ndarray  # lowercase code point, or 0 if the character has no script


@cache
def get_code_point_tables() -> CodePointTables:
    """Return the code point lookup tables, built once per process."""
    code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    is_letter = np.char.isalpha(code_points.view("U1"))
    script = np.where(is_letter, OTHER_SCRIPT, NO_SCRIPT).astype(np.uint8)
    for script_id, blocks in enumerate(SCRIPT_RANGES.values(), 1):
        for first, last in blocks:
            for code_point in range(first, last + 1):
                if unicodedata.category(chr(code_point))[0] in "LM":
                    script[code_point] = script_id
    folded = np.where(script == NO_SCRIPT, 0, code_points).astype(np.uint32)
    for code_point in np.flatnonzero(
        np.char.isupper(code_points.view("U1")) & is_letter
    ):
        folded[code_point] = ord(chr(code_point).lower()[0])
    return CodePointTables(is_letter, script, folded)
