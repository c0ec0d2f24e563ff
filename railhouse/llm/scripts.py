"""Unicode script detection by code point range."""

import numpy as np

# The main Unicode blocks of each script. Han characters and kana can occur in the same word.
SCRIPT_RANGES = {
    "Latin": [(0x0041, 0x024F), (0x1E00, 0x1EFF)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F)],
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
    "Hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x137F)],
    "Khmer": [(0x1780, 0x17FF)],
    "Kana": [(0x3040, 0x30FF)],
    "Han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0x20000, 0x2FA1F)],
}

SCRIPT_NAMES = ("Other", *SCRIPT_RANGES)


def script_indices(code_points: np.ndarray) -> np.ndarray:
    """Return the index in ``SCRIPT_NAMES`` of each code point's script."""
    blocks = sorted(
        (*block, SCRIPT_NAMES.index(name))
        for name in SCRIPT_RANGES
        for block in SCRIPT_RANGES[name]
    )
    block_starts, block_ends, script_ids = np.array(blocks).T
    block = np.searchsorted(block_starts, code_points, side="right") - 1
    return np.where(
        (block >= 0) & (code_points <= block_ends[block]), script_ids[block], 0
    )
