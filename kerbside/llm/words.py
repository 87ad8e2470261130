"""Word normalisation for comparing documents: strip ASCII punctuation and lowercase A-Z."""

from __future__ import annotations

import re

WORD_PATTERN = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")

# `bytes.translate` table for UTF-8: lowercases A-Z and replaces each separator byte with a space.
NORMALISATION_TABLE = bytes(
    byte if WORD_PATTERN.match(chr(byte)) else ord(" ") for byte in range(256)
).lower()
