"""Column expressions shared by every survey pipeline."""

from scorewright.functions.text import (
    MISSING_TOKENS,
    clean_text,
    collapse_ws,
    is_blank_or_missing,
    strip_ws,
)
from scorewright.functions.scores import (
    cell_kind,
    half_even,
    parse_recorded,
    parse_score,
)
