"""Column expressions used across the jobs: trimming, number reading and display formats."""
from ledgerline.functions.numbers import (
    cost_per_life,
    is_missing_text,
    is_readable_number,
    parse_number,
    read_number,
)
from ledgerline.functions.text import (
    is_blank,
    is_discount_name,
    is_exam_name,
    recurring_by_name,
    strip_ws,
)

__all__ = [
    "cost_per_life", "is_blank", "is_discount_name", "is_exam_name",
    "is_missing_text", "is_readable_number", "parse_number", "read_number",
    "recurring_by_name", "strip_ws",
]
