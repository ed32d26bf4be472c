"""Column-level functions: ids, dates, text, salaries and seniority."""

from hiringlake.functions.dates import date_key, from_date_key, to_date_key
from hiringlake.functions.ids import integer_value, integral_value, is_missing_id
from hiringlake.functions.salary import salary_amount, usd_salaries
from hiringlake.functions.seniority import job_level
from hiringlake.functions.text import (
    decode_html_entities,
    normalize_text,
    one_line_value,
    strip_markup,
    unicode_trim,
)

__all__ = [
    "date_key", "from_date_key", "to_date_key", "integer_value", "integral_value",
    "is_missing_id", "salary_amount", "usd_salaries", "job_level", "decode_html_entities",
    "normalize_text", "one_line_value", "strip_markup", "unicode_trim",
]
