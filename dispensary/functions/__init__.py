"""Column expressions used across the operators."""

from dispensary.functions.text import clean, clean_lower, php_trim, utf8_bytes
from dispensary.functions.dates import parse_ymd, is_zero_date, day_of, month_key, valid_month
from dispensary.functions.ids import id_number, format_id
from dispensary.functions.labels import (date_label, day_label, html_escape, label_pair, money_text, month_label,
                                         or_default, short_date, stamp_label)

__all__ = [
    "clean", "clean_lower", "php_trim", "utf8_bytes",
    
    "parse_ymd", "is_zero_date", "day_of", "month_key", "valid_month",
    "id_number", "format_id",
    "html_escape", "day_label", "stamp_label", "month_label", "date_label", "short_date", "money_text",
    "label_pair", "or_default",
]
