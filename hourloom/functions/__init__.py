"""Column expressions: lenient parsers, decoders and calendar helpers.

Every function here maps ``Column`` to ``Column`` using built-in Spark SQL
functions only, so the expressions stay inside whole-stage code generation.
"""

from hourloom.functions.accuracy import with_accuracy_ratios
from hourloom.functions.dates import lenient_date, month_label
from hourloom.functions.dropdown import decode_dropdown, first_field_value
from hourloom.functions.numbers import lenient_decimal, lenient_number
from hourloom.functions.text import fold_key, key_text, strip_unicode

__all__ = [
    "decode_dropdown",
    "first_field_value",
    "fold_key",
    "key_text",
    "lenient_date",
    "lenient_decimal",
    "lenient_number",
    "month_label",
    "with_accuracy_ratios",
    "strip_unicode",
]
