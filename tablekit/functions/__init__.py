"""Column expressions shared by the operators (all JVM-side built-ins)."""
from tablekit.functions.missing import is_float_type, non_missing, present, value_or_null
from tablekit.functions.text import first_token, has_none_of, contains_any

__all__ = [
     "is_float_type", "non_missing", "present",
    "value_or_null", "first_token", "has_none_of", "contains_any",
]
