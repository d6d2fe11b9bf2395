"""Column functions: typing of raw fields, property bags and arithmetic."""
from .parsing import hour_segment, local_hour_of, parse_event_time, parse_usage, shift_to_local_time
from .properties import extract_audio_language, literal_property_value, python_literal_property

__all__ = [
    "extract_audio_language",
    "hour_segment",
    "literal_property_value",
    "local_hour_of",
    "parse_event_time",
    "parse_usage",
    "python_literal_property",
    "shift_to_local_time",
]
