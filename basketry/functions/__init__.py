from basketry.functions.values import line_value, sum_or_zero, utc_day, utc_day_end_micros, utc_hour, whole_json_number, whole_number

__all__ = ["line_value", "sum_or_zero", "utc_day", "utc_day_end_micros", "utc_hour", "whole_json_number", "whole_number"]
