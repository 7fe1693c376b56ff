"""DataFrame-to-DataFrame transformations.

Operators do not write tables, but those that need to measure or reuse a result checkpoint it
eagerly.

Data may be heavily skewed towards one id or one duplicated reading. Rows are therefore always
aggregated map-side before a shuffle, and every window and array is bounded by the calendar: the
days of a household, the seconds of a day, or a block of offsets.
"""
