"""Column builders: JSON decoding, coercion, time parsing, classification, rounding."""
