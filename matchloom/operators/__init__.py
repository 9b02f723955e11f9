"""Skew-resistant DataFrame operators that stay distributed when one key holds many of the rows."""
