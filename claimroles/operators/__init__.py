"""Skew-resistant DataFrame operators, independent of the insurance domain."""
