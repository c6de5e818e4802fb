"""Transformations from staged contacts to claim roles; ``assembly`` combines them."""
