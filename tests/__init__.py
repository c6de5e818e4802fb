"""Tests for the claimroles package."""
