"""Tests for the meterlake library."""
