"""Tests for the tidelog library."""
