"""Tests for the corpus operators. All texts, addresses, numbers and credentials in them are synthetic."""
