"""Tests for the corpus operators. All texts, pages and insults are synthetic test data."""
