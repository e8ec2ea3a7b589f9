"""Tests for the corpus operators. All texts, personal data, credentials and insults here are synthetic."""
