"""Tests for the corpus operators. All texts, URLs and labels are synthetic."""
