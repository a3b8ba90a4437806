"""Reusable, job-agnostic DataFrame operators."""
