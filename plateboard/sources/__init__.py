"""Readers for the review archive, the JSON-lines feed and text folders."""
