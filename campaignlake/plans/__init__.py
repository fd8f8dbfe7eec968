"""Marts, reports, gates and end-to-end jobs built from the operators."""
