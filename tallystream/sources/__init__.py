"""Readers for topic records, landed text lines and stored totals."""
