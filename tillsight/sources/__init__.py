"""Readers, writers and parsers for the inputs and outputs of the jobs."""
