"""Readers and writers: input tables, raw documents, CSV stage files, fact tables."""
