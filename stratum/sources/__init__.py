"""Readers and writers: input tables, text and CSV landing files, lake layers."""
