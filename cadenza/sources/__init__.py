"""Readers and writers: input tables, raw log lines, triplet CSV, factor and history tables."""
