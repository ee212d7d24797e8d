"""Readers and writers: raw sample tables, uploaded files, the benchmark set and stores."""
