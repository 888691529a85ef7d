"""Schemas, readers and writers: input tables, stores, text files and relational databases."""
