"""Readers and writers: raw tables, medallion layers, audit files and workbooks."""
