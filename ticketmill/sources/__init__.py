"""Readers and writers: upload directories, workbooks, keyed tables, databases and text exports."""
