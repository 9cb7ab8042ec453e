"""The six reporting views over the base tables, on which all reports are built."""
