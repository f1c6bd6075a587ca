"""Data sources and sinks: code lists, published and scratch tables, the file lake and workbooks."""
