"""Reading and landing data: declared schemas, delimited text, catalog tables, JDBC."""
