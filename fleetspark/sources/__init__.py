"""Reading and writing tables: typed scans, the request log, snapshot folders, exports and JDBC."""
