"""Sources and sinks: landed tables, document collections and workbooks."""
