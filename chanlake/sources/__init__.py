"""Sources and sinks: declared-schema table reads, the JSON lake, the image
store, the warehouse tables and JDBC."""
