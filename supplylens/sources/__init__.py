"""Table schemas, typed readers, CSV helpers and the versioned table store."""
