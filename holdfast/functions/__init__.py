"""Row-level expression builders. Each function takes and returns Spark SQL expression strings."""
