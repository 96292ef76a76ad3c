"""Multi-stage operators Spark has no single call for: exact global ranks,
ranked top-k, positional line numbers and segmented prefix scans."""
