"""DataFrame steps reused across reports: removing copies, keyed differences, safe joins."""
