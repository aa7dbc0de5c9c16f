"""Where data comes from and goes to: declared raw-table schemas, a warehouse reader, and
versioned output tables and documents."""
