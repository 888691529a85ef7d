"""DataFrame operators with no dependency on reports, file I/O or configuration."""
