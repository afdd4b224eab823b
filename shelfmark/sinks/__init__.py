"""Writers: versioned table switches, keyed field updates and parameter files."""
