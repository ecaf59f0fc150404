"""Writers: versioned layer tables, dated archives and catalog registration."""
