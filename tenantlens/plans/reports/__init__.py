"""Reports over the extracts, from cross-tenant totals down to individual artifacts."""
