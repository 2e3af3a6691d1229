"""Read-only audits of loaded, missing and duplicated data."""
