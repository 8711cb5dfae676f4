"""Writers: table replace, report append and versioned keyed state tables."""
