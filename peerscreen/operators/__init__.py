"""DataFrame transformations for listings, payloads, metrics, screens and their history."""
