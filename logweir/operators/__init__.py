"""DataFrame transformations: parsing, counting, matching and reporting."""
