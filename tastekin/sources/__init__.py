"""Read inputs with declared schemas and store results in versioned directories."""
