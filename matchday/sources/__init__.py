"""Reading and writing tables, landing documents, and fetching payloads."""
