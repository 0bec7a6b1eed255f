"""The jobs: parsing, validation, loads, reports, squads and models."""
