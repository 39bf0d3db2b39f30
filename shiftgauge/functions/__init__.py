"""Column expressions: parsing, dates, arithmetic, aggregates and test distributions."""
