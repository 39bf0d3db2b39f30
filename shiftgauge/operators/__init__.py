"""Source-agnostic DataFrame transformations, parameterised by column names and dates."""
