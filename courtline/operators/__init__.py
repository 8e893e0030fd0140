"""DataFrame -> DataFrame transformations: cleaning, star schema, reports and checks."""
